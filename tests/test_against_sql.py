"""Every job that has checking SQL beside it must return the same bag of rows.

The SQL runs in DuckDB over the same stored tables, once on the regular
tables and once on the small copy full of NULLs, repeats and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import chisel.jobs
from tests._compare import assert_same_rows, duck


def _pairs():
    for info in pkgutil.iter_modules(chisel.jobs.__path__):
        module = importlib.import_module(f"chisel.jobs.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, sf001, job, sql):
    expected = duck(sf001).sql(sql).df()
    actual = job(spark, sf001)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    expected = duck(odd_dir).sql(sql).df()
    assert_same_rows(job(spark, odd_dir), expected)
