"""Plan checks: no cartesian products, no per-row Python outside the user-logic jobs,
and period filters that reach the Parquet scan."""

from __future__ import annotations

import importlib
import pkgutil

import pytest
from pyspark.sql import functions as F

import chisel.jobs

# Jobs whose purpose is to run caller Python code, or whose model fits do.
PYTHON_ALLOWED = {"user_scalar_function", "user_group_function", "user_table_function"}
SKIP = {"ml"}  # model jobs train while they are built; their plans are MLlib's


def _batch_jobs():
    for info in pkgutil.iter_modules(chisel.jobs.__path__):
        if info.name in SKIP or info.name == "streams":
            continue
        module = importlib.import_module(f"chisel.jobs.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    yield pytest.param(job, id=job.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_batch_jobs()))
def test_no_cartesian_products_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python not in plan


@pytest.mark.parametrize(
    "module,name,column",
    [
        ("standins", "repeat_purchases", "l_shipdate"),
        ("standins", "two_year_bestsellers", "l_shipdate"),
        ("patches", "heavily_patched_servers", "applied"),
        ("movies", "one_year_hits", "start_ts"),
        ("standins", "single_maker_cities", "o_orderdate"),
    ],
)
def test_period_filters_reach_the_scan(spark, sf0001, module, name, column):
    df = getattr(importlib.import_module(f"chisel.jobs.{module}"), name)(spark, sf0001)
    scans = [n for n in df._jdf.queryExecution().executedPlan().collectLeaves().toString().split("FileScan") if column in n]
    assert any(f"GreaterThanOrEqual({column}" in s for s in scans)


def test_projection_prunes_columns(spark, sf0001):
    from chisel.jobs import sensors

    plan = _plan(sensors.frequent_exceeders(spark, sf0001))
    assert "ReadSchema: struct<sensor_id:string,pm10:double>" in plan


@pytest.mark.parametrize("analysis", ["reading_quality_counters", "rising_pm10_windows", "pm10_spikes"])
def test_rows_of_one_task_do_not_grow_with_the_readings(spark, analysis):
    from chisel.plans import sensors

    minutes = spark.range(5_000_000).select(
        F.lit("s").alias("sensor_id"), F.lit("z").alias("zone"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.lit(1.0).alias("pm10"), F.lit(1.0).alias("temperature")
    )
    assert ", 20), REPARTITION_BY_NUM" in _plan(getattr(sensors, analysis)(minutes))
