"""Compare a Spark result with rows from DuckDB or a hand-written expectation, as bags."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, names: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table as a view under its name."""
    import glob
    import os

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        if names is None or name in names:
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, np.integer | bool | np.bool_):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        # DuckDB hands dates to pandas as midnight timestamps; compare on that footing.
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v), digits)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, digits: int = 9) -> Counter:
    """A Spark DataFrame, pandas DataFrame or list of tuples as a bag of normalised tuples."""
    if hasattr(df, "toPandas"):
        df = df.toPandas()
    if isinstance(df, pd.DataFrame):
        records = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
    else:
        records = df
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
