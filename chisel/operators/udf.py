"""SQL over named tables, and the surface for caller-written logic.

Caller logic runs through Arrow-batched pandas functions: a scalar function
sees a batch of values at a time, a group function sees one group as a
pandas DataFrame, and a table function sees a partition as a stream of
batches with room for setup and cleanup around it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword's DataFrame visible under that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def register_scalar_function(
    spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: DataType | str
) -> Callable[..., Column]:
    """Register a vectorised function (pandas Series in, Series out) under ``name``.

    The returned callable builds Columns; SQL text can call ``name(...)``.
    """
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def apply_scalar_function(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fn: Callable[..., pd.Series],
    return_type: DataType | str,
    cols: Sequence[str],
    out: str | None = None,
) -> DataFrame:
    """Add a column computed by a registered vectorised function of ``cols``."""
    udf = register_scalar_function(spark, name, fn, return_type)
    return df.withColumn(out or name, udf(*[F.col(c) for c in cols]))


def apply_group_function(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    merge: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    partial_schema: StructType | str | None = None,
    split_by: Column | None = None,
    bundle_by: Column | None = None,
) -> DataFrame:
    """Apply caller logic to all rows of each group.

    Without ``merge`` each group is handed whole to ``fn`` in one task, so the
    caller must choose keys whose groups are bounded in size.  Many small
    groups can travel together: ``bundle_by``, a coarser key that the group
    keys determine (such as the month of a day), sends each bundle to one
    pandas call, where ``fn`` still runs once per group.

    With ``merge`` the logic is associative: ``fn`` first runs on slices of
    each group cut by ``split_by`` (``partial_schema`` describes its output),
    and ``merge`` then combines the partial rows of each group, which keeps
    hot groups spread.
    """
    if merge is None and bundle_by is None:
        return _spread(df, *keys).groupBy(*keys).applyInPandas(fn, schema)
    if merge is None:
        names = list(keys)
        cols = df.columns

        def run_bundle(pdf: pd.DataFrame) -> pd.DataFrame:
            rows = pdf[cols]
            parts = [fn(group) for _, group in rows.groupby(names, sort=False, dropna=False)]
            return pd.concat(parts, ignore_index=True)

        bundled = _spread(df.withColumn("_bundle", bundle_by), "_bundle")
        return bundled.groupBy("_bundle").applyInPandas(run_bundle, schema)
    if split_by is None or partial_schema is None:
        raise ValueError("an associative group function needs split_by and partial_schema")
    sliced = _spread(df.withColumn("_slice", split_by), *keys, "_slice")
    partial = sliced.groupBy(*keys, "_slice").applyInPandas(fn, partial_schema)
    return _spread(partial, *keys).groupBy(*keys).applyInPandas(merge, schema)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows for a pandas step over the session's shuffle partition count.

    Python work is bound by CPU, not bytes, so its input is not coalesced by
    size into a few partitions; the grouping that follows reuses this
    partitioning without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def apply_table_function(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: StructType | str,
    setup: Callable[[], object] | None = None,
    cleanup: Callable[[object], None] | None = None,
    rows: int = 500,
) -> DataFrame:
    """Emit any number of rows per input row, with setup and cleanup per partition.

    ``setup`` runs once per partition before its first batch and its result is
    passed to every ``fn`` call; ``cleanup`` runs after the last batch, also
    when ``fn`` fails.  ``fn`` sees at most ``rows`` rows at a time, so a worker
    holds the output of few rows only.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                for start in range(0, max(len(batch), 1), rows):
                    yield fn(batch.iloc[start : start + rows].reset_index(drop=True), resource)
        finally:
            if cleanup:
                cleanup(resource)

    return df.mapInPandas(run, schema)
