"""Sorting, top-k and dense numbering.

Top-k uses ``orderBy().limit(k)``, which Spark runs as a per-task top-k
followed by a merge of k rows per task.  Dense numbering of a whole table
never funnels it into one partition: rows are range-partitioned, numbered
within each partition, and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.workspace import shared_root

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33



def first_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows in an order."""
    return df.orderBy(*order).limit(n)


def _ranked(df: DataFrame, value: str, k: int, descending: bool, position: str) -> DataFrame:
    v = F.col(value)
    key = v.desc() if descending else v.asc()
    top = df.where(v.isNotNull()).select(value).orderBy(key).limit(k)
    # At most k rows reach this window, so a single partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias(position), value)


def top_k(df: DataFrame, value: str, k: int = 3, position: str = "position") -> DataFrame:
    """The ``k`` largest non-NULL values, duplicates kept, numbered from 1."""
    return _ranked(df, value, k, True, position)


def bottom_k(df: DataFrame, value: str, k: int = 3, position: str = "position") -> DataFrame:
    """The ``k`` smallest non-NULL values, duplicates kept, numbered from 1."""
    return _ranked(df, value, k, False, position)


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row equal to the overall maximum of ``value`` (none if all are NULL)."""
    return df.where(F.col(value) == df.select(F.max(value)).scalar())


def top_group(df: DataFrame, keys: Sequence[str], measure: str, ties: bool) -> DataFrame:
    """Rows (one per group) with the largest ``measure``.

    With ``ties`` every group at the maximum is kept; without, the first by
    ``keys`` ascending wins.
    """
    if ties:
        return rows_at_max(df, measure)
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in keys]).limit(1)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", materialize: bool = True) -> DataFrame:
    """Number all rows 1..N in ``order``, which must be a total order.

    The rows are range-partitioned on the order and sorted within each
    partition; each row's index inside its partition plus the row count of the
    partitions before it gives its position.  The per-partition counts form a
    table with one row per partition, which is what gets broadcast.

    The partitioned rows, with their partition and index, are checkpointed to
    the shared checkpoint folder (this runs a job), so the counts and the rows
    come from the same files whatever plan Spark picks for each.  With
    ``materialize`` the input is checkpointed first as well, so the range
    sampling does not compute it a second time.
    """
    shared_root(df.sparkSession)
    if materialize:
        df = df.checkpoint(eager=True)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_idx",
            F.monotonically_increasing_id() - F.col("_part").cast("bigint") * F.lit(_PARTITION_SHIFT),
        )
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
        .alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
        .drop("_part", "_idx", "_offset")
    )
