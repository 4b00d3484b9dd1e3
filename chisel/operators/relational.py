"""Selections, projections, joins and set operations.

Each function is the DataFrame call a Spark user would write, named for what
it computes, so that analyses read as compositions of them.  Joins never hint
a broadcast for data whose size is not bounded; Spark's adaptive execution
switches a join to broadcast at run time when it measures a side as small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

On = str | Sequence[str] | Column



def project(df: DataFrame, cols: Sequence[str | Column], distinct: bool = False) -> DataFrame:
    """A subset of columns; the relational form drops duplicate rows."""
    out = df.select(*cols)
    return out.distinct() if distinct else out



def flatten(df: DataFrame, array_expr: Column, name: str = "item", position: str | None = None) -> DataFrame:
    """Zero or more rows per input row, one per array element."""
    if position:
        return df.select("*", F.posexplode(array_expr).alias(position, name))
    return df.select("*", F.explode(array_expr).alias(name))



def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give loose rows a declared type; a value that does not convert becomes NULL."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])





def left_join_fill(left: DataFrame, right: DataFrame, on: On, defaults: Mapping[str, object]) -> DataFrame:
    """Keep unmatched left rows, with default values for the right side's columns."""
    joined = left.join(right, on, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def anti_join(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Left rows whose key is not on the right."""
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on: On) -> DataFrame:
    """Left rows that have a match, each once."""
    return left.join(right, on, "left_semi")


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str, right_value: str) -> DataFrame:
    """Per key, the list of values from each side; either list may be empty, never NULL.

    Each side is grouped on its own (partial aggregation applies), then the two
    grouped sides meet in one full outer join on the key.
    """
    lg = left.groupBy(*keys).agg(F.collect_list(left_value).alias("left_values"))
    rg = right.groupBy(*keys).agg(F.collect_list(right_value).alias("right_values"))
    empty = F.array().cast(lg.schema["left_values"].dataType)
    return lg.join(rg, list(keys), "full").select(
        *keys,
        F.coalesce("left_values", empty).alias("left_values"),
        F.coalesce("right_values", F.array().cast(rg.schema["right_values"].dataType)).alias("right_values"),
    )


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union, matching columns by name."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set intersection."""
    return a.intersect(b)


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference: distinct rows of ``a`` not in ``b``."""
    return a.subtract(b)


def remove_matching(a: DataFrame, b: DataFrame) -> DataFrame:
    """Drop every copy of a row of ``a`` that occurs in ``b``; other repeats stay.

    For ``[1, 1, 2, 2, 3]`` minus ``[2]`` this gives ``[1, 1, 3]``.  Columns
    match NULL-safely, so a row with NULLs is removed by an equal row.
    """
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")
