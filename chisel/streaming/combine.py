"""Operators combining two streams, and arbitrary batch logic per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both streams as one, columns matched by name."""
    return a.unionByName(b)


def _windowed(df: DataFrame, ts: str, window: str, lateness: str) -> DataFrame:
    """The stream with its tumbling window ``_w`` as the only event-time column; ``ts`` kept as a plain value."""
    marked = df.withWatermark(ts, lateness)
    others = [c for c in df.columns if c != ts]
    return marked.select(*others, F.timestamp_micros(F.unix_micros(ts)).alias(ts), F.window(ts, window).alias("_w"))


def stream_window_join(
    a: DataFrame, b: DataFrame, keys: Sequence[str], ts_a: str, ts_b: str, window: str, lateness: str
) -> DataFrame:
    """Pairs of rows of ``a`` and ``b`` sharing ``keys`` and the same tumbling window.

    Both sides carry a watermark on their window, so state for a window is
    dropped once both streams have moved ``lateness`` past it.  Non-key column
    names of the two sides must differ.
    """
    left = _windowed(a, ts_a, window, lateness)
    right = _windowed(b, ts_b, window, lateness)
    cond = [left[k] == right[k] for k in keys] + [left["_w"] == right["_w"]]
    return left.join(right, cond, "inner").select(
        *[left[k].alias(k) for k in keys],
        left["_w"]["start"].alias("window_start"),
        *[left[c] for c in a.columns if c not in keys],
        *[right[c] for c in b.columns if c not in keys],
    )


def stream_window_cogroup(
    a: DataFrame, b: DataFrame, keys: Sequence[str], ts: str, window: str, a_value: str, b_value: str, lateness: str
) -> DataFrame:
    """Per key and tumbling window, the list of ``a_value`` from ``a`` and of ``b_value`` from ``b``.

    The two streams are unioned and grouped once; each list keeps its type and
    order.  The two value columns must have different names.
    """
    both = a.select(*keys, ts, a_value).unionByName(b.select(*keys, ts, b_value), allowMissingColumns=True)
    return (
        both.withWatermark(ts, lateness)
        .groupBy(F.window(ts, window).alias("w"), *keys)
        .agg(
            F.sort_array(F.collect_list(a_value)).alias(a_value),
            F.sort_array(F.collect_list(b_value)).alias(b_value),
        )
        .select(F.col("w.start").alias("window_start"), *keys, a_value, b_value)
    )
