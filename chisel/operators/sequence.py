"""Operators over ordered periods and regular time series.

Windows are partitioned by key, never over the whole table.  Where one key
can hold a large share of the rows (a busy sensor), the series is also cut
into time buckets that overlap by the span of one window, so that a hot key
is spread over many tasks and no window is lost at a bucket edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.operators.aggregate import tasks_for


def consecutive_runs(df: DataFrame, keys: Sequence[str], period: str, n: int, start: str = "start") -> DataFrame:
    """Start of every run of ``n`` adjacent integer periods present for a key.

    Overlapping runs all count: periods 1, 2, 3, 4 with ``n = 3`` give 1 and 2.
    """
    periods = df.select(*keys, period).distinct()
    w = Window.partitionBy(*keys).orderBy(period)
    return (
        periods.withColumn("_ahead", F.lead(period, n - 1).over(w))
        .where(F.col("_ahead") == F.col(period) + F.lit(n - 1))
        .select(*keys, F.col(period).alias(start))
    )


def increasing_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    n: int = 3,
    step_seconds: int = 60,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Windows of ``n`` readings exactly one step apart with strictly rising values.

    Several rows of one key and ``ts`` count as one reading with their largest
    non-NULL value.  Output: ``keys``, ``start_ts`` and ``v1 .. vn``.  A missing
    step or an equal value disqualifies a window.  The rows are shuffled once,
    by key and bucket; the reduction per time and the window both run on
    that partitioning.
    """
    step = step_seconds * 1_000_000
    bucket = bucket_seconds * 1_000_000
    span = (n - 1) * step
    micros = F.unix_micros(F.col(ts))
    home = F.floor(micros / F.lit(bucket))
    # A row near the start of its bucket also closes windows begun in the previous one.
    buckets = F.when(micros - home * F.lit(bucket) < F.lit(span), F.array(home, home - 1)).otherwise(F.array(home))
    spread = (
        df.where(F.col(value).isNotNull())
        .select(*keys, ts, value, micros.alias("_us"), home.alias("_home"), F.explode(buckets).alias("_bucket"))
        .repartition(tasks_for(df), *keys, "_bucket")
        .groupBy(*keys, "_bucket", "_us", "_home", ts)
        .agg(F.max(value).alias(value))
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy("_us")
    cols = [F.col(value).alias("v1")]
    ok = F.col("_home") == F.col("_bucket")
    prev = F.col(value)
    for i in range(1, n):
        nxt_us = F.lead("_us", i).over(w)
        nxt_v = F.lead(value, i).over(w)
        ok = ok & (nxt_us == F.col("_us") + F.lit(i * step)) & (nxt_v > prev)
        prev = nxt_v
        cols.append(nxt_v.alias(f"v{i + 1}"))
    return spread.select(*keys, F.col(ts).alias("start_ts"), *cols, ok.alias("_ok")).where("_ok").drop("_ok")


def previous_in_order(
    df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str = "previous"
) -> DataFrame:
    """Add ``name``: per key, the ``value`` of the row before each row in ``order``.

    ``order`` must be a total order per key, and ``bucket`` (a day, say) must
    not decrease along it.  Rows are ordered within (key, bucket) partitions,
    so a key holding a third of the rows is still spread over many tasks; the
    first row of a bucket takes the last value of the key's previous non-empty
    bucket, found in a table of one row per key and bucket.  A key's first row
    gets NULL.
    """
    last = df.groupBy(*keys, bucket).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(
        *keys, bucket, F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carried")
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev = F.when(F.row_number().over(within) == 1, F.col("_carried")).otherwise(F.lag(value).over(within))
    return df.join(carried, [*keys, bucket]).withColumn(name, prev).drop("_carried")


def latest_at(moments: DataFrame, reports: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str], name: str = "latest") -> DataFrame:
    """``moments`` with the struct ``name``: the ``values`` of their keys' latest report at or before ``ts``, NULL if there is none.

    ``reports`` holds one row for each of ``keys`` and ``ts``.  Both sides meet
    within a key's day, so a busy key is spread over tasks; what a day starts with
    comes from a table of one row per key and day.
    """
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).alias("_day")
    asked = moments.select(*keys, day, F.col(ts).alias("_ts"), F.struct(*moments.columns).alias("_moment"))
    known = reports.select(*keys, day, F.col(ts).alias("_ts"), F.struct(*values).alias("_values"))
    lasts = known.groupBy(*keys, "_day").agg(F.max_by("_values", "_ts").alias("_last"))
    days = lasts.unionByName(asked.select(*keys, "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy(*keys, "_day").agg(F.first("_last", ignorenulls=True).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    # Rows of one time are peers in this window, so a report counts at its own time.
    so_far = Window.partitionBy(*keys, "_day").orderBy("_ts")
    return (
        asked.unionByName(known, allowMissingColumns=True)
        .withColumn("_so_far", F.last("_values", ignorenulls=True).over(so_far))
        .where(F.col("_moment").isNotNull())
        .join(carried, [*keys, "_day"])
        .select(*[F.col("_moment")[c].alias(c) for c in moments.columns], F.coalesce("_so_far", "_carried").alias(name))
    )


def medians_around(df: DataFrame, keys: Sequence[str], ts: str, value: str, radius_seconds: int, name: str = "local_median", bucket_seconds: int = 86_400) -> DataFrame:
    """``keys, ts, value`` and ``name``: the median of the key's values at other times at most ``radius_seconds`` away.

    Several rows of one key and ``ts`` count as one with their largest non-NULL
    value; a value without neighbours has a NULL median.  A key's rows are cut
    into buckets of time, and those near a border go to both sides, so a busy key
    is spread over tasks and shuffled once.
    """
    radius, bucket = radius_seconds * 1_000_000, bucket_seconds * 1_000_000
    if 2 * radius > bucket:
        raise ValueError("a bucket must be at least twice as long as the radius")
    home = lambda us: F.floor(us / F.lit(bucket))
    us = F.unix_micros(F.col(ts))
    rows = (
        df.where(F.col(value).isNotNull())
        .select(*keys, ts, value, us.alias("_us"), F.explode(F.array_distinct(F.array(home(us - radius), home(us + radius)))).alias("_bucket"))
        .repartition(tasks_for(df), *keys, "_bucket")
        .groupBy(*keys, "_bucket", "_us", ts)
        .agg(F.max(value).alias(value))
    )
    near = Window.partitionBy(*keys, "_bucket").orderBy("_us")
    others = F.concat(F.collect_list(value).over(near.rangeBetween(-radius, -1)), F.collect_list(value).over(near.rangeBetween(1, radius)))
    size = F.size("_others")
    middle = lambda i: F.get("_others", F.floor(i / 2).cast("int"))
    return (
        rows.withColumn("_others", F.sort_array(others))
        .where(home(F.col("_us")) == F.col("_bucket"))
        .select(*keys, ts, value, ((middle(size - 1) + middle(size)) / 2).alias(name))
    )
