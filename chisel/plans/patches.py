"""Patch-management analyses over patches, servers and installations.

Patches carry ``patch_id, released, os, application``; installations carry
``server_id, patch_id, applied``; servers carry ``server_id, os, model``.
Installations are pre-aggregated per server before they meet the server
table, so the join carries one row per server, not one per installation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import in_period
from chisel.operators.sequence import consecutive_runs


def _years(df: DataFrame, col: str, first: int, last: int) -> DataFrame:
    return df.where(in_period(col, dt.date(first, 1, 1), dt.date(last + 1, 1, 1), "date"))


def validate_installs(batch: DataFrame, patches: DataFrame, servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split installations into (distinct good rows, bad rows with a ``reason``).

    Bad: unknown patch, unknown server, or applied before the patch's release.
    A known patch without a release date passes.
    """
    rel = patches.select("patch_id", "released", F.lit(True).alias("_patch"))
    known = servers.select("server_id", F.lit(True).alias("_server"))
    tagged = batch.join(rel, "patch_id", "left").join(known, "server_id", "left").withColumn(
        "reason",
        F.when(F.col("_patch").isNull(), "unknown_patch")
        .when(F.col("_server").isNull(), "unknown_server")
        .when(F.col("applied") < F.col("released"), "applied_before_release"),
    )
    cols = ["server_id", "patch_id", "applied"]
    good = tagged.where(F.col("reason").isNull()).select(*cols).distinct()
    bad = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return good, bad


def growing_patch_apps(patches: DataFrame, year: int = 2018) -> DataFrame:
    """Applications with more patches released in ``year`` than in the year before."""
    y = F.year("released")
    return (
        _years(patches, "released", year - 1, year)
        .groupBy("application")
        .agg(F.count_if(y == year - 1).alias(f"n_{year - 1}"), F.count_if(y == year).alias(f"n_{year}"))
        .where(F.col(f"n_{year}") > F.col(f"n_{year - 1}"))
    )


def top_two_applications(patches: DataFrame) -> DataFrame:
    """The two applications with most patches overall, ``role`` 1 and 2 (ties by name)."""
    from pyspark.sql import Window

    counts = patches.groupBy("application").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col("application").asc()]
    # limit(2) bounds what reaches this window to two rows.
    return counts.orderBy(*order).limit(2).select("application", F.row_number().over(Window.orderBy(*order)).alias("role"))


def monthly_patch_winner(patches: DataFrame, year: int = 2017, a: str | None = None, b: str | None = None) -> DataFrame:
    """Per month of ``year``, which of applications ``a`` and ``b`` had more patches; ties left out.

    Without names, the two applications with most patches overall compete.
    """
    if a is None or b is None:
        pair = top_two_applications(patches)
    else:
        pair = patches.sparkSession.createDataFrame([(a, 1), (b, 2)], "application string, role int")
    monthly = (
        _years(patches, "released", year, year)
        .join(F.broadcast(pair), "application")
        .groupBy(F.month("released").alias("month"), "application", "role")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        monthly.groupBy("month")
        .agg(
            F.sum(F.when(F.col("role") == 1, F.col("n")).otherwise(0)).alias("_a"),
            F.sum(F.when(F.col("role") == 2, F.col("n")).otherwise(0)).alias("_b"),
            F.max_by("application", "n").alias("winner"),
        )
        .where(F.col("_a") != F.col("_b"))
        .select(F.col("month").cast("int"), "winner")
    )


def sustained_patch_windows(patches: DataFrame, year: int = 2018, min_per_month: int = 4, run: int = 3) -> DataFrame:
    """Applications and first months of each ``run``-month stretch with ``min_per_month`` patches a month."""
    busy = (
        _years(patches, "released", year, year)
        .groupBy("application", F.month("released").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_per_month)
    )
    return consecutive_runs(busy, ["application"], "month", run, "start_month").select(
        "application", F.col("start_month").cast("int")
    )


def heavily_patched_servers(installs: DataFrame, first: int = 2017, second: int = 2018, minimum: int = 30) -> DataFrame:
    """Servers with at least ``minimum`` installations in ``first`` or in ``second``."""
    y = F.year("applied")
    return (
        _years(installs, "applied", min(first, second), max(first, second))
        .groupBy("server_id")
        .agg(F.count_if(y == first).alias(f"n_{first}"), F.count_if(y == second).alias(f"n_{second}"))
        .where((F.col(f"n_{first}") >= minimum) | (F.col(f"n_{second}") >= minimum))
    )


def patch_drop_servers(
    installs: DataFrame, servers: DataFrame, before: int = 2018, after: int = 2019, factor: float = 0.5
) -> DataFrame:
    """Servers whose installations in ``after`` fell below ``factor`` times those of ``before``."""
    y = F.year("applied")
    counts = (
        _years(installs, "applied", before, after)
        .groupBy("server_id")
        .agg(F.count_if(y == before).alias("_b"), F.count_if(y == after).alias("_a"))
        .where(F.col("_a") < F.lit(factor) * F.col("_b"))
    )
    return servers.join(counts, "server_id").select("server_id", "model")


def one_patch_a_day_servers(installs: DataFrame, servers: DataFrame) -> DataFrame:
    """Servers never given two different patches on one day; unpatched servers included."""
    failing = (
        installs.groupBy("server_id", "applied")
        .agg(F.min("patch_id").alias("_lo"), F.max("patch_id").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("server_id")
    )
    return servers.join(failing, "server_id", "left_anti").select("server_id", "model")


def distinct_models(servers: DataFrame) -> DataFrame:
    """Number of distinct models among the given servers, as one row ``n_models``."""
    return servers.agg(F.count_distinct("model").alias("n_models"))


def most_patched_os(patches: DataFrame, start: dt.date = dt.date(2021, 7, 4), end: dt.date = dt.date(2022, 7, 3)) -> DataFrame:
    """The system with most patches released from ``start`` to ``end`` inclusive; alphabetical on a tie."""
    return (
        patches.where(in_period("released", start, end + dt.timedelta(days=1), "date"))
        .groupBy("os")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("os").asc())
        .limit(1)
    )


def release_day_patches(patches: DataFrame, installs: DataFrame, os: str = "Quartz 2", min_servers: int = 100) -> DataFrame:
    """Patches of ``os`` installed on at least ``min_servers`` servers on their release day."""
    rel = patches.where(F.col("os") == os).select("patch_id", F.col("released").alias("applied"))
    return (
        installs.select("patch_id", "applied", "server_id")
        .join(rel, ["patch_id", "applied"], "left_semi")
        .groupBy("patch_id")
        .agg(F.count_distinct("server_id").alias("n_servers"))
        .where(F.col("n_servers") >= min_servers)
    )


def unpatched_months(servers: DataFrame, installs: DataFrame, year: int = 2021) -> DataFrame:
    """Per server, the months of ``year`` without any installation (0-12)."""
    months = (
        _years(installs, "applied", year, year)
        .select("server_id", F.month("applied").alias("m"))
        .distinct()
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return servers.select("server_id").join(months, "server_id", "left").select(
        "server_id", (F.lit(12) - F.coalesce("_n", F.lit(0))).cast("int").alias("months_without")
    )


def server_patch_backlog(servers: DataFrame, patches: DataFrame, installs: DataFrame) -> DataFrame:
    """Per server, how many patches for its system it lacks and the release date of the oldest.

    Patches are ranked by release within their system.  The oldest one missing
    on a server is the first gap in the ranks it has, so servers never meet the
    patches they lack.
    """
    due = patches.where(F.col("os").isNotNull()).groupBy("os", "patch_id").agg(F.min("released").alias("released"))
    ranked = due.withColumn("place", F.row_number().over(Window.partitionBy("os").orderBy(F.col("released").asc_nulls_last(), "patch_id")))
    machines = servers.select("server_id", "os").distinct()
    held = installs.select("server_id", "patch_id").distinct().join(machines, "server_id").join(ranked, ["os", "patch_id"])
    nth = F.row_number().over(Window.partitionBy("server_id", "os").orderBy("place"))
    have = held.withColumn("nth", nth).groupBy("server_id", "os").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("place") != F.col("nth"), F.col("nth"))).alias("gap")
    )
    totals = ranked.groupBy("os").agg(F.count(F.lit(1)).alias("total"))
    n = F.coalesce("n", F.lit(0))
    return (
        machines.join(totals, "os", "left")
        .join(have, ["server_id", "os"], "left")
        .select("server_id", "os", (F.coalesce("total", F.lit(0)) - n).alias("n_missing"), F.coalesce("gap", n + 1).alias("place"))
        .join(ranked, ["os", "place"], "left")
        .select("server_id", "n_missing", F.col("released").alias("oldest_missing"))
    )
