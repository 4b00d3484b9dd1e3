"""Patch-management jobs over ``patches``, ``patch_installs`` and ``servers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.plans import patches as plans
from chisel.sources.sinks import write_partitioned
from chisel.sources.tables import Tables
from chisel.workspace import fresh_dir, path_exists

INSTALLS_SCHEMA = "server_id bigint, patch_id bigint, applied date, year int"


def merge_installs(
    spark: SparkSession, batch: DataFrame, patches: DataFrame, servers: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Upsert a batch of installations into ``table``, keyed by server, patch and date.

    Bad rows not yet in ``quarantine`` are appended to it with a reason; good rows
    not yet in the table are appended to it, partitioned by year of ``applied``.
    Only the table's years and the quarantined dates that the batch touches are read.  The table's file listing is fixed
    when the merge is planned, so appending to the table it reads is safe, and
    merging a batch that is already in the table adds nothing.  Returns the table.
    """
    good, bad = plans.validate_installs(batch, patches, servers)
    if path_exists(spark, quarantine):
        first, last = batch.agg(F.min("applied"), F.max("applied")).first()
        touched = F.col("applied").isNull() | F.col("applied").between(F.lit(first), F.lit(last))
        held = spark.read.schema(bad.schema).parquet(quarantine).where(touched).distinct()
        bad = bad.join(held, [bad[c].eqNullSafe(held[c]) for c in bad.columns], "left_anti")
    bad.write.mode("append").parquet(quarantine)
    keyed = good.withColumn("year", F.year("applied"))
    if path_exists(spark, table):
        years = [r[0] for r in batch.select(F.year("applied")).distinct().collect()]
        current = spark.read.schema(INSTALLS_SCHEMA).parquet(table).where(F.col("year").isin(years))
        keyed = keyed.join(current, ["year", "server_id", "patch_id", "applied"], "left_anti")
    write_partitioned(keyed, table, ["year"], spread_by=["server_id", "patch_id"], mode="append")
    return spark.read.schema(INSTALLS_SCHEMA).parquet(table).select("server_id", "patch_id", "applied")


def patch_installs_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all stored installations into an empty installation table."""
    t = Tables(spark, tables_dir)
    base = fresh_dir(spark, "patch_installs_merge")
    return merge_installs(spark, t.patch_installs, t.patches, t.servers, f"{base}/table", f"{base}/quarantine")


PATCH_INSTALLS_MERGE_SQL = """
SELECT DISTINCT i.server_id, i.patch_id, i.applied FROM patch_installs i
JOIN patches p ON p.patch_id = i.patch_id JOIN servers s ON s.server_id = i.server_id
WHERE NOT coalesce(i.applied < p.released, false)
"""


def growing_patch_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications with more patches in 2018 than in 2017."""
    return plans.growing_patch_apps(Tables(spark, tables_dir).patches, 2018)


GROWING_PATCH_APPS_SQL = """
SELECT application, count(*) FILTER (WHERE year(released) = 2017) AS n_2017,
       count(*) FILTER (WHERE year(released) = 2018) AS n_2018
FROM patches GROUP BY application
HAVING count(*) FILTER (WHERE year(released) = 2018) > count(*) FILTER (WHERE year(released) = 2017)
"""


def monthly_patch_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of 2017, which of the two most-patched applications had more patches."""
    return plans.monthly_patch_winner(Tables(spark, tables_dir).patches, 2017)


MONTHLY_PATCH_WINNER_SQL = """
WITH top AS (SELECT application, row_number() OVER (ORDER BY count(*) DESC, application) AS role
             FROM patches GROUP BY application ORDER BY count(*) DESC, application LIMIT 2),
m AS (SELECT month, count(*) FILTER (WHERE role = 1) AS na, count(*) FILTER (WHERE role = 2) AS nb
      FROM (SELECT CAST(month(released) AS INTEGER) AS month, t.role FROM patches p JOIN top t USING (application)
            WHERE year(released) = 2017) GROUP BY month)
SELECT m.month, (SELECT application FROM top WHERE role = CASE WHEN na > nb THEN 1 ELSE 2 END) AS winner
FROM m WHERE na <> nb
"""


def sustained_patch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month stretches of 2018 with at least four patches a month, per application."""
    return plans.sustained_patch_windows(Tables(spark, tables_dir).patches, 2018, 4, 3)


SUSTAINED_PATCH_WINDOWS_SQL = """
WITH q AS (SELECT application, CAST(month(released) AS INTEGER) AS m FROM patches WHERE year(released) = 2018
           GROUP BY 1, 2 HAVING count(*) >= 4)
SELECT a.application, a.m AS start_month FROM q a
JOIN q b ON b.application = a.application AND b.m = a.m + 1
JOIN q c ON c.application = a.application AND c.m = a.m + 2
"""


def heavily_patched_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers with at least 30 installations in 2017 or in 2018."""
    return plans.heavily_patched_servers(Tables(spark, tables_dir).patch_installs, 2017, 2018, 30)


HEAVILY_PATCHED_SERVERS_SQL = """
SELECT server_id, count(*) FILTER (WHERE year(applied) = 2017) AS n_2017,
       count(*) FILTER (WHERE year(applied) = 2018) AS n_2018
FROM patch_installs GROUP BY server_id
HAVING count(*) FILTER (WHERE year(applied) = 2017) >= 30 OR count(*) FILTER (WHERE year(applied) = 2018) >= 30
"""


def patch_drop_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers whose 2019 installations fell below half of 2018's."""
    t = Tables(spark, tables_dir)
    return plans.patch_drop_servers(t.patch_installs, t.servers, 2018, 2019, 0.5)


PATCH_DROP_SERVERS_SQL = """
SELECT s.server_id, s.model FROM servers s JOIN (
  SELECT server_id, count(*) FILTER (WHERE year(applied) = 2018) AS b, count(*) FILTER (WHERE year(applied) = 2019) AS a
  FROM patch_installs GROUP BY server_id) c ON c.server_id = s.server_id
WHERE c.a < 0.5 * c.b
"""


def one_patch_a_day_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers never given two different patches on one day."""
    t = Tables(spark, tables_dir)
    return plans.one_patch_a_day_servers(t.patch_installs, t.servers)


ONE_PATCH_A_DAY_SERVERS_SQL = """
SELECT server_id, model FROM servers WHERE server_id NOT IN (
  SELECT server_id FROM patch_installs GROUP BY server_id, applied HAVING count(DISTINCT patch_id) >= 2)
"""


def one_patch_a_day_model_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct models among the servers never patched twice in a day."""
    return plans.distinct_models(one_patch_a_day_servers(spark, tables_dir))


ONE_PATCH_A_DAY_MODEL_COUNT_SQL = """
SELECT count(DISTINCT model) AS n_models FROM (""" + ONE_PATCH_A_DAY_SERVERS_SQL + ")"


def most_patched_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The system with most patches from 2021-07-04 to 2022-07-03."""
    return plans.most_patched_os(Tables(spark, tables_dir).patches)


MOST_PATCHED_OS_SQL = """
SELECT os, count(*) AS n FROM patches WHERE released BETWEEN DATE '2021-07-04' AND DATE '2022-07-03'
GROUP BY os ORDER BY n DESC, os LIMIT 1
"""


def release_day_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartz 2 patches installed on 100 or more servers on their release day."""
    t = Tables(spark, tables_dir)
    return plans.release_day_patches(t.patches, t.patch_installs, "Quartz 2", 100)


RELEASE_DAY_PATCHES_SQL = """
SELECT p.patch_id, count(DISTINCT i.server_id) AS n_servers FROM patches p
JOIN patch_installs i ON i.patch_id = p.patch_id AND i.applied = p.released
WHERE p.os = 'Quartz 2' GROUP BY p.patch_id HAVING count(DISTINCT i.server_id) >= 100
"""


def unpatched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, months of 2021 without a patch."""
    t = Tables(spark, tables_dir)
    return plans.unpatched_months(t.servers, t.patch_installs, 2021)


UNPATCHED_MONTHS_SQL = """
SELECT s.server_id, CAST(12 - coalesce(c.n, 0) AS INTEGER) AS months_without FROM servers s
LEFT JOIN (SELECT server_id, count(DISTINCT month(applied)) AS n FROM patch_installs
           WHERE year(applied) = 2021 GROUP BY server_id) c ON c.server_id = s.server_id
"""


def server_patch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, the patches for its system that it lacks."""
    t = Tables(spark, tables_dir)
    return plans.server_patch_backlog(t.servers, t.patches, t.patch_installs)


SERVER_PATCH_BACKLOG_SQL = """
SELECT s.server_id, count(DISTINCT p.patch_id) AS n_missing, min(p.released) AS oldest_missing
FROM (SELECT DISTINCT server_id, os FROM servers) s
LEFT JOIN patches p ON p.os = s.os AND NOT EXISTS (
  SELECT 1 FROM patch_installs i WHERE i.server_id = s.server_id AND i.patch_id = p.patch_id)
GROUP BY s.server_id, s.os
"""
