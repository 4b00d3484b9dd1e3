"""SQL reports, user functions and JSON parsing over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chisel.operators.udf import sql_query
from chisel.plans import custom, events
from chisel.sources.tables import Tables

REPORT_TABLES = ["sensor_readings", "members", "views", "movies", "patches", "patch_installs", "servers"]

# A caller-written report: views and distinct viewers per genre of the catalogue.
GENRE_REPORT = """
SELECT m.genre, count(*) AS n_views, count(DISTINCT v.user_id) AS n_viewers
FROM views v JOIN movies m ON v.movie_id = m.movie_id
GROUP BY m.genre
"""


def run_report(spark: SparkSession, tables_dir: str, text: str, names: list[str] = REPORT_TABLES) -> DataFrame:
    """Run caller SQL with the named stored tables visible under their names."""
    t = Tables(spark, tables_dir)
    return sql_query(spark, text, **{n: getattr(t, n) for n in names})


def sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and viewers per genre, written as SQL over the registered tables."""
    return run_report(spark, tables_dir, GENRE_REPORT)


SQL_REPORT_SQL = GENRE_REPORT


def user_scalar_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' gender normalised by a registered function, called from SQL."""
    custom.register_normalise_gender(spark)
    return sql_query(
        spark, "SELECT user_id, normalise_gender(gender) AS gender FROM members", members=Tables(spark, tables_dir).members
    )


USER_SCALAR_FUNCTION_SQL = """
SELECT user_id, lower(trim(gender)) AS gender FROM members
"""


def user_group_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PM10 interquartile range per sensor, computed by a per-group function."""
    return custom.daily_pm10_spread(Tables(spark, tables_dir).sensor_readings)


USER_GROUP_FUNCTION_SQL = """
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(pm10) AS n,
       quantile_cont(pm10, 0.75) - quantile_cont(pm10, 0.25) AS iqr_pm10
FROM sensor_readings GROUP BY 1, 2
"""


def user_table_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every document, emitted by a per-partition table function."""
    return custom.document_sentences(Tables(spark, tables_dir).documents)


def event_props_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer field ``k`` of each event's JSON properties."""
    return events.event_props(Tables(spark, tables_dir).events)


EVENT_PROPS_PARSE_SQL = """
SELECT event_id, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                       AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
                      THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events
"""
