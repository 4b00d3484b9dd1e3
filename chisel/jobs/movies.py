"""Viewing jobs over ``views``, ``movies`` and ``preferences``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.operators.sampling import file_row_draw
from chisel.operators.sampling import shuffle_rows as shuffle
from chisel.plans import movies as plans
from chisel.plans import recommend, watching
from chisel.sources.files import read_csv
from chisel.sources.sinks import TIMESTAMP_FORMAT, write_csv, write_partitioned
from chisel.sources.tables import SCHEMAS, Tables
from chisel.workspace import fresh_dir


def load_views(spark: SparkSession, views: DataFrame, movies: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Validate views into ``table`` (partitioned by year) and ``quarantine`` (with a reason).

    The table is replaced on each load, so a rerun on the same input leaves
    the same table.  Returns the table read back.
    """
    good, bad = plans.classify_views(views, movies)
    bad.write.mode("overwrite").parquet(quarantine)
    write_partitioned(good, table, ["year"], spread_by=["user_id", "start_ts"])
    return spark.read.schema(SCHEMAS["views"] + ", year int").parquet(table)


def views_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the viewing records into a clean table by year."""
    t = Tables(spark, tables_dir)
    base = fresh_dir(spark, "views_load")
    return load_views(spark, t.views, t.movies, f"{base}/table", f"{base}/quarantine")


VIEWS_LOAD_SQL = """
SELECT DISTINCT v.user_id, v.movie_id, v.start_ts, v.end_ts, CAST(year(timezone('UTC', v.start_ts)) AS INTEGER) AS year
FROM views v WHERE v.movie_id IN (SELECT movie_id FROM movies)
  AND (v.end_ts IS NULL OR v.end_ts >= v.start_ts)
"""


def misleading_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with more than half their views outside their liked genres."""
    t = Tables(spark, tables_dir)
    return plans.misleading_profiles(t.views, t.movies, t.preferences, 0.5)


_TASTE_SQL = """
WITH liked AS (SELECT DISTINCT user_id, genre FROM preferences),
vg AS (SELECT v.user_id, m.genre, (l.user_id IS NOT NULL) AS liked
       FROM views v JOIN movies m ON v.movie_id = m.movie_id
       LEFT JOIN liked l ON l.user_id = v.user_id AND l.genre = m.genre),
share AS (SELECT user_id, count(*) FILTER (WHERE NOT liked) / count(*) AS share FROM vg GROUP BY user_id)
"""

MISLEADING_PROFILES_SQL = _TASTE_SQL + "SELECT user_id, share FROM share WHERE share > 0.5"


def profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unliked genres watched five times or more by misleading profiles."""
    t = Tables(spark, tables_dir)
    return plans.profile_updates(t.views, t.movies, t.preferences, 0.5, 5)


PROFILE_UPDATES_SQL = _TASTE_SQL + """
SELECT user_id, genre, count(*) AS n_views FROM vg
WHERE NOT liked AND genre IS NOT NULL AND user_id IN (SELECT user_id FROM share WHERE share > 0.5)
GROUP BY user_id, genre HAVING count(*) >= 5
"""


def single_viewer_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with exactly one distinct viewer in 2019."""
    return plans.single_viewer_movies(Tables(spark, tables_dir).views, 2019)


SINGLE_VIEWER_MOVIES_SQL = """
SELECT movie_id FROM views WHERE year(timezone('UTC', start_ts)) = 2019
GROUP BY movie_id HAVING count(DISTINCT user_id) = 1
"""


def one_year_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies watched in one year only of 2015-2020, at least 1000 times."""
    return plans.one_year_hits(Tables(spark, tables_dir).views, 2015, 2020, 1000)


ONE_YEAR_HITS_SQL = """
SELECT movie_id, CAST(min(y) AS INTEGER) AS year, count(*) AS n_views
FROM (SELECT movie_id, year(timezone('UTC', start_ts)) AS y FROM views) WHERE y BETWEEN 2015 AND 2020
GROUP BY movie_id HAVING min(y) = max(y) AND count(*) >= 1000
"""


def repeat_most_popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that were the year's most popular in two or more years."""
    return plans.repeat_most_popular(Tables(spark, tables_dir).views, 2015, 2020, 2)


REPEAT_MOST_POPULAR_SQL = """
WITH pop AS (SELECT movie_id, year(timezone('UTC', start_ts)) AS y, count(DISTINCT user_id) AS p
             FROM views WHERE year(timezone('UTC', start_ts)) BETWEEN 2015 AND 2020 GROUP BY 1, 2)
SELECT movie_id, count(*) AS n_years FROM pop
WHERE p = (SELECT max(p) FROM pop p2 WHERE p2.y = pop.y) GROUP BY movie_id HAVING count(*) >= 2
"""


def liked_and_watched_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres each member likes and has watched."""
    t = Tables(spark, tables_dir)
    return plans.liked_and_watched_genres(t.preferences, t.views, t.movies)


_WATCHED_SQL = """
WITH watched AS (SELECT DISTINCT v.user_id, m.genre FROM views v JOIN movies m ON v.movie_id = m.movie_id
                 WHERE m.genre IS NOT NULL)
"""

LIKED_AND_WATCHED_GENRES_SQL = _WATCHED_SQL + """
SELECT DISTINCT user_id, genre FROM preferences INTERSECT SELECT user_id, genre FROM watched
"""


def liked_unwatched_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres a member likes but never watched."""
    t = Tables(spark, tables_dir)
    return plans.liked_unwatched_genres(t.preferences, t.views, t.movies)


LIKED_UNWATCHED_GENRES_SQL = _WATCHED_SQL + """
SELECT DISTINCT user_id, genre FROM preferences EXCEPT SELECT user_id, genre FROM watched
"""


def unwatched_preference_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference rows of pairs never watched, repeats kept."""
    t = Tables(spark, tables_dir)
    return plans.unwatched_preference_rows(t.preferences, t.views, t.movies)


UNWATCHED_PREFERENCE_ROWS_SQL = """
SELECT p.user_id, p.genre FROM preferences p WHERE NOT EXISTS (
  SELECT 1 FROM views v JOIN movies m ON v.movie_id = m.movie_id
  WHERE v.user_id = p.user_id AND m.genre = p.genre)
"""


def views_of_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All viewing records of member 1."""
    return plans.views_of_user(Tables(spark, tables_dir).views, 1)


VIEWS_OF_USER_SQL = """
SELECT user_id, movie_id, start_ts, end_ts FROM views WHERE user_id = 1
"""


def csv_export_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the views as CSV with a header and read them back under the declared schema."""
    path = fresh_dir(spark, "views_csv")
    write_csv(Tables(spark, tables_dir).views, path, header=True)
    return read_csv(spark, path, schema=SCHEMAS["views"], header=True, timestamp_format=TIMESTAMP_FORMAT)


CSV_EXPORT_ROUND_TRIP_SQL = """
SELECT user_id, movie_id, start_ts, end_ts FROM views
"""


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The views in a random order, seed 11."""
    return shuffle(Tables(spark, tables_dir).views, seed=11, draw=file_row_draw(11))


SHUFFLE_ROWS_SQL = """
SELECT user_id, movie_id, start_ts, end_ts FROM views
"""


def liked_or_watched_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre a member likes or has watched, each once."""
    t = Tables(spark, tables_dir)
    return plans.liked_or_watched_genres(t.preferences, t.views, t.movies)


LIKED_OR_WATCHED_GENRES_SQL = """
SELECT user_id, genre FROM preferences
UNION SELECT v.user_id, m.genre FROM views v JOIN movies m ON m.movie_id = v.movie_id WHERE m.genre IS NOT NULL
"""


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for every member; a fifth of the views is held out to judge them."""
    t = Tables(spark, tables_dir)
    history = t.views.where((F.col("user_id") + F.col("movie_id")) % 5 != 0)
    return recommend.movie_recommendations(history, t.movies, 10)


def peak_concurrent_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most movies being watched at one moment of each day, and when."""
    return watching.peak_concurrent_views(Tables(spark, tables_dir).views)


PEAK_CONCURRENT_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM views WHERE end_ts > start_ts),
midnights AS (SELECT unnest(generate_series(date_trunc('day', min(start_ts)), max(end_ts), INTERVAL 1 DAY)) AS moment FROM v),
changes AS (SELECT moment, sum(change) AS change FROM (
  SELECT start_ts AS moment, 1 AS change FROM v UNION ALL SELECT end_ts, -1 FROM v UNION ALL SELECT moment, 0 FROM midnights) GROUP BY moment),
running AS (SELECT moment, CAST(timezone('UTC', moment) AS DATE) AS day, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS n FROM changes)
SELECT day, n AS peak, moment AS peak_ts FROM running WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1
"""


def member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members still watching each month after the one in which they began."""
    return watching.member_retention(Tables(spark, tables_dir).views)


MEMBER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', start_ts)) AS DATE) AS month FROM views),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
grid AS (SELECT cohort, n, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
active AS (SELECT cohort, month, count(*) AS n_active FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_later, g.n AS n_members,
  coalesce(n_active, 0) AS n_active
FROM grid g LEFT JOIN active USING (cohort, month)
"""


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a member watches nothing more from July 2020 on."""
    return watching.churn_risk(Tables(spark, tables_dir).views, dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc))
