"""Viewing analyses: loads, misleading profiles, popularity and taste overlaps.

Views carry ``user_id, movie_id, start_ts, end_ts``; movies carry
``movie_id, title, genre, ...``.  One movie can hold a large share of the
views, so views are first reduced to one row per (user, movie) with a count
before they meet the catalogue, and joins on movie or user rely on adaptive
execution to split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import in_period, utc_year
from chisel.operators.relational import union_distinct


def classify_views(views: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split views into (distinct good views with ``year``, bad views with a ``reason``).

    A view is bad when it ends before it starts or names a movie missing from
    the catalogue; an unfinished view (NULL end) is good.
    """
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    tagged = views.join(known, "movie_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), "unknown_movie").when(F.col("end_ts") < F.col("start_ts"), "ends_before_start"),
    )
    cols = ["user_id", "movie_id", "start_ts", "end_ts"]
    good = tagged.where(F.col("reason").isNull()).select(*cols).distinct().withColumn("year", utc_year("start_ts"))
    bad = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return good, bad


def _viewed_genres(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Views of catalogued movies, reduced to (user_id, genre, n) with n the number of views."""
    per_movie = views.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_movie.join(movies.select("movie_id", "genre"), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("n"))
    )


def _genre_views_with_taste(views: DataFrame, movies: DataFrame, preferences: DataFrame) -> DataFrame:
    """(user_id, genre, n, liked) for every genre a user watched; liked is exact-match."""
    liked = preferences.select("user_id", "genre").distinct().withColumn("liked", F.lit(True))
    return _viewed_genres(views, movies).join(liked, ["user_id", "genre"], "left").withColumn(
        "liked", F.coalesce("liked", F.lit(False))
    )


def misleading_profiles(
    views: DataFrame, movies: DataFrame, preferences: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Users whose share of views outside their liked genres is above ``threshold``."""
    g = _genre_views_with_taste(views, movies, preferences)
    return (
        g.groupBy("user_id")
        .agg(F.sum("n").alias("_all"), F.sum(F.when(~F.col("liked"), F.col("n")).otherwise(0)).alias("_unliked"))
        .select("user_id", (F.col("_unliked") / F.col("_all")).alias("share"))
        .where(F.col("share") > F.lit(threshold))
    )


def profile_updates(
    views: DataFrame, movies: DataFrame, preferences: DataFrame, threshold: float = 0.5, min_views: int = 5
) -> DataFrame:
    """For misleading profiles, unliked genres watched at least ``min_views`` times."""
    user = Window.partitionBy("user_id")
    unliked = F.sum(F.when(~F.col("liked"), F.col("n")).otherwise(0)).over(user)
    return (
        _genre_views_with_taste(views, movies, preferences)
        .withColumn("share", unliked / F.sum("n").over(user))
        .where((F.col("share") > threshold) & ~F.col("liked") & F.col("genre").isNotNull() & (F.col("n") >= min_views))
        .select("user_id", "genre", F.col("n").cast("bigint").alias("n_views"))
    )


def _views_in_years(views: DataFrame, first: int, last: int) -> DataFrame:
    import datetime as dt

    return views.where(in_period("start_ts", dt.date(first, 1, 1), dt.date(last + 1, 1, 1), "timestamp"))


def single_viewer_movies(views: DataFrame, year: int = 2019) -> DataFrame:
    """Movies watched by exactly one distinct member during ``year``."""
    return (
        _views_in_years(views, year, year)
        .groupBy("movie_id")
        .agg(F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select("movie_id")
    )


def one_year_hits(views: DataFrame, first: int = 2015, last: int = 2020, min_views: int = 1000) -> DataFrame:
    """Movies whose views in ``first..last`` all fall in one year, at least ``min_views`` of them."""
    y = utc_year("start_ts")
    return (
        _views_in_years(views, first, last)
        .groupBy("movie_id")
        .agg(F.min(y).alias("year"), F.max(y).alias("_last"), F.count(F.lit(1)).alias("n_views"))
        .where((F.col("year") == F.col("_last")) & (F.col("n_views") >= min_views))
        .select("movie_id", "year", "n_views")
    )


def repeat_most_popular(views: DataFrame, first: int = 2015, last: int = 2020, min_years: int = 2) -> DataFrame:
    """Movies with the most distinct viewers of the year in at least ``min_years`` years; ties all win."""
    pop = (
        _views_in_years(views, first, last)
        .select("movie_id", utc_year("start_ts").alias("year"), "user_id")
        .distinct()
        .groupBy("movie_id", "year")
        .agg(F.count(F.lit(1)).alias("viewers"))
    )
    best = pop.groupBy("year").agg(F.max("viewers").alias("viewers"))
    return (
        pop.join(best, ["year", "viewers"])
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_years"))
        .where(F.col("n_years") >= min_years)
    )


def watched_pairs(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct (user_id, genre) of catalogued movies a user watched, genre not NULL."""
    return (
        views.select("user_id", "movie_id")
        .distinct()
        .join(movies.select("movie_id", "genre"), "movie_id")
        .where(F.col("genre").isNotNull())
        .select("user_id", "genre")
        .distinct()
    )


def liked_pairs(preferences: DataFrame) -> DataFrame:
    """Distinct (user_id, genre) of preferences."""
    return preferences.select("user_id", "genre").distinct()


def liked_and_watched_genres(preferences: DataFrame, views: DataFrame, movies: DataFrame) -> DataFrame:
    """Genres each member both likes and has watched."""
    return liked_pairs(preferences).intersect(watched_pairs(views, movies))


def liked_unwatched_genres(preferences: DataFrame, views: DataFrame, movies: DataFrame) -> DataFrame:
    """Genres a member likes but has never watched."""
    return liked_pairs(preferences).subtract(watched_pairs(views, movies))


def liked_or_watched_genres(preferences: DataFrame, views: DataFrame, movies: DataFrame) -> DataFrame:
    """Genres a member likes or has watched, each once."""
    return union_distinct(preferences.select("user_id", "genre"), watched_pairs(views, movies))


def unwatched_preference_rows(preferences: DataFrame, views: DataFrame, movies: DataFrame) -> DataFrame:
    """Preference rows whose pair was never watched; every copy of a watched pair goes."""
    watched = (
        views.select("user_id", "movie_id")
        .distinct()
        .join(movies.select("movie_id", "genre"), "movie_id")
        .select("user_id", "genre")
        .distinct()
    )
    prefs = preferences.select("user_id", "genre")
    cond = prefs["user_id"].eqNullSafe(watched["user_id"]) & prefs["genre"].eqNullSafe(watched["genre"])
    return prefs.join(watched, cond, "left_anti")


def views_of_user(views: DataFrame, user: int) -> DataFrame:
    """All viewing records of one member."""
    return views.where(F.col("user_id") == F.lit(user)).select("user_id", "movie_id", "start_ts", "end_ts")
