"""Member profile analyses: categories, tastes, ages and names.

Members carry ``user_id, name, surname, gender, birth_year, country``;
preferences carry ``user_id, genre``.  Values compare exactly as stored
unless a function says it normalises them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.functions import join_names, range_label
from chisel.operators.ordering import number_rows

# Default categorisation rules: (priority, gender, birth_year, category).
DEFAULT_RULES = [
    (1, "male", 1990, "A"),
    (2, "female", 1990, "B"),
    (3, "male", 1975, "C"),
    (4, "FEMALE", 1975, "D"),
    (5, "male", 1990, "E"),
]


def rules_table(spark: SparkSession, rules: Sequence[tuple[int, str, int, str]] = DEFAULT_RULES) -> DataFrame:
    """Rules as a table ``priority, gender, birth_year, category``."""
    return spark.createDataFrame(list(rules), "priority int, gender string, birth_year int, category string")


def member_categories(members: DataFrame, rules: DataFrame, default: str = "Unknown") -> DataFrame:
    """Each member with the category of its first matching rule, else ``default``.

    A rule matches on gender (trimmed, any case) and birth year; the lowest
    priority wins.  The rules are a caller's list, so that side is broadcast.
    """
    best = (
        rules.select(F.lower(F.trim("gender")).alias("_g"), "birth_year", "priority", "category")
        .groupBy("_g", "birth_year")
        .agg(F.min_by("category", "priority").alias("category"))
    )
    keyed = members.select("user_id", F.lower(F.trim("gender")).alias("_g"), "birth_year")
    return keyed.join(F.broadcast(best), ["_g", "birth_year"], "left").select(
        "user_id", F.coalesce("category", F.lit(default)).alias("category")
    )


def likes_all_genres(members: DataFrame, preferences: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Members who like every genre of ``genres`` (exact match), with gender and birth year."""
    wanted = sorted(set(genres))
    fans = (
        preferences.where(F.col("genre").isin(wanted))
        .groupBy("user_id")
        .agg(F.count_distinct("genre").alias("_n"))
        .where(F.col("_n") == len(wanted))
    )
    return members.join(fans, "user_id", "left_semi").select("user_id", "gender", "birth_year")


def aged_profiles(members: DataFrame, gender: str = "male", ref_year: int = 2024) -> DataFrame:
    """Members of ``gender`` with their age next year, numbered by age descending, then name, then id."""
    rows = members.where((F.col("gender") == gender) & F.col("birth_year").isNotNull()).select(
        "user_id", "name", (F.lit(ref_year) - F.col("birth_year") + 1).cast("int").alias("age_next")
    )
    order = [F.col("age_next").desc(), F.col("name").asc_nulls_last(), F.col("user_id").asc()]
    return number_rows(rows, order, "position", materialize=False).select("position", "user_id", "name", "age_next")


def recurring_names(members: DataFrame, min_count: int = 2, ref_year: int = 2024) -> DataFrame:
    """First names held by at least ``min_count`` members, with count and mean age."""
    return (
        members.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.lit(ref_year) - F.col("birth_year")).alias("mean_age"))
        .where(F.col("n") >= min_count)
    )


def age_band_counts(members: DataFrame, ref_year: int = 2024, width: int = 10) -> DataFrame:
    """Members per age band of ``width`` years, labelled like ``[20-29]``."""
    age = F.lit(ref_year) - F.col("birth_year")
    return (
        members.where(F.col("birth_year").isNotNull())
        .groupBy(range_label(age, width).alias("band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def member_full_names(members: DataFrame) -> DataFrame:
    """``name_surname`` per member; a NULL part is left out with its separator."""
    return members.select("user_id", join_names(F.col("name"), F.col("surname")).alias("full_name"))
