"""Member profile jobs over ``members`` and ``preferences``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.plans import members as plans
from chisel.sources.tables import Tables

REF_YEAR = 2024


def member_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each member under the default rules."""
    return plans.member_categories(Tables(spark, tables_dir).members, plans.rules_table(spark))


MEMBER_CATEGORIES_SQL = """
WITH rules(priority, gender, birth_year, category) AS (VALUES
  (1, 'male', 1990, 'A'), (2, 'female', 1990, 'B'), (3, 'male', 1975, 'C'),
  (4, 'FEMALE', 1975, 'D'), (5, 'male', 1990, 'E')),
best AS (SELECT lower(trim(gender)) AS g, birth_year, arg_min(category, priority) AS category
         FROM rules GROUP BY 1, 2)
SELECT m.user_id, coalesce(b.category, 'Unknown') AS category
FROM members m LEFT JOIN best b ON lower(trim(m.gender)) = b.g AND m.birth_year = b.birth_year
"""


def likes_all_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who like both Drama and Comedy."""
    t = Tables(spark, tables_dir)
    return plans.likes_all_genres(t.members, t.preferences, ["Drama", "Comedy"])


LIKES_ALL_GENRES_SQL = """
SELECT user_id, gender, birth_year FROM members WHERE user_id IN (
  SELECT user_id FROM preferences WHERE genre IN ('Drama', 'Comedy')
  GROUP BY user_id HAVING count(DISTINCT genre) = 2)
"""


def aged_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male members by age next year, descending, then name."""
    return plans.aged_profiles(Tables(spark, tables_dir).members, "male", REF_YEAR)


AGED_PROFILES_SQL = """
SELECT row_number() OVER (ORDER BY age_next DESC, name ASC NULLS LAST, user_id) AS position, user_id, name, age_next
FROM (SELECT user_id, name, CAST(2024 - birth_year + 1 AS INTEGER) AS age_next
      FROM members WHERE gender = 'male' AND birth_year IS NOT NULL)
"""


def recurring_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First names held by at least two members."""
    return plans.recurring_names(Tables(spark, tables_dir).members, 2, REF_YEAR)


RECURRING_NAMES_SQL = """
SELECT name, count(*) AS n, avg(2024 - birth_year) AS mean_age FROM members
WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""


def age_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per ten-year age band."""
    return plans.age_band_counts(Tables(spark, tables_dir).members, REF_YEAR, 10)


AGE_BAND_COUNTS_SQL = """
SELECT '[' || lo || '-' || (lo + 9) || ']' AS band, count(*) AS n
FROM (SELECT CAST(floor((2024 - birth_year) / 10) * 10 AS BIGINT) AS lo FROM members WHERE birth_year IS NOT NULL)
GROUP BY lo
"""


def member_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name_surname`` of each member."""
    return plans.member_full_names(Tables(spark, tables_dir).members)


MEMBER_FULL_NAMES_SQL = """
SELECT user_id, concat_ws('_', name, surname) AS full_name FROM members
"""


# The tables that name members, and the columns that do.
MEMBER_COLUMNS = {
    "members": ["user_id"],
    "friendships": ["user_a", "user_b"],
    "views": ["user_id"],
    "preferences": ["user_id"],
}


def erase_members(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write ``tables`` below ``target`` without the rows that name a member of ``requests (user_id)``.

    ``tables`` are some or all of ``MEMBER_COLUMNS``, read from elsewhere than
    ``target``.  Other rows stay as stored, repeats and nulls included.  Each table is
    replaced as a whole, so after a stop halfway the same call gives the same tables.
    Returns ``table_name, n_erased, n_left``, counted from what was written.
    """
    asked = requests.select("user_id").where("user_id IS NOT NULL").distinct()
    accounts = []
    for name, table in tables.items():
        left = table
        for column in MEMBER_COLUMNS[name]:
            left = left.join(asked.withColumnRenamed("user_id", column), column, "left_anti")
        left.select(*table.columns).write.mode("overwrite").parquet(f"{target}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{target}/{name}")
        rows = table.select(F.lit(1).alias("erased"), F.lit(0).alias("left")).unionAll(written.select(F.lit(-1), F.lit(1)))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        accounts.append(rows.agg(total("erased").alias("n_erased"), total("left").alias("n_left")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, accounts)
