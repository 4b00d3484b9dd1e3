"""City analyses over points of interest.

Points carry a ``city`` and flags for the kinds of interest asked about
(``is_museum``, ``is_taxi``, ``is_bus``).  Each city's rows are counted in one
aggregate, so a city with many points costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tourist_cities(pois: DataFrame, min_pois: int = 1000, min_museums: int = 20) -> DataFrame:
    """Cities with at least ``min_pois`` points, at least ``min_museums`` of them museums."""
    return (
        pois.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_museum").alias("n_museums"))
        .where((F.col("n") >= min_pois) & (F.col("n_museums") >= min_museums))
    )


def taxi_without_bus(pois: DataFrame) -> DataFrame:
    """Cities with a taxi point and no bus stop."""
    return (
        pois.groupBy("city")
        .agg(F.bool_or("is_taxi").alias("_taxi"), F.bool_or("is_bus").alias("_bus"))
        .where(F.col("_taxi") & ~F.col("_bus"))
        .select("city")
    )


def museum_rich_cities(pois: DataFrame) -> DataFrame:
    """Cities with more museums than the mean number of museums per city (zeros included)."""
    counts = pois.groupBy("city").agg(F.count_if("is_museum").alias("n_museums"))
    return counts.where(F.col("n_museums") > counts.select(F.avg("n_museums")).scalar())
