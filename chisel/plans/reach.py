"""Distinct customers over any span of months, from small summaries kept per brand and day.

A summary is a sketch of the customers seen: sketches of several days merge into
that of all of them, so no span needs the purchases again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^13 registers: a standard error of about 1.2 %.
SKETCH_BITS = 13


def daily_customers(purchases: DataFrame) -> DataFrame:
    """``brand, day, customers``: one mergeable sketch per brand and day of ``purchases (brand, day, customer)``."""
    known = purchases.where("brand IS NOT NULL AND day IS NOT NULL AND customer IS NOT NULL")
    return known.groupBy("brand", "day").agg(F.hll_sketch_agg("customer", SKETCH_BITS).alias("customers"))


def customers_by_span(daily: DataFrame) -> DataFrame:
    """``brand, first_month, last_month, n_customers`` for every span of months in which a brand was bought.

    Spans lie between the earliest and the latest month of any brand.  Each first
    month has a running union over the months after it; a brand's months stay in
    one task, whose work depends on the number of months alone.
    """
    months = daily.groupBy("brand", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    ends = daily.agg(F.trunc(F.min("day"), "month"), F.trunc(F.max("day"), "month")).first()
    calendar = lambda first, last: F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    every = daily.select("brand").distinct().select("brand", calendar(F.lit(ends[0]), F.lit(ends[1])).alias("month"))
    spans = every.join(months, ["brand", "month"], "left").repartition("brand").select(
        "brand", calendar(F.lit(ends[0]), F.col("month")).alias("first_month"), F.col("month").alias("last_month"), "customers"
    )
    so_far = Window.partitionBy("brand", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("bought", F.count("customers").over(so_far))
        .withColumn("n_customers", F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double"))
        .where("bought > 0")
        .select("brand", "first_month", "last_month", "n_customers")
    )
