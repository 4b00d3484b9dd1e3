"""Stock-tick streams: swings, anomalies against history, running totals and last price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import variation_pct


def price_swings(ticks: DataFrame, window: str = "30 seconds", pct: float = 0.5, lateness: str = "10 minutes") -> DataFrame:
    """Stocks whose price varied by more than ``pct`` percent (of the maximum) within a window."""
    return (
        ticks.where(F.col("price").isNotNull())
        .withWatermark("ts", lateness)
        .groupBy(F.window("ts", window).alias("w"), "stock_id")
        .agg(F.max("price").alias("_hi"), F.min("price").alias("_lo"))
        .select(F.col("w.start").alias("window_start"), "stock_id", variation_pct(F.col("_hi"), F.col("_lo")).alias("variation_pct"))
        .where(F.col("variation_pct") > F.lit(pct))
    )


def price_ranges(history: DataFrame) -> DataFrame:
    """Per stock, the lowest and highest known price (``lo``, ``hi``)."""
    return history.where(F.col("price").isNotNull()).groupBy("stock_id").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))


def price_anomalies(ticks: DataFrame, ranges: DataFrame, window: str = "60 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Stocks priced strictly outside their range, once per window; stocks without a range are ignored."""
    out = (F.col("price") < F.col("lo")) | (F.col("price") > F.col("hi"))
    return (
        ticks.where(F.col("price").isNotNull())
        .withWatermark("ts", lateness)
        .join(ranges, "stock_id")
        .where(out)
        .groupBy(F.window("ts", window).alias("w"), "stock_id")
        .agg(F.count(F.lit(1)).alias("n_out"))
        .select(F.col("w.start").alias("window_start"), "stock_id")
    )


def running_tick_counts(ticks: DataFrame) -> DataFrame:
    """Per stock since the start: ticks, ticks with a price, and the sum of prices."""
    return ticks.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count("price").alias("n_priced"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
    )


HOURLY_PRICE_SCHEMA = "stock_id string, hour bigint, last_ts timestamp, last_price double, n_updates bigint"


def hourly_last_prices(ticks: DataFrame, lateness: str = "15 minutes") -> DataFrame:
    """Per stock and UTC hour: the latest tick by event time, its price, and the number of distinct tick times.

    The state of an hour holds its tick times, so a repeated tick is not counted
    twice and a late one never replaces a newer one; it goes once the watermark
    has passed the hour.  Keys by hour spread a busy stock over tasks.  Among
    ticks sharing the latest time, the largest price is kept.
    """
    last = F.max(F.struct("ts", "price"))
    return (
        ticks.where(F.col("price").isNotNull())
        .withWatermark("ts", lateness)
        .groupBy("stock_id", F.window("ts", "1 hour").alias("w"))
        .agg(last.alias("last"), F.size(F.collect_set(F.unix_micros("ts"))).cast("bigint").alias("n_updates"))
        .select(
            "stock_id",
            F.floor(F.unix_seconds("w.start") / 3600).alias("hour"),
            F.col("last.ts").alias("last_ts"),
            F.col("last.price").alias("last_price"),
            "n_updates",
        )
    )


def last_prices(hours: DataFrame) -> DataFrame:
    """Per stock, the latest price and the number of distinct tick times, from ``hourly_last_prices``."""
    last = F.max(F.struct("last_ts", "last_price"))
    return hours.groupBy("stock_id").agg(
        last["last_ts"].alias("last_ts"), last["last_price"].alias("last_price"), F.sum("n_updates").alias("n_updates")
    )


def quotes_to_keep(ticks: DataFrame, lateness: str = "20 minutes") -> DataFrame:
    """Ticks with a price, each distinct (ts, stock_id, price) once, with ``day``.

    Repeats are recognised while their time is within ``lateness`` of the
    newest tick seen, which bounds the state kept for them.
    """
    from chisel.functions import utc_date

    return (
        ticks.where(F.col("price").isNotNull())
        .withWatermark("ts", lateness)
        .dropDuplicates(["ts", "stock_id", "price"])
        .withColumn("day", utc_date("ts"))
    )


def quotes_to_quarantine(ticks: DataFrame) -> DataFrame:
    """Ticks without a price, with a reason."""
    return ticks.where(F.col("price").isNull()).withColumn("reason", F.lit("no_price"))


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Per stock and UTC day: first, highest, lowest and last price and the number of priced ticks.

    Ticks sharing the first time open at the lowest of their prices; ticks
    sharing the last time close at the highest.
    """
    from chisel.functions import utc_date

    priced = ticks.where(F.col("price").isNotNull())
    return priced.groupBy("stock_id", utc_date("ts").alias("day")).agg(
        F.min_by("price", F.struct("ts", "price")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("ts", "price")).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Per stock, the largest fall from a price to one of the same or a later time, in percent.

    A fall starts at a positive price and may end below zero; ticks sharing a time
    count as one, with the largest price.  Each day of a stock is ordered by itself and then meets the
    highest price of the days before it, so a busy stock is spread over tasks.
    """
    from chisel.functions import utc_date

    times = ticks.where(F.col("price").isNotNull()).groupBy("stock_id", utc_date("ts").alias("day"), "ts").agg(F.max("price").alias("price"))
    positive = F.when(F.col("price") > 0, F.col("price"))
    so_far = Window.partitionBy("stock_id", "day").orderBy("ts")
    # Down to a negative price, the steepest fall is from the smallest price above zero.
    fall = lambda high, low, price: F.greatest((high - price) / high, F.when(price < 0, (low - price) / low)) * 100
    days = (
        times.withColumn("fall", fall(F.max(positive).over(so_far), F.min(positive).over(so_far), F.col("price")))
        .groupBy("stock_id", "day")
        .agg(F.max("fall").alias("fall"), F.max(positive).alias("high"), F.min(positive).alias("low"), F.min("price").alias("least"))
    )
    earlier = Window.partitionBy("stock_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("fall", F.greatest("fall", fall(F.max("high").over(earlier), F.min("low").over(earlier), F.col("least"))))
        .groupBy("stock_id")
        .agg(F.max("fall").alias("drawdown_pct"))
        .where("drawdown_pct IS NOT NULL")
    )
