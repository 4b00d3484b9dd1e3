"""Windowed and running totals over sensor readings and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.functions import words


def zone_pm10_daily(readings: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per zone and UTC day: PM10 readings, mean and maximum; late rows within ``lateness`` count."""
    return (
        readings.where(F.col("pm10").isNotNull())
        .withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day").alias("w"), "zone")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("pm10").alias("mean_pm10"), F.max("pm10").alias("max_pm10"))
        .select(F.col("w.start").alias("window_start"), "zone", "n", "mean_pm10", "max_pm10")
    )


def running_word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word since the start of the stream."""
    return docs.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_word_count(stream: DataFrame, ts: str, text: str = "text", duration: str = "10 seconds", lateness: str | None = None, start: str = "0 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window of ``duration``; windows begin ``start`` after 1970-01-01 UTC."""
    if lateness:
        stream = stream.withWatermark(ts, lateness)
    return (
        stream.select(F.window(ts, duration, startTime=start).alias("w"), F.explode(words(text)).alias("word"))
        .groupBy("w", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "word", "n")
    )


def windowed_totals(stream: DataFrame, ts: str, duration: str, *aggs, keys=(), lateness: str | None = None) -> DataFrame:
    """Aggregates per tumbling window of ``duration`` (and optional keys) of a stream."""
    if lateness:
        stream = stream.withWatermark(ts, lateness)
    return stream.groupBy(F.window(ts, duration).alias("w"), *keys).agg(*aggs)


def sliding_aggregate(stream: DataFrame, ts: str, length: str, slide: str, *aggs, keys=(), lateness: str | None = None) -> DataFrame:
    """Aggregates per sliding window (``length`` every ``slide``) and optional keys."""
    if lateness:
        stream = stream.withWatermark(ts, lateness)
    return stream.groupBy(F.window(ts, length, slide).alias("w"), *keys).agg(*aggs)


def sliding_rows(stream: DataFrame, ts: str, length: str, slide: str) -> DataFrame:
    """Each row once per sliding window holding it, with the window as ``window``."""
    return stream.withColumn("window", F.window(ts, length, slide))
