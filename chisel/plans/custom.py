"""Caller logic examples on the user-function surface: a named scalar function, a
per-group statistic and a table function.

Each does its per-row or per-group work in pandas over Arrow batches; Spark
partitions, groups and shuffles the rows.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.functions import utc_date
from chisel.operators.udf import apply_group_function, apply_table_function, register_scalar_function


def normalise_gender(values: pd.Series) -> pd.Series:
    """Gender without surrounding white space, lower-cased."""
    return values.str.strip().str.lower()


def register_normalise_gender(spark: SparkSession, name: str = "normalise_gender"):
    """Register ``normalise_gender`` for use from Columns and SQL."""
    return register_scalar_function(spark, name, normalise_gender, "string")


def _daily_spread(pdf: pd.DataFrame) -> pd.DataFrame:
    values = pdf["pm10"].dropna().to_numpy()
    q1, q3 = (np.percentile(values, [25, 75]) if len(values) else (np.nan, np.nan))
    return pd.DataFrame(
        {"sensor_id": [pdf["sensor_id"].iloc[0]], "day": [pdf["day"].iloc[0]], "n": [len(values)], "iqr_pm10": [q3 - q1]}
    )


def daily_pm10_spread(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: non-NULL PM10 count and interquartile range (linear interpolation).

    A day of one sensor is a bounded group; the days of one sensor and month
    travel to the workers together, which keeps the number of pandas calls low
    while every bundle stays bounded by one month of one sensor.
    """
    rows = readings.select("sensor_id", utc_date("ts").alias("day"), "pm10")
    return apply_group_function(
        rows,
        ["sensor_id", "day"],
        _daily_spread,
        "sensor_id string, day date, n long, iqr_pm10 double",
        bundle_by=F.struct("sensor_id", F.trunc("day", "month")),
    )


def _sentence_rows(batch: pd.DataFrame, pattern: re.Pattern) -> pd.DataFrame:
    ids, nos, texts = [], [], []
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        if text is None:
            continue
        for i, sentence in enumerate(s for s in pattern.split(text.strip()) if s):
            ids.append(doc_id)
            nos.append(i + 1)
            texts.append(sentence)
    return pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "sentence_no": pd.Series(nos, dtype="int32"), "sentence": pd.Series(texts, dtype="object")})


def document_sentences(docs: DataFrame) -> DataFrame:
    """Each document's sentences (split after ``.``, ``!`` or ``?`` followed by white space), numbered from 1.

    The splitting pattern is compiled once per partition and released at its end.
    """
    return apply_table_function(
        docs.select("doc_id", "text"),
        _sentence_rows,
        "doc_id long, sentence_no int, sentence string",
        setup=lambda: re.compile(r"(?<=[.!?])\s+"),
        cleanup=lambda pattern: None,
    )


def sentence_lengths(sentences: DataFrame) -> DataFrame:
    """Sentences per document and their mean length in characters."""
    return sentences.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.avg(F.length("sentence")).alias("mean_chars")
    )
