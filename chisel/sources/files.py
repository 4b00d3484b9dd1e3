"""Readers for text, delimited, JSON and LIBSVM files, and for several layouts of one entity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, in a column ``value``."""
    return spark.read.text(path)


def read_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Split each line at the first ``sep`` into ``key`` and ``value``.

    A line without the separator gives the whole line as key and ``''`` as value.
    """
    parts = F.split(F.col("value"), _literal_pattern(sep), 2)
    return read_lines(spark, path).select(
        F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = False,
    infer: bool = False,
    sep: str = ",",
    mode: str = "PERMISSIVE",
    date_format: str | None = None,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Delimited records; the schema is declared unless ``infer`` is asked for."""
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """JSON Lines, or whole multi-line JSON documents."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors (``label double, features vector``) in LIBSVM text format.

    Passing ``num_features`` avoids the extra pass Spark makes to find the width.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)



@dataclass
class Layout:
    """One source of an entity: where it is, how it is stored, and how its fields map.

    ``columns`` maps each target column to a Column expression over the
    source's own fields; targets missing from it become NULL.
    """

    path: str
    format: str
    schema: StructType | str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    columns: Mapping[str, Column] = field(default_factory=dict)


def read_multi(spark: SparkSession, layouts: Sequence[Layout], target: StructType) -> DataFrame:
    """Read several layouts of one entity and align them to ``target`` by name.

    Each source is read with its own schema, projected onto the target columns
    with ``try_cast`` to the target types, and the results are unioned; nothing
    is collected, and each source keeps its own partitioning.
    """
    aligned = []
    for layout in layouts:
        reader = spark.read.format(layout.format).options(**layout.options)
        if layout.schema is not None:
            reader = reader.schema(layout.schema)
        df = reader.load(layout.path)
        aligned.append(
            df.select(
                *[
                    layout.columns.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
                    for f in target.fields
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
