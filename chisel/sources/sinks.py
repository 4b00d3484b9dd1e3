"""Writers: key-tab-value text, CSV with header, binned folders and partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps written to text keep their microseconds and offset, so that a
# read-back under the same format restores the exact instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write each row as one line, its columns joined by ``sep`` (``key<TAB>value``)."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")).write.mode(
        mode
    ).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write CSV files, timestamps to the microsecond."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_binned(
    df: DataFrame, path: str, bin_expr: Column, bin_col: str = "bin", mode: str = "overwrite"
) -> None:
    """Route rows to one folder per bin in a single pass over the input.

    Each task writes its rows to the folders of the bins they fall in, so the
    input is read once whatever the number of bins; readers can prune folders.
    """
    df.withColumn(bin_col, bin_expr).write.mode(mode).partitionBy(bin_col).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    spread_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a Parquet table partitioned by ``partition_cols``.

    Rows are first range-partitioned on the partition columns followed by
    ``spread_by``: each task then writes one or two folders, and a large
    folder (a busy day) is split over as many tasks as its size needs instead
    of landing in one.
    """
    df.repartitionByRange(*partition_cols, *spread_by).write.mode(mode).partitionBy(*partition_cols).parquet(path)

