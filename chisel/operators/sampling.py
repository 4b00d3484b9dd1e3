"""Random samples and reorderings, repeatable for a seed.

Each takes a ``draw``, a uniform number from 0 to 1 for every row.  For a table
read from files, ``file_row_draw`` makes one that stays the same however Spark
splits the files; the default follows the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.operators.ordering import number_rows

_UNIT = 2**53


def file_row_draw(seed: int) -> Column:
    """A uniform draw from the seed, the name of the row's file and its place in it."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(place, F.lit(_UNIT)) / F.lit(float(_UNIT))


def sample_fraction(df: DataFrame, fraction: float, seed: int, replace: bool = False, draw: Column | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling).

    With ``replace`` a row can come several times, and ``draw`` is not used.
    """
    if replace or draw is None:
        return df.sample(withReplacement=replace, fraction=fraction, seed=seed)
    return df.where(draw < fraction)


def sample_n(df: DataFrame, n: int, seed: int, draw: Column | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` rows drawn uniformly without replacement.

    The ``n`` smallest draws win; Spark keeps the best ``n`` per task and merges
    them, so no task holds more than ``n`` rows at a time.
    """
    return df.withColumn("_key", F.rand(seed) if draw is None else draw).orderBy("_key").limit(n).select(*df.columns)


def shuffle_rows(df: DataFrame, seed: int, draw: Column | None = None) -> DataFrame:
    """Randomly reorder all rows by their draws, as a distributed sort."""
    return df.withColumn("_key", F.rand(seed) if draw is None else draw).orderBy("_key").select(*df.columns)


def resample(df: DataFrame, seed: int, n: int | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn with replacement from a table read from files, by default as many as it has.

    Rows are numbered by file and place, and each draw picks a number, so the
    sample is the same however Spark splits the files.
    """
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    numbered = number_rows(df.select(*df.columns, *place), [F.col("_file"), F.col("_row")], "_number", materialize=False)
    rows = numbered.count()
    picks = df.sparkSession.range(n if n is not None and rows else rows)
    picks = picks.select((F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(rows, 1))) + 1).alias("_number"))
    return numbered.join(picks, "_number").select(*df.columns)
