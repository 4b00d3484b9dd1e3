"""SimHash fingerprints of texts, their likeness, and a search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chisel.llm.shingles import WordHashes, lowered_words, window_hashes

BITS = 128
_BLOCK = 4096
# Hexadecimal digits in a block of the search tables.
_DIGITS = 4


def simhash(terms: np.ndarray) -> bytes:
    """The sign of each bit's vote; a term votes with weight ``1 + log2(times it occurs)``."""
    terms, times = np.unique(terms, return_counts=True)
    weights = (1 + np.log2(times)).astype(np.float32)
    votes = np.zeros(BITS, np.float32)
    for at in range(0, len(terms), _BLOCK):
        part = terms[at : at + _BLOCK]
        halves = np.stack([part * np.uint64(0xFF51AFD7ED558CCD), (part ^ (part >> np.uint64(31))) * np.uint64(0xC4CEB9FE1A85EC53)], axis=1)
        halves ^= halves >> np.uint64(32)
        bits = np.unpackbits(halves.view(np.uint8), axis=1)
        votes += weights[at : at + _BLOCK] @ (bits.astype(np.float32) * 2 - 1)
    return np.packbits(votes > 0).tobytes()


@F.pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text's three-word terms as hexadecimal digits; all zeros without words or text."""
    hashes = WordHashes()
    for texts in batches:
        yield pd.Series([simhash(window_hashes(hashes.of(lowered_words(t)), 3)).hex() for t in texts])


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    part = lambda x, i: F.conv(F.substring(x, i, 8), 16, 10).cast("bigint")
    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, BITS // 4, 8)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of the texts' weighted terms, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def with_next(df: DataFrame, order: str, columns: list[str], tie: str, blocks: int) -> DataFrame:
    """Each row with ``next_<column>`` of the row after it by ``order``; the first row follows the last.

    Rows are cut into ``blocks`` ranges of ``order``, sorted one by one.  A range
    also gets a copy of the rows at the start of the next one, so no range waits
    for another and the table is shuffled once.  Null orders come first; ``tie``
    orders rows of equal ``order``.
    """
    place = F.coalesce(F.col(order), F.lit(-(2**63)))
    cuts = df.agg(F.percentile_approx(place, [i / blocks for i in range(blocks)], 10 * blocks)).first()[0]
    starts = np.unique(np.array(cuts or [0], np.int64))
    at_start = place.isin(starts[1:].tolist()) if len(starts) > 1 else F.lit(False)

    @F.pandas_udf("int")
    def block(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts[1:], values.to_numpy(), side="right").astype(np.int32))

    home = block(place)
    wraps = F.when(place == F.lit(int(starts[0])), F.lit(len(starts) - 1))
    copy = F.when(at_start, F.col("_home") - 1)
    spot = lambda at, kind: F.struct(at.cast("int").alias("_block"), F.lit(kind).alias("_copy"))
    spots = F.filter(F.array(spot(F.col("_home"), 0), spot(copy, 1), spot(wraps, 2)), lambda s: s["_block"].isNotNull())
    after = Window.partitionBy("_block").orderBy("_copy", F.col(order).asc_nulls_first(), tie)
    dealt = df.withColumn("_home", home).select(*df.columns, F.inline(spots))
    return (
        dealt.select("*", *[F.lead(c).over(after).alias(f"next_{c}") for c in columns]).where("_copy = 0").drop("_block", "_copy")
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", blocks: int = 64) -> DataFrame:
    """Fingerprints of each text, of an edited version, and how alike they are.

    The edit replaces the last half of the text (rounded down, in code points) by
    as many leading ones of the next document by id, or all it has; the first
    document follows the last.  A null text counts as empty; rows that repeat an
    id follow each other in the order of their texts.
    Returns ``<id_col>, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("print", fingerprint("text")), "id", ["text", "print"], "text", blocks)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.select("id", size.cast("bigint").alias("n_chars"), "print", "next_print", edited.alias("edited"))
        .withColumn("edited_print", fingerprint("edited"))
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            F.col("print").alias("fingerprint"),
            F.col("edited_print").alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """All ``(query_print, print, distance)`` at most ``radius`` bits apart, from two tables with a column ``print``.

    Fingerprints are cut into 16-bit blocks.  With ``radius`` differing bits at
    least ``blocks - radius`` blocks agree, so each choice of that many blocks is
    a table keyed on them, and no match can miss them all.  Equal fingerprints
    are looked up once; join the result back for the documents that bear them.
    """
    blocks = BITS // (4 * _DIGITS)
    if not 0 <= radius < blocks:
        raise ValueError(f"radius must be from 0 to {blocks - 1}")
    choices = list(combinations(range(blocks), blocks - radius))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        part = lambda i: F.substring(F.col(name), 1 + i * _DIGITS, _DIGITS)
        keys = [F.xxhash64(F.lit(n), *[part(i) for i in chosen]) for n, chosen in enumerate(choices)]
        return df.where("print IS NOT NULL").select(F.col("print").alias(name)).distinct().select(name, F.explode(F.array(*keys)).alias("key"))

    apart = distance(F.col("query_print"), F.col("found"))
    return (
        keyed(queries, "query_print")
        .join(keyed(prints, "found"), "key")
        .where(apart <= radius)
        .select("query_print", F.col("found").alias("print"), apart.alias("distance"))
        .distinct()
    )


def with_near_prints(prints: DataFrame, asked: Column, radius: int = 6) -> DataFrame:
    """``prints`` with ``n_within_radius``: how many other rows have a ``fingerprint`` at most ``radius`` bits away.

    Only the rows where ``asked`` holds are looked up, against all rows; the others
    get null.  ``prints`` is read several times, so it should be a stored table.
    """
    bearers = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.count(F.lit(1)).alias("n"))
    queries = prints.where(asked).select(F.col("fingerprint").alias("print"))
    near = within_radius(queries, bearers, radius).join(bearers, "print").groupBy("query_print").agg((F.sum("n") - 1).alias("n_within_radius"))
    found = prints.where(asked).join(near, F.col("fingerprint") == F.col("query_print"), "left").drop("query_print")
    return found.unionByName(prints.where(~F.coalesce(asked, F.lit(False))).withColumn("n_within_radius", F.lit(None).cast("bigint")))
