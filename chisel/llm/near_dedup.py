"""Near-duplicate documents by circulant MinHash.

Documents with the same set of word shingles are collapsed first, so thousands
of copies cost one signature in the search.  Signatures come from two
permutations, one of them circularly shifted; banding finds candidates, and a
link counts only after the exact Jaccard similarity of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.components import components
from chisel.llm.shingles import WordHashes, band_keys, circulant_minhash, lowered_words, window_hashes
from chisel.llm.similar import similar_links
from chisel.llm.storage import stored

# 24 bands of 4 coordinates miss one pair in 9,000 at similarity 0.75, and fewer above it.
BANDS, ROWS = 24, 4


def shingle_sets(words: int):
    """A function of a text column: the sorted hashes of its distinct ``words``-word shingles."""

    @F.pandas_udf("array<bigint>")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([np.unique(window_hashes(hashes.of(lowered_words(t)), words)).view(np.int64) for t in texts])

    return build


def _sketches(words: int):
    @F.pandas_udf("n_shingles bigint, same binary, keys array<bigint>")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            sizes, same, keys = [], [], []
            for text in texts:
                items = np.unique(window_hashes(hashes.of(lowered_words(text)), words))
                sizes.append(len(items))
                same.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                keys.append(band_keys(circulant_minhash(items, BANDS * ROWS), ROWS) if len(items) else None)
            yield pd.DataFrame({"n_shingles": sizes, "same": same, "keys": keys})

    return build


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.75
) -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity``; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document bearing it.  A text with
    fewer words is one shingle; a null or blank text has none and links with
    nothing.  Rows that repeat an id are one document: a link of one holds for all
    of them.  A row without an id links with nothing, has a null component and is
    kept.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    sketches = stored(plain.select("id", _sketches(words)("text").alias("s")).select("id", "s.*"), "sketches")
    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = stored(
        known.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("keys", "id").alias("keys")),
        "classes",
    )
    copies = known.join(classes.where("n > 1").select("same", "first"), "same").where("id <> first")
    links = similar_links(
        classes.select(F.explode("keys").alias("key"), F.col("first").alias("id")).distinct(),
        lambda ids: plain.join(ids, "id", "left_semi").select("id", shingle_sets(words)("text").alias("items")),
        similarity,
    )
    groups = components(links.unionByName(copies.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    component = F.coalesce("component", "id")
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were."""
    surplus = near_duplicate_groups(docs, id_col, text, words, similarity).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(surplus, id_col, "left_anti").select(*docs.columns)
