"""Passages that several documents share, found by MinHash over paragraphs.

Repeated passages often sit inside longer lines, so paragraphs are not taken from
the layout: a paragraph is 20 consecutive words starting where the text itself
chooses, at the smallest hash among 31 successive places.  Any 50 words that two
documents share then hold a paragraph which both of them cut alike.  Paragraphs
are banded by MinHash, compared by exact Jaccard similarity and clustered; the
first document of a cluster keeps its passage.  Around repeated paragraphs that do
not have the same neighbours everywhere, every 20 consecutive words are then looked
up, which shows where the shared text begins and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.components import components
from chisel.llm.shingles import circulant_minhashes, lowered_words, window_hashes, word_hashes, word_hashes_from
from chisel.llm.similar import similar_links
from chisel.workspace import Scratch

PARAGRAPH, PLACES, SHINGLE = 20, 31, 5
# Five bands of one coordinate miss about one pair in 1,000 at similarity 0.75.
BANDS, ROWS = 5, 1
_PART_ROWS = 1000
_PLACE_BITS = np.uint64(0xFFFFFFFF)
_SIZE = PARAGRAPH - SHINGLE + 1


def paragraph_starts(shingles: np.ndarray) -> np.ndarray:
    """Where paragraphs start, given the hash of each shingle; none in a text shorter than a paragraph."""
    places = len(shingles) - (PARAGRAPH - SHINGLE)
    if places < 1:
        return np.empty(0, np.int64)
    # A hash and its place in one number: the least of them tells the place, the first among equals.
    least = (shingles[:places] & ~_PLACE_BITS) | np.arange(places, dtype=np.uint64)
    covered = 1
    while covered < min(PLACES, places):
        step = min(covered, PLACES - covered, places - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return np.unique(least & _PLACE_BITS).astype(np.int64)


def _items(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The shingles of each paragraph, one paragraph in each row."""
    return shingles[np.asarray(starts, np.int64)[:, None] + np.arange(_SIZE)]


def paragraphs(docs: DataFrame) -> DataFrame:
    """``id, start, content, key_0, ...``: the first word, a hash of the words and ``BANDS`` keys of each paragraph in ``docs (id, text)``."""
    keys = [f"key_{band}" for band in range(BANDS)]
    order = np.cumprod(np.full(_SIZE, 0x9E3779B97F4A7C15, np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            starts, items = [np.empty(0, np.int64)], [np.empty((0, _SIZE), np.uint64)]
            for text in part["text"].to_pylist():
                shingles = window_hashes(word_hashes(text), SHINGLE)
                starts.append(paragraph_starts(shingles))
                if len(starts[-1]):
                    items.append(_items(shingles, starts[-1]))
            # Signatures of many texts at once: most texts have few paragraphs.
            rows = np.concatenate(items)
            contents = (rows * order).sum(axis=1, dtype=np.uint64).view(np.int64)
            # With one coordinate in a band, its 32 bits are the whole key.
            bands = circulant_minhashes(rows, BANDS).view(np.int32)
            ids = part["id"].take(pa.array(np.repeat(np.arange(len(part)), [len(x) for x in starts[1:]])))
            columns = [ids, pa.array(np.concatenate(starts).astype(np.int32)), pa.array(contents), *(pa.array(k) for k in bands.T)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "content", *keys])

    return docs.select("id", "text").mapInArrow(cut, f"id {_type(docs, 'id')}, start int, content bigint, {', '.join(f'{k} int' for k in keys)}")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time."""
    return (batch.slice(at, _PART_ROWS) for batch in batches for at in range(0, len(batch), _PART_ROWS))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _shingles_at(docs: DataFrame) -> DataFrame:
    """``id, items``: the distinct shingles of each paragraph that ``docs (text, wanted)`` lists as ``(content, start)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ends, wanted = part["wanted"].offsets.to_numpy(), part["wanted"].values
            starts, rows = wanted.field("start").to_numpy(), [np.empty((0, _SIZE), np.uint64)]
            for text, low, high in zip(part["text"].to_pylist(), ends, ends[1:]):
                hashes, at = word_hashes_from(lowered_words(text), starts[low:high], PARAGRAPH)
                rows.append(_items(window_hashes(hashes, SHINGLE), at))
            items = np.sort(np.concatenate(rows).view(np.int64), axis=1)
            first = np.ones(items.shape, bool)
            np.not_equal(items[:, 1:], items[:, :-1], out=first[:, 1:])
            offsets = np.concatenate([[0], np.cumsum(first.sum(axis=1))]).astype(np.int32)
            contents = wanted.field("content").slice(ends[0], ends[-1] - ends[0])
            yield pa.RecordBatch.from_arrays([contents, pa.ListArray.from_arrays(offsets, items[first])], ["id", "items"])

    return docs.select("text", "wanted").mapInArrow(build, "id bigint, items array<bigint>")


def _open_ends(marked: DataFrame) -> DataFrame:
    """``id, start, cluster, before, after``: repeated paragraphs, and on which sides the shared text may begin or end.

    A side is settled where the same paragraph follows at the same distance in every
    document: both belong to one passage everywhere.  Inside copies of long texts
    nearly all sides are.
    """
    by_doc = Window.partitionBy("id").orderBy("start")

    def neighbour(shift: Callable[[str], Column]) -> Column:
        """One number for the content of the paragraph before or after and its distance."""
        start, content, kept = (shift(c).over(by_doc) for c in ("start", "content", "kept"))
        distance = F.abs(start - F.col("start"))
        return F.when((distance <= PLACES) & (kept == F.col("kept")), F.xxhash64(content, distance))

    sides = marked.select("id", "start", "cluster", "content", neighbour(F.lag).alias("previous"), neighbour(F.lead).alias("next"))
    differs = lambda side: (F.count(side) < F.count(F.lit(1))) | (F.min(side) != F.max(side))
    contents = sides.groupBy("content").agg(differs("previous").alias("before"), differs("next").alias("after"))
    return sides.join(contents.where("before OR after"), "content").select("id", "start", "cluster", "before", "after")


def _windows_near(docs: DataFrame) -> DataFrame:
    """``id, place, window, cluster`` for places less than ``PLACES`` from a start on its open sides.

    ``docs (id, text, at)`` lists the starts and their open sides; ``window`` is a hash
    of the ``PARAGRAPH`` words at a place, ``cluster`` that of the closest start.
    """
    steps = np.arange(1 - PLACES, PLACES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ends, ats = part["at"].offsets.to_numpy(), part["at"].values
            fields = [ats.field(c).to_numpy(zero_copy_only=False) for c in ("start", "cluster", "before", "after")]
            places, windows, clusters = [], [], []
            for text, low, high in zip(part["text"].to_pylist(), ends, ends[1:]):
                order = low + np.argsort(fields[0][low:high])
                at, cluster, before, after = (x[order] for x in fields)
                wanted = ((steps <= 0) | after[:, None]) & ((steps >= 0) | before[:, None])
                near = np.unique((at[:, None] + steps)[wanted])
                words = lowered_words(text)
                near = near[(near >= 0) & (near <= len(words) - PARAGRAPH)]
                right = np.searchsorted(at, near).clip(max=len(at) - 1)
                left = (right - 1).clip(min=0)
                closest = np.where(np.abs(at[right] - near) <= np.abs(at[left] - near), right, left)
                hashes, among = word_hashes_from(words, near, PARAGRAPH)
                places.append(near.astype(np.int32))
                windows.append(window_hashes(hashes, PARAGRAPH)[among].view(np.int64))
                clusters.append(cluster[closest])
            if places:
                ids = part["id"].take(pa.array(np.repeat(np.arange(len(part)), [len(x) for x in places])))
                columns = [ids, *(pa.array(np.concatenate(x)) for x in (places, windows, clusters))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "place", "window", "cluster"])

    return docs.select("id", "text", "at").mapInArrow(build, f"id {_type(docs, 'id')}, place int, window bigint, cluster bigint")


def _shared_windows(plain: DataFrame, marked: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, start, cluster, kept`` for every 20 words at an open end of a passage that another document has there too.

    Two documents that share 50 words cut a common paragraph at most 30 words from
    either end, so these windows cover the shared words whole.
    """
    by_doc = _open_ends(marked).groupBy("id").agg(F.collect_list(F.struct("start", "cluster", "before", "after")).alias("at"))
    windows = scratch.store(_windows_near(plain.join(by_doc, "id")), "windows")
    shared = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("cluster").alias("cluster"))
    return (
        windows.select("id", "place", "window")
        .join(shared.where("first < last"), "window")
        .select("id", F.col("place").alias("start"), "cluster", (F.col("id") == F.col("first")).alias("kept"))
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """``<id_col>, first_word, last_word, cluster, kept``: every passage that occurs in two documents or more.

    Paragraphs whose five-word shingles have a Jaccard similarity of at least
    ``similarity`` are linked, and links form clusters.  Overlapping and
    neighbouring repeated paragraphs of a document make one passage.  The document
    with the smallest id keeps a cluster's passages.  Every passage of 50 words or more
    that is repeated word for word is found and covered from its first word to its
    last, and shorter ones, from 20 words on, where a paragraph falls into them.
    Next to a changed word, a rest of less than 50 equal words without a common
    paragraph may be left out.  Null texts and rows without an id have no
    passages; rows that repeat an id count as one document.
    """
    plain = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # Each table goes once those made from it are stored: together they would take several times the room of the texts.
    scratch = Scratch(docs.sparkSession, "passages")
    cut = scratch.store(paragraphs(plain), "paragraphs")
    # Each band has keys of its own.
    key = F.explode(F.array(*[F.shiftleft(F.lit(band).cast("long"), 32) + F.col(f"key_{band}") for band in range(BANDS)])).alias("key")
    shared = cut.select("id", key).groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = scratch.store(shared.where("low < high").select("key"), "shared")
    hits = scratch.store(cut.select(key, "id", "start", "content").join(shared, "key"), "hits")
    scratch.drop("paragraphs")
    scratch.drop("shared")

    def sets_of(contents: DataFrame) -> DataFrame:
        # One row for each content before the join: a single one may stand in most documents.
        first = hits.groupBy("content").agg(F.min(F.struct("id", "start")).alias("at"))
        first = first.join(contents.select(F.col("id").alias("content")), "content", "left_semi")
        by_doc = first.groupBy("at.id").agg(F.collect_list(F.struct("content", "at.start")).alias("wanted"))
        return _shingles_at(plain.join(by_doc, "id"))

    links = similar_links(hits.select("key", F.col("content").alias("id")).distinct(), sets_of, similarity)
    found = hits.select("id", "start", "content").distinct().join(components(links).withColumnRenamed("id", "content"), "content", "left")
    found = scratch.store(found.select("id", "start", "content", F.coalesce("component", "content").alias("cluster")), "found")
    scratch.drop("hits")
    clusters = found.groupBy("cluster").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    marked = scratch.store(found.join(clusters, "cluster").select("id", "start", "content", "cluster", (F.col("id") == F.col("first")).alias("kept")), "marked")
    scratch.drop("found")
    # Places chosen within one shared passage are at most PLACES words apart.
    by_doc = Window.partitionBy("id", "kept").orderBy("start")
    begins = F.coalesce((F.col("start") - F.lag("start").over(by_doc) > PLACES).cast("int"), F.lit(1))
    passages = (
        marked.drop("content").unionByName(_shared_windows(plain, marked, scratch))
        .withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(by_doc))
        .groupBy("id", "kept", "passage")
        .agg(F.min("start").alias("first_word"), (F.max("start") + PARAGRAPH - 1).alias("last_word"), F.min("cluster").alias("cluster"))
    )
    # Words that repeat an earlier document are not kept for the sake of a later one.
    so_far = Window.partitionBy("id").orderBy("first_word")
    repeated_to = F.coalesce(F.max(F.when(~F.col("kept"), F.col("last_word"))).over(so_far), F.lit(-1))
    return (
        passages.withColumn("repeated_to", repeated_to)
        .where(~F.col("kept") | (F.col("repeated_to") < F.col("last_word")))
        .select(F.col("id").alias(id_col), "first_word", "last_word", "cluster", "kept")
    )
