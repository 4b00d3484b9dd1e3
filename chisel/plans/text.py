"""Text analyses: counts, indexes, vocabularies and per-document rewrites.

All share one tokenizer (``chisel.functions.words``).  Whole documents are
processed, never prefixes.  Rewrites that look at one document at a time
(stop-word removal) are pure expressions with no shuffle; those that need the
corpus vocabulary join the exploded words to it and regroup by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.functions import pieces, words
from chisel.operators.aggregate import collect_arrays
from chisel.operators.ordering import number_rows

# Stop words removed by default, compared after lower-casing.
DEFAULT_STOPWORDS = ["the", "a", "of", "and", "de", "la", "le", "et", "der", "die", "el", "y"]

# Words left out of the inverted index by default.
DEFAULT_INDEX_SKIP = ["and", "or"]


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word over all rows."""
    return docs.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(docs: DataFrame, id_col: str = "doc_id", text: str = "text", skip: Sequence[str] = DEFAULT_INDEX_SKIP) -> DataFrame:
    """For each word not in ``skip``, the ascending distinct ids of rows holding it."""
    pairs = docs.select(id_col, F.explode(F.array_distinct(words(text))).alias("word"))
    if skip:
        pairs = pairs.where(~F.col("word").isin([s.lower() for s in skip]))
    return collect_arrays(pairs, ["word"], F.sort_array(F.collect_set(id_col)).alias(f"{id_col}s"))


def inverted_index_chunked(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    skip: Sequence[str] = DEFAULT_INDEX_SKIP,
    ids_per_chunk: int = 1_000_000,
) -> DataFrame:
    """The inverted index as bounded posting-list chunks: ``word, chunk, <id_col>s``.

    A chunk holds the ids in ``[chunk * ids_per_chunk, (chunk + 1) * ids_per_chunk)``,
    so no row or task holds more than ``ids_per_chunk`` ids, even for a word
    found in every document.  Concatenating a word's chunks in chunk order gives
    its row of ``inverted_index``.
    """
    pairs = docs.select(id_col, F.explode(F.array_distinct(words(text))).alias("word"))
    if skip:
        pairs = pairs.where(~F.col("word").isin([s.lower() for s in skip]))
    pairs = pairs.withColumn("chunk", F.floor(F.col(id_col) / F.lit(ids_per_chunk)).cast("bigint"))
    return collect_arrays(pairs, ["word", "chunk"], F.sort_array(F.collect_set(id_col)).alias(f"{id_col}s"))


def vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """The distinct words."""
    return docs.select(F.explode(words(text)).alias("word")).distinct()


def vocabulary_ids(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct words numbered 1..N in byte order of their UTF-8 encoding."""
    return number_rows(vocabulary(docs, text), [F.col("word").asc()], "id").select("word", "id")


def remove_stopwords(docs: DataFrame, id_col: str = "doc_id", text: str = "text", stopwords: Sequence[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Each row's text without stop words (any case); other words keep order, case and repeats."""
    stop = F.array(*[F.lit(s.lower()) for s in stopwords])
    kept = F.filter(pieces(text), lambda p: ~F.array_contains(stop, F.lower(p)))
    return docs.select(id_col, F.when(F.col(text).isNotNull(), F.array_join(kept, " ")).alias(text))


def encode_words(docs: DataFrame, dictionary: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's words replaced by their ids from ``dictionary`` (``word, id``), in text order.

    A word missing from the dictionary becomes a NULL element; NULL text gives
    an empty array.  Rows are matched back by ``id_col``, which must be unique.
    """
    # A row without words still yields one token row (NULL position), so it keeps its place.
    tokens = docs.select(id_col, F.posexplode_outer(words(text)).alias("pos", "word"))
    coded = tokens.join(dictionary.select("word", F.col("id").cast("bigint").alias("id")), "word", "left")
    return collect_arrays(
        coded,
        [id_col],
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "id")))), lambda s: s["id"]
        ).alias("codes"),
    )
