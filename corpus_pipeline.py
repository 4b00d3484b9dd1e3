"""From raw documents to token ids: the stages that prepare a training corpus.

``run`` applies ``STAGES`` in order.  Each stage takes what the one before kept,
written as Parquet, so a failed run can be taken up at the last finished stage.

Stages keep all columns of the documents, whatever their names, but for the last.
Rows without an id or a text pass the stages that have no reason to drop them;
source mixing draws only documents with words.  Rows that repeat an id are one
document: they stay or go together, and near deduplication keeps them all.  An
empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.llm import line_dedup, mixing, near_dedup, pieces, quality
from chisel.llm.jobs import PIECE_MODEL
from chisel.llm.storage import stored
from chisel.sources.tables import Tables


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.drop_low_quality(docs, Tables(spark, tables_dir).labels)


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those left without a word are dropped."""
    # Columns of the documents stay in a struct, where no name of theirs can clash.
    lines = line_dedup.without_repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    changed = F.col("lines_removed") > 0
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("row.n_chars"))}
    kept = lines.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that rare sources, languages and topics gain weight."""
    return mixing.mixing_probabilities(docs, mixing.source_language_topic()).where("kept").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, ready for packing into training sequences."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return docs.select("doc_id", "source", "lang", pieces.encode("text", vocabulary).alias("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("line deduplication", fresh_lines),
    ("near deduplication", distinct_documents),
    ("source mixing", balanced_sources),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = Tables(spark, tables_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
