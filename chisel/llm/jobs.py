"""The corpus operations applied to the stored tables, each as ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.llm import divergence, fingerprints, line_dedup, mixing, near_dedup, packing, paragraph_dedup, pieces, quality, search
from chisel.llm.storage import stored
from chisel.sources.tables import Tables

# The SentencePiece model in the folder of public tokenizers that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
# The byte-level vocabulary there, as ranks.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048


def _vocabulary() -> pieces.Vocabulary:
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(Tables(spark, tables_dir).documents)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = Tables(spark, tables_dir).documents
    return docs.select("doc_id", pieces.count_pieces("text", _vocabulary()).alias("n_tokens"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    docs = Tables(spark, tables_dir).documents
    return docs.select("doc_id", pieces.encode_checked("text", _vocabulary()).alias("encoded")).select("doc_id", "encoded.*")


def distribution_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word and repetition counts, distances from its language, and verdict."""
    return divergence.distribution_verdicts(Tables(spark, tables_dir).documents)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it; for every fiftieth id also how many others are close."""
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(fingerprints.edited_fingerprints(Tables(spark, tables_dir).documents, blocks=blocks), "fingerprints")
    return fingerprints.with_near_prints(prints, F.col("doc_id") % 50 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from its text and its source's record."""
    tables = Tables(spark, tables_dir)
    return quality.quality_scores(tables.documents, tables.labels)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being drawn for a corpus with balanced sources, languages and topics."""
    drawn = mixing.mixing_probabilities(Tables(spark, tables_dir).documents, mixing.source_language_topic())
    return drawn.select("row.doc_id", "tokens", "probability", "kept")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many went."""
    return line_dedup.without_repeated_lines(Tables(spark, tables_dir).documents.select("doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that occurs in several documents, and whether this is the one to keep."""
    return paragraph_dedup.repeated_passages(Tables(spark, tables_dir).documents)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    tables = Tables(spark, tables_dir)
    return search.ranked_documents(tables.documents, tables.benchmark)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document's tokens goes in training sequences of equal length."""
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    cut = packing.token_pieces(Tables(spark, tables_dir).documents, ranks, SEQUENCE_TOKENS)
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
