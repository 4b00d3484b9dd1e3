"""Text jobs over ``documents``, ``pages`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chisel.plans import qa, web
from chisel.plans import text as plans
from chisel.sources.tables import Tables

_WORDS = r"list_filter(regexp_split_to_array(lower(text), '[ \t\n\r\f\v]+'), lambda x: x <> '')"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).documents.select("doc_id", "text")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all documents."""
    return plans.word_count(_docs(spark, tables_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM documents) GROUP BY word
"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each word, skipping 'and' and 'or'."""
    return plans.inverted_index(_docs(spark, tables_dir))


INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM (SELECT doc_id, unnest({_WORDS}) AS word FROM documents) WHERE word NOT IN ('and', 'or') GROUP BY word
"""


# Ids per posting-list chunk: a word found in every document of a billion-row
# corpus becomes a thousand rows of at most 8 MB each instead of one 8 GB row.
INDEX_IDS_PER_CHUNK = 1_000_000


def inverted_index_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index with each word's documents split into id-range chunks.

    Same content as ``inverted_index`` but no row holds more than
    ``INDEX_IDS_PER_CHUNK`` ids, so a word that appears everywhere never
    becomes one huge row or one overloaded task.
    """
    return plans.inverted_index_chunked(_docs(spark, tables_dir), ids_per_chunk=INDEX_IDS_PER_CHUNK)


INVERTED_INDEX_CHUNKS_SQL = f"""
SELECT word, CAST(floor(doc_id / {INDEX_IDS_PER_CHUNK}) AS BIGINT) AS chunk, list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM (SELECT doc_id, unnest({_WORDS}) AS word FROM documents) WHERE word NOT IN ('and', 'or') GROUP BY ALL
"""


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct words of the corpus."""
    return plans.vocabulary(_docs(spark, tables_dir))


VOCABULARY_SQL = f"""
SELECT DISTINCT unnest({_WORDS}) AS word FROM documents
"""


def vocabulary_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words numbered 1..N in byte order."""
    return plans.vocabulary_ids(_docs(spark, tables_dir))


VOCABULARY_IDS_SQL = f"""
SELECT word, row_number() OVER (ORDER BY word) AS id FROM (SELECT DISTINCT unnest({_WORDS}) AS word FROM documents)
"""


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the default stop words."""
    return plans.remove_stopwords(_docs(spark, tables_dir))


REMOVE_STOPWORDS_SQL = r"""
SELECT doc_id, CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_filter(
  regexp_split_to_array(text, '[ \t\n\r\f\v]+'),
  lambda x: x <> '' AND lower(x) NOT IN ('the', 'a', 'of', 'and', 'de', 'la', 'le', 'et', 'der', 'die', 'el', 'y')), ' ') END AS text
FROM documents
"""


def encode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as the ids of its words under the corpus vocabulary."""
    docs = _docs(spark, tables_dir)
    return plans.encode_words(docs, plans.vocabulary_ids(docs))


ENCODE_WORDS_SQL = f"""
WITH voc AS (SELECT word, row_number() OVER (ORDER BY word) AS id FROM (SELECT DISTINCT unnest({_WORDS}) AS word FROM documents)),
w AS (SELECT doc_id, {_WORDS} AS ws FROM documents),
tok AS (SELECT doc_id, unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS pos FROM w),
c AS (SELECT t.doc_id, list(v.id ORDER BY t.pos) AS codes FROM tok t LEFT JOIN voc v ON v.word = t.word GROUP BY t.doc_id)
SELECT d.doc_id, coalesce(c.codes, CAST([] AS BIGINT[])) AS codes FROM documents d LEFT JOIN c ON c.doc_id = d.doc_id
"""


def url_grep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose address contains '/fr/'."""
    return web.url_grep(Tables(spark, tables_dir).pages, "/fr/")


URL_GREP_SQL = """
SELECT page_id, url FROM pages WHERE contains(lower(url), '/fr/')
"""


def matching_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of the pages whose address contains '/fr/'."""
    return web.matching_hosts(Tables(spark, tables_dir).pages, "/fr/")


MATCHING_HOSTS_SQL = """
SELECT DISTINCT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host FROM pages
WHERE contains(lower(url), '/fr/') AND contains(url, '://')
"""


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each opening question with each assistant answer of its conversation."""
    return qa.question_answer_pairs(Tables(spark, tables_dir).conversations)


QUESTION_ANSWER_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT q.conv_id AS question_id, q.text AS question, a.turn AS answer_turn, a.text AS answer
FROM (SELECT DISTINCT conv_id, text FROM r WHERE turn = 0) q
JOIN r a ON a.conv_id = q.conv_id AND a.role = 'assistant' AND a.turn > 0
"""


def question_answer_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's questions and answers as lists."""
    return qa.question_answer_lists(Tables(spark, tables_dir).conversations)


QUESTION_ANSWER_LISTS_SQL = """
WITH r AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT conv_id AS question_id,
       coalesce(list(text ORDER BY text NULLS FIRST) FILTER (WHERE turn = 0), CAST([] AS VARCHAR[])) AS questions,
       coalesce(list(text ORDER BY turn, text NULLS FIRST) FILTER (WHERE role = 'assistant' AND turn > 0), CAST([] AS VARCHAR[])) AS answers
FROM r WHERE turn = 0 OR (role = 'assistant' AND turn > 0) GROUP BY conv_id
"""
