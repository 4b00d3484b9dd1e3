"""Ranked full-text search: the best documents for every query, found without scoring them all.

Documents are dealt into shards of bounded size.  In a shard, every term's
posting list carries a sparse table that answers range-maximum queries: the
largest impact the term has in any interval of documents.  The sum of these
maxima bounds the score of every document in the interval.  The search takes the
intervals with the highest bounds first, scores the document with the largest
single impact, and cuts the interval there; it ends when no bound reaches the
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.storage import stored
from chisel.llm.terms import terms

# One task holds the postings of a shard and the queries of a block.
SHARD_POSTINGS, BLOCK_QUERIES = 500_000, 1000
_DOC_BITS = 21
_AT_ONCE = 64


class Postings:
    """Posting lists side by side, ordered by term and document, with their range-maximum tables.

    ``term`` numbers the lists, ``doc`` the documents from 0, and ``impact`` is
    what the term adds to the document's score.  A table entry holds an impact
    and the document it belongs to.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, term))
        self.keys = (term[order].astype(np.int64) << _DOC_BITS) | doc[order]
        self.impact = impact[order]
        longest = int(np.bincount(term).max()) if len(term) else 0
        self.levels = [(self.impact << _DOC_BITS) | doc[order]]
        width = 1
        while 2 * width <= longest:
            last = self.levels[-1]
            self.levels.append(np.concatenate([np.maximum(last[:-width], last[width:]), last[-width:]]))
            width *= 2
        self.levels = np.stack(self.levels)

    def place(self, term: np.ndarray, doc: np.ndarray | int) -> np.ndarray:
        """Where in a term's list the documents from ``doc`` on begin."""
        return np.searchsorted(self.keys, (term.astype(np.int64) << _DOC_BITS) | doc)

    def largest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The largest entry between two places of one list; 0 if there is none."""
        size = end - begin
        level = np.frexp(np.maximum(size, 1))[1] - 1
        last = self.levels.shape[1] - 1
        top = np.maximum(self.levels[level, np.minimum(begin, last)], self.levels[level, np.maximum(end - (1 << level), 0)])
        return np.where(size > 0, top, 0)


def best_documents(postings: Postings, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(documents, scores)`` of the ``k`` best for the terms ``wanted``, equal scores by document."""
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    begin, end = postings.place(wanted, 0)[None, :], postings.place(wanted + 1, 0)[None, :]
    first = np.zeros(1, np.int64)
    tops = postings.largest(begin, end)
    while True:
        bound = (tops >> _DOC_BITS).sum(axis=1)
        least, latest = (scores[-1], found[-1]) if len(found) == k else (0, -1)
        open_ = np.flatnonzero((bound > least) | ((bound == least) & (first < latest)))
        if not len(open_):
            return found, scores
        if len(open_) > _AT_ONCE:
            ahead = np.argpartition(-bound[open_], _AT_ONCE)
            now, later = open_[ahead[:_AT_ONCE]], open_[ahead[_AT_ONCE:]]
        else:
            now, later = open_, open_[:0]
        chosen = tops[now].max(axis=1) & ((1 << _DOC_BITS) - 1)
        at = postings.place(wanted[None, :], chosen[:, None])
        holds = (at < end[now]) & (postings.keys[np.minimum(at, len(postings.keys) - 1)] == ((wanted.astype(np.int64) << _DOC_BITS)[None, :] | chosen[:, None]))
        found = np.concatenate([found, chosen])
        scores = np.concatenate([scores, np.where(holds, postings.impact[np.minimum(at, len(postings.keys) - 1)], 0).sum(axis=1)])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
        halves_begin, halves_end = np.concatenate([begin[now], at + holds]), np.concatenate([at, end[now]])
        begin, end = np.concatenate([begin[later], halves_begin]), np.concatenate([end[later], halves_end])
        first = np.concatenate([first[later], first[now], chosen + 1])
        tops = np.concatenate([tops[later], postings.largest(halves_begin, halves_end)])


def _searcher(k: int, columns: list[str]):
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The best documents of one shard for each query of one block."""
        results = [pd.DataFrame(columns=columns)]
        if len(shard) and len(queries):
            ids, doc = np.unique(shard["doc"].to_numpy(), return_inverse=True)
            term, tf = shard["number"].to_numpy(), shard["tf"].to_numpy()
            marks = term == 0
            length = np.zeros(len(ids), np.int64)
            length[doc[marks]] = tf[marks]
            block = queries.iloc[0]
            numbers, weights = np.asarray(block["numbers"]), np.asarray(block["weights"])
            weight = np.zeros(max(int(term.max()), int(numbers.max())) + 1, np.int64)
            weight[numbers] = weights
            norm = 10 + 90 * length * block["n_docs"] // block["n_terms"]
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[doc]))
            useful = ~marks & (impact > 0)
            postings = Postings(term[useful], doc[useful], impact[useful])
            if useful.any():
                for item, wanted in zip(block["items"], block["wanted"]):
                    found, scores = best_documents(postings, np.asarray(wanted), k)
                    results.append(pd.DataFrame(dict(zip(columns, (item, ids[found], scores)))))
        return pd.concat(results[1:] or results)

    return search


def ranked_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``<query_id>, rank, <id_col>, score``: the ``k`` documents that match each query best.

    A document's score sums, over the query's distinct terms that it holds, the
    term's weight (rare terms weigh more) times a share that grows with the
    term's occurrences and falls with the document's length.  All of it is whole
    numbers, so scores do not depend on the order of summing.  Equal scores rank
    by id, and documents that score 0 are left out.

    Rows that repeat a document id are one document with all their texts; rows
    that repeat a query id are one query.  Null texts have no terms; rows without
    an id are left out.
    """
    asked = queries.where(F.col(query_id).isNotNull()).select(F.col(query_id).alias("item"), F.explode(terms(query_text)).alias("term")).distinct()
    asked = stored(asked, "queries")
    blocks = -(-asked.select("item").distinct().count() // BLOCK_QUERIES) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    # Number 0, the empty term, is held by every document and carries its length.
    vocabulary = asked.groupBy("block").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    vocabulary = stored(vocabulary.select("block", F.posexplode(F.concat(F.array(F.lit("")), "terms")).alias("number", "term")), "vocabulary")

    cut = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), terms(text).alias("terms"))
    cut = cut.select("doc", F.size("terms").alias("size"), F.explode(F.concat(F.array(F.lit("")), "terms")).alias("term"))
    occurrences = F.when(F.col("number") == 0, F.col("size")).otherwise(1)
    postings = stored(cut.join(vocabulary, "term").groupBy("block", "doc", "number").agg(F.sum(occurrences).alias("tf")), "postings")

    lengths = postings.where("number = 0").groupBy("block").agg(F.count_if(F.col("tf") > 0).alias("n_docs"), F.sum("tf").alias("n_terms"))
    holders = postings.where("number > 0").groupBy("block", "number").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.col("n_docs") + 2) / (2 * F.col("df") + 1))).alias("weight")
    weights = holders.join(lengths, "block").select("block", "number", "n_docs", "n_terms", weight)
    known = stored(asked.join(vocabulary, ["block", "term"]).join(weights, ["block", "number"]).drop("term"), "weights")
    by_item = known.groupBy("block", "item").agg(F.collect_list("number").alias("wanted"))
    by_item = by_item.groupBy("block").agg(F.collect_list("item").alias("items"), F.collect_list("wanted").alias("wanted"))
    by_term = known.select("block", "number", "weight", "n_docs", "n_terms").distinct()
    by_term = by_term.groupBy("block", "n_docs", "n_terms").agg(F.collect_list("number").alias("numbers"), F.collect_list("weight").alias("weights"))

    shards = -(-postings.count() // SHARD_POSTINGS) or 1
    packed = by_item.join(by_term, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    dealt = postings.withColumn("shard", F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int"))
    types = {name: df.schema[name].dataType.simpleString() for df, name in ((queries, query_id), (docs, id_col))}
    best = (
        dealt.groupBy("block", "shard")
        .cogroup(packed.groupBy("block", "shard"))
        .applyInPandas(_searcher(k, ["item", "doc", "score"]), f"item {types[query_id]}, doc {types[id_col]}, score bigint")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
