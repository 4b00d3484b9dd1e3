"""The corpus stages on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from chisel.sources.tables import Tables

EXTRA = ["lines_removed", "kept", "tokens", "row", "probability", "id", "score", "component_id"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    texts = [r.text for r in Tables(spark, sf0001).documents.where("lang = 'en'").orderBy("doc_id").limit(60).collect()]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", len(texts[0])), rows[1], (101, None, "en", None, None), (102, "", None, "s1", 0), (None, texts[2], "en", "s2", 5), (103, "word " * 50_000, "en", "s1", 250_000)]
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)


def test_every_stage_keeps_columns_and_takes_odd_rows(spark, sf0001, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, sf0001)
        assert got.columns == docs.columns
        rows = got.collect()
        assert 0 < len(rows) <= docs.count()
        assert all([r[c] for c in EXTRA] == EXTRA for r in rows)
        assert stage(spark, docs.limit(0), sf0001).collect() == []
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert encoded.count() == docs.count()


def test_what_stages_drop(spark, sf0001, docs):
    stages = dict(corpus_pipeline.STAGES)
    ids = [r.doc_id for r in stages["near deduplication"](spark, docs, sf0001).collect()]
    assert 100 not in ids and 0 in ids and ids.count(1) == 2 and {None, 101, 102} <= set(ids)
    texts = {r.doc_id: r for r in stages["line deduplication"](spark, docs, sf0001).collect()}
    assert 100 not in texts and texts[101].text is None and texts[102].text == ""
    assert all(r.n_chars == len(r.text) for r in texts.values() if r.text and r.doc_id is not None)


def test_the_whole_run_gives_token_ids(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001)
    stored = {r.doc_id for r in Tables(spark, sf0001).documents.select("doc_id").collect()}
    rows = got.collect()
    assert got.columns == ["doc_id", "source", "lang", "token_ids"]
    assert 0 < len(rows) == len({r.doc_id for r in rows} & stored)
    assert all(r.token_ids for r in rows)
