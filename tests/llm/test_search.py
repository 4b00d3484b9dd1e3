"""Ranked search, sequence packing and spelling variants against plain Python on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chisel.llm import search
from chisel.llm.packing import pack, packing_plan, read_ranks, token_pieces
from chisel.llm.spellings import spelling_forms

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string, score string"


def terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def best_by_brute_force(docs, queries, k=10):
    held, asked = defaultdict(Counter), defaultdict(set)
    for doc, text, *_ in docs:
        if doc is not None:
            held[doc].update(terms(text))
    for item, text in queries:
        if item is not None:
            asked[item].update(terms(text))
    n = {doc: sum(c.values()) for doc, c in held.items()}
    total, size = sum(n.values()), sum(v > 0 for v in n.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, wanted in asked.items():
        scores = Counter()
        for doc, c in held.items():
            for t in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1)))
                scores[doc] += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (10 + 90 * n[doc] * size // total)))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def library():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeé", k=3)) for _ in range(150)]
    text = lambda n: " ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(150)], k=n))
    docs = [(i, text(pick.randrange(1, 60)), "x") for i in range(400)]
    docs += [(i + 400, docs[7][1], "copy") for i in range(60)]  # many equal scores
    docs += [(900, None, "x"), (901, "", "x"), (902, "?!", None), (None, docs[0][1], "x"), docs[3], (3, "É é, ABC-abc", "x"), (903, text(40_000), "long")]
    queries = [(i, text(12)) for i in range(30)] + [(40, docs[7][1]), (41, None), (42, "unheardof"), (None, "abc"), (43, "É"), (44, "é ABC"), (44, "é é")]
    return docs, queries


@pytest.mark.parametrize("shard", [500_000, 900])
def test_search_equals_scoring_every_document(spark, library, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20 if shard < 1000 else 1000)
    docs, queries = library
    got = search.ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id bigint, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_by_brute_force(docs, queries)


def test_search_without_documents_or_queries(spark, library):
    docs, queries = library
    docs, queries = spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id bigint, text string")
    assert search.ranked_documents(docs.limit(0), queries).count() == 0
    assert search.ranked_documents(docs, queries.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_packed_pieces_hold_every_token_once(spark, ranks):
    from tokenizers import Tokenizer

    pick = random.Random(9)
    text = lambda n: " ".join("".join(pick.choices("aeiounsté中1'.\n", k=pick.randrange(1, 9))) for _ in range(n))
    docs = [(i, text(pick.randrange(1, 90)), "x") for i in range(300)]
    docs += [(300, None, "x"), (301, "", "x"), (302, text(20_000), "x"), (None, "none", "x"), docs[0], (303, "<|endoftext|>\u0085 \U0001F600 's'S", None)]
    pieces = token_pieces(spark.createDataFrame(docs, "doc_id bigint, text string, offset string"), ranks, 64)
    rows = pack(pieces, 64).collect()

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    want = Counter()
    for doc, t, _ in docs:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        for i, end in enumerate(range(first, len(ids) + 1, 64)):
            start = 0 if i == 0 else end - 64
            want[doc, i, start, end - start, np.array(ids[start:end], "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in rows) == want

    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_each_piece_within_capacity(seed):
    pick = random.Random(seed)
    capacity = pick.choice([1, 2, 3, 10, 64, 300])
    counts = {n: pick.choice([0, 1, 2, 7, 1000]) for n in range(1, capacity + 1) if pick.random() < 0.5}
    plan = packing_plan(counts, capacity)
    filled, placed = defaultdict(list), Counter()
    for length, sequence, bins, copies, offset in plan.itertuples(index=False):
        placed[length] += bins * copies
        for b in range(bins):
            filled[sequence + b] += [(offset + i * length, length) for i in range(copies)]
    assert placed == Counter({n: k for n, k in counts.items() if k})
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert sum(parts[-1]) <= capacity
    assert sorted(filled) == list(range(len(filled)))



def test_large_pieces_take_the_longest_partner_that_fits():
    plan = packing_plan({70: 1, 60: 1, 40: 1, 34: 1, 35: 1}, 100)
    assert plan.groupby("sequence").length.apply(sorted).tolist() == [[70], [40, 60], [34, 35]]


def test_packing_of_nothing_and_of_impossible_lengths(spark):
    assert pack(spark.createDataFrame([], "length int, x string"), 10).collect() == []
    for bad in (0, 11, None):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(bad,), (3,)], "length int"), 10)


def forms_by_brute_force(counts, ratio=5):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form, rows = {}, {}
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, others in links.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= ratio * counts[w]:
                form[w] = best
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, n, len(links[w]), counts[form[w]] if w in form else None)
    return rows


def test_forms_equal_comparing_every_two_words(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("abñ", k=pick.randrange(6, 9))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "z" * 3000, "z" * 2999}
    counts = {w: pick.choice([5, 6, 30, 31, 200, 1100]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("short",)] * 9 + [("rareword",)] * 4 + [(None,), ("",)]
    got = spelling_forms(spark.createDataFrame(rows, "word string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == forms_by_brute_force(counts)
    assert len(got) == len(counts)
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_crc_of_ids_is_that_of_little_endian_integers(spark, ranks):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    row = token_pieces(docs, ranks, 8).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids)) and np.frombuffer(row.ids, "<u4")[-1] == 0
