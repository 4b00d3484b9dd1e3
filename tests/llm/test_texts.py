"""Tokens, fingerprints, quality, mixing and quotations on small tables.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from chisel.llm import divergence, fingerprints, mixing, pieces, quality, quotations

TEXTS = ["", None, "a", " ", "  two  spaces ", "The nation's stations, 1234!", "日本語 ▁ text\n\nzażółć 🙂 gęślą", "x" * 5000, "\ttab\r\n", "ab" * 40 + " _{}\\", "The nation's stations, 1234!"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def reference(vocabulary):
    """The sentencepiece library with the same pieces and scores, as a unigram model."""

    def field(tag: int, body: bytes) -> bytes:
        size, length = len(body), b""
        while size > 127:
            length, size = length + bytes([size & 127 | 128]), size >> 7
        return bytes([tag]) + length + bytes([size]) + body

    source = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kind = lambda i: 2 if source.is_unknown(i) else 3 if source.is_control(i) else 6 if source.is_byte(i) else 1
    model = b"".join(
        field(0x0A, field(0x0A, source.id_to_piece(i).encode()) + b"\x15" + struct.pack("<f", vocabulary.scores[i]) + bytes([0x18, kind(i)]))
        for i in range(source.get_piece_size())
    )
    trainer = field(0x12, bytes([0x18, 1]) + b"\x98\x02\x01")  # model_type: unigram; byte_fallback: true
    rules = field(0x1A, field(0x0A, b"identity") + b"\x18\x01\x20\x00\x28\x01")  # dummy prefix, spaces kept and escaped
    return sentencepiece.SentencePieceProcessor(model_proto=model + trainer + rules)


def test_pieces_equal_the_library(vocabulary, reference):
    pick = random.Random(3)
    segment, count = pieces.segmenter(vocabulary), pieces.piece_counter(vocabulary)
    alphabet = "abcdeinorst  ,.'éß1\n漢🙂_"
    for text in [t for t in TEXTS if t and "▁" not in t] + ["".join(pick.choices(alphabet, k=pick.randrange(1, 60))) for _ in range(1500)]:
        want = reference.encode(text)
        assert segment(" " + text) == want, text
        cut = vocabulary.chunks.findall(" " + text)
        assert "".join(cut) == " " + text
        assert [i for c in cut for i in segment(c)] == want
        assert sum(map(count, cut)) == len(want)


def test_cut_texts_keep_pieces_that_hold_letters_and_marks(vocabulary):
    mixed = [p for p in vocabulary.pieces if len(pieces._CHUNKS.findall(p)) > 1]
    assert mixed  # such as a raised two with a full stop
    whole, pick = pieces.segmenter(vocabulary), random.Random(6)
    for text in [f"{a}{p}{b}" for p in mixed for a in ("", "x", ".", " ") for b in ("", "y", ".", " z", "\n")] + ["".join(pick.choices("ab². _\n1", k=30)) for _ in range(500)]:
        assert [i for c in vocabulary.chunks.findall(" " + text) for i in whole(c)] == whole(" " + text), text


def test_encoding_with_its_check(spark, vocabulary):
    texts = [*TEXTS, "long words " * 60_000, "².", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", pieces.encode("text", vocabulary).alias("ids"), pieces.encode_checked("text", vocabulary).alias("e")).collect()
    assert all(r.ids == r.e.token_ids and r.e.round_trip for r in rows)
    assert docs.limit(0).select(pieces.encode_checked("text", vocabulary)).collect() == []


def test_encoding_round_trip(spark, vocabulary):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    ids = docs.withColumn("ids", pieces.encode("text", vocabulary))
    rows = ids.select("*", pieces.decode("ids", vocabulary).alias("back"), pieces.count_pieces("text", vocabulary).alias("n")).collect()
    assert [r.back for r in sorted(rows)] == TEXTS
    assert all(r.n == len(r.ids or []) for r in rows)


def test_edited_fingerprints(spark):
    words = random.Random(2)
    texts = [" ".join(f"w{words.randrange(10**6)}" for _ in range(n)) for n in (300, 301, 1, 80, 500, 90)] + ["", None, "é🙂ü", "same", "same"]
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    for blocks in (1, 4, 50):
        got = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string"), blocks=blocks).orderBy("doc_id").collect()
        assert len(got) == len(rows)
        for i, r in enumerate(got):
            text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
            half = len(text) // 2
            assert r.n_chars == len(text)
            assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert got[0].near_edited > 0.3 > got[0].near_next
        assert got[9].fingerprint == got[10].fingerprint and got[9].near_next == 1


def test_radius_search_equals_brute_force(spark):
    pick = random.Random(4)
    base = [pick.getrandbits(128) for _ in range(5)]
    near = [b ^ sum(1 << i for i in pick.sample(range(128), k)) for b in base for k in (0, 1, 3, 6, 7, 20)]
    table = lambda values: spark.createDataFrame([(f"{v:032x}",) for v in values] + [(None,)], "print string")
    got = {(r.query_print, r.print, r.distance) for r in fingerprints.within_radius(table(base), table(near), 6).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in base for b in near if (a ^ b).bit_count() <= 6}


def test_near_prints_are_counted_for_the_rows_asked(spark):
    pick = random.Random(14)
    base = [pick.getrandbits(128) for _ in range(4)]
    values = [b ^ sum(1 << i for i in pick.sample(range(128), k)) for b in base for k in (0, 0, 0, 2, 5, 9)]
    docs = spark.createDataFrame([(i, f"{v:032x}") for i, v in enumerate(values)] + [(None, f"{base[0]:032x}")], "doc_id bigint, fingerprint string")
    got = fingerprints.with_near_prints(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == len(values) + 1
    values.append(base[0])
    for r in got:
        asked = r.doc_id is not None and r.doc_id % 5 == 0
        assert r.n_within_radius == (sum((values[r.doc_id] ^ v).bit_count() <= 6 for v in values) - 1 if asked else None)
    assert fingerprints.with_near_prints(docs.limit(0), F.col("doc_id") % 5 == 0).collect() == []


def test_votes_of_a_fingerprint_one_by_one():
    pick = random.Random(15)
    for size in (0, 1, 2, 50, 9000):
        terms = [pick.getrandbits(64) for _ in range(size)]
        terms += terms[: size // 3]
        votes = [0.0] * 128
        mask = 2**64 - 1
        for term, times in Counter(terms).items():
            halves = [term * 0xFF51AFD7ED558CCD & mask, (term ^ term >> 31) * 0xC4CEB9FE1A85EC53 & mask]
            bits = "".join(f"{byte:08b}" for half in halves for byte in (half ^ half >> 32).to_bytes(8, "little"))
            for i, bit in enumerate(bits):
                votes[i] += (1 + math.log2(times)) * (1 if bit == "1" else -1)
        got = "".join(f"{byte:08b}" for byte in fingerprints.simhash(np.array(terms, np.uint64)))
        # A vote that is all but even may fall either way by rounding.
        assert all(abs(v) < 0.01 or (v > 0) == (bit == "1") for v, bit in zip(votes, got))


def test_distances_equal_counting_one_by_one(spark):
    pick = random.Random(16)
    texts = [" ".join(pick.choice(["the", "of", "Cat", "x9", "é", "a&b", "日本"]) for _ in range(pick.randrange(40, 90))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")

    def kind(c: str) -> int:
        tests = [c.islower(), c.isupper(), c.isalpha(), c.isdigit(), c.isspace(), c in "#*$%&|<>", True]
        return tests.index(True)

    def apart(own: Counter, whole: Counter) -> float:
        share = lambda counts, x: counts[x] / counts.total()
        part = lambda p, q: p * math.log2(2 * p / (p + q)) if p else 0.0
        return math.sqrt(max(0.0, sum(part(share(own, x), share(whole, x)) + part(share(whole, x), share(own, x)) for x in whole) / 2))

    for r in divergence.distribution_verdicts(docs).collect():
        own = texts[r.doc_id]
        if len(own.split()) < 50:
            assert (r.class_distance, r.word_distance, r.kept) == (None, None, False)
            continue
        same = texts[r.doc_id % 2 :: 2]
        assert r.class_distance == pytest.approx(apart(Counter(map(kind, own)), Counter(map(kind, "".join(same)))), abs=1e-6)
        assert r.word_distance == pytest.approx(apart(Counter(own.lower().split()), Counter(" ".join(same).lower().split())), abs=1e-6)


def test_distribution_rules(spark):
    pick = random.Random(6)
    common = ["the", "of", "and", "to", "in"]
    good = [" ".join(pick.choice(common) if pick.random() < 0.5 else "".join(pick.choices("abcde", k=5)) for _ in range(200)) for _ in range(60)]
    odd = [" ".join(f"{w}$$#" for w in good[0].upper().split()), "one two three " * 40, "short text", "", None, "a b c\na b c\n\n d"]
    rows = [(i, t, None if i == 3 else "en", 1) for i, t in enumerate(good + odd)]
    got = {r.doc_id: r for r in divergence.distribution_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept int")).collect()}
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in range(60, 66)) and not got[60].base_failed
    assert (got[61].n_words, got[61].n_repeat_words, got[61].base_failed) == (120, 120, True)
    assert (got[60].n_symbols, got[64].n_words, got[64].word_distance) == (600, 0, None)
    assert (got[65].n_words, got[65].word_chars, got[65].n_dup_lines, got[65].n_repeat_words) == (7, 7, 1, 6)


def test_quality_scores_hold_out_and_shrink(spark):
    pick = random.Random(7)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randrange(2, 9)))
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        text = " ".join([word()] * 60 if bad else [word() for _ in range(60)])
        rows.append((i, text, "poor" if bad and i % 2 else "mixed", None if i % 5 else "en", int(not bad)))
    docs = spark.createDataFrame(rows + [(1000, None, None, None, 0), (1001, "", "x", "en", 0)], "doc_id bigint, text string, source string, lang string, score int")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("score").alias("quality"))
    got = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == 602
    held_out = [got[r[0]].kept == bool(r[4]) for r in rows[300:]]
    assert sum(held_out) / len(held_out) > 0.97
    assert got[3].site_rate < got[1].site_rate
    assert all(r.kept for r in quality.quality_scores(docs, labels.limit(0)).collect())


def test_site_rates_equal_the_formula(spark):
    pick = random.Random(17)
    rows = [(f"h{i % 3}" if i % 7 else None, f"p{i % 4}", pick.random() * (1 + i % 3) / 3) for i in range(300)]
    got = {(r.host, r.path): r.rate for r in quality.site_rates(spark.createDataFrame(rows, "host string, path string, evidence double"), ["host", "path"]).collect()}
    overall = sum(r[2] for r in rows) / len(rows)
    parents = {(): overall}
    for depth in (1, 2):
        sites = {}
        for r in rows:
            sites.setdefault(r[:depth], []).append(r[2])
        spread = scale = 0.0
        for site, found in sites.items():
            chance = parents[site[:-1]] * (1 - parents[site[:-1]])
            spread += len(found) * (sum(found) / len(found) - parents[site[:-1]]) ** 2 - chance
            scale += len(found) * chance
        strength = 1 / min(max(spread / scale, 1e-4), 0.5) - 1
        parents |= {site: (sum(found) + strength * parents[site[:-1]]) / (len(found) + strength) for site, found in sites.items()}
    assert got == {site: pytest.approx(rate) for site, rate in parents.items() if len(site) == 2}


def test_raking_meets_every_marginal(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 10.0), ("b", "x", 5.0), ("b", "y", 50.0)], "one string, two string, tokens double")
    shares = lambda **kw: spark.createDataFrame(list(kw.items()), "value string, share double")
    rows = mixing.rake(cells, {"one": shares(a=0.3, b=0.7), "two": shares(x=2.0, y=2.0)}).collect()
    total = sum(r.tokens * r.factor for r in rows)
    for column, want in (("one", {"a": 0.3, "b": 0.7}), ("two", {"x": 0.5, "y": 0.5})):
        for value, share in want.items():
            assert sum(r.tokens * r.factor for r in rows if r[column] == value) / total == pytest.approx(share, rel=2e-3)


def test_a_notice_is_known_by_its_last_lines(spark):
    texts = ["plain words " * 300 + end for end in ("", "Copyright by nobody", "ALL RIGHTS RESERVED")]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", mixing.layout("text").alias("topic")).collect()
    assert [r.topic for r in sorted(got)] == ["article", "notice", "notice"]


def test_mixing_odd_rows(spark):
    rows = [(i, "some words here", None if i % 7 == 0 else "s", "en", 5.0) for i in range(50)] + [(60, None, "s", "en", None), (61, "", None, None, None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, source string, lang string, tokens double")
    got = mixing.mixing_probabilities(docs, mixing.source_language_topic()).collect()
    assert len(got) == 53 and all(0 <= r.probability <= 1 for r in got)
    assert not any(r.kept for r in got if r.row.doc_id >= 60)
    assert mixing.mixing_probabilities(docs.limit(0), mixing.source_language_topic()).count() == 0


@pytest.mark.parametrize("size", [0.3, 0.8, 1.0])
def test_a_rare_combination_does_not_shrink_the_sample(spark, size):
    rows = [(i, "some words here " * (1 + i % 5), "rare" if i < 3 else f"s{i % 2}", "en" if i % 3 else "de") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    got = mixing.mixing_probabilities(docs, mixing.source_language_topic(), size=size, power=0.5).toPandas()
    assert abs((got.tokens * got.probability).sum() - size * got.tokens.sum()) <= 0.002 * got.tokens.sum()
    source = got.row.map(lambda r: r["source"])
    assert got.probability[source == "rare"].min() >= got.probability[source != "rare"].max() * 0.999


def test_quotations(spark):
    rows = [
        (1, 0, "user", "How do I sort?\nIt is a table."),
        (1, 1, "assistant", "> how do I  sort?\n\nUse an order."),
        (1, 2, "user", "> > How do I sort?\n>Use an order.\nThanks\n> never said"),
        (1, 3, "user", "Unrelated"),
        (2, 0, "user", "> Use an order.\nOther talk"),
        (2, 1, None, None),
        (None, 0, "user", "> x\ny"),
        (1, 3, "user", "Unrelated"),
    ]
    got = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {tuple(r) for r in got} == {
        (1, 0, 0, None, 0, 0, "user", "How do I sort?\nIt is a table."),
        (1, 0, 1, 0, 1, 1, "assistant", "Use an order."),
        (1, 0, 2, 1, 3, 2, "user", "Thanks"),
        (1, 3, 3, None, 0, 0, "user", "Unrelated"),
        (2, 0, 0, None, 1, 0, "user", "Other talk"),
        (2, 1, 1, None, 0, 0, None, None),
        (None, 0, 0, None, 0, 0, "user", "y"),
    }
    assert len(got) == 7


def test_quotations_in_messages_that_are_nearly_all_marks_or_spaces(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "first line"), (1, 1, "user", ">" * 100_000 + " first line\nanswer"), (1, 2, "user", "> answer" + " " * 1_000_000 + "\n\t end \n" + " " * 1_000_000)]
    got = quotations.reply_ordered(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("turn").collect()
    assert [(r.reply_to, r.n_linked, r.text) for r in got] == [(None, 0, "first line"), (0, 1, "answer"), (1, 1, "end")]
