"""Near-duplicate documents, lines and passages against brute force on small tables.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from chisel.llm import paragraph_dedup, similar
from chisel.llm.components import components
from chisel.llm.line_dedup import without_repeated_lines
from chisel.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from chisel.llm.paragraph_dedup import BANDS, PARAGRAPH, PLACES, ROWS, SHINGLE, paragraph_starts, repeated_passages
from chisel.llm.shingles import band_keys, circulant_minhashes, word_hashes, word_hashes_from
from chisel.workspace import Scratch

DOCS = "doc_id bigint, text string, kept string"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()  # bytes: only A-Z change case
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_by_brute_force(rows: list[tuple]) -> dict:
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(r[0], shingle_set(r[1])) for r in rows if r[0] is not None]
    for a, x in sets:
        for b, y in sets:
            if x and y and 4 * len(x & y) >= 3 * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {x: root(x) for x in parent}


@pytest.fixture(scope="module")
def near_rows():
    rows, pick = [], random.Random(5)
    for group in range(12):
        base = prose(group, 120)
        for copy in range(8):
            words = list(base)
            for _ in range(copy):
                words[pick.randrange(120)] = "changed"
            rows.append((len(rows), " ".join(words), "x"))
    rows += [(200, None, "x"), (201, "", "x"), (202, " \n", "x"), (203, "Two words", "x"), (204, "two  WORDS", "x"), (205, "Ünder", "x"), (206, "ünder", "x")]
    rows += [rows[0], (None, rows[0][1], "x"), (None, None, None), (207, " ".join(prose(99, 30_000)), "x")]
    return rows


def test_groups_equal_brute_force(spark, near_rows):
    got = near_duplicate_groups(spark.createDataFrame(near_rows, DOCS)).collect()
    want = groups_by_brute_force(near_rows)
    assert len(got) == len(near_rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    sizes = {r[0]: len(shingle_set(r[1])) for r in near_rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in got if r.doc_id is not None)


def test_dropping_keeps_one_of_each_group_and_all_columns(spark, near_rows):
    docs = spark.createDataFrame(near_rows, DOCS)
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == {None, *groups_by_brute_force(near_rows).values()}


def test_pages_of_one_template_are_not_compared_pair_by_pair(spark):
    template = prose(70, 250)
    # Made-up pages: 71 % alike, but for the last ten, of which each repeats another page but for a word.
    pages = [" ".join(template + prose(100_000 + i, 46)) for i in range(20_000)]
    pages += [pages[17 * i + 5] + " end" for i in range(10)]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in got.where("NOT kept").collect()} == {20_000 + i: 17 * i + 5 for i in range(10)}


@pytest.mark.parametrize("block", [1, 3, 2000])
def test_rare_item_pairs_hold_every_similar_pair(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "_BLOCK", block)
    pick = random.Random(11)
    sets = {}
    for family in range(6):
        base = list(range(100 * family, 100 * family + 30)) + list(range(10_000, 10_010))
        for _ in range(12):
            sets[len(sets)] = sorted({*pick.sample(base, pick.randrange(28, 41)), *pick.sample(range(20_000, 20_050), pick.randrange(4))})
    groups = {i: i if i % 3 else 12 * (i // 12) for i in sets}
    alike = lambda x, y: 4 * len(x & y) >= 3 * len(x | y)
    want = {(i, j) for i in sets for j in sets if i < j and groups[i] != groups[j] and alike(set(sets[i]), set(sets[j]))}
    tables = spark.createDataFrame(list(groups.items()), "id bigint, component bigint"), spark.createDataFrame(list(sets.items()), "id bigint, items array<bigint>")
    pairs = [tuple(sorted(r)) for r in similar.rare_item_pairs(*tables, Fraction(3, 4), Scratch(spark, "test")).collect()]
    assert want and want <= set(pairs) and len(pairs) == len(set(pairs))
    assert all(groups[a] != groups[b] for a, b in pairs)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(1000, i) for i in range(1001, 1100)] + [(None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(1000, 1100), 1000)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(none).count() == 0
    assert without_repeated_lines(none).count() == 0
    assert repeated_passages(none).count() == 0


def edits_at_most_one(a: list, b: list) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[first + (len(a) == len(b)) :] == b[first + 1 :]


def lines_by_brute_force(rows: list[tuple]) -> dict:
    earlier, out = [], {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            gone = words and any(words == e or (min(len(words), len(e)) >= 8 and edits_at_most_one(words, e)) for e in earlier)
            if words:
                earlier.append(words)
            if not gone:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_lines_equal_brute_force(spark):
    pick, rows = random.Random(1), []
    bases = [prose(i, n) for i, n in enumerate((3, 7, 8, 9, 12, 13, 40))]
    for doc_id in range(60):
        lines = []
        for _ in range(pick.randrange(1, 6)):
            words = list(pick.choice(bases))
            kind, at = pick.randrange(4), pick.randrange(len(words))
            if kind == 1:
                words[at] = pick.choice("xyz")
            elif kind == 2:
                del words[at]
            elif kind == 3:
                words.insert(at, pick.choice("xyz"))
            lines.append((" " * pick.randrange(1, 3)).join(words))
        rows.append((doc_id, "\n".join([*lines, ""]), "x"))
    # The first line has the words of the second in another order; the third is one word from the second.
    rows.append((60, "a b c d e f g h\nb a c d e f g h\nb a c d e f g X", "x"))
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == lines_by_brute_force(rows)


def test_very_long_lines_take_little_longer(spark):
    words = prose(3, 100_000)
    swapped, replaced = list(words), list(words)
    swapped[70_000], swapped[80_000] = words[80_000], words[70_000]
    replaced[500] = "other"
    lines = [" ".join(x) for x in (words, swapped, replaced, words[1:])]
    got = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.lines_removed for r in got] == [0, 0, 1, 1]


def test_odd_rows_of_the_line_operator(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "one line", "x"), (3, "one line", "x"), (4, "one line\nanother", None), (None, "null id", "x"), (5, "null id", "x")]
    got = sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string, places string")).collect()), key=str)
    assert got == [(0, "null id", 0), (1, None, 0), (2, "", 0), (3, "one line", 0), (3, "one line", 0), (4, "another", 1), (5, "", 1)]


def test_every_shared_passage_of_fifty_words_is_found(spark):
    passages = [prose(1000 + i, 51) for i in range(30)]
    rows = []
    for i, passage in enumerate(passages):
        for copy in range(2):
            rows.append((10 * i + copy, " ".join(prose(5000 + 10 * i + copy, 37 + i) + passage + prose(7000 + 10 * i + copy, 45)), "x"))
    clean = [(900 + i, " ".join(prose(9000 + i, 200)), "x") for i in range(20)] + [(990, None, "x"), (991, "short", "x"), (None, rows[0][1], "x")]
    got = repeated_passages(spark.createDataFrame(rows + clean, DOCS)).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    for i in range(30):
        first, second = ([r for r in got if r.doc_id == 10 * i + copy] for copy in range(2))
        assert all(r.kept for r in first) and not any(r.kept for r in second)
        # Paragraphs reaching two words beyond the passage are still similar enough.
        assert all(37 + i - 2 <= r.first_word and r.last_word <= 37 + i + 50 + 2 for r in first)


def test_passages_are_covered_from_the_first_word_to_the_last(spark):
    rows, spans = [], {}
    for i in range(20):
        passage = prose(20_000 + i, 80 + i)
        # The first document has only the first 55 words, the other two share all.
        for copy, part in enumerate((passage[:55], passage, passage)):
            doc_id, before = 10 * i + copy, 20 + 7 * copy + i
            rows.append((doc_id, " ".join(prose(30_000 + doc_id, before) + part + prose(40_000 + doc_id, 60)), "x"))
            spans[doc_id] = set(range(before, before + len(part)))
    got = repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    words = lambda doc_id, *kept: {w for r in got if r.doc_id == doc_id and r.kept in kept for w in range(r.first_word, r.last_word + 1)}
    around = lambda span: set(range(min(span) - 2, max(span) + 3))
    for doc_id, span in spans.items():
        assert span <= words(doc_id, True, False) <= around(span)
        start = min(span)
        gone = [set(), set(range(start, start + 55)), span][doc_id % 10]
        assert gone <= words(doc_id, False) <= (around(gone) if gone else gone)


def test_each_text_is_cut_into_paragraphs_once(spark, monkeypatch):
    cuts = spark.sparkContext.accumulator(0)

    def counted(shingles):
        cuts.add(1)
        return paragraph_starts(shingles)

    monkeypatch.setattr(paragraph_dedup, "paragraph_starts", counted)
    shared = prose(50, 60)
    rows = [(i, " ".join(shared + prose(60_000 + i, 40)), "x") for i in range(7)]
    assert {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, DOCS)).collect()} == set(range(7))
    assert cuts.value == 7


def test_rows_that_repeat_a_document_change_no_passage(spark):
    shared = prose(51, 90)
    rows = [(i, " ".join(prose(70_000 + i, 30) + shared[: 60 + 10 * i] + prose(80_000 + i, 40)), "x") for i in range(4)]
    once, twice = (sorted(map(tuple, repeated_passages(spark.createDataFrame(x, DOCS)).collect())) for x in (rows, rows + rows))
    assert once and once == twice


def test_words_are_hashed_only_where_a_start_reaches():
    words = prose(52, 100)
    every = word_hashes(" ".join(words))
    hashes, at = word_hashes_from([w.encode() for w in words], np.array([40, 3, 45]), 10)
    assert hashes.tolist() == [*every[3:13], *every[40:55]]
    assert at.tolist() == [10, 0, 15]


def test_bands_miss_less_than_one_in_a_hundred_similar_paragraphs():
    pick = np.random.default_rng(8)
    items = lambda n: pick.integers(0, 2**64, (20_000, n), dtype=np.uint64)
    common = items(12)  # of 16 in the union: a similarity of 0.75
    one, other = (band_keys(circulant_minhashes(np.hstack([common, items(2)]), BANDS * ROWS), ROWS) for _ in range(2))
    assert (one != other).all(axis=1).mean() < 0.01


def test_paragraphs_start_at_the_least_hash_of_each_stretch():
    pick = np.random.default_rng(1)
    for length in [*range(60), 500]:
        # Few different hashes give ties, of which the first counts.
        for values in (3, 2**31):
            hashes = [int(x) << 32 for x in pick.integers(0, values, length)]
            places = max(length - PARAGRAPH + SHINGLE, 0)
            size = min(PLACES, places)
            stretches = [range(i, i + size) for i in range(places - size + 1)] if places else []
            expected = sorted({min(s, key=lambda at: (hashes[at], at)) for s in stretches})
            assert paragraph_starts(np.array(hashes, np.uint64)).tolist() == expected
