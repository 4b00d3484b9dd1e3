"""Quality rules from the distribution of a text's characters and common words.

Each language's reference is the corpus itself: how often each character class
and each common word occurs in it.  A document whose own histograms lie far from
its language's reference, by Jensen-Shannon distance, is rejected.  Short texts
have no reliable histogram, so the distance does not judge them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
CLASSES = 7  # lower-case, upper-case, other letters, digits, white space, listed symbols, everything else
_TABLE = 0x3000  # code points from here on count as other letters


def _class_table() -> np.ndarray:
    kind = lambda c: 0 if c.islower() else 1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5 if SYMBOLS.match(c) else 6
    return np.array([*(kind(chr(c)) for c in range(_TABLE)), 2], np.uint8)


def class_counts(text: str, table: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(table[np.minimum(points, _TABLE)], minlength=CLASSES)


def repeated_window_words(words: list[str]) -> int:
    """Words lying in a three-word window that occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    total, covered = 0, 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(lines) - len(set(lines))


def js_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """The square root of the Jensen-Shannon divergence in bits, from 0 (alike) to 1."""
    p, q = counts / counts.sum(), reference / reference.sum()
    middle = (p + q) / 2
    entropy = lambda x: -(x[x > 0] * np.log2(x[x > 0])).sum()
    return float(np.sqrt(max(0.0, entropy(middle) - (entropy(p) + entropy(q)) / 2)))


def language_references(docs: DataFrame, lang: str, text: str, min_share: float) -> DataFrame:
    """``(lang, item, n)``: counts of each character class (``"0"`` to ``"6"``) and common word (``" word"``) of a language.

    A common word makes up at least ``min_share`` of its language's words, so
    there are at most ``1 / min_share`` of them.  The item ``" "`` counts all words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _class_table()
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                words: Counter = Counter()
                classes = np.zeros(CLASSES, np.int64)
                for t in texts:
                    words.update(WORD.findall(t.lower()))
                    classes += class_counts(t, table)
                items = [*map(str, range(CLASSES)), " ", *(" " + w for w in words)]
                yield pd.DataFrame({"lang": name, "item": items, "n": [*classes, words.total(), *words.values()]})

    plain = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.col(text).alias("text"))
    counts = stored(plain.mapInPandas(count, "lang string, item string, n bigint").groupBy("lang", "item").agg(F.sum("n").alias("n")), "words")
    totals = counts.where("item = ' '").select("lang", F.col("n").alias("words"))
    return counts.join(F.broadcast(totals), "lang").where((F.length("item") == 1) | (F.col("n") >= F.col("words") * min_share)).drop("words")


def distribution_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_class_distance: float = 0.15,
    max_word_distance: float = 0.35,
    min_words: int = 50,
    min_share: float = 0.002,
) -> DataFrame:
    """One row per document with its counts, its distances from its language, and whether it is kept.

    Returns ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept``.  A
    document fails the base rules with fewer than 50 words, or when more than half
    of its words lie in repeated three-word windows.  Texts under ``min_words``
    words get null distances; for the others the bounds are widened by
    ``1 / sqrt(n_words)``.  A null text has no words; documents without a
    language share one reference.
    """
    found: dict[str, dict[str, int]] = {}
    for row in language_references(docs, lang, text, min_share).collect():
        found.setdefault(row["lang"], {})[row["item"]] = row["n"]

    @F.pandas_udf(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, class_distance double, word_distance double"
    )
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = _class_table()
        references = {}
        for name, items in found.items():
            common = sorted(x[1:] for x in items if len(x) > 1)
            times = np.array([items[" " + w] for w in common] + [0], float)
            times[-1] = items[" "] - times.sum()
            classes = np.array([items[str(i)] for i in range(CLASSES)], float)
            references[name] = classes, {w: i for i, w in enumerate(common)}, times
        for texts, langs in batches:
            rows = []
            for t, name in zip(texts, langs):
                t = t or ""
                words = WORD.findall(t)
                apart = (None, None)
                if words and len(words) >= min_words:
                    classes, index, times = references[name]
                    own = np.bincount([index.get(w, len(index)) for w in WORD.findall(t.lower())], minlength=len(times))
                    apart = js_distance(class_counts(t, table), classes), js_distance(own, times)
                rows.append((len(words), sum(map(len, words)), len(SYMBOLS.findall(t)), repeated_lines(t), repeated_window_words(words), *apart))
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"])

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    noise = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))  # how far chance alone takes a histogram of so many words
    within = lambda name, most: F.coalesce(F.col(name) <= most + noise, F.lit(True))
    near = within("class_distance", max_class_distance) & within("word_distance", max_word_distance)
    return (
        docs.select(F.col(id_col).alias("id"), measure(F.col(text), F.coalesce(F.col(lang), F.lit(""))).alias("m"))
        .select(F.col("id").alias(id_col), "m.*")
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"), "class_distance", "word_distance", (~base_failed & near).alias("kept"),
        )
    )
