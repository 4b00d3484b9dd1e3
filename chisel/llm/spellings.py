"""Grouping the spelling variants of words under their commonest form.

A word cut into two disjoint chunks keeps one of them through any single edit,
and the half that was hit, cut in two again, keeps one part as well.  Of two
words, one therefore contributes its chunks, the other the pieces of itself that
could equal them; an edit before a chunk moves it by one place at most.  Words
that agree on all but a quarter are joined, and their edit distance is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored


def _chunk_keys(word: Column, size: Column, longer: int) -> Column:
    """For each quarter of a word of ``size`` characters, a key of the characters outside it.

    ``word`` itself has ``longer`` characters more, all of them in that quarter.
    """
    cuts = [F.lit(0), F.floor(size / 4), F.floor(size / 2), F.floor(size * 3 / 4), size]
    outside = lambda i: (F.substr(word, F.lit(1), cuts[i].cast("int")), F.substr(word, (cuts[i + 1] + longer + 1).cast("int"), size.cast("int")))
    return F.array(*[F.xxhash64(size, F.lit(i), *outside(i)) for i in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two of the distinct ``words (word, n)`` that are one edit apart, both ways round.

    An edit is one character inserted, deleted or replaced.
    """
    word, size = F.col("word"), F.length("word")
    chunks = words.select("word", "n", F.explode(_chunk_keys(word, size, 0)).alias("key"))
    same, one_less = (F.explode(_chunk_keys(word, size - longer, longer)).alias("key") for longer in (0, 1))
    named = [word.alias("other"), F.col("n").alias("other_n")]
    pieces = words.select(*named, same).unionByName(words.select(*named, one_less))
    pairs = (
        chunks.join(pieces, "key")
        .where((F.length("word") < F.length("other")) | (F.col("word") < F.col("other")))
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), word.alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(there, back)))


def spelling_forms(occurrences: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of at least ``min_length`` characters and ``min_count`` rows.

    ``n`` counts a word's rows and ``n_near`` the other such words one edit away.
    Its ``form`` is the commonest of these (the first in code-point order on a
    tie) if that has at least ``ratio`` times as many rows, else null.  ``root``
    is where the chain of forms ends, the word itself if it has none.  Null words
    are ignored.
    """
    counts = occurrences.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = stored(counts.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    common = -best["n"] >= ratio * F.first("n")
    near = stored(
        near_words(words).groupBy("word").agg(
            F.count(F.lit(1)).alias("n_near"), F.when(common, best["word"]).alias("form"), F.when(common, -best["n"]).alias("form_n")
        ),
        "near",
    )
    # A form has several times its word's rows, so chains are short, and each round doubles how far a word sees.
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        seen = stored(roots.join(further, "root", "left"), "roots")
        moved = bool(seen.where("further IS NOT NULL").limit(1).count())
        roots = seen.select("word", F.coalesce("further", "root").alias("root"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
