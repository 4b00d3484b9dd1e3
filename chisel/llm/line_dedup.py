"""Removing lines that equal an earlier line, or differ from one by a single word.

Lines within one edit of each other share a variant with one word left out.  A
variant's keys are sums of its words' hashes, with and without their places, so all
variants of a line take one pass over it; equal keys are joined and the edit
distance checked on the words.
Only lines whose first or last half occurs in another line are given variants,
since one edit leaves one half as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.functions import pieces
from chisel.llm.storage import stored

_HASH_RANGE = 2**40


def _halves(words: Column) -> Column:
    """Keys of a line's beginning and end; lines one edit apart have one in common."""
    size = F.size(words)
    keys = []
    for name, length in (("even", F.floor(size / 2)), ("odd", F.floor((size - 1) / 2))):
        length = length.cast("int")
        keys += [F.xxhash64(F.lit("head"), length, F.slice(words, 1, length)), F.xxhash64(F.lit("tail"), length, F.slice(words, size - length + 1, length))]
    return F.array_distinct(F.array(*keys))


def _with_variants(lines: DataFrame) -> DataFrame:
    """``lines`` with ``form, rest, place`` for the whole line (place -1) and for the line without the word at each place.

    ``form`` ignores the order of the words left, so it also equals that of a line
    where they stand one place further on; ``rest`` tells which word stands where.
    Hashes and their sums are columns of their own: inside the last function they
    would be computed again for every word.
    """
    spread = lambda *values: F.pmod(F.xxhash64(*values), F.lit(_HASH_RANGE))
    hashed = lines.withColumn("hashes", F.transform("words", lambda w, i: F.struct(spread(w).alias("word"), spread(w, i).alias("placed"))))
    sums = F.aggregate(
        "hashes",
        F.struct(F.lit(0).cast("bigint").alias("word"), F.lit(0).cast("bigint").alias("placed")),
        lambda a, b: F.struct((a["word"] + b["word"]).alias("word"), (a["placed"] + b["placed"]).alias("placed")),
    )
    summed = hashed.withColumn("total", sums)
    size, total = F.size("hashes"), F.col("total")
    variant = lambda left, word, placed, place: F.struct(
        F.xxhash64(left, word).alias("form"), F.xxhash64(left, placed).alias("rest"), place.cast("int").alias("place")
    )
    without = lambda h, i: variant(size - 1, total["word"] - h["word"], total["placed"] - h["placed"], i)
    forms = F.concat(F.array(variant(size, total["word"], total["placed"], F.lit(-1))), F.transform("hashes", without))
    return summed.select(*lines.columns, F.inline(forms))


def _without(words: Column, place: Column) -> Column:
    return F.when(place < 0, words).otherwise(F.concat(F.slice(words, F.lit(1), place), F.slice(words, place + 2, F.size(words))))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Keys of the ``lines (key, first, words)`` that have an earlier one within one edit."""
    forms = stored(_with_variants(lines).select("key", "first", "form", "rest", "place"), "variants")
    replaced = forms.where("place >= 0")
    # The same word replaced: all such lines are one edit apart, so each is held against the earliest.
    earliest = replaced.groupBy("rest", "place").agg(F.min("first").alias("before"), F.min_by("key", "first").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = replaced.join(earliest, ["rest", "place"]).where("before < first").select("key", "place", "other", F.col("place").alias("other_place"))
    # A word more or less: each shorter line against the longer ones.
    whole = forms.where("place < 0").select("form", F.col("key").alias("short"), F.col("first").alias("short_first"))
    longer = replaced.join(whole, "form").withColumn("late", F.col("short_first") < F.col("first"))
    pairs = pairs.unionByName(
        longer.select(
            F.when(F.col("late"), F.col("key")).otherwise(F.col("short")).alias("key"),
            F.when(F.col("late"), F.col("place")).otherwise(-1).alias("place"),
            F.when(F.col("late"), F.col("short")).otherwise(F.col("key")).alias("other"),
            F.when(F.col("late"), -1).otherwise(F.col("place")).alias("other_place"),
        )
    )
    other = lines.select(F.col("key").alias("other"), F.col("words").alias("other_words"))
    return (
        pairs.join(lines.select("key", "words"), "key")
        .join(other, "other")
        .where(_without(F.col("words"), F.col("place")) == _without(F.col("other_words"), F.col("other_place")))
        .select("key")
        .distinct()
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """``docs`` with each repeated line removed from ``text``, and ``lines_removed`` added.

    Lines are compared as sequences of words.  A line goes if an earlier line, by
    id and position, has the same words, or if it has at least ``min_words`` words
    and an earlier such line is one inserted, deleted or replaced word away.  Lines
    without words stay.  Rows that agree in id and text are one document and keep
    the same lines; rows without an id come first.  A null text stays null.  A
    column ``lines_removed`` of ``docs`` is replaced.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("digest"))
    split = docs.select(row.alias("row"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    split = split.select(F.struct("row.id", "row.digest", "position").alias("at"), "line")
    keyed = split.where(F.col("line").rlike(r"[^ \t\n\r\f\x0B]")).select("at", pieces("line").alias("words")).select(
        "at", F.struct(F.xxhash64("words").alias("a"), F.hash("words").alias("b")).alias("key"), "words"
    )
    lines = stored(keyed.select("at", "key", F.when(F.size("words") >= min_words, _halves(F.col("words"))).alias("halves")), "lines")
    firsts = stored(lines.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last")), "firsts")

    halves = lines.where("halves IS NOT NULL").select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    candidates = stored(halves.join(shared.select("half"), "half", "left_semi").select("key").distinct().join(firsts, "key"), "candidates")
    texts = stored(
        split.join(candidates.select("key", F.col("first").alias("at")), "at")
        .dropDuplicates(["key"]).select("key", F.col("at").alias("first"), pieces("line").alias("words")),
        "candidate_lines",
    )
    near = stored(_near_repeats(texts), "near")

    repeated = firsts.where("first < last").select("key", "first").join(near, "key", "left_anti")
    surplus = (
        lines.select("at", "key").join(repeated, "key").where("first < at").select("at")
        .unionByName(lines.join(near, "key", "left_semi").select("at"))
    )
    removed = surplus.groupBy(F.struct("at.id", "at.digest").alias("row")).agg(F.collect_set("at.position").alias("places"))
    removed = removed.select(F.col("row.id").alias("_id"), F.col("row.digest").alias("_digest"), "places")
    # Columns of the documents stay in a struct, where no name of theirs can clash.
    whole = docs.select(F.struct(*docs.columns).alias("_row"))
    content = F.col("_row")[text]
    match = (F.xxhash64(content) == F.col("_digest")) & F.col("_row")[id_col].eqNullSafe(F.col("_id"))
    marked = whole.join(removed, match, "left").withColumn("_lines", F.when(F.col("places").isNotNull(), F.split(content, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("places"))
    rest = F.when(F.col("places").isNull(), content).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return marked.select(
        *[(rest if c == text else F.col("_row")[c]).alias(c) for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed"),
    )
