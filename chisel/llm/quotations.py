"""Conversations in reply order, with quotations replaced by links to what they quote.

Mail and forum replies repeat earlier messages in lines that start with ``>``,
one mark for each level.  Every quoted line is hashed after normalisation and
looked up among the lines that earlier messages wrote themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored

_MARKS = r"^[ \t>]*>"
_WHITE_SPACE = " \t\n\x0b\f\r"


def quote_level(line: Column) -> Column:
    """The number of quotation marks that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def passage_key(line: Column) -> Column:
    """A hash of a line without its marks, letter case and spacing; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def unquoted(text: Column) -> Column:
    """A text without its quoted lines and the blank lines around the rest."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.btrim(F.array_join(own, "\n"), F.lit(_WHITE_SPACE))


def reply_ordered(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message: ``conv_id, thread, turn, reply_to, n_quoted, n_linked, role, text``.

    ``reply_to`` is the turn that the message answers: of the earlier messages of
    its conversation whose own lines it quotes, the latest at the outermost level
    that has any.  ``thread`` is the first turn of its chain of replies, so sorting
    by conversation, thread and turn gives each chain in reply order.  ``text`` has
    no quotations.  A quoted line links to the first message that wrote it.

    Repeated rows count once.  Rows without conversation or turn are returned
    unlinked; a null text stays null.  Messages sharing a turn share their links.
    """
    rows = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).distinct()
    lines = stored(
        rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
        .select("conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_key(F.col("line")).alias("key"))
        .where("key IS NOT NULL"),
        "lines",
    )
    originals = lines.where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("original"))
    quoted = lines.where("level > 0").join(originals, ["conv_id", "key"], "left").withColumn(
        "original", F.when(F.col("original") < F.col("turn"), F.col("original"))
    )
    nearest = F.max(F.when(F.col("original").isNotNull(), F.struct((-F.col("level")).alias("level"), "original")))
    replies = stored(
        quoted.groupBy("conv_id", "turn").agg(
            nearest["original"].alias("reply_to"), F.count(F.lit(1)).alias("n_quoted"), F.count("original").alias("n_linked")
        ),
        "replies",
    )
    # Each round doubles how far back a message sees, so long chains take few rounds.
    back = replies.where("reply_to IS NOT NULL").select("conv_id", "turn", F.col("reply_to").alias("thread"))
    moved = None
    while moved != 0:
        further = back.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        back = stored(
            back.join(further, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", F.coalesce("further", "thread").alias("thread"), F.col("further").isNotNull().alias("moved")
            ),
            "threads",
        )
        moved = back.where("moved").limit(1).count()
        back = back.drop("moved")
    return (
        rows.join(replies, ["conv_id", "turn"], "left")
        .join(back, ["conv_id", "turn"], "left")
        .select(
            "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
            F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"), "role",
            unquoted(F.col("text")).alias("text"),
        )
    )
