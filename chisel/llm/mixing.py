"""Sampling documents so that a corpus has wanted shares of sources, languages and topics.

Iterative proportional fitting: the token weight of each combination of
categories is raked to one marginal after the other until all hold.  A
document's chance of being drawn is its combination's factor, scaled so that the
sample has the wanted size; combinations too rare for their share are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.functions import pieces
from chisel.llm.storage import stored

_UNIT = 2**53


def layout(text: Column | str) -> Column:
    """A coarse topic from a text's form: ``table``, ``notice``, ``note``, ``article`` or ``long read``."""
    col = F.col(text) if isinstance(text, str) else text
    return (
        F.when(F.contains(col, F.lit(" | ")), "table")
        .when(F.length(col) < 400, "note")
        .when(F.lower(col).rlike("licen[sc]ed? |copyright|all rights reserved"), "notice")
        .when(F.length(col) < 4000, "article")
        .otherwise("long read")
    )


def source_language_topic() -> dict[str, Column]:
    """The marginals of a table with columns ``source``, ``lang`` and ``text``."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": layout("text")}


def tempered_shares(docs: DataFrame, category: Column, weight: Column, power: float) -> DataFrame:
    """``(value, share)``: each category's share of the weight raised to ``power``, which lifts rare ones below 1."""
    sums = docs.groupBy(F.coalesce(category.cast("string"), F.lit("")).alias("value")).agg(F.sum(weight).alias("w")).where("w > 0")
    return sums.select("value", F.pow("w", F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.001, max_sweeps: int = 100) -> DataFrame:
    """``cells`` with a ``factor`` that brings their ``tokens`` to every target's shares.

    ``cells`` has one column for each key of ``targets`` and ``tokens``.  A target
    is ``(value, share)``; shares are scaled to 1, and categories without a share
    get factor 0.  Sweeps end when each marginal is within ``tolerance`` of its
    share, relatively, or after ``max_sweeps`` where targets contradict each other.
    """
    shares = {}
    for name, target in targets.items():
        total = target.agg(F.sum("share")).first()[0] or 1.0
        shares[name] = stored(target.select(F.col("value").alias(name), (F.col("share") / total).alias("share")), "targets")
    cells = stored(cells.withColumn("factor", F.lit(1.0)), "cells")
    for _ in range(max_sweeps):
        off = F.lit(0.0)
        for name, target in shares.items():
            held = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("factor")).alias("held"))
            change = held.join(target, name, "left").select(
                name, F.when(F.col("held") > 0, F.coalesce("share", F.lit(0.0)) / F.col("held")).otherwise(0.0).alias("change")
            )
            cells = cells.join(change, name).withColumn("factor", F.col("factor") * F.col("change")).drop("change")
        cells = stored(cells, "cells")
        worst = 0.0
        for name, target in shares.items():
            held = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("factor")).alias("held"))
            apart = held.join(target, name).where("share > 0").agg(F.max(F.abs(F.col("held") / F.col("share") - 1))).first()[0]
            worst = max(worst, apart or 0.0)
        if worst <= tolerance:
            break
    return cells


def _scale(factors: DataFrame, size: float, tolerance: float = 0.001, max_steps: int = 100) -> float:
    """What to multiply each ``factor`` by so that chances, at most 1, draw the share ``size`` of all ``tokens``."""
    chance = lambda scale: F.least(F.lit(1.0), F.col("factor") * scale)
    total, scale = factors.agg(F.sum("tokens")).first()[0] or 0.0, 1.0
    for _ in range(max_steps):
        drawn, rest = factors.agg(F.sum(F.col("tokens") * chance(scale)), F.sum(F.when((F.col("factor") > 0) & (chance(scale) < 1), F.col("tokens")))).first()
        if not drawn or abs(drawn / total - size) <= tolerance * size or (not rest and drawn < size * total):
            break
        scale *= size * total / drawn
    return scale


def mixing_probabilities(
    docs: DataFrame,
    categories: Mapping[str, Column],
    targets: Mapping[str, DataFrame] | None = None,
    power: float = 0.9,
    size: float = 0.8,
    id_col: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """``docs`` as a struct ``row`` with its ``tokens``, ``probability`` and whether it is ``kept``.

    ``categories`` names the marginals and gives each one's column; ``targets``
    holds the wanted shares, by default each category's present share raised to
    ``power``.  ``size`` is the share of all tokens to draw.  Combinations that would
    be needed more than once are kept whole, so the nearer ``size`` is to 1, the
    nearer the sample's shares are to those of ``docs``.
    A null category is one of its own, named ``""``.  Documents without
    words weigh nothing and are never drawn.  The draw depends on the seed, the id
    and the text alone, so it repeats however the table is split, and repeated rows
    stay or go together.
    """
    tokens = F.coalesce(F.size(pieces(text)), F.lit(0)).cast("double")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)), F.lit(_UNIT)) / F.lit(float(_UNIT))
    names = {name: f"category{i}" for i, name in enumerate(categories)}
    values = [F.coalesce(column.cast("string"), F.lit("")).alias(names[name]) for name, column in categories.items()]
    keys = list(names.values())
    cells = stored(docs.select(*values, tokens.alias("tokens")).groupBy(*keys).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")
    wanted = {
        names[name]: targets[name] if targets else tempered_shares(cells, F.col(names[name]), F.col("tokens"), power) for name in categories
    }
    factors = rake(cells, wanted)
    chances = factors.select(*keys, F.least(F.lit(1.0), F.col("factor") * _scale(factors, size)).alias("probability"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), *values, tokens.alias("tokens"), draw.alias("draw"))
        .join(chances, keys, "left")
        .select("row", "tokens", F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0).alias("probability"), "draw")
        .select("row", "tokens", "probability", (F.col("draw") < F.col("probability")).alias("kept"))
    )
