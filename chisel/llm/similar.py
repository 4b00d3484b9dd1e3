"""Links between sets whose Jaccard similarity reaches a bound, from shared band keys.

All links between colliding sets are found, or ids that they connect, without
comparing every pair of a bucket: members are first compared with their
bucket's smallest id.  Where a bucket still spans several components, its
members are joined on their rarest elements, which any similar pair must share.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.components import components
from chisel.llm.storage import stored
from chisel.workspace import Scratch

# Sets listed under one item that one task compares with those looking them up.
_BLOCK = 2000


def _alike(common: Column, total: Column, similarity: Fraction) -> Column:
    """Whether ``common / (total - common)`` reaches the bound, in whole numbers."""
    return common * similarity.denominator >= (total - common) * similarity.numerator


def verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``pairs (a, b)`` whose full ``sets (id, items)`` are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("items").alias(f"{name}_items"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    return (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .where(_alike(common, F.size("a_items") + F.size("b_items"), similarity))
        .select("a", "b")
    )


def rare_item_pairs(groups: DataFrame, sets: DataFrame, similarity: Fraction, scratch: Scratch) -> DataFrame:
    """Pairs from different components of ``groups (id, component)`` that can be similar.

    With items ordered from the rarest, two sets of that similarity share one of
    each set's first ``n - ceil(similarity * n) + 1`` items, and from their first
    common item on, both still have as many items as they must share.  Sets that
    have only frequent items in common are thus never paired.

    The larger set of a pair looks up the smaller one, which must share more of its
    items than the larger one, so fewer of them are listed.  Long lists are cut into
    blocks, and the members of an item's main component are not held against each other.
    """
    items = groups.join(sets, "id").select("id", "component", F.size("items").alias("n"), F.explode("items").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    least = F.ceil(F.col("n") * F.lit(similarity.numerator) / F.lit(similarity.denominator))
    left = F.col("n") - F.col("place") + 1
    first = scratch.store(
        items.join(counts, "item")
        .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("holders", "item")))
        .where((F.col("place") <= F.col("n") - least + 1) & (F.col("holders") > 1))
        .select("item", "id", "component", "n", left.alias("left"), _alike(left, 2 * F.col("n"), similarity).alias("listed")),
        "first",
    )
    by_component = first.groupBy("item", "component").agg(F.count(F.lit(1)).alias("holders"), F.count_if("listed").alias("listed"))
    lists = (
        by_component.groupBy("item")
        .agg(F.max_by("component", "holders").alias("main"), F.sum("listed").alias("listed"), F.count(F.lit(1)).alias("components"))
        .where("listed > 0 AND components > 1")
        .select("item", "main", F.ceil(F.col("listed") / _BLOCK).cast("int").alias("blocks"))
    )
    in_main = F.col("component") == F.col("main")
    side = lambda x: [F.col("id").alias(x), F.col("component").alias(f"c{x}"), F.col("n").alias(f"n{x}"), F.col("left").alias(f"left_{x}")]
    smaller = first.where("listed").join(lists, "item").select(
        "item",
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
        F.explode(F.when(in_main, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("in_main"),
        *side("a"),
    )
    larger = first.join(lists, "item").select(
        "item", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), in_main.alias("in_main"), *side("b")
    )
    return (
        smaller.join(larger, ["item", "block", "in_main"])
        .where((F.struct("na", "a") < F.struct("nb", "b")) & (F.col("ca") != F.col("cb")))
        .where(_alike(F.least("left_a", "left_b"), F.col("na") + F.col("nb"), similarity))
        .select("a", "b")
        .distinct()
    )


def similar_links(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all similar ids among those sharing a key.

    ``members`` has ``(key, id)``; ``sets_of`` turns a DataFrame of ``id`` into
    ``(id, items)``.  Similar ids end up connected, though not every pair of them
    becomes a row.
    """
    bound = Fraction(similarity).limit_denominator(1000)
    shared = members.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    scratch = Scratch(members.sparkSession, "similar")
    buckets = scratch.store(members.join(shared.select("key", "first"), "key"), "buckets")
    sets = scratch.store(sets_of(buckets.select("id").distinct()), "sets")
    stars = buckets.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(verified(stars, sets, bound), "links")
    labelled = scratch.store(
        buckets.join(components(links), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")),
        "labelled",
    )
    scratch.drop("buckets")
    # A bucket of two was settled by the comparison with its first member.
    split = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high AND n > 2")
    )
    rest = scratch.store(labelled.join(split.select("key"), "key", "left_semi").select("id", "component").distinct(), "rest")
    scratch.drop("labelled")
    further = stored(verified(rare_item_pairs(rest, sets, bound, scratch), sets, bound), "links")
    scratch.drop("first")
    scratch.drop("rest")
    scratch.drop("sets")
    return links.unionByName(further)
