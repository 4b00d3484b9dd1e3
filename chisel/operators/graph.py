"""Connected components of graphs of any shape, hubs and long chains included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.workspace import Scratch


def _towards_least(edges: DataFrame) -> DataFrame:
    """``(high, low)`` edges with each node's larger neighbours, then its smaller ones, moved to its least neighbour.

    Both steps keep who is connected with whom.  A node's least neighbour is an
    ordinary aggregate, combined on each task before the shuffle, and reaches the
    node's edges by a join that adaptive execution can split, so no task has to
    hold the neighbours of a hub.
    """
    pair = lambda high, low: F.struct(high.alias("high"), low.alias("low"))
    high, low, least = F.col("high"), F.col("low"), F.col("least")
    # An edge's lower end may have a still lower neighbour: the higher end is tied to that one.
    below = edges.groupBy(high.alias("low")).agg(F.min("low").alias("least"))
    edges = edges.join(below, "low", "left").select(high, F.coalesce("least", "low").alias("low"))
    # Of a node's lower neighbours, the least is tied to the node and to all the others.
    least_of = edges.groupBy("high").agg(F.min("low").alias("least"))
    tied = edges.join(least_of, "high").select(F.inline(F.array(pair(high, least), pair(low, least))))
    return tied.where("high <> low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id on a link between two different ids; the component is its least id.

    Edges run from a higher to a lower id and are drawn towards the least
    neighbour until each component is a star around its least id.  Chains shrink
    by a factor every round, so a chain of any length takes few rounds, and there
    is no limit on them.  Links with a null end are ignored; repeats and
    direction change nothing.
    """
    scratch = Scratch(links.sparkSession, "components")
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, state, rounds = scratch.store(ends.distinct(), "0"), None, 0
    while True:
        # The edges of two rounds are the same if their number and the sums of their hashes are.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, rounds = now, rounds + 1
        edges = scratch.store(_towards_least(edges), str(rounds))
        scratch.drop(str(rounds - 1))
    stars = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return stars.unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
