"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Every id starts as its own label.  A round first replaces each label by the
    label of that label, which halves the distance left along a chain, then
    takes the smallest label among an id's neighbours.  Labels only fall, so an
    unchanged sum means that none changed.  A hub's neighbours are never brought
    together: minima are combined on each task before the shuffle.  Links with a
    null end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    pair = lambda x, y: F.struct(x.alias("src"), y.alias("dst"))
    edges = stored(
        links.where(a.isNotNull() & b.isNotNull())
        .select(F.inline(F.array(pair(a, b), pair(b, a), pair(a, a), pair(b, b))))
        .distinct(),
        "edges",
    )
    labels = stored(edges.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("component")), "labels")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        target = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = labels.join(target, "component").select(F.col("id").alias("src"), "further")
        labels = stored(
            edges.join(jumped, "src").groupBy(F.col("dst").alias("id")).agg(F.min("further").alias("component")), "labels"
        )
