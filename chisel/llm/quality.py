"""Document quality from a classifier and the record of the site a document comes from.

A logistic regression on the shape of a text gives each document's own evidence.
Sites form a hierarchy (say, host and section).  A site's rate of good documents
is estimated from the evidence of all its documents and shrunk towards its
parent's rate, the more so the fewer documents it has; the strength of that
shrinkage is estimated from how much sites really differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored

_LISTED = "#*$%&|<>{}[]=\\~^"


def shape_features(text: Column | str) -> Column:
    """Measures of a text that do not depend on its language: letters, marks, case, word lengths, repetition."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> list[float]:
            t = t or ""
            words = t.split()
            n, size = len(words) or 1, len(t) or 1
            times = Counter(words)
            lowered = t.lower()
            return [
                np.log1p(len(words)),
                sum(map(t.count, _LISTED)) / n,
                t.count("!") / n,
                sum(map(t.count, "0123456789")) / size,
                sum(map(str.isupper, words)) / n,
                float(lowered == t),
                len(t) / n / 10,
                sum(a == b for a, b in zip(words, words[1:])) / n,
                len(times) / n**0.8,
                max(times.values(), default=0) / n,
                len(set(zip(words, words[1:]))) / n,
            ]

        return pd.Series([one(t) for t in texts])

    return measure(text)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def site_rates(scores: DataFrame, levels: Sequence[str], evidence: str = "evidence") -> DataFrame:
    """``levels..., rate``: the shrunken rate of good documents of each site at the lowest level.

    ``levels`` goes from the widest to the narrowest.  Documents are summed by
    site on each task before the shuffle, so a site with a third of all documents
    costs no more than others.  A null level is a site of its own.
    """
    totals = scores.groupBy(*levels).agg(F.sum(evidence).alias("good"), F.count(F.lit(1)).cast("double").alias("n"))
    totals = stored(totals, "sites")
    overall = totals.agg(F.sum("good") / F.sum("n")).first()[0]
    rates = None
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        sites = totals.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if rates is None:
            sites = sites.withColumn("parent", F.lit(overall))
        else:
            above = rates.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], F.col("rate").alias("parent"))
            match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            sites = sites.join(above, match).select(*keys, "good", "n", "parent")
        # Method of moments: sites differ by chance (p(1-p)/n) and by the spread of their true rates.
        chance = F.col("parent") * (1 - F.col("parent"))
        found = sites.agg(
            F.sum(F.col("n") * ((F.col("good") / F.col("n") - F.col("parent")) ** 2 - chance / F.col("n"))).alias("spread"),
            F.sum(F.col("n") * chance).alias("scale"),
        ).first()
        share = min(max((found["spread"] or 0.0) / (found["scale"] or 1.0), 1e-4), 0.5)
        strength = 1 / share - 1
        rates = sites.select(*keys, ((F.col("good") + strength * F.col("parent")) / (F.col("n") + strength)).alias("rate"))
    return rates.withColumn("overall", F.lit(overall))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: ``<id_col>, evidence, site_rate, score, kept``.

    ``labels`` has ``<id_col>`` and a 0/1 ``label``; all labelled documents train
    the classifier.  ``score`` is the document's probability of being good after its
    site's rate replaces the overall one as its prior.  Null texts count as empty.
    Without labels of both kinds every document has evidence 1 and is kept.
    """
    plain = docs.select(F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(f"level{i}") for i, c in enumerate(levels)], shape_features(text).alias("shape"))
    shapes = stored(plain, "shapes")
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(label).cast("double")).alias("label"))
    training = stored(shapes.join(known, "id").select(array_to_vector("shape").alias("features"), "label"), "training")
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=25).fit(training)
        scores = model.transform(shapes.withColumn("features", array_to_vector("shape"))).withColumn("evidence", vector_to_array("probability")[1])
    else:
        scores = shapes.withColumn("evidence", F.lit(1.0))
    names = [f"level{i}" for i in range(len(levels))]
    scores = stored(scores.select("id", *names, "evidence"), "evidence")
    rates = site_rates(scores, names).select(*[F.col(n).alias(f"_{n}") for n in names], "rate", "overall")
    score = F.lit(1) / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("rate")) - _logit(F.col("overall")))))
    return (
        scores.join(rates, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
        .select(F.col("id").alias(id_col), "evidence", F.col("rate").alias("site_rate"), score.alias("score"))
        .withColumn("kept", F.col("score") >= threshold)
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that ``quality_scores`` rejects, all columns as they were."""
    rejected = quality_scores(docs, labels, id_col=id_col, **options).where("NOT kept").select(id_col).distinct()
    return docs.join(rejected, id_col, "left_anti").select(*docs.columns)
