"""How members watch over time: load by day, retention by cohort, and the risk that a member leaves.

Views are first reduced to one row per moment, or per member and month, so the
windows below see neither the most watched movie nor the busiest day as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import utc_date
from chisel.workspace import Scratch

_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def peak_concurrent_views(views: DataFrame) -> DataFrame:
    """``day, peak, peak_ts``: the most views running at one moment of each UTC day, and the first such moment.

    A view runs from ``start_ts`` up to, not including, ``end_ts``, on every day that
    it touches.  Repeated rows count once; views without a length are ignored.
    Changes are summed per moment, moments are counted up within their hour, and
    one row per hour carries the views still running into the next.
    """
    scratch = Scratch(views.sparkSession, "concurrent_views")
    change = lambda at, by: F.struct(F.unix_micros(at).alias("at"), F.lit(by).cast("bigint").alias("change"))
    running = views.where(F.col("end_ts") > F.col("start_ts")).distinct()
    changes = running.select(F.inline(F.array(change("start_ts", 1), change("end_ts", -1))))
    changes = scratch.store(changes.groupBy("at").agg(F.sum("change").alias("change")), "changes")
    # Every midnight is a moment of its own: views may run past it, or for days.
    day = lambda at: F.floor(at / F.lit(_DAY))
    days = changes.agg(F.explode(F.sequence(day(F.min("at")), day(F.max("at")))).alias("day"))
    midnights = days.select((F.col("day") * _DAY).alias("at"), F.lit(0).cast("bigint").alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / F.lit(_HOUR)))
    within = moments.withColumn("running", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    hours = within.groupBy("hour").agg(F.sum("change").alias("change"), F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"))
    carried = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    top = F.max(F.struct((F.col("carried") + F.col("top.running")).alias("peak"), F.col("top.before").alias("before")))
    return (
        hours.withColumn("carried", carried)
        .groupBy(F.floor(F.col("hour") / 24).cast("int").alias("day"))
        .agg(top.alias("top"))
        .where("top.peak > 0")
        .select(F.date_from_unix_date("day").alias("day"), "top.peak", F.timestamp_micros(-F.col("top.before")).alias("peak_ts"))
    )


def member_retention(views: DataFrame) -> DataFrame:
    """``cohort_month, months_later, n_members, n_active``: how many who began in a month watch ``months_later`` months on.

    A member begins in the UTC month of their first view.  Each cohort has a row for
    every month up to the latest with a view, also where nobody was active.
    """
    number = F.year("day") * 12 + F.month("day") - 1
    active = views.select("user_id", utc_date("start_ts").alias("day")).select("user_id", number.alias("month")).distinct()
    began = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    counts = began.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    # From here on there is one row for each pair of months.
    counts = Scratch(views.sparkSession, "retention").store(counts, "counts")
    last = counts.agg(F.max("month")).first()[0] or 0
    cohorts = counts.where("month = cohort").select(
        "cohort", F.col("n_active").alias("n_members"), F.explode(F.sequence("cohort", F.lit(last))).alias("month")
    )
    return cohorts.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "n_members",
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
    )


_RECENT_DAYS = (30, 90, 180, 365)


def _habits(views: DataFrame, until: Column) -> DataFrame:
    """``user_id, features``: how long ago, how often and how regularly each member watched before ``until``."""
    age = (F.unix_micros(until) - F.unix_micros("start_ts")) / F.lit(float(_DAY))
    past = views.where(F.col("start_ts") < until).select("user_id", age.alias("age"))
    recent = [F.count(F.when(F.col("age") <= days, 1)).alias(f"within_{days}") for days in _RECENT_DAYS]
    habits = past.groupBy("user_id").agg(F.min("age").alias("last"), F.max("age").alias("first"), F.count(F.lit(1)).alias("views"), *recent)
    # The usual pause between views, and how many of them have passed since the last one.
    pause = (F.col("first") - F.col("last") + 30) / F.col("views")
    habits = habits.withColumn("pause", pause).withColumn("pauses", F.col("last") / F.col("pause"))
    names = [c for c in habits.columns if c != "user_id"]
    logs = habits.select("user_id", *[F.log1p(c).alias(c) for c in names])
    return VectorAssembler(inputCols=names, outputCol="features").transform(logs).select("user_id", "features")


def churn_risk(views: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta = dt.timedelta(days=182), periods: int = 3) -> DataFrame:
    """``user_id, has_left, p_leave`` for every member with a view before ``cutoff``.

    ``p_leave`` is the chance that they watch nothing from then on, by a logistic
    regression on their habits.  It learns from the ``periods`` spans of length
    ``horizon`` before the cutoff: who, having watched before a span, watched nothing in it.
    Views from the cutoff on only tell ``has_left``.  Without any earlier span to
    learn from, every chance is 0.5.
    """
    scratch = Scratch(views.sparkSession, "churn")
    moment = lambda at: F.lit(at).cast("timestamp")
    past = views.where(F.col("start_ts") < moment(cutoff)).select("user_id", "start_ts")

    def judged(begin: dt.datetime, seen: DataFrame) -> DataFrame:
        later = seen.where(F.col("start_ts") >= moment(begin)).select("user_id", F.lit(False).alias("has_left")).distinct()
        return _habits(seen, moment(begin)).join(later, "user_id", "left").withColumn("has_left", F.coalesce("has_left", F.lit(True)))

    examples = None
    for i in range(1, periods + 1):
        begin = cutoff - i * horizon
        span = judged(begin, past.where(F.col("start_ts") < moment(begin + horizon)))
        examples = span if examples is None else examples.unionByName(span)
    examples = scratch.store(examples.select("features", F.col("has_left").cast("double").alias("label")), "examples")
    members = judged(cutoff, views.select("user_id", "start_ts"))
    if not examples.limit(1).count():
        return members.select("user_id", "has_left", F.lit(0.5).alias("p_leave"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(examples)
    return model.transform(members).select("user_id", "has_left", vector_to_array("probability")[1].alias("p_leave"))
