"""Movie recommendations from what members with similar taste watched.

Members are grouped by taste: a factorisation of who watched what gives every
member a short vector, and the vectors are clustered.  Each group ranks the whole
catalogue by what its members watched, and a member is recommended the first
movies of that ranking that they have not seen.  A member's list is cut from as
many places of the ranking as they have seen movies, plus those wanted, so the
work grows with the views and never with members times movies.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.workspace import Scratch


def taste_groups(seen: DataFrame, groups: int = 20, factors: int = 10, seed: int = 0) -> DataFrame:
    """``user_id, taste`` for every member in the distinct pairs ``seen (user_id, movie_id)``.

    The factorisation wants 32-bit ids, so it knows members and movies by hashes;
    two members who share one get the same taste.
    """
    hashed = seen.select("user_id", F.hash("user_id").alias("user"), F.hash("movie_id").alias("movie"), F.lit(1.0).alias("seen"))
    als = ALS(userCol="user", itemCol="movie", ratingCol="seen", implicitPrefs=True, rank=factors, maxIter=5, seed=seed)
    vectors = als.fit(hashed.select("user", "movie", "seen")).userFactors
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("features", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0))
    vectors = vectors.withColumn("length", length).select(F.col("id").alias("user"), array_to_vector(unit).alias("features"))
    tastes = KMeans(k=groups, seed=seed, maxIter=10).fit(vectors).transform(vectors).select("user", F.col("prediction").alias("taste"))
    return hashed.select("user_id", "user").distinct().join(tastes, "user").select("user_id", "taste")


def group_rankings(seen: DataFrame, tastes: DataFrame, movies: DataFrame, groups: int, prior: float = 20.0) -> DataFrame:
    """``taste, place, movie_id``: all ``movies``, ordered for each group by how many of its members watched them.

    ``prior`` members with the taste of everyone are added to each group, so small
    groups lean on the overall order.
    """
    catalogue = movies.select("movie_id", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("taste"))
    members = seen.select("user_id").distinct().count()
    overall = seen.groupBy("movie_id").agg((F.count(F.lit(1)) * prior / max(members, 1)).alias("expected"))
    own = seen.join(tastes, "user_id").groupBy("taste", "movie_id").agg(F.count(F.lit(1)).alias("watched"))
    score = F.coalesce("watched", F.lit(0)) + F.coalesce("expected", F.lit(0.0))
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "movie_id"))
    scored = catalogue.join(overall, "movie_id", "left").join(own, ["taste", "movie_id"], "left").withColumn("score", score)
    return scored.select("taste", place.alias("place"), "movie_id")


def movie_recommendations(history: DataFrame, movies: DataFrame, k: int = 10, groups: int = 20) -> DataFrame:
    """``user_id, rank, movie_id``: for every member in ``history``, the ``k`` unseen movies they are most likely to watch.

    Only views of ``movies`` count.  A member who has seen nearly all of them gets
    the rest.  Repeated views count once.
    """
    scratch = Scratch(history.sparkSession, "recommendations")
    catalogue = movies.select("movie_id").distinct()
    seen = scratch.store(history.select("user_id", "movie_id").distinct().join(catalogue, "movie_id", "left_semi"), "seen")
    if not seen.limit(1).count():
        return seen.select("user_id", F.lit(0).alias("rank"), "movie_id")
    tastes = scratch.store(taste_groups(seen, groups), "tastes")
    counts = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    longest = counts.agg(F.max("n")).first()[0] + k
    rankings = scratch.store(group_rankings(seen, tastes, catalogue, groups).where(F.col("place") <= longest), "rankings")
    places = tastes.join(counts, "user_id").select("user_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    unseen = places.join(rankings, ["taste", "place"]).join(seen, ["user_id", "movie_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return unseen.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "movie_id")
