"""Results checked against brute force on small generated rows, and laws that must hold."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from chisel.functions.geo import EARTH_RADIUS_M
from chisel.operators.ordering import number_rows
from chisel.operators.sampling import sample_fraction, sample_n
from chisel.operators.sequence import increasing_windows
from chisel.operators.udf import apply_group_function
from chisel.plans import custom
from chisel.plans.stations import station_distance_pairs
from chisel.sources.tables import Tables
from tests._compare import assert_same_rows, rows_of


def test_dense_numbering_over_many_partitions(spark):
    rnd = random.Random(3)
    keys = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "a int, b int").repartition(13)
    out = number_rows(df, [F.col("a").desc(), F.col("b").asc()], "pos").toPandas()
    expected = sorted(keys, key=lambda r: (-r[0], r[1]))
    got = out.sort_values("pos")
    assert list(got["pos"]) == list(range(1, len(keys) + 1))
    assert list(zip(got["a"], got["b"])) == expected


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lo2) - math.radians(lo1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_station_pairs_match_all_pairs_search(spark):
    rnd = random.Random(9)
    points = []
    for i in range(300):
        # Clusters near a city, the poles and the date line, so that close pairs exist everywhere.
        lat0, lon0 = rnd.choice([(45.07, 7.68), (89.999, 0.0), (-33.9, 179.999), (0.0, -179.9995)])
        points.append((i, f"s{i}", lon0 + rnd.uniform(-0.004, 0.004), max(-90.0, min(90.0, lat0 + rnd.uniform(-0.003, 0.003)))))
    df = spark.createDataFrame(points, "station_id long, name string, longitude double, latitude double")
    expected = []
    for (i, _, lo1, la1), (j, _, lo2, la2) in itertools.combinations(points, 2):
        d = _haversine((la1, lo1), (la2, lo2))
        if d <= 300:
            expected.append((min(i, j), max(i, j), d))
    got = station_distance_pairs(df, 300.0)
    assert len(expected) > 50
    assert_same_rows(got, expected, digits=6)


def test_increasing_windows_match_brute_force(spark):
    rnd = random.Random(1)
    base = dt.datetime(2024, 3, 1, 23, 50, tzinfo=dt.timezone.utc)
    rows = {}
    for k in ("a", "b"):
        for i in range(40):
            if rnd.random() < 0.85:
                rows[(k, i)] = float(rnd.randint(0, 6))
    df = spark.createDataFrame([(k, base + dt.timedelta(minutes=i), v) for (k, i), v in rows.items()], "k string, ts timestamp, v double")
    expected = [
        (k, base + dt.timedelta(minutes=i), rows[(k, i)], rows[(k, i + 1)], rows[(k, i + 2)])
        for (k, i) in rows
        if (k, i + 1) in rows and (k, i + 2) in rows and rows[(k, i)] < rows[(k, i + 1)] < rows[(k, i + 2)]
    ]
    got = increasing_windows(df, ["k"], "ts", "v", 3, 60, bucket_seconds=600)
    assert_same_rows(got, expected)


def test_samples_are_repeatable_sub_bags(spark):
    df = spark.createDataFrame([(i % 700, "x") for i in range(20000)], "v int, s string").repartition(4)
    fixed = df.cache()
    n = sample_n(fixed, 1000, seed=3)
    assert n.count() == 1000
    assert rows_of(n) == rows_of(sample_n(fixed, 1000, seed=3))
    assert not (rows_of(n) - rows_of(fixed))
    f = sample_fraction(fixed, 0.05, seed=4)
    c = f.count()
    assert abs(c - 1000) <= 5 * math.sqrt(20000 * 0.05 * 0.95)
    assert rows_of(f) == rows_of(sample_fraction(fixed, 0.05, seed=4))
    assert sample_n(fixed.limit(10), 1000, seed=1).count() == 10


def test_associative_group_function_equals_whole_group(spark):
    import pandas as pd

    df = spark.createDataFrame([("hot" if i % 3 else f"k{i % 7}", float(i)) for i in range(3000)], "k string, v double")

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [len(pdf)], "s": [pdf.v.sum()], "q": [(pdf.v ** 2).sum()]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        n, s, q = pdf.n.sum(), pdf.s.sum(), pdf.q.sum()
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "n": [n], "var": [q / n - (s / n) ** 2]})

    got = apply_group_function(
        df, ["k"], partial, "k string, n long, var double", merge=merge,
        partial_schema="k string, n long, s double, q double", split_by=F.pmod(F.xxhash64("v"), F.lit(8)),
    )
    expected = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.var_pop("v").alias("var"))
    assert_same_rows(got, expected, digits=6)


def test_sentences_split_whole_texts(spark):
    # Made-up prose for the test.
    docs = spark.createDataFrame([(1, "One. Two!  Three? four"), (2, None), (3, "x" * 50000 + ". End.")], "doc_id long, text string")
    got = custom.document_sentences(docs)
    assert_same_rows(got, [(1, 1, "One."), (1, 2, "Two!"), (1, 3, "Three?"), (1, 4, "four"), (3, 1, "x" * 50000 + "."), (3, 2, "End.")])


def test_zone_percentiles_are_within_rank_tolerance(spark, sf001):
    import numpy as np

    from chisel.jobs.sensors import zone_pm10_percentiles
    from tests._compare import duck

    got = {r.zone: r for r in zone_pm10_percentiles(spark, sf001).collect()}
    values = duck(sf001).sql("SELECT zone, pm10 FROM sensor_readings WHERE pm10 IS NOT NULL").df()
    for zone, group in values.groupby("zone"):
        v = np.sort(group["pm10"].to_numpy())
        n = len(v)
        row = got[zone]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = np.nonzero(v == value)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= 0.01 * n + 1e-9


def test_threshold_filters_split_the_measured_rows(spark, odd_dir):
    from chisel.plans.sensors import readings_above, readings_at_most
    from chisel.sources.tables import Tables

    r = Tables(spark, odd_dir).sensor_readings
    above, at_most = readings_above(r, "temperature", 30.0), readings_at_most(r, "temperature", 30.0)
    assert above.count() + at_most.count() == r.where("temperature IS NOT NULL").count()
    assert above.intersect(at_most).count() == 0


def test_calendar_results_do_not_depend_on_the_session_zone(spark, sf001):
    from chisel.jobs import movies, sensors, streams
    from tests._compare import duck

    con = duck(sf001)
    jobs = [
        (sensors.exceedance_dates, sensors.EXCEEDANCE_DATES_SQL),
        (sensors.daily_max_temperature, sensors.DAILY_MAX_TEMPERATURE_SQL),
        (movies.one_year_hits, movies.ONE_YEAR_HITS_SQL),
        (streams.stream_zone_pm10_daily, streams.STREAM_ZONE_PM10_DAILY_SQL),
    ]
    for job, sql in jobs:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        try:
            df = job(spark, sf001)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert_same_rows(df, con.sql(sql).df())


def test_chunked_index_concatenates_to_the_index(spark, sf001):
    from chisel.jobs.text import _docs
    from chisel.plans.text import inverted_index, inverted_index_chunked

    docs = _docs(spark, sf001)
    chunks = inverted_index_chunked(docs, ids_per_chunk=97)
    assert chunks.where(F.size("doc_ids") > 97).count() == 0
    joined = chunks.groupBy("word").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "doc_ids"))), lambda c: c["doc_ids"])).alias("doc_ids")
    )
    assert_same_rows(joined, inverted_index(docs))


def test_previous_in_order_matches_a_sorted_scan(spark):
    from chisel.operators.sequence import previous_in_order

    rnd = random.Random(11)
    # One hot key with most rows, days with no rows, and ties broken by the second order column.
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 4)}", rnd.choice([0, 1, 3, 4, 9]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, day int, t int, v int")
    got = previous_in_order(df, ["k"], "day", ["day", "t", "v"], "v", "prev").select("k", "day", "t", "v", "prev")
    expected = []
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(ordered):
            expected.append((r[0], r[1], r[2], r[3], ordered[i - 1][3] if i else None))
    assert_same_rows(got, expected)


def test_dense_numbering_without_adaptive_execution(spark):
    keys = [(i * 7919 % 5003, i) for i in range(5003)]
    df = spark.createDataFrame(keys, "a int, b int").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = number_rows(df, [F.col("a").asc(), F.col("b").asc()], "pos").toPandas().sort_values("pos")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert list(got["pos"]) == list(range(1, len(keys) + 1))
    assert list(zip(got["a"], got["b"])) == sorted(keys)


def test_resampling_draws_with_replacement_and_repeats(spark, sf001):
    from chisel.jobs.sensors import resample_readings

    readings = Tables(spark, sf001).sensor_readings
    stored, first = rows_of(readings), rows_of(resample_readings(spark, sf001))
    assert sum(first.values()) == sum(stored.values())
    assert set(first) <= set(stored)
    single = [row for row, n in stored.items() if n == 1]
    missing = sum(row not in first for row in single)
    assert abs(missing - 0.3679 * len(single)) <= 2.5 * len(single) ** 0.5
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert rows_of(resample_readings(spark, sf001)) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
