"""Components, as-of lookups, medians around a row, line parsing and recommendations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from chisel.jobs.movies import movie_recommendations as recommended
from chisel.jobs.sensors import load_reading_lines
from chisel.operators.graph import connected_components
from chisel.operators.sequence import latest_at, medians_around
from chisel.plans.recommend import movie_recommendations
from chisel.plans.stations import full_station_alternatives
from chisel.sources.tables import Tables
from tests._compare import assert_same_rows

START = dt.datetime(2024, 5, 6, 20, tzinfo=dt.timezone.utc)
after = lambda seconds: START + dt.timedelta(seconds=seconds)


def components_by_search(links):
    near = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for least in sorted(near):
        todo = [least]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = least
                todo += near[node]
    return found


def chain(n, seed):
    nodes = list(range(n))
    random.Random(seed).shuffle(nodes)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "links",
    [
        chain(5000, 1),
        [(i, i + 1) for i in range(3000)],
        [(700, i) for i in range(1500)] + [(i, i + 1) for i in range(2000, 2040)] + [(2040, 2000)],
        [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (5, 4), (9, 8)],
        [],
    ],
    ids=["shuffled chain", "chain", "hub", "loops and nulls", "empty"],
)
def test_components_of_any_shape(spark, links):
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.id: r.component for r in got} == components_by_search(links)
    assert len(got) == len({r.id for r in got})


def test_latest_report_at_a_moment_looks_back_over_days(spark):
    pick = random.Random(2)
    reports = {(pick.choice("ab"), pick.randrange(0, 400_000)): pick.choice([None, 0, 1, 2]) for _ in range(60)}
    reports[("a", 50)] = 7
    moments = [(pick.choice("abc"), pick.randrange(0, 700_000), i) for i in range(300)] + [("a", 50, 300), ("a", 50, 300)]
    got = latest_at(
        spark.createDataFrame([(k, after(t), i) for k, t, i in moments], "k string, ts timestamp, i int"),
        spark.createDataFrame([(k, after(t), v) for (k, t), v in reports.items()], "k string, ts timestamp, v int"),
        ["k"], "ts", ["v"],
    )
    want = []
    for k, t, i in moments:
        before = [(at, v) for (key, at), v in reports.items() if key == k and at <= t]
        want.append((k, after(t), i, max(before)[1] if before else None, not before))
    assert_same_rows(got.select("k", "ts", "i", "latest.v", F.col("latest").isNull()), want)


def test_medians_leave_out_the_row_itself_and_cross_borders(spark):
    pick = random.Random(8)
    rows = [(pick.choice(["s", "t"]), pick.randrange(0, 40_000, 20), pick.choice([None, 1.0, 2.5, 9.0, 400.0])) for _ in range(3000)]
    rows += [("alone", 0, 5.0), ("s", 14_400, 3.0), ("s", 14_100, 8.0)]  # 14,400 s after the start is midnight
    values = {}
    for k, t, v in rows:
        if v is not None:
            values[k, t] = max(v, values.get((k, t), v))
    want = []
    for (k, t), v in values.items():
        near = [x for (key, at), x in values.items() if key == k and at != t and abs(at - t) <= 300]
        want.append((k, after(t), v, median(near) if near else None))
    df = spark.createDataFrame([(k, after(t), v) for k, t, v in rows], "k string, ts timestamp, v double")
    assert_same_rows(medians_around(df, ["k"], "ts", "v", 300), want)
    assert_same_rows(medians_around(df, ["k"], "ts", "v", 300, bucket_seconds=600), want)


def test_alternatives_equal_looking_at_every_station(spark):
    pick = random.Random(6)
    stations = [(i, f"s{i}", 7.6 + pick.randrange(5) * 0.004, 45.0 + pick.randrange(5) * 0.004) for i in range(25)]
    status = [(pick.randrange(27), after(pick.randrange(0, 200_000, 600)), pick.choice([None, 0, 0, 1, 5]), None) for _ in range(900)]

    def metres(a, b):
        (_, _, x1, y1), (_, _, x2, y2) = a, b
        p, q = math.radians(y1), math.radians(y2)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(x2 - x1) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    free = {}
    for s, t, n, _ in status:
        if n is not None:
            free[s, t] = max(n, free.get((s, t), n))
    want = set()
    for (s, t), n in free.items():
        if n == 0 and s < 25:
            near = []
            for other in stations:
                held = [(at, v) for (k, at), v in free.items() if k == other[0] and at <= t]
                if other[0] != s and held and max(held)[1] > 0 and metres(stations[s], other) <= 1000:
                    near.append((round(metres(stations[s], other), 6), other[0], max(held)[1]))
            want.add((s, t, *((min(near)[1], min(near)[2]) if near else (None, None))))
    got = full_station_alternatives(
        spark.createDataFrame(status + status[:50], "station_id bigint, ts timestamp, free_slots int, used_slots int"),
        spark.createDataFrame(stations, "station_id bigint, name string, longitude double, latitude double"),
    )
    # Equal distances differ in their last digits here, so compare how far the choice is, not which one it is, on ties.
    assert_same_rows(got.select("station_id", "ts", F.col("free_slots").isNull()), [(s, t, n is None) for s, t, _, n in want])
    by_key = {(s, t): a for s, t, a, _ in want}
    for r in got.where("alternative IS NOT NULL").collect():
        best = by_key[r.station_id, r.ts.astimezone(dt.timezone.utc)]
        assert abs(metres(stations[r.station_id], stations[best]) - r.distance_m) < 1e-6


def test_lines_are_parsed_or_set_aside(spark, scratch):
    day = dt.date(2024, 2, 29)
    # Made-up lines, most of them deliberately malformed.
    good = {"s1,2024-02-29,12.5": ("s1", day, 12.5), " S1 ,2024-02-29,-1e1": (" S1 ", day, -10.0), ",2024-02-29,.5": ("", day, 0.5), "x,2024-02-29,7.": ("x", day, 7.0)}
    bad = ["", ",", ",,", "s1", "s1,2024-02-29", "s1,2024-02-29,", "s1,2023-02-29,1", "s1,2024-2-29,1", "s1,24-02-2024,1", "s1,2024-02-29,1,", "a,b,2024-02-29,1",
           "s1,2024-02-29,NaN", "s1,2024-02-29,Infinity", "s1,2024-02-29,1e999", "s1,2024-02-29,1 ", "s1,2024-02-29,0x1p3", "s1,2024-02-29,5d", "s1,2024-02-29,1,5", None]
    lines = spark.createDataFrame([(x,) for x in [*good, *good, *bad]], "value string")
    for _ in range(2):
        table = load_reading_lines(spark, lines, f"{scratch}/table", f"{scratch}/quarantine")
        assert_same_rows(table, [*good.values()] * 2)
        assert_same_rows(spark.read.parquet(f"{scratch}/quarantine"), [(x,) for x in bad])


def test_recommendations_beat_chance_on_held_out_views(spark, sf001):
    t = Tables(spark, sf001)
    known = t.views.join(t.movies, "movie_id", "left_semi").select("user_id", "movie_id").distinct()
    held = (F.col("user_id") + F.col("movie_id")) % 5 == 0
    history, judge = known.where(~held), known.where(held)
    got = recommended(spark, sf001).cache()
    size = t.movies.count()
    seen = history.groupBy("user_id").count()
    assert got.join(history, ["user_id", "movie_id"]).count() == 0
    assert_same_rows(got.groupBy("user_id").agg(F.count("*"), F.count_distinct("movie_id"), F.max("rank")), seen.selectExpr("user_id", *[f"least(10, {size} - count)"] * 3).toPandas())
    chance = judge.join(seen, "user_id").agg(F.sum(F.least(F.lit(1.0), 10 / (size - F.col("count"))))).first()[0]
    assert got.join(judge, ["user_id", "movie_id"]).count() > 1.5 * chance
    assert got.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("m")).select("m").distinct().count() > 20


def test_recommendations_of_a_small_catalogue(spark):
    movies = spark.createDataFrame([(i,) for i in range(6)], "movie_id bigint")
    views = spark.createDataFrame([(1, m) for m in range(6)] + [(2, 0), (2, 0), (2, 77), (3, 1)], "user_id bigint, movie_id bigint")
    got = movie_recommendations(views, movies, k=10, groups=3).toPandas()
    assert got.groupby("user_id").movie_id.apply(sorted).to_dict() == {2: [1, 2, 3, 4, 5], 3: [0, 2, 3, 4, 5]}
    assert sorted(got[got.user_id == 2]["rank"]) == [1, 2, 3, 4, 5]
    assert movie_recommendations(views.limit(0), movies).collect() == []


def test_customer_reach_of_every_span(spark, sf001):
    from chisel.jobs.standins import customer_reach_by_span
    from tests._compare import duck

    exact = duck(sf001).sql("""
        WITH p AS (SELECT DISTINCT p_brand, CAST(date_trunc('month', l_shipdate) AS DATE) AS m, o_custkey AS c FROM lineitem
                   JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
                   WHERE o_custkey IS NOT NULL AND l_shipdate IS NOT NULL AND p_brand IS NOT NULL),
        m AS (SELECT unnest(generate_series((SELECT min(m) FROM p), (SELECT max(m) FROM p), INTERVAL 1 MONTH))::DATE AS m)
        SELECT p_brand, a.m AS first_month, b.m AS last_month, count(DISTINCT c) AS n
        FROM m a JOIN m b ON b.m >= a.m JOIN p ON p.m BETWEEN a.m AND b.m GROUP BY ALL""").df()
    got = customer_reach_by_span(spark, sf001).toPandas()
    for df in (got, exact):
        for c in ("first_month", "last_month"):
            df[c] = df[c].astype("datetime64[ns]")
    both = exact.merge(got, on=["p_brand", "first_month", "last_month"])
    assert len(both) == len(exact) == len(got)
    assert ((both.n_customers - both.n).abs() <= 0.1 * both.n).all()


def test_reach_of_a_brand_with_months_without_purchases(spark):
    from chisel.plans.reach import customers_by_span, daily_customers

    month = lambda m: dt.date(2024, m, 1)
    rows = [("a", dt.date(2024, 1, 31), 1), ("a", dt.date(2024, 1, 31), 1), ("a", dt.date(2024, 3, 1), 2), ("b", dt.date(2024, 2, 5), 1), (None, month(5), 3), ("b", None, 1), ("b", month(5), None)]
    got = customers_by_span(daily_customers(spark.createDataFrame(rows, "brand string, day date, customer bigint")))
    want = [("a", month(1), month(1), 1), ("a", month(1), month(2), 1), ("a", month(1), month(3), 2), ("a", month(2), month(3), 1), ("a", month(3), month(3), 1),
            ("b", month(1), month(2), 1), ("b", month(1), month(3), 1), ("b", month(2), month(2), 1), ("b", month(2), month(3), 1)]
    assert_same_rows(got, want)
