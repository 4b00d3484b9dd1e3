"""Hand-made rows for each threshold boundary and each decision on ambiguous wording."""

from __future__ import annotations

import datetime as dt

import pytest

from chisel.operators.relational import difference, remove_matching
from chisel.operators.sequence import consecutive_runs, increasing_windows
from chisel.plans import movies, patches, places, qa, sensors, text
from chisel.streaming import prices
from tests._compare import assert_same_rows

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
READINGS = "sensor_id string, zone string, ts timestamp, pm10 double, temperature double"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_exceedances_are_strict_and_absent_sensors_stay_absent(spark):
    df = readings(spark, [
        ("s1", "z", START, 50.0, None), ("s1", "z", START, 50.1, None), ("s1", "z", START, 70.0, None),
        ("s2", "z", START, 51.0, None), ("s3", "z", START, 10.0, None), ("s3", "z", START, None, None),
    ])
    assert_same_rows(sensors.pm10_exceedance_counts(df, 50), [("s1", 2), ("s2", 1)])
    assert_same_rows(sensors.frequent_exceeders(df, 50, 2), [("s1", 2)])


def test_extremes_of_negative_values(spark):
    df = readings(spark, [("s", "z", START, -5.0, None), ("s", "z", START, -2.0, None)])
    row = sensors.sensor_pm10_summary(df).first()
    assert (row.min_pm10, row.max_pm10, row.median_pm10, row.stddev_pm10) == (-5.0, -2.0, -3.5, 1.5)
    report = sensors.sensor_extremes_report(df).first().report
    assert report == "max=-2.0_min=-5.0"


def test_temperature_bin_boundary(spark):
    df = readings(spark, [("s", "z", START, None, 30.0), ("s", "z", START, None, 30.1), ("s", "z", START, None, None)])
    assert_same_rows(sensors.temperature_bins(df, 30).select("temperature", "bin"), [(30.0, "normal-temp"), (30.1, "high-temp")])


def test_set_difference_against_removing_matches(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "v int")
    b = spark.createDataFrame([(2,)], "v int")
    assert_same_rows(difference(a, b), [(1,), (3,)])
    assert_same_rows(remove_matching(a, b), [(1,), (1,), (3,)])
    with_nulls = spark.createDataFrame([(None,), (None,), (4,)], "v int")
    assert_same_rows(remove_matching(with_nulls, spark.createDataFrame([(None,)], "v int")), [(4,)])


def test_stop_words_keep_order_case_and_repeats(spark):
    docs = spark.createDataFrame([(1, "The cat the Cat cat"), (2, None), (3, "  the  "), (4, "a\tb\x0bthe")], "doc_id long, text string")
    assert_same_rows(text.remove_stopwords(docs, stopwords=["the"]), [(1, "cat Cat cat"), (2, None), (3, ""), (4, "a b")])


def test_encoding_marks_unknown_words_and_keeps_empty_documents(spark):
    docs = spark.createDataFrame([(1, "b a b c"), (2, None), (3, "   ")], "doc_id long, text string")
    dictionary = spark.createDataFrame([("a", 1), ("b", 2)], "word string, id long")
    assert_same_rows(text.encode_words(docs, dictionary), [(1, [2, 1, 2, None]), (2, []), (3, [])])


def test_vocabulary_ids_are_dense_in_byte_order(spark):
    docs = spark.createDataFrame([(1, "b é A a"), (2, "z Z b")], "doc_id long, text string")
    assert_same_rows(text.vocabulary_ids(docs), [("a", 1), ("b", 2), ("z", 3), ("é", 4)])


def test_question_lists_keep_unanswered_questions_and_orphan_answers(spark):
    # Made-up conversation turns for the test.
    turns = spark.createDataFrame(
        [(1, 0, "user", "q1"), (2, 1, "assistant", "a2"), (2, 1, "assistant", "a2"), (3, 2, "user", "ignored")],
        "conv_id long, turn long, role string, text string",
    )
    assert_same_rows(qa.question_answer_lists(turns), [(1, ["q1"], []), (2, [], ["a2"])])
    assert qa.question_answer_pairs(turns).count() == 0


def test_misleading_share_is_strict(spark):
    views = spark.createDataFrame([(1, m, START, None) for m in (10, 11, 12, 13)], "user_id long, movie_id long, start_ts timestamp, end_ts timestamp")
    catalogue = spark.createDataFrame([(10, "Drama"), (11, "Drama"), (12, "Horror"), (13, None)], "movie_id long, genre string")
    prefs = spark.createDataFrame([(1, "Drama"), (1, "Drama")], "user_id long, genre string")
    assert_same_rows(movies.misleading_profiles(views, catalogue, prefs, 0.4), [(1, 0.5)])
    assert movies.misleading_profiles(views, catalogue, prefs, 0.5).count() == 0


def test_consecutive_runs_overlap(spark):
    df = spark.createDataFrame([("x", m) for m in (1, 2, 3, 4, 6)], "k string, m int")
    assert_same_rows(consecutive_runs(df, ["k"], "m", 3, "start"), [("x", 1), ("x", 2)])


def test_rising_windows_need_exact_steps_and_strict_rise(spark):
    rows = [("s", "z", START + dt.timedelta(seconds=s), v, None) for s, v in ((0, 1.0), (60, 2.0), (120, 3.0), (180, 3.0), (300, 9.0))]
    out = sensors.rising_pm10_windows(readings(spark, rows))
    assert_same_rows(out, [("s", START, 1.0, 2.0, 3.0)])


def test_museum_mean_counts_cities_without_museums(spark):
    pois = spark.createDataFrame(
        [("a", False), ("b", False), ("c", True), ("c", True), ("d", True), ("d", True), ("d", True)],
        "city string, is_museum boolean",
    )
    assert_same_rows(places.museum_rich_cities(pois), [("c", 2), ("d", 3)])


def test_unpatched_months_count_servers_without_installs(spark):
    servers = spark.createDataFrame([(1, "os", "m"), (2, "os", "m")], "server_id long, os string, model string")
    installs = spark.createDataFrame(
        [(2, 10, dt.date(2021, 3, 1)), (2, 11, dt.date(2021, 3, 9)), (2, 12, dt.date(2020, 5, 1))],
        "server_id long, patch_id long, applied date",
    )
    assert_same_rows(patches.unpatched_months(servers, installs, 2021), [(1, 12), (2, 11)])


def test_price_swing_divides_by_the_maximum(spark):
    ticks = spark.createDataFrame([(START, "Q", 100.0), (START + dt.timedelta(seconds=5), "Q", 99.0), (START, "Q", None)], "ts timestamp, stock_id string, price double")
    assert_same_rows(prices.price_swings(ticks, "30 seconds", 0.5), [(START, "Q", 1.0)])


def test_price_anomaly_is_strictly_outside_and_reported_once(spark):
    ranges = spark.createDataFrame([("Q", 10.0, 20.0)], "stock_id string, lo double, hi double")
    ticks = spark.createDataFrame(
        [(START + dt.timedelta(seconds=s), "Q", p) for s, p in ((0, 10.0), (1, 20.0), (2, 21.0), (3, 22.0))]
        + [(START, "NEW", 99.0)],
        "ts timestamp, stock_id string, price double",
    )
    assert_same_rows(prices.price_anomalies(ticks, ranges, "60 seconds"), [(START, "Q")])


@pytest.mark.parametrize("k,expected", [(1, [(1, "b", 3)]), (None, [(1, "b", 3), (2, "a", 1), (3, "c", 1)])])
def test_exceeding_sensor_ranking(spark, k, expected):
    rows = [("a", "z", START, 60.0, None)] + [("b", "z", START + dt.timedelta(days=d), 60.0, None) for d in range(3)]
    rows += [("c", "z", START, 70.0, None), ("c", "z", START, 80.0, None), ("d", "z", START, 40.0, None)]
    assert_same_rows(sensors.top_exceeding_sensors(readings(spark, rows), 50, k), expected)


def test_increasing_windows_cross_bucket_edges(spark):
    start = dt.datetime(2024, 1, 1, 23, 58, tzinfo=UTC)
    rows = [("s", start + dt.timedelta(minutes=i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    out = increasing_windows(df, ["k"], "ts", "v", n=3, step_seconds=60)
    assert_same_rows(out.select("start_ts"), [(start + dt.timedelta(minutes=i),) for i in range(3)])


def test_drawdown_to_a_negative_price_starts_at_the_smallest_positive_one(spark):
    ticks = [(START, "A", 4.0), (START + dt.timedelta(hours=30), "A", 10.0), (START + dt.timedelta(hours=31), "A", -2.0), (START, "B", -3.0), (START, "C", 0.0)]
    got = prices.max_drawdown(spark.createDataFrame(ticks, "ts timestamp, stock_id string, price double"))
    assert_same_rows(got, [("A", 150.0)])


def test_a_known_patch_without_release_date_is_not_unknown(spark):
    day = dt.date(2020, 1, 1)
    batch = spark.createDataFrame([(1, 1, day), (1, 2, day), (2, 1, day)], "server_id bigint, patch_id bigint, applied date")
    known = spark.createDataFrame([(1, None)], "patch_id bigint, released date")
    good, bad = patches.validate_installs(batch, known, spark.createDataFrame([(1,)], "server_id bigint"))
    assert_same_rows(good, [(1, 1, day)])
    assert_same_rows(bad.select("server_id", "patch_id", "reason"), [(1, 2, "unknown_patch"), (2, 1, "unknown_server")])
