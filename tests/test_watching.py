"""Concurrent views, retention, churn, sensor bias and erasure on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from chisel.jobs.members import erase_members
from chisel.jobs.movies import churn_risk as risk_of_stored_members
from chisel.plans.sensors import sensor_bias
from chisel.plans.watching import churn_risk, member_retention, peak_concurrent_views
from tests._compare import assert_same_rows

VIEWS = "user_id bigint, movie_id bigint, start_ts timestamp, end_ts timestamp"
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
after = lambda minutes: START + dt.timedelta(minutes=minutes)


def test_peaks_equal_a_count_at_every_minute(spark):
    pick = random.Random(3)
    rows = []
    for i in range(300):
        begin = pick.randrange(0, 4000)
        rows.append((i % 40, i, after(begin), after(begin + pick.choice([-5, 0, 1, 60, 120, 300]))))
    # One view lasts for days of which most have no other; some rows are repeated or never end.
    rows += [(1, 1, after(4000), after(12 * 1440))] + rows[:30] + [(2, 2, after(10), None)]
    expected = {}
    distinct = {(r[0], r[1], r[2], r[3]) for r in rows if r[3] is not None and r[3] > r[2]}
    for minute in range(12 * 1440 + 10):
        at = after(minute)
        n = sum(r[2] <= at < r[3] for r in distinct)
        if n and n > expected.get(at.date(), (0, None))[0]:
            expected[at.date()] = (n, at)
    got = peak_concurrent_views(spark.createDataFrame(rows, VIEWS))
    assert_same_rows(got, [(day, n, at) for day, (n, at) in expected.items()])


def test_a_view_that_ends_when_another_starts_does_not_overlap_it(spark):
    rows = [(1, 1, after(-60), after(0)), (1, 2, after(0), after(60)), (1, 3, after(60), after(1440))]
    got = peak_concurrent_views(spark.createDataFrame(rows, VIEWS))
    assert_same_rows(got, [(dt.date(2019, 12, 31), 1, after(-60)), (dt.date(2020, 1, 1), 1, after(0))])


def test_retention_has_a_row_for_idle_months(spark):
    day = lambda month: dt.datetime(2019 + (month - 1) // 12, (month - 1) % 12 + 1, 28, tzinfo=dt.timezone.utc)
    watched = [(1, 11), (1, 11), (1, 14), (2, 11), (3, 14)]
    rows = [(user, 1, day(month), None) for user, month in watched]
    november, february = dt.date(2019, 11, 1), dt.date(2020, 2, 1)
    expected = [(november, 0, 2, 2), (november, 1, 2, 0), (november, 2, 2, 0), (november, 3, 2, 1), (february, 0, 1, 1)]
    assert_same_rows(member_retention(spark.createDataFrame(rows, VIEWS)), expected)


def test_nothing_watched_gives_empty_results(spark):
    none = spark.createDataFrame([], VIEWS)
    assert peak_concurrent_views(none).count() == member_retention(none).count() == churn_risk(none, START).count() == 0


def area_under_curve(rows) -> float:
    ordered = sorted(rows, key=lambda r: r.p_leave)
    left = [i for i, r in enumerate(ordered) if r.has_left]
    stayed = len(ordered) - len(left)
    return (sum(left) - len(left) * (len(left) - 1) / 2) / (len(left) * stayed)


def test_churn_risk_tells_leavers_from_others(spark, sf001):
    rows = risk_of_stored_members(spark, sf001).collect()
    assert len(rows) == len({r.user_id for r in rows}) >= 1000
    assert all(0 <= r.p_leave <= 1 for r in rows)
    assert area_under_curve(rows) > 0.65


def test_later_views_do_not_change_the_risk(spark):
    pick = random.Random(5)
    rows = [(user, 1, after(pick.randrange(-900, 100) * 1440), None) for user in range(60) for _ in range(user % 7 + 1)]
    risk = lambda some: {r.user_id: (round(r.p_leave, 9), r.has_left) for r in churn_risk(spark.createDataFrame(some, VIEWS), START).collect()}
    everything, past = risk(rows), risk([r for r in rows if r[2] < START])
    assert {u: p for u, (p, _) in everything.items()} == {u: p for u, (p, _) in past.items()}
    assert {u for u, (_, left) in everything.items() if not left} == {r[0] for r in rows if r[2] >= START} & set(past)
    assert all(left for _, left in past.values())


def test_risk_without_an_earlier_period_is_even(spark):
    got = churn_risk(spark.createDataFrame([(1, 1, after(-5), None)], VIEWS), START, periods=1).collect()
    assert [(r.user_id, r.has_left, r.p_leave) for r in got] == [(1, True, 0.5)]


def test_bias_equals_medians_without_the_sensor_itself(spark):
    pick = random.Random(7)
    value = lambda: pick.choice([None, 5.0, 10.5, 20.0, 31.5])
    rows = [(f"s{pick.randrange(6)}", pick.choice(["north", "south"]), after(pick.randrange(12 * 1440)), value(), None) for _ in range(400)]
    rows += rows[:50] + [("s0", "alone", after(0), 3.0, None), ("s1", "north", after(0), None, None)]
    days = {}
    for sensor, zone, ts, pm10, _ in set(rows):
        if pm10 is not None:
            days.setdefault((sensor, zone), {}).setdefault(ts.date(), []).append(pm10)
    values = {(s, z, day): median(v) for (s, z), by_day in days.items() for day, v in by_day.items()}
    expected = []
    for sensor, zone in days:
        differences = []
        for day in days[sensor, zone]:
            others = [v for (s, z, d), v in values.items() if s != sensor and z == zone and d == day]
            if others:
                differences.append(values[sensor, zone, day] - median(others))
        expected.append((sensor, zone, len(differences), round(median(differences), 6) if differences else None))
    got = sensor_bias(spark.createDataFrame(rows, "sensor_id string, zone string, ts timestamp, pm10 double, temperature double"))
    assert_same_rows(got, expected)


def test_erasure_leaves_other_rows_as_they_are_and_can_be_repeated(spark, scratch):
    friends = spark.createDataFrame([(1, 2), (2, 1), (3, 4), (3, 4), (None, 4), (None, 1), (1, 1)], "user_a bigint, user_b bigint")
    likes = spark.createDataFrame([(5, "Drama"), (None, None), (5, "Drama")], "user_id bigint, genre string")
    tables = {"friendships": friends, "preferences": likes}
    requests = spark.createDataFrame([(1,), (1,), (99,), (None,)], "user_id bigint")
    for _ in range(2):
        account = erase_members(spark, tables, requests, scratch)
        assert_same_rows(account, [("friendships", 4, 3), ("preferences", 0, 3)])
        assert_same_rows(spark.read.parquet(f"{scratch}/friendships"), [(3, 4), (3, 4), (None, 4)])
    again = {name: spark.read.parquet(f"{scratch}/{name}") for name in tables}
    assert_same_rows(erase_members(spark, again, requests, f"{scratch}/again"), [("friendships", 0, 3), ("preferences", 0, 3)])
