"""Streams read a table in several files and several runs, and must end where one batch read ends.

Each test splits a stored table, in its stored row order, into parts written
one at a time to a fresh folder; the stream reads one file per micro-batch,
stops half way, and is restarted on the same checkpoint.
"""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from chisel.sources.tables import SCHEMAS, Tables
from chisel.streaming import prices, stations, totals
from chisel.streaming.runner import file_stream, finish, read_changelog, write_append, write_changelog
from chisel.jobs.streams import STATION_REPORT_COUNTS_SQL, STREAM_ZONE_PM10_DAILY_SQL, transform_batches
from tests._compare import assert_same_rows, duck, rows_of


def _write_parts(source: str, folder: str, parts: int, first: int, last: int) -> None:
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def _replay(spark, scratch, table_dir, name, build, start, read, parts=4):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_parts(os.path.join(table_dir, f"{name}.parquet"), src, parts, 0, parts // 2)
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    stream = lambda: build(file_stream(spark, src, SCHEMAS[name], max_files_per_trigger=1))
    finish(start(stream(), out, chk))
    _write_parts(os.path.join(table_dir, f"{name}.parquet"), src, parts, parts // 2, parts)
    finish(start(stream(), out, chk))
    finish(start(stream(), out, chk))  # a run with nothing new changes nothing
    return read(out)


def test_zone_daily_totals_survive_restart_and_late_rows(spark, sf001, scratch):
    got = _replay(
        spark, scratch, sf001, "sensor_readings", lambda s: totals.zone_pm10_daily(s, "3 days"), write_changelog,
        lambda out: read_changelog(spark, out, ["window_start", "zone"], "window_start timestamp, zone string, n bigint, mean_pm10 double, max_pm10 double"),
    )
    assert_same_rows(got, duck(sf001).sql(STREAM_ZONE_PM10_DAILY_SQL).df())


def test_sliding_report_counts_survive_restart(spark, sf001, scratch):
    got = _replay(
        spark, scratch, sf001, "station_status", stations.report_counts, write_changelog,
        lambda out: read_changelog(spark, out, ["window_start"], "window_start timestamp, window_end timestamp, n bigint"),
    )
    assert_same_rows(got, duck(sf001).sql(STATION_REPORT_COUNTS_SQL).df())


def test_last_price_over_many_batches(spark, sf001, scratch):
    got = _replay(
        spark, scratch, sf001, "stock_quotes", prices.hourly_last_prices, write_changelog,
        lambda out: prices.last_prices(read_changelog(spark, out, ["stock_id", "hour"], prices.HOURLY_PRICE_SCHEMA)), parts=6,
    )
    from chisel.jobs.streams import LAST_PRICE_STATE_SQL

    assert_same_rows(got, duck(sf001).sql(LAST_PRICE_STATE_SQL).df())


def test_full_station_alerts_have_no_duplicates_after_restart(spark, sf001, scratch):
    static = Tables(spark, sf001).stations
    got = _replay(
        spark, scratch, sf001, "station_status", lambda s: stations.full_station_alerts(s, static), write_append,
        lambda out: spark.read.schema("ts timestamp, station_id bigint, name string").parquet(out),
    )
    from chisel.jobs.streams import FULL_STATIONS_STREAM_SQL

    assert_same_rows(got, duck(sf001).sql(FULL_STATIONS_STREAM_SQL).df())


def test_quote_ingest_gives_the_same_table_after_restart(spark, sf001, scratch):
    got = _replay(
        spark, scratch, sf001, "stock_quotes", prices.quotes_to_keep,
        lambda s, out, chk: write_append(s, out, chk, partition_by=["day"]),
        lambda out: spark.read.schema("ts timestamp, stock_id string, price double, day date").parquet(out),
    )
    from chisel.jobs.streams import QUOTE_INGEST_STREAM_SQL

    assert_same_rows(got, duck(sf001).sql(QUOTE_INGEST_STREAM_SQL).df())


@pytest.mark.parametrize("parts", [3])
def test_running_word_count_over_batches(spark, sf001, scratch, parts):
    got = _replay(
        spark, scratch, sf001, "documents", totals.running_word_count, write_changelog,
        lambda out: read_changelog(spark, out, ["word"], "word string, n bigint"), parts=parts,
    )
    from chisel.jobs.streams import STREAMING_WORD_COUNT_SQL

    assert_same_rows(got, duck(sf001).sql(STREAMING_WORD_COUNT_SQL).df())


def test_a_stream_job_resumes_on_its_folder(spark, sf001, scratch):
    from chisel.jobs import streams

    base = os.path.join(scratch, "anomalies")
    first = rows_of(streams.price_anomalies(spark, sf001, base=base))
    again = rows_of(streams.price_anomalies(spark, sf001, base=base))
    assert first == again and sum(first.values()) > 0


def test_text_lines_stream_counts_words_per_window(spark, scratch):
    from chisel.streaming.totals import windowed_word_count

    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    # Made-up lines for the test.
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("2024-01-01T00:00:01Z|the cat\n2024-01-01T00:00:02Z|The dog\n2024-01-01T00:00:12Z|cat\n")
    stream = file_stream(spark, src, "ts timestamp, text string", fmt="csv", sep="|")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    finish(write_changelog(windowed_word_count(stream, "ts"), out, chk))
    got = read_changelog(spark, out, ["window_start", "word"], "window_start timestamp, word string, n bigint")
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert_same_rows(got, [(t0, "the", 2), (t0, "cat", 1), (t0, "dog", 1), (t0 + dt.timedelta(seconds=10), "cat", 1)])


def test_price_ranges_of_batches_cover_all_ticks(spark, sf001):
    from pyspark.sql import functions as F

    totals_of = lambda df: df.agg(F.sum("n_ticks"), F.min("min_price"), F.max("max_price")).first()
    ticks = Tables(spark, sf001).stock_quotes
    assert totals_of(transform_batches(spark, sf001)) == ticks.agg(F.count(F.lit(1)), F.min("price"), F.max("price")).first()


@pytest.mark.parametrize("parts", [2, 12])
def test_full_spells_over_many_batches(spark, sf001, scratch, parts):
    from chisel.jobs.streams import STATION_FULL_SPELLS_SQL

    got = _replay(
        spark, scratch, sf001, "station_status", stations.daily_full_spells, write_changelog,
        lambda out: stations.full_spells(read_changelog(spark, out, ["station_id", "day", "start_us"], stations.DAILY_SPELL_SCHEMA)), parts=parts,
    )
    assert_same_rows(got, duck(sf001).sql(STATION_FULL_SPELLS_SQL).df())


def test_late_reports_join_and_split_spells(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 5, 6, 23, 50, tzinfo=dt.timezone.utc)
    at = lambda minutes: t0 + dt.timedelta(minutes=minutes)
    # Made-up reports of one station in order of arrival; midnight is ten minutes after the start.
    batches = [[(0, 0), (4, 0), (12, 0)], [(2, 3), (14, None), (16, 0)], [(2, 0), (10, 5), (9, 0)], [(40, 0), (41, 1)], [(39, 2), (60, 0)]]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for i, rows in enumerate(batches):
        part = spark.createDataFrame([(7, at(m), f, 1) for m, f in rows], SCHEMAS["station_status"]).toArrow()
        pq.write_table(part, os.path.join(src, f"part-{i}.parquet"))
        stream = file_stream(spark, src, SCHEMAS["station_status"], max_files_per_trigger=1)
        finish(write_changelog(stations.daily_full_spells(stream), f"{scratch}/out", f"{scratch}/chk"))
        spells = stations.full_spells(read_changelog(spark, f"{scratch}/out", ["station_id", "day", "start_us"], stations.DAILY_SPELL_SCHEMA))
        want = {
            0: [(7, at(0), None, 3)],
            1: [(7, at(0), at(2), 1), (7, at(4), None, 3)],
            2: [(7, at(0), at(2), 1), (7, at(4), at(10), 2), (7, at(12), None, 2)],
            3: [(7, at(0), at(2), 1), (7, at(4), at(10), 2), (7, at(12), at(41), 3)],
            4: [(7, at(0), at(2), 1), (7, at(4), at(10), 2), (7, at(12), at(39), 2), (7, at(40), at(41), 1), (7, at(60), None, 1)],
        }
        assert_same_rows(spells, want[i])


def test_unrelieved_reports_over_many_batches(spark, sf001, scratch):
    from chisel.jobs.streams import UNRELIEVED_FULL_STATIONS_SQL

    got = _replay(
        spark, scratch, sf001, "station_status", stations.unrelieved_full_reports, write_changelog,
        lambda out: read_changelog(spark, out, ["station_id", "ts"], "station_id bigint, ts timestamp"), parts=6,
    )
    assert_same_rows(got, duck(sf001).sql(UNRELIEVED_FULL_STATIONS_SQL).df())


def test_relief_counts_up_to_the_last_second_and_from_late_reports(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 5, 6, 10, 30, tzinfo=dt.timezone.utc)
    at = lambda seconds: t0 + dt.timedelta(seconds=seconds)
    # Made-up reports in order of arrival: station 1 is relieved after exactly an hour, 2 a second later, 3 by a late report.
    batches = [[(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (4, 0, 2)], [(1, 3600, 5), (2, 3601, 5), (3, 3700, 0), (9, 4400, None)], [(3, 3590, 1), (9, 4500, 1)], [(9, 4501, 1)], [(9, 9000, None)]]
    want = {2: [], 3: [(2, at(0))], 4: [(2, at(0)), (3, at(3700))]}
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for i, rows in enumerate(batches):
        part = spark.createDataFrame([(s, at(t), f, 1) for s, t, f in rows], SCHEMAS["station_status"]).toArrow()
        pq.write_table(part, os.path.join(src, f"part-{i}.parquet"))
        finish(write_changelog(stations.unrelieved_full_reports(file_stream(spark, src, SCHEMAS["station_status"], max_files_per_trigger=1)), f"{scratch}/out", f"{scratch}/chk"))
        if i in want:
            assert_same_rows(read_changelog(spark, f"{scratch}/out", ["station_id", "ts"], "station_id bigint, ts timestamp"), want[i])


def test_compaction_is_invisible_to_readers(spark, scratch):
    from chisel.streaming.compaction import BatchTable

    rows = lambda a, b: [(i,) for i in range(a, b)]
    batch = lambda i: spark.createDataFrame(rows(100 * i, 100 * i + 100), "x bigint")
    table = BatchTable(spark, f"{scratch}/table", "x bigint", keep_seconds=3600)
    assert table.read().count() == 0
    for i in range(5):
        table.append(batch(i), i)
    before = table.read()
    table.compact()
    assert len(table.live()) == 1 and len(os.listdir(f"{scratch}/table")) == 6
    assert_same_rows(before, rows(0, 500))  # planned before the merge, read after it
    assert_same_rows(table.read(), rows(0, 500))
    table.append(batch(3), 3)  # a batch replayed after it was merged
    table.append(batch(5), 5)
    # A merge that stopped before its end leaves a folder without a mark.
    os.makedirs(f"{scratch}/table/000000000000-000000000005")
    assert_same_rows(table.read(), rows(0, 600))
    again = BatchTable(spark, f"{scratch}/table", "x bigint", keep_seconds=0)
    again.compact()
    again.append(batch(6), 6)
    again.compact()
    assert_same_rows(again.read(), rows(0, 700))
    assert list(again.live()) == ["000000000000-000000000006"]
    # What this run made and replaced is gone; folders of the earlier run stay, unread.
    singles = [f"{i:012d}-{i:012d}" for i in range(6)]
    assert sorted(os.listdir(f"{scratch}/table")) == sorted([*singles, "000000000000-000000000004", "000000000000-000000000006"])


def test_full_files_are_not_merged_again(spark, scratch):
    from chisel.streaming.compaction import BatchTable

    table = BatchTable(spark, f"{scratch}/table", "x bigint", file_bytes=3000, keep_seconds=0)
    for i, size in enumerate([10, 10, 5000, 10, 10, 10]):
        table.append(spark.range(size).toDF("x").coalesce(1), i)
    table.compact()
    assert [f[-1] for f in table.live()] == ["1", "2", "5"]
    table.compact()
    assert [f[-1] for f in table.live()] == ["1", "2", "5"]
    assert table.read().count() == 5050


def test_compacted_stream_resumes(spark, sf0001, scratch):
    from chisel.jobs.streams import compacted_reports

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    source = os.path.join(sf0001, "station_status.parquet")
    _write_parts(source, src, 7, 0, 4)
    compacted_reports(spark, src, f"{scratch}/base", every=2, keep_seconds=0)
    _write_parts(source, src, 7, 4, 7)
    got = compacted_reports(spark, src, f"{scratch}/base", every=2, keep_seconds=0)
    assert_same_rows(got, Tables(spark, sf0001).station_status)
