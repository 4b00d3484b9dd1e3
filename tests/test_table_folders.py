"""Stored tables that are folders of files, and results that must not depend on how Spark splits them."""

from __future__ import annotations

import pytest

from chisel.jobs import sensors, streams
from chisel.plans.events import event_props
from tests._compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_zone_pm10_daily, "sensor_readings", streams.STREAM_ZONE_PM10_DAILY_SQL),
        (streams.full_stations_stream, "station_status", streams.FULL_STATIONS_STREAM_SQL),
    ],
)
def test_streams_read_folders_whose_files_are_out_of_time_order(spark, sf0001, scratch, job, table, sql):
    for name in {table, "stations"}:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (rows.repartition(6) if name == table else rows).write.parquet(f"{scratch}/{name}.parquet")
    assert_same_rows(job(spark, scratch), duck(sf0001).sql(sql).df())


def test_samples_do_not_depend_on_file_splits(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append((rows_of(sensors.sample_readings(spark, sf001)), rows_of(sensors.sample_n_readings(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]
    assert sum(found[0][1].values()) == 1000


def test_properties_that_are_not_valid_json_have_no_value(spark):
    texts = ['{"k":5}', '{"k":5} x', "{'k':5}", '{"k":5,"a":NaN}', '{"k":5},{"k":6}', "", None, "[]", '{"k":"5x"}']
    rows = event_props(spark.createDataFrame(list(enumerate(texts)), "event_id int, props string")).orderBy("event_id").collect()
    assert [r.k for r in rows] == [5] + [None] * 8


def test_no_temperature_at_all_gives_no_rows(spark, scratch):
    schema = "sensor_id string, zone string, ts timestamp, pm10 double, temperature double"
    spark.createDataFrame([("s", "z", None, 1.0, None)], schema).write.parquet(f"{scratch}/sensor_readings.parquet")
    assert sensors.temperature_bins(spark, scratch).count() == 0
