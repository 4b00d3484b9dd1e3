"""Loads and merges: bad rows go to quarantine with a reason, and repeating a load changes nothing."""

from __future__ import annotations

import os

from chisel.jobs.movies import load_views
from chisel.jobs.patches import merge_installs
from chisel.jobs.sensors import load_readings
from chisel.sources.files import read_csv, read_json, read_key_value
from chisel.sources.sinks import TIMESTAMP_FORMAT, write_csv, write_text
from chisel.sources.tables import SCHEMAS, Tables
from tests._compare import assert_same_rows, rows_of


def test_reading_load_is_repeatable(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    first = rows_of(load_readings(spark, t.sensor_readings, table, quarantine))
    second = rows_of(load_readings(spark, t.sensor_readings.orderBy("pm10"), table, quarantine))
    assert first == second
    bad = spark.read.parquet(quarantine)
    assert bad.count() == t.sensor_readings.where("pm10 IS NULL AND temperature IS NULL").count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"no_measurement"}


def test_view_load_quarantines_with_reasons(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    once = rows_of(load_views(spark, t.views, t.movies, table, quarantine))
    twice = rows_of(load_views(spark, t.views, t.movies, table, quarantine))
    assert once == twice
    reasons = {r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons == {"unknown_movie", "ends_before_start"}


def test_install_merge_is_idempotent(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    half = t.patch_installs.where("server_id % 2 = 0")
    merge_installs(spark, half, t.patches, t.servers, table, quarantine)
    once = rows_of(merge_installs(spark, t.patch_installs, t.patches, t.servers, table, quarantine))
    again = rows_of(merge_installs(spark, t.patch_installs, t.patches, t.servers, table, quarantine))
    assert once == again
    held = rows_of(spark.read.parquet(quarantine))
    merge_installs(spark, t.patch_installs, t.patches, t.servers, table, quarantine)
    assert rows_of(spark.read.parquet(quarantine)) == held
    assert max(once.values()) == 1
    reasons = {r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert {"unknown_patch", "applied_before_release"} <= reasons


def test_text_and_csv_round_trips(spark, odd_dir, scratch):
    views = Tables(spark, odd_dir).views
    write_csv(views, os.path.join(scratch, "csv"))
    back = read_csv(spark, os.path.join(scratch, "csv"), schema=SCHEMAS["views"], header=True, timestamp_format=TIMESTAMP_FORMAT)
    assert rows_of(back) == rows_of(views)
    kv = spark.createDataFrame([("a", "x\ty"), ("b", "")], "k string, v string")
    write_text(kv, os.path.join(scratch, "txt"))
    assert_same_rows(read_key_value(spark, os.path.join(scratch, "txt")), [("a", "x\ty"), ("b", "")])
    views.limit(5).write.json(os.path.join(scratch, "json"))
    assert read_json(spark, os.path.join(scratch, "json"), schema=SCHEMAS["views"]).count() == 5

