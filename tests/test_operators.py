"""The general operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from chisel.functions import join_names, parse_date, parse_timestamp, range_label, split_fields, url_host
from chisel.operators import ordering, relational
from chisel.streaming import totals
from tests._compare import assert_same_rows

UTC = dt.timezone.utc


def test_cogroup_keeps_keys_of_either_side(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(2, "x"), (3, "y")], "k int, w string")
    got = relational.cogroup(left, right, ["k"], "v", "w").select("k", F.sort_array("left_values"), "right_values")
    assert_same_rows(got, [(1, ["a", "b"], []), (2, ["c"], ["x"]), (3, [], ["y"])])


def test_joins_and_sets(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, 10), (1, 11), (4, 40)], "k int, n int")
    assert_same_rows(relational.left_join_fill(a, b, "k", {"n": 0}), [(1, "a", 10), (1, "a", 11), (2, "b", 0), (3, None, 0)])
    assert_same_rows(relational.semi_join(a, b, "k"), [(1, "a")])
    assert_same_rows(relational.anti_join(a, b, "k"), [(2, "b"), (3, None)])
    x = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    y = spark.createDataFrame([(2,), (3,)], "v int")
    assert_same_rows(relational.union_all(x, y), [(1,), (1,), (2,), (2,), (3,)])
    assert_same_rows(relational.union_distinct(x, y), [(1,), (2,), (3,)])
    assert_same_rows(relational.intersect(x, y), [(2,)])


def test_conform_turns_bad_values_into_nulls(spark):
    raw = spark.createDataFrame([("1", "x"), ("oops", "y")], "a string, b string")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    assert_same_rows(relational.conform(raw, schema), [(1, "x"), (None, "y")])


def test_flatten_with_positions(spark):
    df = spark.createDataFrame([(1, ["p", "q"]), (2, [])], "id int, xs array<string>")
    assert_same_rows(relational.flatten(df, F.col("xs"), "x", "i").select("id", "i", "x"), [(1, 0, "p"), (1, 1, "q")])


def test_ordering(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n int")
    assert_same_rows(ordering.top_group(df, ["k"], "n", ties=True), [("a", 3), ("b", 3)])
    assert_same_rows(ordering.top_group(df, ["k"], "n", ties=False), [("a", 3)])
    assert [r.k for r in ordering.first_n(df, 2, F.col("n").asc(), F.col("k").asc()).collect()] == ["c", "a"]
    assert_same_rows(ordering.bottom_k(df, "n", 2), [(1, 1), (2, 3)])


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("3,x,2.5", -3, "Ann", None, "HTTP://Example.COM:80/fr/a", "20200716", "2020/09/17_10:30")],
        "line string, age int, name string, surname string, url string, d string, t string",
    )
    row = df.select(
        split_fields(F.col("line"), "a int, b string, c double").alias("f"),
        range_label(F.col("age")).alias("band"),
        join_names(F.col("name"), F.col("surname")).alias("full"),
        url_host(F.col("url")).alias("host"),
        url_host(F.lit("no scheme/fr/")).alias("none"),
        parse_date("d", "yyyyMMdd").alias("day"),
        parse_timestamp("t", "yyyy/MM/dd_HH:mm").alias("ts"),
        parse_date(F.lit("garbage"), "yyyyMMdd").alias("bad"),
    ).first()
    assert (row.f.a, row.f.b, row.f.c) == (3, "x", 2.5)
    assert (row.band, row.full, row.host, row.none) == ("[-10--1]", "Ann", "example.com", None)
    assert row.day == dt.date(2020, 7, 16) and row.ts == dt.datetime(2020, 9, 17, 10, 30) and row.bad is None


def test_window_helpers_work_on_tables_too(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(t0 + dt.timedelta(minutes=m), "s", 1) for m in (0, 20, 50)], "ts timestamp, k string, v int")
    counts = totals.sliding_aggregate(df, "ts", "1 hour", "30 minutes", F.count(F.lit(1)).alias("n"))
    assert_same_rows(counts.select(F.col("w.start"), "n"), [(t0 - dt.timedelta(minutes=30), 2), (t0, 3), (t0 + dt.timedelta(minutes=30), 1)])
    assert totals.sliding_rows(df, "ts", "1 hour", "30 minutes").count() == 6
    tumbling = totals.windowed_totals(df, "ts", "30 minutes", F.sum("v").alias("s"), keys=["k"])
    assert_same_rows(tumbling.select(F.col("w.start"), "k", "s"), [(t0, "s", 2), (t0 + dt.timedelta(minutes=30), "s", 1)])


def test_table_function_sees_few_rows_at_a_time(spark):
    from chisel.operators.udf import apply_table_function

    sizes = lambda batch, _: batch.groupby(batch["id"] * 0)["id"].agg(n="count", total="sum")
    got = apply_table_function(spark.range(0, 5000, 1, 2), sizes, "n long, total long", rows=300).collect()
    assert max(r.n for r in got) == 300
    assert sum(r.n for r in got) == 5000 and sum(r.total for r in got) == sum(range(5000))
