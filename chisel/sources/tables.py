"""Declared schemas of the stored tables, and a reader that applies them.

Reading with a declared schema skips inference, fixes the column types the
analyses rely on, and lets Parquet prune columns and push filters.
Timestamps of the project tables are instants (``timestamp``); the order and
line-item tables store local date-times (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sensor_readings": "sensor_id string, zone string, ts timestamp, pm10 double, temperature double",
    "stations": "station_id bigint, name string, longitude double, latitude double",
    "station_status": "station_id bigint, ts timestamp, free_slots int, used_slots int",
    "stock_quotes": "ts timestamp, stock_id string, price double",
    "members": "user_id bigint, name string, surname string, gender string, birth_year int, country string",
    "friendships": "user_a bigint, user_b bigint",
    "movies": "movie_id bigint, title string, genre string, director string, released date",
    "views": "user_id bigint, movie_id bigint, start_ts timestamp, end_ts timestamp",
    "preferences": "user_id bigint, genre string",
    "servers": "server_id bigint, os string, model string",
    "patches": "patch_id bigint, released date, os string, application string, description string",
    "patch_installs": "server_id bigint, patch_id bigint, applied date",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table below ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, d).views``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
