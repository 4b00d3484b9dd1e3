"""Streaming jobs: each reads its table's folder as a file stream and runs until the input is used up.

Every job keeps its checkpoint and output below ``base``, a fresh folder
under the shared checkpoint folder unless the caller names one, and returns
the final content of its output table, read back as a static DataFrame.
Calling a job again with the same ``base`` resumes from its checkpoint and
processes only files that arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.functions import utc_date
from chisel.sources.tables import SCHEMAS, Tables
from chisel.streaming import combine, prices, stations, totals
from chisel.streaming.compaction import BatchTable
from chisel.streaming.runner import file_stream, finish, read_changelog, write_append, write_batches, write_changelog
from chisel.workspace import fresh_dir, is_folder, path_exists

# First instant of the quote stream; earlier ticks form the price history.
QUOTE_CUTOFF = dt.datetime(2024, 6, 6, tzinfo=dt.timezone.utc)

# Watermark delays: the lateness each source is known to have (readings 3 days,
# station reports 15 minutes, ticks 10 minutes), with a margin, since a
# watermark trails the newest time of the previous micro-batch.
ZONE_LATENESS = "4 days"
STATION_LATENESS = "20 minutes"
QUOTE_LATENESS = "15 minutes"


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a stream, be it one file or a folder of files.

    A backlog is one micro-batch: cut into several, its watermark would drop rows
    of files that come out of time order.
    """
    table = f"{tables_dir}/{name}.parquet"
    if is_folder(spark, table):
        return file_stream(spark, table, SCHEMAS[name])
    return file_stream(spark, tables_dir, SCHEMAS[name], glob=f"{name}.parquet")


def _base(spark: SparkSession, label: str, base: str | None) -> str:
    return base or fresh_dir(spark, "streams", label)


def _changelog_job(
    spark: SparkSession, label: str, stream: DataFrame, keys: list[str], schema: str, base: str | None = None
) -> DataFrame:
    base = _base(spark, label, base)
    finish(write_changelog(stream, f"{base}/out", f"{base}/checkpoint"))
    return read_changelog(spark, f"{base}/out", keys, schema)


def stream_zone_pm10_daily(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Daily PM10 count, mean and maximum per zone, readings up to three days late included."""
    stream = totals.zone_pm10_daily(_stream(spark, tables_dir, "sensor_readings"), ZONE_LATENESS)
    return _changelog_job(
        spark, "zone_pm10_daily", stream, ["window_start", "zone"],
        "window_start timestamp, zone string, n bigint, mean_pm10 double, max_pm10 double", base
    )


STREAM_ZONE_PM10_DAILY_SQL = """
SELECT CAST(CAST(timezone('UTC', ts) AS DATE) AS TIMESTAMP) AS window_start, zone, count(*) AS n,
       avg(pm10) AS mean_pm10, max(pm10) AS max_pm10
FROM sensor_readings WHERE pm10 IS NOT NULL GROUP BY 1, 2
"""


def full_stations_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Alerts for reports with no free slot, with the station name."""
    base = _base(spark, "full_stations", base)
    alerts = stations.full_station_alerts(_stream(spark, tables_dir, "station_status"), Tables(spark, tables_dir).stations)
    finish(write_append(alerts, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("ts timestamp, station_id bigint, name string").parquet(f"{base}/out")


FULL_STATIONS_STREAM_SQL = """
SELECT s.ts, s.station_id, t.name FROM station_status s JOIN stations t ON t.station_id = s.station_id
WHERE s.free_slots = 0
"""


def station_full_spells(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Spells in which a station had no free slot, with start, end and number of reports."""
    stream = stations.daily_full_spells(_stream(spark, tables_dir, "station_status"))
    keys = ["station_id", "day", "start_us"]
    return stations.full_spells(_changelog_job(spark, "station_full_spells", stream, keys, stations.DAILY_SPELL_SCHEMA, base))


STATION_FULL_SPELLS_SQL = """
WITH r AS (SELECT station_id, ts, max(free_slots) AS free FROM station_status WHERE free_slots IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, count(*) FILTER (WHERE free > 0) OVER (PARTITION BY station_id ORDER BY ts) AS spell, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS next_ts FROM r)
SELECT station_id, min(ts) AS start_ts, arg_max(next_ts, ts) FILTER (WHERE next_ts IS NOT NULL AND ts = last_ts) AS end_ts, count(*) AS n_reports
FROM (SELECT *, max(ts) OVER (PARTITION BY station_id, spell) AS last_ts FROM n WHERE free = 0) GROUP BY station_id, spell
"""


def unrelieved_full_stations(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Moments at which a station was full and had no free slot within the following hour."""
    base = _base(spark, "unrelieved_full_stations", base)
    moments = stations.unrelieved_full_reports(_stream(spark, tables_dir, "station_status"))
    finish(write_changelog(moments, f"{base}/out", f"{base}/checkpoint"))
    return read_changelog(spark, f"{base}/out", ["station_id", "ts"], "station_id bigint, ts timestamp")


UNRELIEVED_FULL_STATIONS_SQL = """
SELECT DISTINCT f.station_id, f.ts FROM station_status f
WHERE f.free_slots = 0 AND f.ts < (SELECT max(ts) FROM station_status) - INTERVAL 75 MINUTES
  AND NOT EXISTS (SELECT 1 FROM station_status r WHERE r.station_id = f.station_id AND r.free_slots > 0
                  AND r.ts >= f.ts AND r.ts <= f.ts + INTERVAL 1 HOUR)
"""


def compacted_reports(spark: SparkSession, folder: str, base: str | None = None, every: int = 4, keep_seconds: float = 86_400) -> DataFrame:
    """Append the station reports arriving in ``folder`` to one table, file by file, merging its small files every few batches."""
    base = _base(spark, "compacted_reports", base)
    table = BatchTable(spark, f"{base}/table", SCHEMAS["station_status"], keep_seconds=keep_seconds)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        if batch_id % every == every - 1:
            table.compact()

    stream = file_stream(spark, folder, SCHEMAS["station_status"], max_files_per_trigger=1)
    finish(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(add).trigger(availableNow=True).start())
    table.compact()
    return table.read()


_QUARTER_STARTS = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 900000000) * 900000000 AS BIGINT) - k * 900000000) AS window_start, *
FROM station_status, range(4) r(k)
"""


def station_report_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Reports per one-hour window sliding every 15 minutes."""
    stream = stations.report_counts(_stream(spark, tables_dir, "station_status"), lateness=STATION_LATENESS)
    return _changelog_job(
        spark, "station_report_counts", stream, ["window_start"],
        "window_start timestamp, window_end timestamp, n bigint", base
    )


STATION_REPORT_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n FROM ({_QUARTER_STARTS}) GROUP BY 1
"""


def station_occupancy_sliding(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Per station: reports, mean and least free slots per sliding hour."""
    stream = stations.occupancy_sliding(_stream(spark, tables_dir, "station_status"), lateness=STATION_LATENESS)
    return _changelog_job(
        spark, "station_occupancy_sliding", stream, ["window_start", "station_id"],
        "window_start timestamp, station_id bigint, n bigint, mean_free double, min_free int", base
    )


STATION_OCCUPANCY_SLIDING_SQL = f"""
SELECT window_start, station_id, count(*) AS n, avg(free_slots) AS mean_free, min(free_slots) AS min_free
FROM ({_QUARTER_STARTS}) GROUP BY 1, 2
"""


def price_swings(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stocks varying by more than 0.5 % within a 30-second window."""
    stream = prices.price_swings(_stream(spark, tables_dir, "stock_quotes"), "30 seconds", 0.5, QUOTE_LATENESS)
    return _changelog_job(
        spark, "price_swings", stream, ["window_start", "stock_id"],
        "window_start timestamp, stock_id string, variation_pct double", base
    )


PRICE_SWINGS_SQL = """
SELECT window_start, stock_id, variation_pct FROM (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 30000000) * 30000000 AS BIGINT)) AS window_start, stock_id,
         (max(price) - min(price)) / max(price) * 100 AS variation_pct
  FROM stock_quotes WHERE price IS NOT NULL GROUP BY 1, 2) WHERE variation_pct > 0.5
"""


def price_anomalies(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stocks priced outside their range before 2024-06-06, once per minute from then on."""
    base = _base(spark, "price_anomalies", base)
    quotes = Tables(spark, tables_dir).stock_quotes
    # The history is summarised once into a table, kept for restarts; the stream joins that table.
    if not path_exists(spark, f"{base}/ranges/_SUCCESS"):
        prices.price_ranges(quotes.where(F.col("ts") < F.lit(QUOTE_CUTOFF))).write.mode("overwrite").parquet(f"{base}/ranges")
    ranges = spark.read.schema("stock_id string, lo double, hi double").parquet(f"{base}/ranges")
    ticks = _stream(spark, tables_dir, "stock_quotes").where(F.col("ts") >= F.lit(QUOTE_CUTOFF))
    finish(write_changelog(prices.price_anomalies(ticks, ranges, "60 seconds", QUOTE_LATENESS), f"{base}/out", f"{base}/checkpoint"))
    return read_changelog(spark, f"{base}/out", ["window_start", "stock_id"], "window_start timestamp, stock_id string")


PRICE_ANOMALIES_SQL = """
WITH r AS (SELECT stock_id, min(price) AS lo, max(price) AS hi FROM stock_quotes
           WHERE ts < TIMESTAMPTZ '2024-06-06 00:00:00+00' AND price IS NOT NULL GROUP BY 1)
SELECT DISTINCT make_timestamp(CAST(floor(epoch_us(q.ts) / 60000000) * 60000000 AS BIGINT)) AS window_start, q.stock_id
FROM stock_quotes q JOIN r ON r.stock_id = q.stock_id
WHERE q.ts >= TIMESTAMPTZ '2024-06-06 00:00:00+00' AND (q.price < r.lo OR q.price > r.hi)
"""


def running_tick_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Ticks, priced ticks and price sum per stock since the start."""
    stream = prices.running_tick_counts(_stream(spark, tables_dir, "stock_quotes"))
    return _changelog_job(
        spark, "running_tick_counts", stream, ["stock_id"],
        "stock_id string, n_ticks bigint, n_priced bigint, total_price double", base
    )


RUNNING_TICK_COUNTS_SQL = """
SELECT stock_id, count(*) AS n_ticks, count(price) AS n_priced, coalesce(sum(price), 0) AS total_price
FROM stock_quotes GROUP BY stock_id
"""


def last_price_state(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Latest price per stock by event time, with the number of distinct tick times."""
    stream = prices.hourly_last_prices(_stream(spark, tables_dir, "stock_quotes"), QUOTE_LATENESS)
    return prices.last_prices(_changelog_job(spark, "last_price_state", stream, ["stock_id", "hour"], prices.HOURLY_PRICE_SCHEMA, base))


LAST_PRICE_STATE_SQL = """
SELECT stock_id, max(ts) AS last_ts, arg_max(price, (ts, price)) AS last_price, count(DISTINCT ts) AS n_updates
FROM stock_quotes WHERE price IS NOT NULL GROUP BY stock_id
"""


def ingest_quotes(spark: SparkSession, ticks: DataFrame, table: str, quarantine: str, checkpoints: str) -> DataFrame:
    """Ingest a tick stream: quarantine ticks without a price, append each distinct tick once by day.

    Two queries share the source: the table writer and the quarantine writer,
    each with its own checkpoint, so either can be restarted alone.
    """
    finish(write_append(prices.quotes_to_quarantine(ticks), quarantine, f"{checkpoints}/quarantine"))
    finish(write_append(prices.quotes_to_keep(ticks), table, f"{checkpoints}/table", partition_by=["day"]))
    return spark.read.schema("ts timestamp, stock_id string, price double, day date").parquet(table)


def quote_ingest_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Ingest the stored ticks into a table partitioned by day."""
    base = _base(spark, "quote_ingest", base)
    return ingest_quotes(spark, _stream(spark, tables_dir, "stock_quotes"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoints")


QUOTE_INGEST_STREAM_SQL = """
SELECT DISTINCT ts, stock_id, price, CAST(timezone('UTC', ts) AS DATE) AS day FROM stock_quotes WHERE price IS NOT NULL
"""


def streaming_word_count(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Running word count over the documents read as a stream."""
    stream = totals.running_word_count(_stream(spark, tables_dir, "documents"))
    return _changelog_job(spark, "streaming_word_count", stream, ["word"], "word string, n bigint", base)


STREAMING_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS word
  FROM documents) GROUP BY word
"""


def streaming_weekly_words(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Word counts of the patch descriptions of each release week, Monday to Sunday."""
    # Patches arrive in any order of release, so no week is ever closed.
    patches = _stream(spark, tables_dir, "patches").withColumn("at", F.timestamp_seconds(F.unix_date("released") * 86_400))
    stream = totals.windowed_word_count(patches, "at", "description", "7 days", start="4 days")
    stream = stream.select(utc_date("window_start").alias("week_start"), "word", "n")
    return _changelog_job(spark, "weekly_words", stream, ["week_start", "word"], "week_start date, word string, n bigint", base)


STREAMING_WEEKLY_WORDS_SQL = r"""
SELECT week_start, word, count(*) AS n FROM (
  SELECT CAST(date_trunc('week', released) AS DATE) AS week_start,
         unnest(list_filter(regexp_split_to_array(lower(description), '[ \t\n\r\f\v]+'), lambda x: x <> '')) AS word
  FROM patches WHERE released IS NOT NULL) GROUP BY 1, 2
"""


def sliding_window_reports(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Every station report once for each one-hour window, sliding by 15 minutes, that holds it."""
    base = _base(spark, "sliding_window_reports", base)
    rows = totals.sliding_rows(_stream(spark, tables_dir, "station_status"), "ts", "1 hour", "15 minutes")
    columns = ["station_id", "ts", "free_slots", "used_slots"]
    rows = rows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *columns)
    finish(write_append(rows, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(f"window_start timestamp, window_end timestamp, {SCHEMAS['station_status']}").parquet(f"{base}/out").select(rows.columns)


SLIDING_WINDOW_REPORTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, station_id, ts, free_slots, used_slots FROM ({_QUARTER_STARTS})
"""


def per_batch_price_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Ticks, lowest and highest price per stock within one micro-batch."""
    return batch.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def transform_batches(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Per-batch price ranges of the tick stream, written keyed by batch id."""
    base = _base(spark, "transform_batches", base)
    finish(write_batches(_stream(spark, tables_dir, "stock_quotes"), per_batch_price_ranges, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(
        "stock_id string, n_ticks bigint, min_price double, max_price double, batch_id bigint"
    ).parquet(f"{base}/out")


def _slot_events(status: DataFrame, kind: str, col: str) -> DataFrame:
    return status.select("station_id", "ts", F.lit(kind).alias("kind"), F.col(col).alias("slots"))


def stream_union(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Free-slot and used-slot readings of the station stream merged into one event stream."""
    base = _base(spark, "stream_union", base)
    free = _slot_events(_stream(spark, tables_dir, "station_status"), "free", "free_slots")
    used = _slot_events(_stream(spark, tables_dir, "station_status"), "used", "used_slots")
    finish(write_append(combine.stream_union(free, used), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("station_id bigint, ts timestamp, kind string, slots int").parquet(f"{base}/out")


STREAM_UNION_SQL = """
SELECT station_id, ts, 'free' AS kind, free_slots AS slots FROM station_status
UNION ALL SELECT station_id, ts, 'used' AS kind, used_slots AS slots FROM station_status
"""


def stream_window_join(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stations that were reported both full and empty within the same hour, as pairs of reports."""
    base = _base(spark, "stream_window_join", base)
    status = _stream(spark, tables_dir, "station_status")
    full = status.where(F.col("free_slots") == 0).select("station_id", F.col("ts").alias("full_ts"))
    empty = _stream(spark, tables_dir, "station_status").where(F.col("used_slots") == 0).select(
        "station_id", F.col("ts").alias("empty_ts")
    )
    joined = combine.stream_window_join(full, empty, ["station_id"], "full_ts", "empty_ts", "1 hour", STATION_LATENESS)
    finish(write_append(joined, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("window_start timestamp, station_id bigint, full_ts timestamp, empty_ts timestamp").parquet(f"{base}/out")


STREAM_WINDOW_JOIN_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(f.ts) / 3600000000) * 3600000000 AS BIGINT)) AS window_start, f.station_id,
       f.ts AS full_ts, e.ts AS empty_ts
FROM station_status f JOIN station_status e ON e.station_id = f.station_id
 AND floor(epoch_us(f.ts) / 3600000000) = floor(epoch_us(e.ts) / 3600000000)
WHERE f.free_slots = 0 AND e.used_slots = 0
"""


STREAM_WINDOW_COGROUP_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT)) AS window_start, station_id,
       coalesce(list_sort(list(free_slots) FILTER (WHERE free_slots IS NOT NULL)), CAST([] AS INTEGER[])) AS free_slots,
       coalesce(list_sort(list(used_slots) FILTER (WHERE used_slots IS NOT NULL)), CAST([] AS INTEGER[])) AS used_slots
FROM station_status WHERE free_slots IS NOT NULL OR used_slots IS NOT NULL GROUP BY 1, 2
"""


def stream_window_cogroup(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Per station and hour, the free-slot readings and the used-slot readings as two lists."""
    free = _stream(spark, tables_dir, "station_status").where("free_slots IS NOT NULL")
    used = _stream(spark, tables_dir, "station_status").where("used_slots IS NOT NULL")
    stream = combine.stream_window_cogroup(free, used, ["station_id"], "ts", "1 hour", "free_slots", "used_slots", STATION_LATENESS)
    return _changelog_job(
        spark, "stream_window_cogroup", stream, ["window_start", "station_id"],
        "window_start timestamp, station_id bigint, free_slots array<int>, used_slots array<int>", base
    )


def station_daily_full_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: reports, full reports and the share of full ones (a batch job)."""
    return stations.daily_full_share(Tables(spark, tables_dir).station_status)


STATION_DAILY_FULL_SHARE_SQL = """
SELECT station_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE free_slots = 0) AS n_full, count(*) FILTER (WHERE free_slots = 0) / count(*) AS full_share
FROM station_status GROUP BY 1, 2
"""


def stock_daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low and close price per stock (a batch job)."""
    return prices.daily_ohlc(Tables(spark, tables_dir).stock_quotes)


STOCK_DAILY_OHLC_SQL = """
SELECT stock_id, CAST(timezone('UTC', ts) AS DATE) AS day, arg_min(price, (ts, price)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (ts, price)) AS close, count(*) AS n_ticks
FROM stock_quotes WHERE price IS NOT NULL GROUP BY 1, 2
"""


def station_free_slot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour, how free slots changed between consecutive reports (a batch job)."""
    return stations.free_slot_changes(Tables(spark, tables_dir).station_status)


STATION_FREE_SLOT_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT station_id, ts, free_slots, used_slots FROM station_status WHERE free_slots IS NOT NULL),
c AS (SELECT station_id, ts, free_slots - lag(free_slots) OVER (
        PARTITION BY station_id ORDER BY ts, free_slots, used_slots NULLS FIRST) AS change FROM r)
SELECT station_id, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
       count(*) AS n_changes, avg(change) AS mean_change, count(*) FILTER (WHERE change < 0) AS n_emptying
FROM c WHERE change IS NOT NULL GROUP BY 1, 2
"""


def stock_max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest fall of each stock's price from an earlier peak (a batch job)."""
    return prices.max_drawdown(Tables(spark, tables_dir).stock_quotes)


STOCK_MAX_DRAWDOWN_SQL = """
WITH q AS (SELECT stock_id, ts, max(price) AS price FROM stock_quotes WHERE price IS NOT NULL GROUP BY 1, 2),
p AS (SELECT stock_id, price, max(price) FILTER (WHERE price > 0) OVER w AS peak, min(price) FILTER (WHERE price > 0) OVER w AS low
      FROM q WINDOW w AS (PARTITION BY stock_id ORDER BY ts))
SELECT stock_id, max((CASE WHEN price < 0 THEN low ELSE peak END - price) / CASE WHEN price < 0 THEN low ELSE peak END * 100) AS drawdown_pct
FROM p WHERE peak IS NOT NULL GROUP BY stock_id
"""
