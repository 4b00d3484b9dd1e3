"""Sensor-reading jobs over ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.operators.sampling import file_row_draw, resample, sample_fraction, sample_n
from chisel.plans import sensors as plans
from chisel.sources.files import read_key_value
from chisel.sources.sinks import write_binned, write_partitioned, write_text
from chisel.sources.tables import SCHEMAS, Tables
from chisel.workspace import fresh_dir

LIMIT = 50.0


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sensor_readings


def pm10_exceedance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above 50 µg/m³ per sensor."""
    return plans.pm10_exceedance_counts(_readings(spark, tables_dir), LIMIT)


PM10_EXCEEDANCE_COUNTS_SQL = """
SELECT sensor_id, count(*) AS n_exceed FROM sensor_readings WHERE pm10 > 50 GROUP BY sensor_id
"""


def frequent_exceeders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors above 50 µg/m³ at least twice."""
    return plans.frequent_exceeders(_readings(spark, tables_dir), LIMIT, 2)


FREQUENT_EXCEEDERS_SQL = """
SELECT sensor_id, count(*) AS n_exceed FROM sensor_readings WHERE pm10 > 50
GROUP BY sensor_id HAVING count(*) >= 2
"""


def exceedance_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, the dates its sensors exceeded 50 µg/m³, once per sensor and date."""
    return plans.exceedance_dates(_readings(spark, tables_dir), LIMIT)


EXCEEDANCE_DATES_SQL = """
SELECT zone, list(day ORDER BY day) AS dates FROM (
  SELECT DISTINCT zone, sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM sensor_readings WHERE pm10 > 50) GROUP BY zone
"""


def sensor_pm10_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor PM10 count, extremes, mean, median and population deviation."""
    return plans.sensor_pm10_summary(_readings(spark, tables_dir))


SENSOR_PM10_SUMMARY_SQL = """
SELECT sensor_id, count(pm10) AS n, min(pm10) AS min_pm10, max(pm10) AS max_pm10,
       avg(pm10) AS mean_pm10, median(pm10) AS median_pm10, stddev_pop(pm10) AS stddev_pm10
FROM sensor_readings WHERE pm10 IS NOT NULL GROUP BY sensor_id
"""


def pm10_overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table PM10 statistics."""
    return plans.pm10_overall_stats(_readings(spark, tables_dir))


PM10_OVERALL_STATS_SQL = """
SELECT count(pm10) AS n, coalesce(sum(pm10), 0) AS total, avg(pm10) AS mean_pm10,
       stddev_pop(pm10) AS stddev_pm10, var_pop(pm10) AS var_pm10, min(pm10) AS min_pm10, max(pm10) AS max_pm10
FROM sensor_readings
"""


def top_pm10_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest PM10 readings."""
    return plans.top_pm10_values(_readings(spark, tables_dir), 3)


TOP_PM10_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pm10 DESC) AS INTEGER) AS position, pm10
FROM sensor_readings WHERE pm10 IS NOT NULL ORDER BY pm10 DESC LIMIT 3
"""


def lowest_pm10_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three smallest PM10 readings."""
    return plans.lowest_pm10_values(_readings(spark, tables_dir), 3)


LOWEST_PM10_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pm10) AS INTEGER) AS position, pm10
FROM sensor_readings WHERE pm10 IS NOT NULL ORDER BY pm10 LIMIT 3
"""


def peak_pm10_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading at the table's highest PM10."""
    return plans.peak_pm10_readings(_readings(spark, tables_dir))


PEAK_PM10_READINGS_SQL = """
SELECT sensor_id, zone, ts, pm10 FROM sensor_readings
WHERE pm10 = (SELECT max(pm10) FROM sensor_readings)
"""


def peak_pm10_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which the highest PM10 was read."""
    return plans.peak_pm10_dates(_readings(spark, tables_dir))


PEAK_PM10_DATES_SQL = """
SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day FROM sensor_readings
WHERE pm10 = (SELECT max(pm10) FROM sensor_readings)
"""


def top_exceeding_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the most days above 50 µg/m³."""
    return plans.top_exceeding_sensors(_readings(spark, tables_dir), LIMIT, 10)


TOP_EXCEEDING_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_days DESC, sensor_id) AS INTEGER) AS rank, sensor_id, n_days
FROM (SELECT sensor_id, count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS n_days
      FROM sensor_readings WHERE pm10 > 50 GROUP BY sensor_id)
ORDER BY n_days DESC, sensor_id LIMIT 10
"""


def temperature_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route readings to ``high-temp`` (above 30 °C) and ``normal-temp`` folders; read both back."""
    rows = _readings(spark, tables_dir).where(F.col("temperature").isNotNull()).select("sensor_id", "ts", "temperature")
    path = fresh_dir(spark, "temperature_bins")
    write_binned(rows, path, plans.temperature_bin(30.0))
    return spark.read.schema("sensor_id string, ts timestamp, temperature double, bin string").parquet(path)


TEMPERATURE_BINS_SQL = """
SELECT sensor_id, ts, temperature, CASE WHEN temperature > 30 THEN 'high-temp' ELSE 'normal-temp' END AS bin
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def pm10_low_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with PM10 below 5 µg/m³."""
    return plans.pm10_low_outliers(_readings(spark, tables_dir), 5.0)


PM10_LOW_OUTLIERS_SQL = """
SELECT sensor_id, ts, pm10 FROM sensor_readings WHERE pm10 < 5
"""


def daily_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of each date."""
    return plans.daily_max_temperature(_readings(spark, tables_dir))


DAILY_MAX_TEMPERATURE_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, max(temperature) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1
"""


def rising_pm10_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three one-minute readings of a sensor with strictly rising PM10."""
    return plans.rising_pm10_windows(_readings(spark, tables_dir), 3, 60)


RISING_PM10_WINDOWS_SQL = """
WITH one AS (SELECT sensor_id, ts, max(pm10) AS v FROM sensor_readings WHERE pm10 IS NOT NULL GROUP BY 1, 2)
SELECT a.sensor_id, a.ts AS start_ts, a.v AS v1, b.v AS v2, c.v AS v3
FROM one a JOIN one b ON b.sensor_id = a.sensor_id AND b.ts = a.ts + INTERVAL 60 SECOND
           JOIN one c ON c.sensor_id = a.sensor_id AND c.ts = a.ts + INTERVAL 120 SECOND
WHERE a.v < b.v AND b.v < c.v
"""


def zone_pm10_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate PM10 percentiles per zone."""
    return plans.zone_pm10_percentiles(_readings(spark, tables_dir))


def reading_quality_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counters of the raw readings."""
    return plans.reading_quality_counters(_readings(spark, tables_dir), LIMIT)


READING_QUALITY_COUNTERS_SQL = """
SELECT (SELECT count(*) FROM sensor_readings) AS rows_total,
       (SELECT count(*) FROM sensor_readings WHERE pm10 IS NULL) AS null_pm10,
       (SELECT count(*) FROM sensor_readings WHERE temperature IS NULL) AS null_temperature,
       (SELECT count(*) FROM sensor_readings WHERE pm10 > 50) AS exceed_rows,
       (SELECT count(*) FROM sensor_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT sensor_id, ts FROM (SELECT DISTINCT * FROM sensor_readings)
                              GROUP BY 1, 2 HAVING count(*) >= 2)) AS conflicting_keys
"""


def sensor_extremes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``sensor_id<TAB>max=.._min=..`` lines, and return them read back."""
    report = plans.sensor_extremes_report(_readings(spark, tables_dir))
    path = fresh_dir(spark, "sensor_extremes_report")
    write_text(report, path)
    return read_key_value(spark, path).select(F.col("key").alias("sensor_id"), F.col("value").alias("report"))


SENSOR_EXTREMES_REPORT_SQL = """
SELECT sensor_id, printf('max=%.1f_min=%.1f', max(pm10) + 0.0, min(pm10) + 0.0) AS report
FROM sensor_readings WHERE pm10 IS NOT NULL GROUP BY sensor_id
"""


def sample_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1 % Bernoulli sample of the readings, seed 7."""
    return sample_fraction(_readings(spark, tables_dir), 0.01, seed=7, draw=file_row_draw(7))


def sample_n_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1000 readings drawn without replacement, seed 7."""
    return sample_n(_readings(spark, tables_dir), 1000, seed=7, draw=file_row_draw(7))


def load_readings(spark: SparkSession, source: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Load raw readings into ``table`` (partitioned by day) and quarantine unusable rows.

    The table is replaced on each load, so loading the same input again gives
    the same table.  Returns the table read back.
    """
    good, bad = plans.clean_readings(source)
    bad.write.mode("overwrite").parquet(quarantine)
    write_partitioned(good, table, ["day"], spread_by=["sensor_id", "ts"])
    return spark.read.schema(
        "sensor_id string, zone string, ts timestamp, pm10 double, temperature double, day date"
    ).parquet(table).select("sensor_id", "zone", "ts", "day", "pm10", "temperature")


def sensor_readings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw readings under the declared schema into a clean table by day."""
    base = fresh_dir(spark, "sensor_readings_load")
    source = spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{tables_dir.rstrip('/')}/sensor_readings.parquet")
    return load_readings(spark, source, f"{base}/table", f"{base}/quarantine")


SENSOR_READINGS_LOAD_SQL = """
SELECT DISTINCT sensor_id, zone, ts, CAST(timezone('UTC', ts) AS DATE) AS day, pm10, temperature
FROM sensor_readings WHERE pm10 IS NOT NULL OR temperature IS NOT NULL
"""


def sensor_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, the share of the 1440 minutes that have a reading."""
    return plans.sensor_daily_coverage(_readings(spark, tables_dir), 1440)


SENSOR_DAILY_COVERAGE_SQL = """
SELECT sensor_id, day, count(*) AS minutes, count(*) / 1440.0 AS coverage FROM (
  SELECT DISTINCT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, floor(epoch_us(ts) / 60000000) AS m
  FROM sensor_readings) GROUP BY 1, 2
"""


def sensor_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: runs of more than five one-minute slots without a reading, per sensor."""
    return plans.sensor_gap_runs(_readings(spark, tables_dir), 5)


SENSOR_GAP_RUNS_SQL = """
WITH m AS (SELECT DISTINCT sensor_id, floor(epoch_us(ts) / 60000000) AS m FROM sensor_readings),
g AS (SELECT sensor_id, m, lag(m) OVER (PARTITION BY sensor_id ORDER BY m) AS prev FROM m)
SELECT sensor_id, make_timestamp(CAST((prev + 1) * 60000000 AS BIGINT)) AS gap_start, CAST(m - prev - 1 AS BIGINT) AS missing_minutes
FROM g WHERE m - prev - 1 > 5
"""


def zone_pm10_exceedance_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, stretches of hours whose mean PM10 stays above 50 µg/m³."""
    return plans.zone_exceedance_episodes(_readings(spark, tables_dir), LIMIT)


ZONE_PM10_EXCEEDANCE_EPISODES_SQL = """
WITH h AS (SELECT zone, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS hour FROM sensor_readings
           WHERE pm10 IS NOT NULL GROUP BY 1, 2 HAVING round(avg(pm10), 6) > 50),
r AS (SELECT zone, hour, hour - row_number() OVER (PARTITION BY zone ORDER BY hour) AS run FROM h)
SELECT zone, make_timestamp(min(hour) * 3600000000) AS start_ts, count(*) AS n_hours FROM r GROUP BY zone, run
"""


def hot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above 30 °C; those at or below it are written beside them."""
    base = fresh_dir(spark, "hot_readings")
    readings = _readings(spark, tables_dir)
    plans.readings_at_most(readings, "temperature", 30.0).write.parquet(f"{base}/at_most")
    plans.readings_above(readings, "temperature", 30.0).write.parquet(f"{base}/above")
    return spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{base}/above")


HOT_READINGS_SQL = """
SELECT sensor_id, zone, ts, pm10, temperature FROM sensor_readings WHERE temperature > 30
"""


def resample_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many readings as are stored, drawn at random with replacement."""
    return resample(_readings(spark, tables_dir), seed=7)


def pm10_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings over 50 µg/m³ above what their sensor read in the five minutes before and after."""
    return plans.pm10_spikes(_readings(spark, tables_dir), 5, LIMIT)


PM10_SPIKES_SQL = """
WITH r AS (SELECT sensor_id, ts, max(pm10) AS pm10 FROM sensor_readings WHERE pm10 IS NOT NULL GROUP BY 1, 2),
j AS (SELECT *, median(pm10) OVER (PARTITION BY sensor_id ORDER BY ts
        RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 5 MINUTES FOLLOWING EXCLUDE CURRENT ROW) AS local_median FROM r)
SELECT sensor_id, ts, pm10, local_median FROM j WHERE round(pm10 - local_median, 6) > 50
"""


def sensor_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and zone, the usual difference of its PM10 from the other sensors there."""
    return plans.sensor_bias(_readings(spark, tables_dir))


SENSOR_BIAS_SQL = """
WITH d AS (SELECT sensor_id, zone, CAST(timezone('UTC', ts) AS DATE) AS day, median(pm10) AS v
           FROM (SELECT DISTINCT * FROM sensor_readings WHERE pm10 IS NOT NULL) GROUP BY 1, 2, 3),
c AS (SELECT a.sensor_id, a.zone, a.day, any_value(a.v) - median(b.v) AS diff
      FROM d a LEFT JOIN d b ON b.zone = a.zone AND b.day = a.day AND b.sensor_id <> a.sensor_id GROUP BY 1, 2, 3)
SELECT sensor_id, zone, count(diff) AS n_days, round(median(diff), 6) AS bias FROM c GROUP BY 1, 2
"""


def load_reading_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse text lines ``sensor,yyyy-MM-dd,pm10`` into ``table``; malformed lines go to ``quarantine`` as they are.

    Both outputs are replaced, so a rerun on the same lines leaves the same
    tables.  Returns the table read back.
    """
    good, malformed = plans.parse_reading_lines(lines)
    malformed.write.mode("overwrite").parquet(quarantine)
    good.write.mode("overwrite").parquet(table)
    return spark.read.schema("sensor_id string, day date, pm10 double").parquet(table)
