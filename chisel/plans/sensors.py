"""Air-quality and temperature analyses over sensor readings.

Readings carry ``sensor_id, zone, ts, pm10, temperature``.  Every stored row
is one reading: repeated rows count as often as stored unless a function says
otherwise, and a NULL measurement never counts.  One sensor can hold a large
share of all rows, so per-sensor work uses partial aggregation, and the one
per-sensor window is spread over day buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chisel.functions import format_result, utc_date
from chisel.operators.aggregate import collect_arrays, group_summary, numeric_stats, tasks_for
from chisel.operators.ordering import bottom_k, number_rows, rows_at_max, top_k
from chisel.operators.sequence import increasing_windows, medians_around


def exceeding(readings: DataFrame, limit: float) -> DataFrame:
    """Readings whose PM10 is strictly above ``limit``."""
    return readings.where(F.col("pm10") > F.lit(limit))


def pm10_exceedance_counts(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """Per sensor, the number of readings with PM10 above ``limit``; sensors without any are absent."""
    return exceeding(readings, limit).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_exceed"))


def frequent_exceeders(readings: DataFrame, limit: float = 50.0, min_count: int = 2) -> DataFrame:
    """Sensors above ``limit`` at least ``min_count`` times, with that number."""
    return pm10_exceedance_counts(readings, limit).where(F.col("n_exceed") >= min_count)


def exceedance_dates(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """Per zone, the ascending dates of its exceedances, one element per sensor and date."""
    days = exceeding(readings, limit).select("zone", "sensor_id", utc_date("ts").alias("day")).distinct()
    return collect_arrays(days, ["zone"], F.sort_array(F.collect_list("day")).alias("dates"))


def sensor_pm10_summary(readings: DataFrame) -> DataFrame:
    """Per sensor: count, extremes, mean, exact median and population deviation of PM10."""
    s = group_summary(readings, ["sensor_id"], "pm10")
    return s.select(
        "sensor_id",
        "n",
        F.col("min").alias("min_pm10"),
        F.col("max").alias("max_pm10"),
        F.col("mean").alias("mean_pm10"),
        F.col("median").alias("median_pm10"),
        F.col("stddev").alias("stddev_pm10"),
    )


def pm10_overall_stats(readings: DataFrame) -> DataFrame:
    """One row of whole-table PM10 statistics."""
    s = numeric_stats(readings, "pm10")
    return s.select(
        "n",
        "total",
        F.col("mean").alias("mean_pm10"),
        F.col("stddev").alias("stddev_pm10"),
        F.col("variance").alias("var_pm10"),
        F.col("min").alias("min_pm10"),
        F.col("max").alias("max_pm10"),
    )


def top_pm10_values(readings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest PM10 values, repeats kept, by position."""
    return top_k(readings, "pm10", k)


def lowest_pm10_values(readings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` smallest PM10 values, repeats kept, by position."""
    return bottom_k(readings, "pm10", k)


def peak_pm10_readings(readings: DataFrame) -> DataFrame:
    """Every reading equal to the table's highest PM10."""
    return rows_at_max(readings, "pm10").select("sensor_id", "zone", "ts", "pm10")


def peak_pm10_dates(readings: DataFrame) -> DataFrame:
    """Distinct UTC dates on which the highest PM10 was read."""
    return rows_at_max(readings, "pm10").select(utc_date("ts").alias("day")).distinct()


def top_exceeding_sensors(readings: DataFrame, limit: float = 50.0, k: int | None = 10) -> DataFrame:
    """Sensors by falling number of critical days (PM10 above ``limit``), then id; the first ``k``.

    With ``k`` None every sensor is ranked, by distributed dense numbering.
    """
    days = exceeding(readings, limit).select("sensor_id", utc_date("ts").alias("day")).distinct()
    counts = days.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_days"))
    order = [F.col("n_days").desc(), F.col("sensor_id").asc()]
    if k is None:
        ranked = number_rows(counts, order, "rank")
    else:
        # At most k rows reach this window, so a single partition is bounded.
        ranked = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "sensor_id", "n_days")


def temperature_bin(threshold: float = 30.0):
    """``high-temp`` above ``threshold`` (strictly), else ``normal-temp``."""
    return F.when(F.col("temperature") > F.lit(threshold), "high-temp").otherwise("normal-temp")


def temperature_bins(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Each reading with a temperature, labelled with its bin."""
    return readings.where(F.col("temperature").isNotNull()).select(
        "sensor_id", "ts", "temperature", temperature_bin(threshold).alias("bin")
    )


def pm10_low_outliers(readings: DataFrame, limit: float = 5.0) -> DataFrame:
    """Readings with PM10 strictly below ``limit``."""
    return readings.where(F.col("pm10") < F.lit(limit)).select("sensor_id", "ts", "pm10")


def daily_max_temperature(readings: DataFrame) -> DataFrame:
    """Highest temperature of each UTC date over all sensors."""
    return (
        readings.where(F.col("temperature").isNotNull())
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.max("temperature").alias("max_temperature"))
    )


def rising_pm10_windows(readings: DataFrame, n: int = 3, step_seconds: int = 60) -> DataFrame:
    """Windows of ``n`` one-step-apart readings of a sensor with strictly rising PM10.

    Each (sensor, ts) keeps its largest PM10.
    """
    return increasing_windows(readings, ["sensor_id"], "ts", "pm10", n=n, step_seconds=step_seconds)


def zone_pm10_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of PM10 per zone, with the exact count.

    The sketch keeps about ``accuracy`` entries per group and task whatever the
    group size; rank error is about ``n / accuracy``.
    """
    q = F.percentile_approx("pm10", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.where(F.col("pm10").isNotNull())
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("zone", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def reading_quality_counters(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """One row of data-quality counters over the raw readings.

    The rows are shuffled once, on ``(sensor_id, ts)``: each key's rows and their
    distinct versions are counted where they arrive, and the per-key figures summed.
    A task gets a bounded number of rows, so its memory does not grow with the table.
    """
    per_key = readings.repartition(tasks_for(readings), "sensor_id", "ts").groupBy("sensor_id", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("zone", "pm10", "temperature")).alias("versions"),
        F.count_if(F.col("pm10").isNull()).alias("null_pm10"),
        F.count_if(F.col("temperature").isNull()).alias("null_temperature"),
        F.count_if(F.col("pm10") > F.lit(limit)).alias("exceed_rows"),
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.coalesce(F.sum("null_pm10"), F.lit(0)).cast("bigint").alias("null_pm10"),
        F.coalesce(F.sum("null_temperature"), F.lit(0)).cast("bigint").alias("null_temperature"),
        F.coalesce(F.sum("exceed_rows"), F.lit(0)).cast("bigint").alias("exceed_rows"),
        F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_keys"),
    )


def sensor_extremes_report(readings: DataFrame) -> DataFrame:
    """Per sensor, ``max=<v>_min=<v>`` with one decimal each."""
    ext = readings.where(F.col("pm10").isNotNull()).groupBy("sensor_id").agg(
        F.max("pm10").alias("hi"), F.min("pm10").alias("lo")
    )
    # Adding 0.0 turns a negative zero into zero before formatting.
    return ext.select("sensor_id", format_result("max=%.1f_min=%.1f", F.col("hi") + 0.0, F.col("lo") + 0.0).alias("report"))


def clean_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into (distinct usable rows with ``day``, quarantined rows with a reason).

    A row is usable when it has PM10 or temperature; exact repeats collapse to
    one row, while resends with other values are all kept.
    """
    usable = F.col("pm10").isNotNull() | F.col("temperature").isNotNull()
    good = (
        readings.where(usable)
        .distinct()
        .select("sensor_id", "zone", "ts", utc_date("ts").alias("day"), "pm10", "temperature")
    )
    bad = readings.where(~usable).withColumn("reason", F.lit("no_measurement"))
    return good, bad


def sensor_daily_coverage(readings: DataFrame, expected_per_day: int = 1440) -> DataFrame:
    """Per sensor and UTC day: minutes with at least one reading, and their share of ``expected_per_day``.

    Repeats and resends in one minute count once, so a failing sensor shows
    up as a low share whatever it resends.
    """
    minutes = readings.select(
        "sensor_id", utc_date("ts").alias("day"), F.floor(F.unix_micros("ts") / F.lit(60_000_000)).alias("_minute")
    ).distinct()
    return (
        minutes.groupBy("sensor_id", "day")
        .agg(F.count(F.lit(1)).alias("minutes"))
        .withColumn("coverage", F.col("minutes") / F.lit(float(expected_per_day)))
    )


def readings_above(readings: DataFrame, column: str, limit: float) -> DataFrame:
    """Readings whose ``column`` is strictly above ``limit``."""
    return readings.where(F.col(column) > F.lit(limit))


def readings_at_most(readings: DataFrame, column: str, limit: float) -> DataFrame:
    """Readings whose ``column`` is at most ``limit``: with ``readings_above``, a split of the non-NULL rows."""
    return readings.where(F.col(column) <= F.lit(limit))


def sensor_gap_runs(readings: DataFrame, min_missing: int = 5) -> DataFrame:
    """Runs of more than ``min_missing`` one-minute slots without a reading, per sensor.

    Minutes with a reading are taken once per sensor; between two consecutive
    ones, ``missing_minutes`` slots are empty, starting at ``gap_start``.  Gaps
    before a sensor's first reading or after its last are not reported.
    """
    from chisel.operators.sequence import previous_in_order

    minutes = readings.select(
        "sensor_id", F.floor(F.unix_micros("ts") / F.lit(60_000_000)).alias("_m"), utc_date("ts").alias("_day")
    ).distinct()
    gaps = previous_in_order(minutes, ["sensor_id"], "_day", ["_m"], "_m", "_prev").select(
        "sensor_id",
        F.timestamp_micros((F.col("_prev") + 1) * F.lit(60_000_000)).alias("gap_start"),
        (F.col("_m") - F.col("_prev") - 1).alias("missing_minutes"),
    )
    return gaps.where(F.col("missing_minutes") > min_missing)


def zone_exceedance_episodes(readings: DataFrame, limit: float = 50.0) -> DataFrame:
    """Per zone, the longest possible stretches of adjacent UTC hours whose mean PM10 is above ``limit``.

    Means are rounded to six decimals; an hour without a PM10 value ends a
    stretch.  Readings are averaged before the window, which sees one row per
    zone and hour.
    """
    high = (
        readings.where(F.col("pm10").isNotNull())
        .groupBy("zone", F.floor(F.unix_seconds("ts") / 3600).alias("hour"))
        .agg(F.avg("pm10").alias("mean"))
        .where(F.round("mean", 6) > limit)
    )
    # Along adjacent hours, the hour and its rank rise together.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("zone").orderBy("hour"))
    return (
        high.withColumn("run", run)
        .groupBy("zone", "run")
        .agg(F.timestamp_seconds(F.min("hour") * 3600).alias("start_ts"), F.count(F.lit(1)).alias("n_hours"))
        .select("zone", "start_ts", "n_hours")
    )


def pm10_spikes(readings: DataFrame, radius_minutes: int = 5, limit: float = 50.0) -> DataFrame:
    """Values more than ``limit`` above the median of what the sensor read within ``radius_minutes``, to find faulty ones.

    Each (sensor, ts) keeps its largest PM10.  Values without neighbours are not
    judged, and spikes count as neighbours of other values.
    """
    judged = medians_around(readings, ["sensor_id"], "ts", "pm10", radius_minutes * 60)
    return judged.where(F.round(F.col("pm10") - F.col("local_median"), 6) > limit)


def sensor_bias(readings: DataFrame) -> DataFrame:
    """``sensor_id, zone, n_days, bias``: by how much a sensor's PM10 usually differs from the others' in its zone.

    A sensor's value of a UTC day is the median of its readings, repeated rows
    counting once.  It is held against the median of the other sensors' values of
    that day; ``bias`` is the median of these differences, NULL for a sensor that
    never had company.
    """
    values = (
        readings.where(F.col("pm10").isNotNull())
        .distinct()
        .groupBy("sensor_id", "zone", utc_date("ts").alias("day"))
        .agg(F.median("pm10").alias("value"))
    )
    same_day = Window.partitionBy("zone", "day")
    ranked = values.withColumn("place", F.row_number().over(same_day.orderBy("value", "sensor_id"))).withColumn("n", F.count(F.lit(1)).over(same_day))
    # Leaving one value out moves the median by one place at most, so three middle values serve all sensors.
    half = F.floor(F.col("n") / 2)
    for i in range(3):
        ranked = ranked.withColumn(f"middle_{i}", F.max(F.when(F.col("place") == half + i, F.col("value"))).over(same_day))
    without_own = lambda i: F.when(half + i < F.col("place"), F.col(f"middle_{i}")).otherwise(F.col(f"middle_{i + 1}"))
    others = F.when(F.col("n") % 2 == 0, without_own(0)).otherwise((without_own(0) + without_own(1)) / 2)
    return (
        ranked.withColumn("difference", F.when(F.col("n") > 1, F.col("value") - others))
        .groupBy("sensor_id", "zone")
        .agg(F.count("difference").alias("n_days"), F.round(F.median("difference"), 6).alias("bias"))
    )


_DAY, _NUMBER = r"^\d{4}-\d{2}-\d{2}$", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_reading_lines(lines: DataFrame, line: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split text lines ``sensor,yyyy-MM-dd,pm10`` into (``sensor_id, day, pm10`` of the good ones, the malformed ones unchanged).

    A good line has exactly three fields, the second a date of the calendar and
    the third a finite decimal number.  The sensor is taken as written, even if
    empty.  A NULL line is malformed.
    """
    cut = F.split(line, ",", -1)
    sensor, day, pm10 = (F.get(cut, F.lit(i)) for i in range(3))
    typed = F.struct(
        sensor.alias("sensor_id"),
        F.when(day.rlike(_DAY), day.try_cast("date")).alias("day"),
        F.when(pm10.rlike(_NUMBER), pm10.try_cast("double")).alias("pm10"),
    )
    parsed = lines.withColumn("_fields", F.when(F.size(cut) == 3, typed))
    good = F.coalesce(F.col("_fields.day").isNotNull() & (F.abs("_fields.pm10") < float("inf")), F.lit(False))
    return parsed.where(good).select("_fields.*"), parsed.where(~good).drop("_fields")
