"""Bike-station streams: full-station alerts, spells without a free slot, and sliding-window report statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chisel.streaming.state import update_state


def full_station_alerts(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Each report with no free slot, with the station's name; unknown stations give nothing.

    ``stations`` is a static table; Spark broadcasts it to the stream when it
    measures it as small, and shuffles both sides otherwise.
    """
    return (
        status.where(F.col("free_slots") == 0)
        .join(stations.select("station_id", "name"), "station_id")
        .select("ts", "station_id", "name")
    )


def report_counts(status: DataFrame, length: str = "1 hour", slide: str = "15 minutes", lateness: str = "15 minutes") -> DataFrame:
    """Reports per sliding window, late reports within ``lateness`` included."""
    return (
        status.withWatermark("ts", lateness)
        .groupBy(F.window("ts", length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    )


def occupancy_sliding(status: DataFrame, length: str = "1 hour", slide: str = "15 minutes", lateness: str = "15 minutes") -> DataFrame:
    """Per station and sliding window: reports, mean and least free slots."""
    return (
        status.withWatermark("ts", lateness)
        .groupBy(F.window("ts", length, slide).alias("w"), "station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("free_slots").alias("mean_free"), F.min("free_slots").alias("min_free"))
        .select(F.col("w.start").alias("window_start"), "station_id", "n", "mean_free", "min_free")
    )


def daily_full_share(status: DataFrame) -> DataFrame:
    """Per station and UTC day: reports, full reports (no free slot) and their share.

    Reports with an unknown number of free slots count as reports, not as full.
    """
    from chisel.functions import utc_date

    return (
        status.groupBy("station_id", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("free_slots") == 0).alias("n_full"))
        .withColumn("full_share", F.col("n_full") / F.col("n"))
    )


def free_slot_changes(status: DataFrame) -> DataFrame:
    """Per station and UTC hour: changes in free slots between consecutive reports.

    Reports with a free-slot count are taken once per distinct row, in the
    order (ts, free_slots, used_slots).  Each report after a station's first
    gives ``change = free_slots - previous free_slots``, counted in the hour of
    the later report: ``n_changes``, ``mean_change`` and ``n_emptying``
    (changes below zero).

    A busy station is not sent to one task: reports are ordered within
    (station, day) partitions, and each day's first report is paired with the
    last report of the station's previous day with reports, taken from a
    table of one row per station and day.
    """
    from chisel.functions import utc_date
    from chisel.operators.sequence import previous_in_order

    rows = (
        status.where(F.col("free_slots").isNotNull())
        .select("station_id", "ts", "free_slots", "used_slots")
        .distinct()
        .withColumn("day", utc_date("ts"))
    )
    changes = (
        previous_in_order(rows, ["station_id"], "day", ["ts", "free_slots", "used_slots"], "free_slots", "_prev")
        .select("station_id", "ts", (F.col("free_slots") - F.col("_prev")).alias("change"))
        .where(F.col("change").isNotNull())
    )
    return (
        changes.groupBy("station_id", F.window("ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.avg("change").alias("mean_change"),
            F.count_if(F.col("change") < 0).alias("n_emptying"),
        )
    )


DAILY_SPELL_SCHEMA = "station_id bigint, day bigint, start_us bigint, end_us bigint, n_reports bigint"
_DAY_MS = 86_400_000
_NEVER = -(2**62)  # before any report


def _spells(start: int, n: int, us: np.ndarray, full: np.ndarray) -> dict[int, tuple[int, int]]:
    """Start of each run of ``full`` reports, with the time of the report that ends it (``_NEVER`` if none does) and its length.

    ``n`` full reports from ``start`` on came directly before the given ones.
    """
    before = np.concatenate([[n > 0], full[:-1]]).astype(bool)[: len(full)]
    begins = [*([start] if n else []), *us[full & ~before].tolist()]
    ends = us[~full & before].tolist()
    run = np.cumsum(full & ~before) + (n > 0) - 1
    sizes = np.bincount(run[full], minlength=len(begins))
    return {b: (ends[i] if i < len(ends) else _NEVER, int(sizes[i]) + (n if i == 0 and b == start else 0)) for i, b in enumerate(begins)}


def daily_full_spells(status: DataFrame, late_minutes: int = 20) -> DataFrame:
    """Changes to the runs of reports without a free slot, per station and UTC day.

    The state of a day holds the reports of its last ``late_minutes`` and the run
    that leads up to them, so a late report takes its place and may lengthen, join
    or split runs.  Every change is emitted: a run that is no more has
    ``n_reports`` -1, and 0 marks a day whose first report had a free slot.  Days
    spread a busy station over tasks; ``full_spells`` joins them again.
    """
    margin = late_minutes * 60_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        settled, start, n, us, free = state.get if state.exists else (_NEVER, 0, 0, [], [])

        def view(us: np.ndarray, free: np.ndarray) -> dict:
            first = {int(us[0]): (_NEVER, 0)} if settled == _NEVER and len(us) and free[0] > 0 else {}
            return first | _spells(start, n, us, free == 0)

        old = view(np.array(us, np.int64), np.array(free, np.int64))
        reports = pd.concat([pd.DataFrame({"us": us, "free": free}, dtype="int64"), *[b[["us", "free"]] for b in batches]])
        reports = reports[reports["us"] > settled].groupby("us")["free"].max()
        us, free = reports.index.to_numpy(np.int64), reports.to_numpy(np.int64)
        new = view(us, free)
        changed = [(b, *new[b]) for b in new if old.get(b) != new[b]] + [(b, _NEVER, -1) for b in old if b not in new]
        # Reports that no late one can precede any more become part of the run before the rest.
        done = us <= (us[-1] - margin if len(us) else 0)
        if done.any():
            last = list(_spells(start, n, us[done], free[done] == 0).items())[-1:]
            start, n = (last[0][0], last[0][1][1]) if last and last[0][1][0] == _NEVER else (0, 0)
            settled = int(us[done][-1])
        state.update((settled, start, n, us[~done].tolist(), free[~done].tolist()))
        state.setTimeoutTimestamp(max((int(key[1]) + 1) * _DAY_MS, state.getCurrentWatermarkMs() + 1))
        if changed:
            out = pd.DataFrame(changed, columns=["start_us", "end_us", "n_reports"])
            yield out.assign(station_id=key[0], day=key[1])[["station_id", "day", "start_us", "end_us", "n_reports"]]

    reports = status.where(F.col("free_slots").isNotNull()).withWatermark("ts", f"{late_minutes} minutes")
    micros = F.unix_micros("ts")
    changes = update_state(
        reports.select("station_id", F.floor(micros / F.lit(_DAY_MS * 1000)).alias("day"), "ts", micros.alias("us"), F.col("free_slots").cast("bigint").alias("free")),
        ["station_id", "day"],
        update,
        DAILY_SPELL_SCHEMA,
        "settled bigint, start bigint, n bigint, us array<bigint>, free array<bigint>",
        GroupStateTimeout.EventTimeTimeout,
    )
    return changes.withColumn("end_us", F.nullif("end_us", F.lit(_NEVER)))


def full_spells(days: DataFrame) -> DataFrame:
    """``station_id, start_ts, end_ts, n_reports``: the runs of ``daily_full_spells``, joined where they go on the next day.

    ``end_ts`` is the first report with a free slot again, NULL if none came yet.
    """
    by_time = Window.partitionBy("station_id").orderBy("start_us")
    goes_on = F.lag(F.col("end_us").isNull() & (F.col("n_reports") > 0), 1, False).over(by_time)
    relieved = F.when(F.lead("n_reports").over(by_time) == 0, F.lead("start_us").over(by_time))
    return (
        days.where("n_reports >= 0")
        .withColumn("begins", (~goes_on).cast("int"))
        .withColumn("end", F.coalesce("end_us", relieved))
        .withColumn("spell", F.sum("begins").over(by_time))
        .where("n_reports > 0")
        .groupBy("station_id", "spell")
        .agg(F.min("start_us").alias("start_us"), F.max("end").alias("end_us"), F.sum("n_reports").alias("n_reports"))
        .select("station_id", F.timestamp_micros("start_us").alias("start_ts"), F.timestamp_micros("end_us").alias("end_ts"), "n_reports")
    )


def unrelieved_full_reports(status: DataFrame, wait_minutes: int = 60, late_minutes: int = 15) -> DataFrame:
    """``station_id, ts`` of each full report after which no slot was free for ``wait_minutes``, once none can be any more.

    Reports may come ``late_minutes`` late, so a moment is judged when the newest
    report of all stations is later than both times together.  Full reports are
    kept per station and hour, and a report with a free slot goes to the hours it
    can relieve, which spreads a busy station over tasks.
    """
    wait, hour = wait_minutes * 60_000_000, 3_600_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        full, free = map(set, state.get) if state.exists else (set(), set())
        if not state.hasTimedOut:
            for rows in batches:
                full.update(rows.loc[rows["free"] == 0, "us"].tolist())
                free.update(rows.loc[rows["free"] > 0, "us"].tolist())
        now = state.getCurrentWatermarkMs()
        due = np.array(sorted(t for t in full if t + wait < now * 1000), np.int64)
        relief = np.array([*sorted(free), 2**62], np.int64)
        alone = due[relief[np.searchsorted(relief, due)] > due + wait]
        full.difference_update(due.tolist())
        # Late full reports of this hour may still come until its end has passed.
        next_due = min([(int(key[1]) + 1) * hour, *(t + wait for t in full)]) // 1000
        if full or next_due >= now:
            state.update((sorted(full), sorted(free)))
            state.setTimeoutTimestamp(max(next_due, now + 1))
        else:
            state.remove()
        if len(alone):
            yield pd.DataFrame({"station_id": key[0], "us": alone})

    micros = F.unix_micros("ts")
    hours = F.when(F.col("free_slots") > 0, F.sequence(F.floor((micros - wait) / hour), F.floor(micros / hour))).otherwise(F.array(F.floor(micros / hour)))
    # Reports without a number of slots are passed on too: they show how far time has come.
    reports = status.withWatermark("ts", f"{late_minutes} minutes").select(
        "station_id", F.explode(hours).alias("hour"), "ts", micros.alias("us"), F.coalesce("free_slots", F.lit(-1)).cast("bigint").alias("free")
    )
    found = update_state(
        reports, ["station_id", "hour"], update, "station_id bigint, us bigint", "full array<bigint>, free array<bigint>", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("station_id", F.timestamp_micros("us").alias("ts"))
