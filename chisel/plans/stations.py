"""Bike stations near each other, and where to go when one is full."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.functions.geo import chord_cell, chord_for, haversine_m, unit_vector
from chisel.operators.sequence import latest_at


def station_distance_pairs(stations: DataFrame, max_m: float = 300.0) -> DataFrame:
    """Unordered pairs of stations within ``max_m`` metres (haversine), ``station_a < station_b``.

    Stations are placed on a 3-D grid over the sphere whose cells are as wide
    as the chord of ``max_m``; every pair that close shares a cell or lies in
    adjacent ones.  Each station is matched against the 27 cells around it by
    an equi-join on the cell, and the exact distance filters the candidates,
    so the work follows the number of nearby pairs instead of all pairs.
    """
    cell = chord_for(max_m) * (1 + 1e-9) + 1e-6
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    placed = stations.select(
        "station_id",
        "latitude",
        "longitude",
        chord_cell(x, cell).alias("cx"),
        chord_cell(y, cell).alias("cy"),
        chord_cell(z, cell).alias("cz"),
    )
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in itertools.product((-1, 0, 1), repeat=3)]
    )
    probes = placed.select(
        F.col("station_id").alias("station_a"),
        F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"),
        F.inline(F.transform(offsets, lambda o: F.struct(
            (F.col("cx") + o["dx"]).alias("cx"), (F.col("cy") + o["dy"]).alias("cy"), (F.col("cz") + o["dz"]).alias("cz")
        ))),
    )
    homes = placed.select(
        F.col("station_id").alias("station_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), "cx", "cy", "cz"
    )
    return (
        probes.join(homes, ["cx", "cy", "cz"])
        .where(F.col("station_a") < F.col("station_b"))
        .select("station_a", "station_b", haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias("distance_m"))
        .where(F.col("distance_m") <= F.lit(max_m))
    )


def full_station_alternatives(status: DataFrame, stations: DataFrame, max_m: float = 1000.0) -> DataFrame:
    """``station_id, ts, alternative, distance_m, free_slots`` for every time at which a known station reports no free slot.

    The alternative is the nearest other station, at most ``max_m`` metres away,
    whose latest report at that time has a free slot: the smallest id on equal
    distance, NULL if there is none.  Of reports sharing a station and time, the
    largest number of free slots counts; reports without one are ignored.  Only
    stations near each other are paired, and only at the times asked for.
    """
    reports = status.where(F.col("free_slots").isNotNull()).groupBy("station_id", "ts").agg(F.max("free_slots").alias("free_slots"))
    full = reports.where("free_slots = 0").join(stations.select("station_id"), "station_id", "left_semi").select("station_id", "ts")
    way = lambda a, b: F.struct(F.col(a).alias("station_id"), F.col(b).alias("alternative"), "distance_m")
    near = station_distance_pairs(stations, max_m).select(F.inline(F.array(way("station_a", "station_b"), way("station_b", "station_a"))))
    asked = full.join(near, "station_id")
    held = latest_at(asked, reports.withColumnRenamed("station_id", "alternative"), ["alternative"], "ts", ["free_slots"])
    nearest = F.min(F.struct("distance_m", "alternative", F.col("latest.free_slots").alias("free_slots"))).alias("best")
    best = held.where("latest.free_slots > 0").groupBy("station_id", "ts").agg(nearest)
    return full.join(best, ["station_id", "ts"], "left").select("station_id", "ts", "best.alternative", "best.distance_m", "best.free_slots")
