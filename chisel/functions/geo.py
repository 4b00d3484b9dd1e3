"""Great-circle distance and a grid on the sphere for proximity joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as (x, y, z) on a sphere of radius ``EARTH_RADIUS_M``."""
    phi, lmb = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def chord_for(distance_m: float) -> float:
    """Straight-line (chord) length matching a great-circle distance."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m, math.pi * EARTH_RADIUS_M) / (2 * EARTH_RADIUS_M))


def chord_cell(coord: Column, cell_m: float) -> Column:
    """Index of the grid cell of side ``cell_m`` holding a Cartesian coordinate."""
    return F.floor(coord / F.lit(cell_m)).cast("bigint")
