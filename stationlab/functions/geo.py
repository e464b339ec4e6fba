"""Great-circle distance and 3-D grid cells as built-in column expressions.

Distances use the haversine formula on a sphere of radius 6,371 km:
``h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)``, capped at 1, and
``d = 2 · R · asin(√h)`` metres. Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.schemas import EARTH_RADIUS_M


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    ``h`` is capped with ``when`` rather than ``least``: ``least(1, NULL)`` is 1,
    which would turn a missing coordinate into half the globe.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def with_distance(
    df: DataFrame, *, lat1: str, lon1: str, lat2: str, lon2: str, name: str = "distance_m"
) -> DataFrame:
    """Add the great-circle distance in metres between two points held in columns of each row."""
    return df.withColumn(name, haversine_m(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as a 3-D unit vector (x, y, z); chord length grows with distance."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_distance(distance_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Chord length on the unit sphere of a great-circle distance in metres."""
    angle = min(distance_m / radius_m, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def cell_index(coord: Column, side: Column | float) -> Column:
    """Grid index of one unit-vector coordinate in cells of the given side.

    Coordinates lie in [-1, 1]; the shift keeps indices non-negative.
    """
    side_col = side if isinstance(side, Column) else F.lit(float(side))
    return F.floor((coord + F.lit(1.0)) / side_col).cast("long")
