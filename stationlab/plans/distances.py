"""Runnable distance queries over the station file of an archive folder.

The ``*_SQL`` constants state the results by brute force over all pairs,
which is only sensible at small scale; the queries themselves never
compare every pair unless the pairs are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import geo
from stationlab.plans import sql
from stationlab.sources import tables

_LOCATED = f"SELECT station_id, latitude, longitude FROM ({sql.STATIONS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
_DISTANCE = sql.haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")


def station_distance(spark: SparkSession, root: str, station_id: str = "EOW94669947") -> DataFrame:
    """Distance from every located station to one reference station."""
    return geo.distance_to_station(tables.stations(spark, root), station_id)


STATION_DISTANCE_SQL = f"""
WITH p AS ({_LOCATED})
SELECT b.station_id, {_DISTANCE} AS distance_m FROM p a JOIN p b ON a.station_id = 'EOW94669947'
"""


def stations_within_radius(
    spark: SparkSession, root: str, station_id: str = "EOW94669947", radius_m: float = 250_000.0
) -> DataFrame:
    """Located stations within ``radius_m`` of a reference station, itself excluded."""
    return geo.within_radius(tables.stations(spark, root), station_id, radius_m)


STATIONS_WITHIN_RADIUS_SQL = f"""
WITH p AS ({_LOCATED})
SELECT b.station_id, {_DISTANCE} AS distance_m FROM p a JOIN p b ON a.station_id = 'EOW94669947'
WHERE b.station_id <> a.station_id AND {_DISTANCE} <= 250000
"""


def station_pair_distances(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """Distance between every two located stations of one country."""
    stations = tables.stations(spark, root)
    return geo.pairwise_distances(stations.where(stations.station_id.startswith(country)))


_PAIRS = f"""
WITH p AS ({_LOCATED})
SELECT substr(a.station_id, 1, 2) AS country_code, a.station_id AS station_a, b.station_id AS station_b,
       {_DISTANCE} AS distance_m
FROM p a JOIN p b ON substr(a.station_id, 1, 2) = substr(b.station_id, 1, 2) AND a.station_id < b.station_id
"""

STATION_PAIR_DISTANCES_SQL = f"""
SELECT station_a, station_b, distance_m FROM ({_PAIRS}) WHERE starts_with(station_a, 'SG') AND starts_with(station_b, 'SG')
"""


def closest_station_pair(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """The two stations of one country closest together at a positive distance."""
    stations = tables.stations(spark, root)
    return geo.closest_pair(stations.where(stations.station_id.startswith(country)))


CLOSEST_STATION_PAIR_SQL = f"""
SELECT station_a, station_b, distance_m FROM ({STATION_PAIR_DISTANCES_SQL}) WHERE distance_m > 0
ORDER BY distance_m, station_a, station_b LIMIT 1
"""


def closest_pair_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Every country's closest pair of stations at a positive distance."""
    return geo.closest_pairs(tables.stations(spark, root), ("country_code",))


CLOSEST_PAIR_PER_COUNTRY_SQL = f"""
SELECT country_code, station_a, station_b, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY distance_m, station_a, station_b) AS rn
  FROM ({_PAIRS}) WHERE distance_m > 0
) WHERE rn = 1
"""


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Each located station's nearest other station anywhere."""
    return geo.nearest_stations(tables.stations(spark, root))


NEAREST_STATION_SQL = f"""
WITH p AS ({_LOCATED})
SELECT station_id, nearest_station_id, distance_m FROM (
  SELECT a.station_id, b.station_id AS nearest_station_id, {_DISTANCE} AS distance_m,
         row_number() OVER (PARTITION BY a.station_id ORDER BY {_DISTANCE}, b.station_id) AS rn
  FROM p a JOIN p b ON a.station_id <> b.station_id
) WHERE rn = 1
"""


def station_proximity_groups(spark: SparkSession, root: str, link_m: float = 1_000.0) -> DataFrame:
    """Stations chained together by links of at most ``link_m`` metres."""
    return geo.proximity_groups(tables.stations(spark, root), link_m)


STATION_PROXIMITY_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({_LOCATED}),
links AS (
  SELECT a.station_id AS src, b.station_id AS dst FROM p a JOIN p b
    ON a.station_id <> b.station_id AND {_DISTANCE} <= 1000
),
reach(station_id, member) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.station_id, l.dst FROM reach r JOIN links l ON r.member = l.src
),
groups AS (
  SELECT station_id, least(station_id, min(member)) AS group_id FROM reach GROUP BY station_id
)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
