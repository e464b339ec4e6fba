"""Tables for analysis: one row per station and day, and daily temperatures on a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.operators.climate import clean_readings
from stationlab.operators.sizing import broadcast_if_small
from stationlab.operators.surroundings import pairs_within
from stationlab.schemas import CORE_ELEMENTS

UNKNOWN_ELEVATION = -999.9
# Names of the core elements as columns, and what a raw value is divided by to give that unit.
UNITS = {"PRCP": ("prcp_mm", 10), "SNOW": ("snow_mm", 1), "SNWD": ("snwd_mm", 1), "TMAX": ("tmax_c", 10), "TMIN": ("tmin_c", 10)}

GRID_DEGREES = 2
GRID_RADIUS_M = 400_000.0
GRID_STATIONS = 4


def daily_weather(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and day with a clean core reading: position and the five elements in real units.

    ``stations`` has one row per id. Stations that it lacks keep their rows.
    """
    values = [(F.max(F.when(F.col("element") == e, F.col("value"))) / unit).alias(name) for e, (name, unit) in UNITS.items()]
    days = clean_readings(raw, CORE_ELEMENTS).groupBy("station_id", "obs_date").agg(*values)
    elevation = F.when(F.col("elevation") != UNKNOWN_ELEVATION, F.col("elevation"))
    places = stations.select("station_id", "latitude", "longitude", elevation.alias("elevation_m"))
    return days.join(broadcast_if_small(places), "station_id", "left").select(
        "station_id", "obs_date", "latitude", "longitude", "elevation_m", *[name for name, _ in UNITS.values()]
    )


def grid_centres(spark: SparkSession) -> DataFrame:
    """The middle of every cell of the grid; ``id`` is its position as a pair."""
    half = GRID_DEGREES / 2
    rows = spark.range(180 // GRID_DEGREES).select((F.col("id") * GRID_DEGREES - 90 + half).alias("latitude"))
    centres = rows.select("latitude", F.explode(F.sequence(F.lit(0), F.lit(360 // GRID_DEGREES - 1))).alias("column"))
    return centres.select("latitude", (F.col("column") * GRID_DEGREES - 180 + half).alias("longitude")).withColumn("id", F.struct("latitude", "longitude"))


def gridded_temperature(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Per day and grid cell near a station: the maximum temperature, from the nearest stations that day by inverse squared distance.

    ``stations`` has one row per id; those without a position on the globe are
    left out. The distances from stations to cells are worked out once. Each
    task drops all but the nearest readings of a cell before they are shuffled.
    """
    placed = stations.where("abs(latitude) <= 90 and abs(longitude) <= 180").select(F.col("station_id").alias("id"), "latitude", "longitude")
    reach = pairs_within(placed, grid_centres(raw.sparkSession), GRID_RADIUS_M).select(F.col("id").alias("station_id"), F.col("other").alias("cell"), "distance_m")
    readings = clean_readings(raw, ["TMAX"]).join(broadcast_if_small(reach), "station_id")
    nearest = Window.partitionBy("obs_date", "cell").orderBy("distance_m", "station_id")
    taken = readings.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= GRID_STATIONS)
    value, distance = F.col("value") / 10, F.col("distance_m")
    weight = F.when(distance > 0, 1 / (distance * distance))
    cells = taken.groupBy("obs_date", "cell").agg(
        F.count(F.lit(1)).alias("station_count"), F.min("distance_m").alias("nearest_m"),
        # Stations in the very centre count alone.
        F.coalesce(F.avg(F.when(distance == 0, value)), F.sum(weight * value) / F.sum(weight)).alias("tmax_c"),
    )
    return cells.select("obs_date", F.col("cell.latitude").alias("cell_latitude"), F.col("cell.longitude").alias("cell_longitude"), "station_count", "nearest_m", "tmax_c")
