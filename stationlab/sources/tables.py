"""Reading the archive's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.text import cut
from stationlab.sources.fixed_width import parse_countries, parse_inventory, parse_states, parse_stations

# Table names inside an archive folder, one Parquet file or folder each.
DAILY_TABLE = "daily_obs"
STATION_LINES = "station_lines"
INVENTORY_LINES = "inventory_lines"
COUNTRY_LINES = "country_lines"
STATE_LINES = "state_lines"
ARCHIVE_FILES = "archive_files"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_daily(spark: SparkSession, root: str) -> DataFrame:
    """The raw daily readings table: eight text fields, source file and arrival time."""
    return read_table(spark, root, DAILY_TABLE)


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations from the station lines table."""
    return parse_stations(read_table(spark, root, STATION_LINES), "line")


def unique_stations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations, one per id: of several lines only the smallest counts. Lines without an id are left out."""
    lines = read_table(spark, root, STATION_LINES)
    one = lines.groupBy(cut(F.col("line"), 1, 11).alias("id")).agg(F.min("line").alias("line"))
    return parse_stations(one.where("id is not null"), "line")


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Parsed inventory rows from the inventory lines table; repeated lines kept."""
    return parse_inventory(read_table(spark, root, INVENTORY_LINES), "line")


def countries(spark: SparkSession, root: str) -> DataFrame:
    """Parsed countries from the country lines table."""
    return parse_countries(read_table(spark, root, COUNTRY_LINES), "line")


def states(spark: SparkSession, root: str) -> DataFrame:
    """Parsed states from the state lines table."""
    return parse_states(read_table(spark, root, STATE_LINES), "line")
