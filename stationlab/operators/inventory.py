"""Operators over the station inventory: element coverage, year ranges, activity.

Element counts are counts of distinct elements, so a repeated inventory
line is counted once and a station with a repeated core line but a missing
core element never passes the all-core test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.sizing import broadcast_if_small
from stationlab.schemas import CORE_ELEMENTS
from stationlab.sources.daily import type_readings

# Ways to decide whether a station was active in a year from its inventory:
# "boundary" matches a first or last year equal to the year; "span" matches
# any year between the first and the last.
ACTIVITY_MODES = ("boundary", "span")


def with_core_flag(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Add ``core_flag``: 1 when the element is a core element, else 0 (NULL gives 0)."""
    return inventory.withColumn("core_flag", F.when(F.col("element").isin(list(core)), 1).otherwise(0))


def other_elements(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct inventory rows whose element is present and not a core element."""
    test = F.col("element").isNotNull() & ~F.col("element").isin(list(core))
    return inventory.where(test).distinct()


def element_summary(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per station: distinct elements in all, core ones, and the rest; zeros kept.

    The (station, element) pairs are made distinct first, then counted in one
    aggregation; both steps combine map-side.
    """
    pairs = inventory.where(F.col("station_id").isNotNull()).select("station_id", "element").distinct()
    is_core = F.col("element").isin(list(core))
    return pairs.groupBy("station_id").agg(
        F.count("element").alias("element_count"),
        F.count_if(is_core).alias("core_element_count"),
        F.count_if(F.col("element").isNotNull() & ~is_core).alias("other_element_count"),
    )


def inventory_summary(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per station in one pass: distinct element counts (all, core, other) and the year range.

    The inventory is first reduced to (station, element) with that pair's
    years, then to stations: two chained aggregations, both combining
    map-side, instead of two separate summaries joined together.
    """
    pairs = (
        inventory.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    )
    is_core = F.col("element").isin(list(core))
    return pairs.groupBy("station_id").agg(
        F.count("element").alias("element_count"),
        F.count_if(is_core).alias("core_element_count"),
        F.count_if(F.col("element").isNotNull() & ~is_core).alias("other_element_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def stations_with_all_core(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Station ids whose inventory lists every core element."""
    return (
        element_summary(inventory, core)
        .where(F.col("core_element_count") == len(set(core)))
        .select("station_id")
    )


def year_filter(year: int, mode: str = "boundary"):
    """The inventory test of activity in a year for a mode of ``ACTIVITY_MODES``."""
    if mode == "boundary":
        return (F.col("first_year") == year) | (F.col("last_year") == year)
    if mode == "span":
        return (F.col("first_year") <= year) & (F.col("last_year") >= year)
    raise ValueError(f"mode must be one of {ACTIVITY_MODES}, got {mode!r}")


def active_stations(inventory: DataFrame, year: int, mode: str = "boundary") -> DataFrame:
    """Distinct station ids with an inventory row active in ``year``; NULL years never match."""
    return (
        inventory.where(F.col("station_id").isNotNull() & year_filter(year, mode))
        .select("station_id")
        .distinct()
    )


def active_station_count(inventory: DataFrame, year: int, mode: str = "boundary") -> DataFrame:
    """One row: the number of stations active in ``year``."""
    return active_stations(inventory, year, mode).agg(F.count(F.lit(1)).alias("station_count"))


def active_station_counts(inventory: DataFrame, year: int) -> DataFrame:
    """One row with the stations active in ``year`` under both modes, from one pass over the inventory."""
    per_station = (
        inventory.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.max(F.coalesce(year_filter(year, "boundary"), F.lit(False))).alias("boundary"),
            F.max(F.coalesce(year_filter(year, "span"), F.lit(False))).alias("span"),
        )
    )
    return per_station.agg(
        F.count_if(F.col("boundary")).alias("active_boundary"), F.count_if(F.col("span")).alias("active_span")
    )


def station_year_range(inventory: DataFrame) -> DataFrame:
    """Per station: the smallest first year and the largest last year, NULLs ignored."""
    return (
        inventory.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    )


def element_coverage_by_country(
    stations: DataFrame, inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Per country code and core element: listed stations whose inventory has that element.

    The inventory is reduced to distinct (station, core element) pairs before
    it meets the station list, which is broadcast when its size allows.
    """
    pairs = (
        inventory.where(F.col("element").isin(list(core)) & F.col("station_id").isNotNull())
        .select("station_id", "element")
        .distinct()
    )
    listed = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    matched = pairs.join(broadcast_if_small(listed), "station_id", "left_semi")
    return matched.groupBy(F.substring("station_id", 1, 2).alias("country_code"), "element").agg(
        F.count(F.lit(1)).alias("station_count")
    )


def reconcile_with_readings(inventory: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Compare inventory years with the years present in the daily readings, per station and element.

    Readings are reduced to one row per (station, element) with their first
    and last year before the full outer join, so the join is as small as
    the inventory.
    """
    inv = (
        inventory.where(F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.min("first_year").alias("inv_first_year"), F.max("last_year").alias("inv_last_year"))
        .withColumn("in_inventory", F.lit(True))
    )
    obs = (
        type_readings(raw_daily)
        .where(F.col("year").isNotNull() & F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.min("year").alias("obs_first_year"), F.max("year").alias("obs_last_year"))
        .withColumn("in_daily", F.lit(True))
    )
    both = inv.join(obs, ["station_id", "element"], "full_outer")
    status = (
        F.when(F.col("in_inventory") & F.col("in_daily"), F.lit("both"))
        .when(F.col("in_inventory"), F.lit("inventory_only"))
        .otherwise(F.lit("daily_only"))
    )
    within = F.when(
        status == "both",
        F.coalesce(
            (F.col("inv_first_year") <= F.col("obs_first_year")) & (F.col("obs_last_year") <= F.col("inv_last_year")),
            F.lit(False),
        ),
    )
    return both.select(
        "station_id",
        "element",
        "inv_first_year",
        "inv_last_year",
        "obs_first_year",
        "obs_last_year",
        status.alias("status"),
        within.alias("within_range"),
    )
