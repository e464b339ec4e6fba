"""How completely stations report: missing days, missing partners of a reading, and shares per decade.

A station-day has an element if any delivered row of it carries a value,
flagged or not; repeats, re-deliveries and corrections count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.readings import country_code, is_element, parse_obs_date
from stationlab.schemas import CORE_ELEMENTS
from stationlab.sources.daily import type_readings


def valued_readings(raw: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Typed readings of ``elements`` that have a station, a date and a value."""
    typed = type_readings(raw.where(is_element(F.col("element"), elements)))
    return typed.where(F.col("station_id").isNotNull() & F.col("obs_date").isNotNull() & F.col("value").isNotNull())


def archive_range(raw: DataFrame) -> tuple[date | None, date | None]:
    """The earliest and latest date that parses in the archive, (None, None) without one."""
    day = parse_obs_date(F.col("obs_date"))
    return tuple(raw.agg(F.min(day), F.max(day)).first())


def minimum_without_maximum(raw: DataFrame) -> DataFrame:
    """Per country and year, the station-days with TMIN, those among them without TMAX, and their stations."""
    days = (
        valued_readings(raw, ("TMIN", "TMAX"))
        .groupBy("station_id", "obs_date")
        .agg(F.max(F.col("element") == "TMIN").alias("tmin"), F.max(F.col("element") == "TMAX").alias("tmax"))
        .where("tmin")
    )
    per_station = days.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(~F.col("tmax")).alias("missing")
    )
    return per_station.groupBy(country_code(F.col("station_id")).alias("country_code"), "year").agg(
        F.sum("days").alias("tmin_days"), F.sum("missing").alias("missing_tmax_days"), F.count_if(F.col("missing") > 0).alias("station_count")
    )


def decade_availability(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per country, decade and element, the share of station-days with a reading.

    The stations are those that report the element at any time, the decades
    those that the archive touches, and a decade's days those within the
    archive's range.
    """
    low, high = archive_range(raw)
    decade = (F.floor(F.year("obs_date") / 10) * 10).cast("int")
    days = valued_readings(raw, elements).select("station_id", "element", "obs_date").distinct()
    per_station = days.groupBy("station_id", "element", decade.alias("decade")).agg(F.count(F.lit(1)).alias("days"))
    # A station counts in the first decade it reports, so that sums over decades count it once.
    first = F.min("decade").over(Window.partitionBy("station_id", "element"))
    per_decade = (
        per_station.withColumn("new", (F.col("decade") == first).cast("long"))
        .groupBy(country_code(F.col("station_id")).alias("country_code"), "element", "decade")
        .agg(F.sum("days").alias("days"), F.sum("new").alias("new"))
    )
    reported = per_decade.groupBy("country_code", "element").agg(
        F.sum("new").alias("station_count"), F.map_from_entries(F.collect_list(F.struct("decade", "days"))).alias("by_decade")
    )
    start, end = F.lit(low).cast("date"), F.lit(high).cast("date")
    decades = F.sequence((F.floor(F.year(start) / 10) * 10).cast("int"), F.year(end), F.lit(10))
    rows = reported.select("country_code", F.explode(decades).alias("decade"), "element", "station_count", "by_decade")
    within = F.datediff(F.least(F.make_date(F.col("decade") + 9, F.lit(12), F.lit(31)), end), F.greatest(F.make_date("decade", F.lit(1), F.lit(1)), start)) + 1
    found = F.coalesce(F.try_element_at("by_decade", F.col("decade")), F.lit(0)).cast("long")
    return rows.select(
        "country_code", "decade", "element", "station_count", found.alias("reported_days"), (found / (F.col("station_count") * within)).alias("share")
    )


def span_gaps(inventory: DataFrame, raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per station and element, the days missing from the years that the inventory claims.

    Days of the claimed span outside the archive's range are unchecked, never
    missing. All counts are NULL where a year is unknown or the first is
    after the last.
    """
    low, high = archive_range(raw)
    claimed = (
        inventory.where(F.col("station_id").isNotNull() & F.col("element").isin(list(elements)))
        .groupBy("station_id", "element")
        .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    )
    yearly = (
        valued_readings(raw, elements).select("station_id", "element", "obs_date").distinct()
        .groupBy("station_id", "element", F.year("obs_date").alias("year")).agg(F.count(F.lit(1)).alias("days"))
    )
    inside = F.col("year").between(F.col("first_year"), F.col("last_year"))
    counted = (
        claimed.join(yearly, ["station_id", "element"], "left")
        .groupBy("station_id", "element", "first_year", "last_year")
        .agg(F.coalesce(F.sum(F.when(inside, F.col("days"))), F.lit(0)).alias("reported"))
    )
    start, end = F.make_date("first_year", F.lit(1), F.lit(1)), F.make_date("last_year", F.lit(12), F.lit(31))
    known = F.col("first_year") <= F.col("last_year")
    if low is None:
        checked = F.lit(0)
    else:
        checked = F.greatest(F.datediff(F.least(end, F.lit(high)), F.greatest(start, F.lit(low))) + 1, F.lit(0))
    return counted.select(
        "station_id", "element", "first_year", "last_year",
        F.when(known, F.col("reported")).alias("reported_days"),
        F.when(known, checked - F.col("reported")).cast("long").alias("missing_days"),
        F.when(known, F.datediff(end, start) + 1 - checked).cast("long").alias("unchecked_days"),
    )
