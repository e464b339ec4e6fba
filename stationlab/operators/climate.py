"""Climate summaries over the current version of each reading.

A summary should count every reading once, in its latest delivered
version, and leave out readings that failed a quality check. These
operators start from ``latest_by_key`` and keep clean readings with a
parsed value; pairing the maximum and minimum temperature of one day is a
conditional aggregation per (station, day), so it needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.readings import is_element
from stationlab.operators.latest import dated_readings, latest_by_key
from stationlab.schemas import CORE_ELEMENTS
from stationlab.sources.daily import type_readings


def clean_current_readings(raw: DataFrame, elements) -> DataFrame:
    """The latest version of each reading of ``elements``, kept when it passed all checks and has a value."""
    current = latest_by_key(dated_readings(raw.where(is_element(F.col("element"), elements))))
    return current.where(F.col("quality_flag").isNull() & F.col("value").isNotNull())


def clean_readings(raw: DataFrame, elements) -> DataFrame:
    """``clean_current_readings`` of known stations: ``station_id``, ``obs_date``, ``element`` and ``value``.

    At most one reading per station, day and element.
    """
    return clean_current_readings(raw, elements).where(F.col("station_id").isNotNull()).select("station_id", "obs_date", "element", "value")


def daily_temperature_range(raw: DataFrame) -> DataFrame:
    """Per station and year: days with both a maximum and a minimum temperature, and their mean spread.

    The spread is TMAX minus TMIN of the same day, in tenths of a degree.
    """
    current = clean_current_readings(raw, ["TMAX", "TMIN"])
    days = current.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    paired = days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return paired.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.avg(F.col("tmax") - F.col("tmin")).alias("mean_range"),
    )


def annual_precipitation(raw: DataFrame) -> DataFrame:
    """Per station and year: total precipitation (tenths of mm) and the number of days reported."""
    current = clean_current_readings(raw, ["PRCP"])
    return current.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.sum("value").alias("total_precipitation"),
    )


def coverage_gaps(raw: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Per station, element and year: reported days, missing days and runs of missing days.

    A day is reported when any reading of the element has that date. Missing
    days and gaps are counted between the year's first and last reported
    day. A reported day starts a gap when the next day of the same year is
    not reported and it is not the year's last reported day; that test is
    one aggregation over the reported days together with the same days
    moved back by one (1 January excepted), so no window sorts a station's
    history in one task and no join is needed.
    """
    days = (
        type_readings(raw.where(is_element(F.col("element"), elements)))
        .where(F.col("obs_date").isNotNull() & F.col("station_id").isNotNull())
        .select("station_id", "element", "obs_date")
        .distinct()
    )
    key = ["station_id", "element"]
    marks = days.select(*key, "obs_date", F.lit(1).alias("reported"), F.lit(0).alias("next_reported")).unionByName(
        days.where(F.dayofyear("obs_date") != 1).select(
            *key, F.date_sub("obs_date", 1).alias("obs_date"), F.lit(0).alias("reported"), F.lit(1).alias("next_reported")
        )
    )
    per_day = (
        marks.groupBy(*key, "obs_date")
        .agg(F.max("reported").alias("reported"), F.max("next_reported").alias("next_reported"))
        .where(F.col("reported") == 1)
    )
    per_year = per_day.groupBy(*key, F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("reported_days"),
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count_if(F.col("next_reported") == 0).alias("unfollowed_days"),
    )
    return per_year.select(
        *key,
        "year",
        "reported_days",
        (F.datediff("last_day", "first_day") + 1 - F.col("reported_days")).cast("long").alias("missing_days"),
        (F.col("unfollowed_days") - 1).alias("gap_count"),
    )


def temperature_extremes(raw: DataFrame) -> DataFrame:
    """Per country code and year: the highest maximum and lowest minimum temperature, with where and when.

    Uses clean current readings. Ties go to the smallest station id, then the
    earliest date. A struct ``min`` (over the negated value for the maximum)
    picks each extreme with its station and date in one aggregation that
    combines map-side, so no ranking window gathers a country's readings in
    one task.
    """
    current = clean_current_readings(raw, ["TMAX", "TMIN"])
    keyed = current.select(
        F.substring("station_id", 1, 2).alias("country_code"),
        F.year("obs_date").alias("year"),
        "element",
        "value",
        "station_id",
        "obs_date",
    )
    hottest = F.min(F.when(F.col("element") == "TMAX", F.struct((-F.col("value")).alias("neg_value"), "station_id", "obs_date")))
    coldest = F.min(F.when(F.col("element") == "TMIN", F.struct("value", "station_id", "obs_date")))
    extremes = keyed.groupBy("country_code", "year").agg(hottest.alias("hi"), coldest.alias("lo"))
    return extremes.select(
        "country_code",
        "year",
        (-F.col("hi.neg_value")).alias("max_tmax"),
        F.col("hi.station_id").alias("max_tmax_station"),
        F.col("hi.obs_date").alias("max_tmax_date"),
        F.col("lo.value").alias("min_tmin"),
        F.col("lo.station_id").alias("min_tmin_station"),
        F.col("lo.obs_date").alias("min_tmin_date"),
    )


def record_extremes(raw: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Per station and element: clean current readings, and the highest and lowest with their dates.

    Ties go to the earliest date. Struct ``min`` aggregates (over the negated
    value for the highest) combine map-side, so a station holding a large
    share of the archive is reduced in every task before the shuffle.
    """
    current = clean_current_readings(raw, elements)
    return (
        current.groupBy("station_id", "element")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.min(F.struct((-F.col("value")).alias("neg_value"), "obs_date")).alias("hi"),
            F.min(F.struct("value", "obs_date")).alias("lo"),
        )
        .select(
            "station_id",
            "element",
            "reading_count",
            (-F.col("hi.neg_value")).alias("max_value"),
            F.col("hi.obs_date").alias("max_date"),
            F.col("lo.value").alias("min_value"),
            F.col("lo.obs_date").alias("min_date"),
        )
    )
