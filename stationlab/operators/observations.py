"""Operators over daily readings: distinct readings, counts, means, extracts and reports.

A reading's identity is its eight delivered fields compared as text, so
re-deliveries collapse while corrections (another value or flag) stay
apart. Filters always run before ``distinct`` so they reach the scan; the
projection to the eight fields happens before ``distinct`` too, and never a
narrower one, which would merge different readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.readings import country_code, parse_obs_date, parse_value, utc_date
from stationlab.functions.text import blank_to_null
from stationlab.operators.sizing import broadcast_if_small
from stationlab.schemas import CORE_ELEMENTS, READING_FIELDS, TEMPERATURE_ELEMENTS
from stationlab.session import checkpoint_dir
from stationlab.sources.daily import ingest_readings, type_readings

# Register precision of the distinct-count sketch: 2^14 registers, about
# 0.8% relative standard error, and exact while a group is small.
SKETCH_LG_K = 14
# Estimate up to which a group of stations is counted exactly.
SMALL_GROUP = 110

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def readings(raw: DataFrame) -> DataFrame:
    """The eight delivered fields of every raw row, repeats kept."""
    return raw.select(*READING_FIELDS)


def select_elements(raw: DataFrame, elements: Sequence[str], exclude: bool = False) -> DataFrame:
    """Distinct readings whose element is (or, with ``exclude``, is not) one of ``elements``.

    One ``isin`` filter replaces a union of per-element slices: the slices
    are disjoint, so the result is the same and the archive is scanned once.
    """
    test = F.col("element").isin(list(elements))
    if exclude:
        test = F.col("element").isNotNull() & ~test
    return raw.where(test).select(*READING_FIELDS).distinct()


def in_country(df: DataFrame, code: str) -> DataFrame:
    """Rows whose station id starts with a country code (case-sensitive)."""
    return df.where(F.col("station_id").startswith(code))


def core_observations(raw: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct readings of the core elements, the eight fields as delivered."""
    return select_elements(raw, core)


def element_counts(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct readings per element: ``element``, ``observation_count``."""
    return select_elements(raw, elements).groupBy("element").agg(F.count(F.lit(1)).alias("observation_count"))


def country_element_counts(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct readings per country code and element."""
    return (
        select_elements(raw, elements)
        .groupBy(country_code(F.col("station_id")).alias("country_code"), "element")
        .agg(F.count(F.lit(1)).alias("observation_count"))
    )


def quality_flag_counts(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct readings per element and quality flag; a NULL flag is a clean reading."""
    return (
        select_elements(raw, elements)
        .groupBy("element", blank_to_null(F.col("quality_flag")).alias("quality_flag"))
        .agg(F.count(F.lit(1)).alias("observation_count"))
    )


def temperature_extract(raw: DataFrame, country: str, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """One country's distinct maximum and minimum temperature readings, all eight fields."""
    return select_elements(in_country(raw, country), elements)


def observations_per_year(extract: DataFrame) -> DataFrame:
    """Rows per year of the parsed date; malformed dates form a NULL-year group."""
    year = F.year(parse_obs_date(F.col("obs_date")))
    return extract.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("observation_count"))


def with_year(df: DataFrame) -> DataFrame:
    """Add ``year``: the year of the parsed ``obs_date`` text, NULL when the date is malformed."""
    return df.withColumn("year", F.year(parse_obs_date(F.col("obs_date"))))


def years_covered(per_year: DataFrame) -> DataFrame:
    """One row: the number of non-NULL years in a per-year count."""
    return per_year.agg(F.count("year").alias("years_covered"))


def mean_by_country_year(raw: DataFrame, element: str = "PRCP") -> DataFrame:
    """Mean parsed value of an element's distinct readings per country code and year.

    Raw units, flagged readings included, NULL values ignored; a malformed
    date gives a NULL year. The country comes from the station id, so no join.
    """
    distinct = select_elements(raw, [element])
    return distinct.groupBy(
        country_code(F.col("station_id")).alias("country_code"),
        F.year(parse_obs_date(F.col("obs_date"))).alias("year"),
    ).agg(F.avg(parse_value(F.col("value"))).alias("mean_value"))


def mean_by_country_month(raw: DataFrame, element: str = "TMAX") -> DataFrame:
    """Mean parsed value of an element's distinct readings per country code, year and month.

    The seasonal counterpart of ``mean_by_country_year``; readings with a
    malformed date are left out, since they have no month.
    """
    distinct = select_elements(raw, [element])
    date = parse_obs_date(F.col("obs_date"))
    return (
        distinct.select(
            country_code(F.col("station_id")).alias("country_code"),
            F.year(date).alias("year"),
            F.month(date).alias("month"),
            parse_value(F.col("value")).alias("value"),
        )
        .where(F.col("year").isNotNull())
        .groupBy("country_code", "year", "month")
        .agg(F.avg("value").alias("mean_value"))
    )


def mean_by_state_year(raw: DataFrame, station_states: DataFrame, element: str = "PRCP") -> DataFrame:
    """Mean parsed value of an element's distinct readings per state and year.

    ``station_states`` has ``station_id``, ``state_code`` and ``state_name``;
    stations without a state name are left out. Readings are first reduced
    to a sum and count per (station, year), so the join moves one row per
    station-year instead of one per reading.
    """
    distinct = select_elements(raw, [element])
    value = parse_value(F.col("value"))
    per_station_year = distinct.groupBy("station_id", F.year(parse_obs_date(F.col("obs_date"))).alias("year")).agg(
        F.sum(value).alias("value_sum"), F.count(value).alias("value_count")
    )
    known = station_states.where(F.col("state_name").isNotNull()).select("station_id", "state_code", "state_name")
    joined = per_station_year.join(broadcast_if_small(known), "station_id", "inner")
    return joined.groupBy("state_code", "state_name", "year").agg(
        F.when(F.sum("value_count") > 0, F.sum("value_sum") / F.sum("value_count")).alias("mean_value")
    )


def station_element_year_counts(raw: DataFrame) -> DataFrame:
    """Distinct readings per station, element and parsed year; NULL years left out."""
    distinct = readings(raw).distinct()
    year = F.year(parse_obs_date(F.col("obs_date")))
    return (
        distinct.select("station_id", "element", year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("station_id", "element", "year")
        .agg(F.count(F.lit(1)).alias("observation_count"))
    )


def station_year_activity(raw: DataFrame) -> DataFrame:
    """Distinct reporting stations per country code and year.

    Written as two aggregations: the first reduces to one row per
    (country, year, station) with a map-side combine, so a station holding
    a large share of all rows costs no more than any other.
    """
    typed = type_readings(raw).where(F.col("year").isNotNull())
    per_station = typed.select(
        country_code(F.col("station_id")).alias("country_code"), "year", "station_id"
    ).distinct()
    return per_station.groupBy("country_code", "year").agg(F.count("station_id").alias("station_count"))


def approx_station_counts(raw: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct stations per element and year with a mergeable HLL sketch.

    The error is about 0.8%; sketches merge map-side, so no group is gathered
    whole. Groups estimated at ``SMALL_GROUP`` stations or fewer are counted
    exactly in a second pass that reads only them.
    """
    checkpoint_dir(raw.sparkSession)
    typed = type_readings(raw).where(F.col("year").isNotNull()).select("element", "year", "station_id")
    estimates = typed.groupBy("element", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("station_count")
    ).checkpoint()
    small = F.col("station_count") <= SMALL_GROUP
    counted = typed.join(broadcast_if_small(estimates.where(small).select("element", "year")), ["element", "year"])
    exact = counted.distinct().groupBy("element", "year").agg(F.count("station_id").alias("station_count"))
    return estimates.where(~small).unionByName(exact)


def approx_value_quantiles(
    raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact count and approximate median and 95th percentile of each element's distinct readings."""
    values = (
        select_elements(raw, elements)
        .select("element", parse_value(F.col("value")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    quantiles = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        values.groupBy("element")
        .agg(F.count(F.lit(1)).alias("value_count"), quantiles.alias("q"))
        .select(
            "element",
            "value_count",
            F.col("q")[0].alias("median_value"),
            F.col("q")[1].alias("p95_value"),
        )
    )


def orphan_observations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of stations missing from the station file, summarised per station id.

    Readings are reduced per station before the anti-join, so the join
    moves one row per station rather than every reading.
    """
    date = parse_obs_date(F.col("obs_date"))
    per_station = raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    known = stations.select("station_id").where(F.col("station_id").isNotNull())
    return per_station.join(broadcast_if_small(known), "station_id", "left_anti")


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per yearly file: raw rows, distinct readings and keys with conflicting versions.

    Three chained aggregations, each combining map-side: exact copies
    collapse before the first shuffle, so even a reading repeated millions
    of times moves as one row per task; versions then collapse per key.
    """
    key = ["source_file", "station_id", "obs_date", "element"]
    per_reading = raw.groupBy("source_file", *READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_reading.groupBy(*key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_row_count"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_key_count"),
    )


def late_arrival_report(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per yearly file: dated rows, rows arriving more than ``late_days`` late, and the largest delay.

    The delay is the UTC calendar date of ``loaded_at`` minus the reading's date.
    """
    date = parse_obs_date(F.col("obs_date"))
    delays = raw.select("source_file", F.datediff(utc_date(F.col("loaded_at")), date).alias("delay_days")).where(
        F.col("delay_days").isNotNull()
    )
    return delays.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("delay_days") > late_days).alias("late_count"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def validation_report(raw: DataFrame) -> DataFrame:
    """Raw rows per yearly file and validation outcome (NULL for a clean row)."""
    return ingest_readings(raw).groupBy("source_file", "problem").agg(F.count(F.lit(1)).alias("row_count"))


def file_profile(raw: DataFrame) -> DataFrame:
    """Raw rows per yearly file, repeats and bad rows included; sizes too when known."""
    keys = ["source_file"] + (["file_size"] if "file_size" in raw.columns else [])
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def head_readings(raw: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` raw readings sorted by all eight fields, NULL first: a repeatable preview.

    Sort plus limit plans as a top-k: each task keeps only ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in READING_FIELDS]
    return readings(raw).orderBy(*order).limit(n)


def storage_profile(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per yearly file, listed or with readings: its stored bytes, pieces of unknown size and rows.

    ``files`` lists stored pieces by ``source_file`` and ``byte_size``; equal
    pieces all count. The size is null if no piece's size is known.
    """
    stored = files.groupBy("source_file").agg(F.lit(True).alias("is_listed"), F.sum("byte_size").alias("byte_size"), F.count_if(F.col("byte_size").isNull()).alias("unknown_pieces"))
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    return stored.join(rows, "source_file", "full").select(
        "source_file", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), "byte_size",
        F.coalesce("unknown_pieces", F.lit(0)).cast("long").alias("unknown_pieces"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )
