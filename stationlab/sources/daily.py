"""Readers for daily readings: yearly gzip CSV files or an archive table.

Raw readings keep the eight delivered fields as text plus ``source_file``
and ``loaded_at``. Typing happens after reading, so a malformed field never
drops or fails a row: it becomes NULL and the row gets a ``problem`` code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.readings import DATE_PATTERN, parse_obs_date, parse_value, problem
from stationlab.functions.text import blank_to_null
from stationlab.schemas import DAILY_CSV_SCHEMA, INGESTED_COLUMNS, READING_FIELDS, TYPED_READING_COLUMNS


def year_file(year: int) -> str:
    """The name of a year's file in the archive."""
    return f"{int(year)}.csv.gz"


def read_daily_csv(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Read headerless yearly CSV files ``<root>/<year>.csv.gz`` with the fixed schema.

    ``years=None`` reads the whole folder. A list of years becomes one glob, so
    a missing year contributes nothing; the read fails only if nothing matches.
    Gzip files are not splittable, so each year is read by a single task.
    ``source_file`` is the file name and ``loaded_at`` its modification time.
    """
    if years is None:
        path = f"{root.rstrip('/')}/*.csv.gz"
    else:
        names = sorted({year_file(y) for y in years})
        path = f"{root.rstrip('/')}/{{{','.join(names)}}}" if len(names) > 1 else f"{root.rstrip('/')}/{names[0]}"
    frame = spark.read.schema(DAILY_CSV_SCHEMA).option("header", "false").csv(path)
    return frame.select(
        *READING_FIELDS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def profile_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows and bytes per yearly CSV file of an archive folder: file name, size in bytes, row count.

    Each file's name and size come from the reader's file metadata, so the
    profile is one scan and one small aggregation; no file is listed on the
    driver beyond what the reader itself does.
    """
    frame = spark.read.schema(DAILY_CSV_SCHEMA).option("header", "false").csv(f"{root.rstrip('/')}/*.csv.gz")
    return frame.groupBy(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_size").alias("file_size")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def select_files(raw: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows of an archive table whose ``source_file`` is one of the years' files.

    The filter reaches the Parquet scan, and prunes partitions when the
    archive is partitioned by ``source_file``.
    """
    return raw.where(F.col("source_file").isin([year_file(y) for y in sorted(set(years))]))


def type_readings(raw: DataFrame, date_pattern: str = DATE_PATTERN) -> DataFrame:
    """Type and validate raw readings: one output row per input row, repeats kept.

    Text fields are trimmed with blank as NULL; ``obs_date`` is a date only
    for eight digits forming a valid date; ``value`` is a decimal number or
    NULL; ``problem`` is 'bad_date', 'bad_value' or NULL.
    """
    obs_date = parse_obs_date(F.col("obs_date"), date_pattern)
    value = parse_value(F.col("value"))
    extra = [c for c in ("source_file", "loaded_at") if c in raw.columns]
    typed = raw.select(
        blank_to_null(F.col("station_id")).alias("station_id"),
        obs_date.alias("obs_date"),
        F.year(obs_date).alias("year"),
        blank_to_null(F.col("element")).alias("element"),
        value.alias("value"),
        blank_to_null(F.col("measurement_flag")).alias("measurement_flag"),
        blank_to_null(F.col("quality_flag")).alias("quality_flag"),
        blank_to_null(F.col("source_flag")).alias("source_flag"),
        blank_to_null(F.col("obs_time")).alias("obs_time"),
        *[F.col(c) for c in extra],
        problem(obs_date, F.col("value"), value).alias("problem"),
    )
    return typed


def ingest_readings(raw: DataFrame, date_pattern: str = DATE_PATTERN) -> DataFrame:
    """Typed readings with provenance and problem code, in the ingest column order."""
    return type_readings(raw, date_pattern).select(*INGESTED_COLUMNS)


def typed_readings(raw: DataFrame, date_pattern: str = DATE_PATTERN) -> DataFrame:
    """Typed readings without provenance: station, date, year, element, value, flags, time."""
    return type_readings(raw, date_pattern).select(*TYPED_READING_COLUMNS)
