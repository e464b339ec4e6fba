"""Jobs that write tables and exports: ingest, enrichment, CSV exports, current readings.

Each ``run_*`` function takes DataFrames and output paths and performs the
writes; the ``(spark, root)`` functions read an archive folder, write under
a fresh folder of the session's shared output location, and return the
written result read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import observations as obs
from stationlab.operators import stations as st
from stationlab.operators.latest import LatestReadings, dated_readings
from stationlab.plans import readings as reading_queries
from stationlab.plans import sql
from stationlab.schemas import INGESTED_COLUMNS, READING_FIELDS, LAYOUTS
from stationlab.session import checkpoint_dir, fixed_dir, work_dir
from stationlab.sinks.files import read_csv_text, write_csv, write_partitioned
from stationlab.sources import tables
from stationlab.sources.daily import ingest_readings
from stationlab.sources.fixed_width import parse_with_checks

CLEAN = "clean"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class IngestOutput:
    """Where an ingest run wrote its clean table and its quarantined rows."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/status={CLEAN}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/status={QUARANTINE}"


def run_daily_ingest(raw: DataFrame, output: str) -> IngestOutput:
    """Type and validate raw readings and write them in one pass over the input.

    Clean rows land in ``<output>/status=clean``, a table partitioned by
    year; rows with a problem land in ``<output>/status=quarantine``. A rerun
    overwrites both. The rebalance hint lets adaptive execution cut each
    (status, year) into evenly sized files: small years are merged into one
    task and a large year, or a busy station, is split across several.
    """
    typed = ingest_readings(raw).withColumn(
        "status", F.when(F.col("problem").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    write_partitioned(typed, output, ["status", "year"])
    return IngestOutput(output)


def run_archive_layout(raw: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write raw readings as a Parquet table partitioned by yearly file, sorted by station and date.

    Reading a year then prunes to that file's partition, and inside each file
    rows are ordered by station and date, so row-group statistics let a
    station or country filter skip most of the data. The rebalance hint cuts
    each yearly file into evenly sized output files.
    """
    (
        raw.hint("rebalance", "source_file")
        .sortWithinPartitions("source_file", "station_id", "obs_date")
        .write.mode(mode)
        .partitionBy("source_file")
        .parquet(path)
    )
    return path


def archive_layout(spark: SparkSession, root: str) -> DataFrame:
    """Lay the raw archive out by yearly file; returns the laid-out table, columns as delivered."""
    raw = tables.raw_daily(spark, root)
    path = run_archive_layout(raw, work_dir(spark, "archive-layout"))
    return spark.read.parquet(path).select(*raw.columns)


ARCHIVE_LAYOUT_SQL = "SELECT * FROM daily_obs"


def read_ingested(spark: SparkSession, output: IngestOutput) -> DataFrame:
    """All ingested rows, clean and quarantined, in the ingest column order."""
    return spark.read.parquet(output.root).select(*INGESTED_COLUMNS)


def daily_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ingest the archive's raw readings into a year-partitioned table and a quarantine folder.

    Both are written to ``output``, by default one folder per archive, where
    a rerun replaces them.
    """
    output = run_daily_ingest(tables.raw_daily(spark, root), output or fixed_dir(spark, "daily-ingest", root))
    return read_ingested(spark, output)


DAILY_INGEST_SQL = sql.DAILY_TYPED


def run_metadata_ingest(spark: SparkSession, lines: dict[str, DataFrame], output: str) -> DataFrame:
    """Parse the fixed-width files, write typed tables and report counts per table.

    ``lines`` maps 'stations', 'inventory', 'countries' and 'states' to
    one-column DataFrames of text lines. Inventory is written without exact
    duplicate rows. Bad lines (blank first field, or a numeric field that
    is present but unparsable) are written with NULLs and counted.
    """
    reports = []
    for name in ("stations", "inventory", "countries", "states"):
        layout = LAYOUTS[name]
        checked = parse_with_checks(lines[name], layout)
        rows = checked.select(*layout.columns)
        if name == "inventory":
            rows = rows.distinct()
        path = f"{output}/{name}"
        rows.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).count()
        reports.append(
            checked.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("line_count"),
                F.lit(written).cast("long").alias("row_count"),
                F.count_if(F.col("bad_line")).alias("bad_line_count"),
            )
        )
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def metadata_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse and write the four metadata files; one count row per table."""
    lines = {
        "stations": tables.read_table(spark, root, tables.STATION_LINES),
        "inventory": tables.read_table(spark, root, tables.INVENTORY_LINES),
        "countries": tables.read_table(spark, root, tables.COUNTRY_LINES),
        "states": tables.read_table(spark, root, tables.STATE_LINES),
    }
    return run_metadata_ingest(spark, lines, work_dir(spark, "metadata-ingest"))


def run_station_enrichment(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame, path: str
) -> str:
    """Write one enriched row per station: country, state, element counts and year range."""
    st.enrich_stations(stations, countries, states, inventory).write.mode("overwrite").parquet(path)
    return path


def station_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the enriched station table; returns it read back."""
    path = run_station_enrichment(
        tables.stations(spark, root),
        tables.countries(spark, root),
        tables.states(spark, root),
        tables.inventory(spark, root),
        work_dir(spark, "station-enrichment"),
    )
    return spark.read.parquet(path)


STATION_ENRICHMENT_SQL = f"""
WITH stations AS ({sql.STATIONS}), countries AS ({sql.COUNTRIES}), states AS ({sql.STATES}),
inventory AS ({sql.INVENTORY}),
pairs AS (SELECT DISTINCT station_id, element FROM inventory WHERE station_id IS NOT NULL),
summary AS (
  SELECT station_id, count(element) AS element_count,
         count(*) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_element_count,
         count(*) FILTER (WHERE element IS NOT NULL AND element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
           AS other_element_count
  FROM pairs GROUP BY station_id
),
years AS (
  SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year
  FROM inventory WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT s.*, substr(s.station_id, 1, 2) AS country_code, c.country_name, t.state_name,
       m.element_count, m.core_element_count, m.other_element_count, y.first_year, y.last_year
FROM stations s
LEFT JOIN countries c ON substr(s.station_id, 1, 2) = c.country_code
LEFT JOIN states t ON s.state_code = t.state_code
LEFT JOIN summary m ON s.station_id = m.station_id
LEFT JOIN years y ON s.station_id = y.station_id
"""


def run_temperature_export(raw: DataFrame, country: str, path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Export one country's distinct TMAX/TMIN readings, and their number per year, as headerless CSV.

    The readings go to ``<path>/readings``, the counts to ``<path>/per_year``;
    both are returned. The archive is read once. The write fails when the
    folders exist, unless ``mode="overwrite"`` is asked for.
    """
    checkpoint_dir(raw.sparkSession)
    extract = obs.temperature_extract(raw, country).checkpoint()
    write_csv(extract, f"{path}/readings", mode=mode)
    per_year = obs.observations_per_year(extract).checkpoint()
    write_csv(per_year, f"{path}/per_year", mode=mode)
    return extract, per_year


def temperature_extract_export(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """Export the temperature extract to a new folder; returns the extract."""
    extract, _per_year = run_temperature_export(
        tables.raw_daily(spark, root), country, work_dir(spark, "temperature-extract")
    )
    return extract


def csv_export_roundtrip(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """Export the temperature extract and read it back with every field as text."""
    path = work_dir(spark, "temperature-roundtrip")
    run_temperature_export(tables.raw_daily(spark, root), country, path)
    return read_csv_text(spark, f"{path}/readings", READING_FIELDS)


CSV_EXPORT_ROUNDTRIP_SQL = f"""
SELECT {', '.join(f"nullif({c}, '') AS {c}" for c in READING_FIELDS)} FROM ({reading_queries.TEMPERATURE_EXTRACT_SQL})
"""


def run_mean_precipitation_export(raw: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Export per country and year the mean of distinct precipitation readings as headerless CSV."""
    checkpoint_dir(raw.sparkSession)
    means = obs.mean_by_country_year(raw, "PRCP").select("country_code", "year", "mean_value").checkpoint()
    write_csv(means, path, mode=mode)
    return means


def mean_precipitation_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the precipitation means to a new folder; returns them."""
    return run_mean_precipitation_export(tables.raw_daily(spark, root), work_dir(spark, "mean-precipitation"))


def arrival_cuts(raw: DataFrame, batches: int) -> list:
    """``batches - 1`` arrival times splitting the readings into batches of similar size."""
    if batches <= 1:
        return []
    fractions = [i / batches for i in range(1, batches)]
    cuts = raw.agg(F.percentile_approx("loaded_at", fractions, 1000).alias("q")).first()["q"]
    return sorted(set(cuts or []))


def run_latest_upsert(spark: SparkSession, raw: DataFrame, path: str, batches: int = 2) -> LatestReadings:
    """Merge the dated readings into a current-readings table in batches of arrival time.

    Each batch is one upsert. Batches are
    plain comparisons on ``loaded_at``, so they reach the Parquet scan and
    skip row groups of an archive stored in arrival order.
    """
    table = LatestReadings(spark, path)
    cuts = arrival_cuts(raw, batches)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        test = F.lit(True)
        if lo is not None:
            test = test & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            test = test & (F.col("loaded_at") < F.lit(hi))
        table.upsert(dated_readings(raw.where(test)))
    return table


def daily_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every reading after merging the archive in arrival batches."""
    table = run_latest_upsert(spark, tables.raw_daily(spark, root), work_dir(spark, "latest-readings"))
    return table.current()


DAILY_LATEST_UPSERT_SQL = f"""
SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, obs_date, element
    ORDER BY loaded_at DESC, value DESC NULLS LAST, measurement_flag DESC NULLS LAST, quality_flag DESC NULLS LAST,
             source_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
  FROM ({sql.DAILY_TYPED}) WHERE obs_date IS NOT NULL
) WHERE rn = 1
"""
