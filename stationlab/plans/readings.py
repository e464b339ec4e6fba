"""Runnable queries over the daily readings of an archive folder.

Each function takes a session and the folder holding the archive's tables
and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in SQL over the raw tables, for checking the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import climate, coverage
from stationlab.operators import inventory as inv
from stationlab.operators import observations as obs
from stationlab.operators import stations as st
from stationlab.plans import sql
from stationlab.sources import tables
from stationlab.sources.daily import select_files, typed_readings
from stationlab.schemas import CORE_ELEMENTS, TYPED_READING_COLUMNS


def daily_year_scan(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """One year's file of readings, typed; the file, not the date, selects a row."""
    return typed_readings(select_files(tables.raw_daily(spark, root), [year]))


DAILY_YEAR_SCAN_SQL = f"""
SELECT {', '.join(TYPED_READING_COLUMNS)} FROM ({sql.DAILY_TYPED}) WHERE source_file = '2017.csv.gz'
"""


def daily_range_scan(spark: SparkSession, root: str, first_year: int = 2010, last_year: int = 2015) -> DataFrame:
    """The files of a range of years, typed; a missing year contributes nothing."""
    return typed_readings(select_files(tables.raw_daily(spark, root), range(first_year, last_year + 1)))


DAILY_RANGE_SCAN_SQL = f"""
SELECT {', '.join(TYPED_READING_COLUMNS)} FROM ({sql.DAILY_TYPED})
WHERE source_file IN ('2010.csv.gz', '2011.csv.gz', '2012.csv.gz', '2013.csv.gz', '2014.csv.gz', '2015.csv.gz')
"""


def daily_archive_count(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading in the archive, repeats and bad rows included."""
    return obs.row_count(tables.raw_daily(spark, root))


DAILY_ARCHIVE_COUNT_SQL = "SELECT count(*) AS row_count FROM daily_obs"


def archive_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per yearly file."""
    return obs.file_profile(tables.raw_daily(spark, root))


ARCHIVE_PROFILE_SQL = "SELECT source_file, count(*) AS row_count FROM daily_obs GROUP BY source_file"


def daily_head(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """A repeatable preview: the first ``n`` raw readings in order of all eight fields."""
    return obs.head_readings(tables.raw_daily(spark, root), n)


DAILY_HEAD_SQL = """
SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time
FROM daily_obs
ORDER BY station_id NULLS FIRST, obs_date NULLS FIRST, element NULLS FIRST, value NULLS FIRST,
         measurement_flag NULLS FIRST, quality_flag NULLS FIRST, source_flag NULLS FIRST, obs_time NULLS FIRST
LIMIT 1000
"""


def core_observations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings of the five core elements, as delivered."""
    return obs.core_observations(tables.raw_daily(spark, root))


CORE_OBSERVATIONS_SQL = f"""
SELECT * FROM ({sql.DISTINCT_READINGS}) WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
"""


def core_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings per core element."""
    return obs.element_counts(tables.raw_daily(spark, root), CORE_ELEMENTS)


CORE_ELEMENT_COUNTS_SQL = f"""
SELECT element, count(*) AS observation_count FROM ({CORE_OBSERVATIONS_SQL}) GROUP BY element
"""


def country_core_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings per country code and core element."""
    return obs.country_element_counts(tables.raw_daily(spark, root), CORE_ELEMENTS)


COUNTRY_CORE_ELEMENT_COUNTS_SQL = f"""
SELECT substr(station_id, 1, 2) AS country_code, element, count(*) AS observation_count
FROM ({CORE_OBSERVATIONS_SQL}) GROUP BY 1, 2
"""


def quality_flag_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct core readings per element and quality flag, clean ones under NULL."""
    return obs.quality_flag_counts(tables.raw_daily(spark, root), CORE_ELEMENTS)


QUALITY_FLAG_REPORT_SQL = f"""
SELECT element, nullif(trim(quality_flag), '') AS quality_flag, count(*) AS observation_count
FROM ({CORE_OBSERVATIONS_SQL}) GROUP BY 1, 2
"""


def temperature_extract(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """One country's distinct TMAX and TMIN readings, all eight fields as delivered."""
    return obs.temperature_extract(tables.raw_daily(spark, root), country)


TEMPERATURE_EXTRACT_SQL = f"""
SELECT * FROM ({sql.DISTINCT_READINGS})
WHERE element IN ('TMAX', 'TMIN') AND starts_with(station_id, 'SG')
"""


def temperature_year_counts(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """Extracted temperature readings per parsed year; malformed dates under NULL."""
    return obs.observations_per_year(temperature_extract(spark, root, country))


TEMPERATURE_YEAR_COUNTS_SQL = f"""
SELECT CAST(year({sql.OBS_DATE}) AS INTEGER) AS year, count(*) AS observation_count
FROM ({TEMPERATURE_EXTRACT_SQL}) GROUP BY 1
"""


def temperature_years_covered(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """How many distinct years the temperature extract covers."""
    return obs.years_covered(temperature_year_counts(spark, root, country))


TEMPERATURE_YEARS_COVERED_SQL = f"SELECT count(year) AS years_covered FROM ({TEMPERATURE_YEAR_COUNTS_SQL})"


def mean_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Mean of distinct precipitation readings per country code and year, raw units."""
    return obs.mean_by_country_year(tables.raw_daily(spark, root), "PRCP")


def _mean_by_country_year_sql(element: str) -> str:
    return f"""
SELECT substr(station_id, 1, 2) AS country_code, CAST(year({sql.OBS_DATE}) AS INTEGER) AS year,
       avg({sql.VALUE}) AS mean_value
FROM ({sql.DISTINCT_READINGS}) WHERE element = '{element}' GROUP BY 1, 2
"""


MEAN_PRECIPITATION_SQL = _mean_by_country_year_sql("PRCP")


def mean_element_by_country_year(spark: SparkSession, root: str, element: str = "TMAX") -> DataFrame:
    """Mean of a chosen element's distinct readings per country code and year."""
    return obs.mean_by_country_year(tables.raw_daily(spark, root), element)


MEAN_MAXIMUM_TEMPERATURE_SQL = _mean_by_country_year_sql("TMAX")


def mean_precipitation_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean of distinct precipitation readings per state and year, for stations with a known state."""
    station_states = st.with_state(tables.stations(spark, root), tables.states(spark, root))
    return obs.mean_by_state_year(tables.raw_daily(spark, root), station_states, "PRCP")


MEAN_PRECIPITATION_BY_STATE_SQL = f"""
WITH stations AS ({sql.STATIONS}), states AS ({sql.STATES}),
known AS (
  SELECT s.station_id, s.state_code, t.state_name
  FROM stations s JOIN states t ON s.state_code = t.state_code
  WHERE t.state_name IS NOT NULL
)
SELECT k.state_code, k.state_name, CAST(year({sql.OBS_DATE}) AS INTEGER) AS year, avg({sql.VALUE}) AS mean_value
FROM ({sql.DISTINCT_READINGS}) d JOIN known k ON d.station_id = k.station_id
WHERE d.element = 'PRCP'
GROUP BY 1, 2, 3
"""


def station_element_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings per station, element and year: the archive's coverage matrix."""
    return obs.station_element_year_counts(tables.raw_daily(spark, root))


STATION_ELEMENT_YEAR_COUNTS_SQL = f"""
SELECT station_id, element, CAST(year({sql.OBS_DATE}) AS INTEGER) AS year, count(*) AS observation_count
FROM ({sql.DISTINCT_READINGS}) WHERE {sql.OBS_DATE} IS NOT NULL GROUP BY 1, 2, 3
"""


def station_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """Stations reporting per country code and year."""
    return obs.station_year_activity(tables.raw_daily(spark, root))


STATION_YEAR_ACTIVITY_SQL = f"""
SELECT substr(station_id, 1, 2) AS country_code, year, count(DISTINCT station_id) AS station_count
FROM ({sql.DAILY_TYPED}) WHERE year IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting stations per element and year, from mergeable sketches."""
    return obs.approx_station_counts(tables.raw_daily(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each core element's distinct readings."""
    return obs.approx_value_quantiles(tables.raw_daily(spark, root))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Readings of stations missing from the station file, per station."""
    return obs.orphan_observations(tables.raw_daily(spark, root), tables.stations(spark, root))


ORPHAN_OBSERVATIONS_SQL = f"""
WITH stations AS ({sql.STATIONS})
SELECT station_id, count(*) AS row_count, min({sql.OBS_DATE}) AS first_date, max({sql.OBS_DATE}) AS last_date
FROM daily_obs d
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.station_id)
GROUP BY station_id
"""


def duplicate_observation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per yearly file: raw rows, distinct readings and keys with conflicting versions."""
    return obs.duplicate_report(tables.raw_daily(spark, root))


DUPLICATE_OBSERVATION_REPORT_SQL = """
WITH readings AS (
  SELECT source_file, station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time,
         count(*) AS copies
  FROM daily_obs GROUP BY ALL
), keys AS (
  SELECT source_file, station_id, obs_date, element, sum(copies) AS rows, count(*) AS versions
  FROM readings GROUP BY source_file, station_id, obs_date, element
)
SELECT source_file, CAST(sum(rows) AS BIGINT) AS row_count, CAST(sum(versions) AS BIGINT) AS distinct_row_count,
       count(*) FILTER (WHERE versions >= 2) AS conflicting_key_count
FROM keys GROUP BY source_file
"""


def late_arrival_report(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per yearly file: dated rows, rows arriving over ``late_days`` late, and the largest delay."""
    return obs.late_arrival_report(tables.raw_daily(spark, root), late_days)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH delays AS (
  SELECT source_file, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - {sql.OBS_DATE} AS INTEGER) AS delay_days
  FROM daily_obs WHERE {sql.OBS_DATE} IS NOT NULL
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE delay_days > 30) AS late_count,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM delays GROUP BY source_file
"""


def daily_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per yearly file and validation outcome."""
    return obs.validation_report(tables.raw_daily(spark, root))


DAILY_VALIDATION_REPORT_SQL = f"""
SELECT source_file, problem, count(*) AS row_count FROM ({sql.DAILY_TYPED}) GROUP BY 1, 2
"""


def inventory_daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Inventory element years against the years present in the readings, per station and element."""
    return inv.reconcile_with_readings(tables.inventory(spark, root), tables.raw_daily(spark, root))


INVENTORY_DAILY_RECONCILE_SQL = f"""
WITH i AS (
  SELECT station_id, element, min(first_year) AS inv_first_year, max(last_year) AS inv_last_year
  FROM ({sql.INVENTORY}) WHERE station_id IS NOT NULL AND element IS NOT NULL GROUP BY 1, 2
), o AS (
  SELECT station_id, element, min(year) AS obs_first_year, max(year) AS obs_last_year
  FROM ({sql.DAILY_TYPED}) WHERE year IS NOT NULL AND station_id IS NOT NULL AND element IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(i.station_id, o.station_id) AS station_id, coalesce(i.element, o.element) AS element,
       inv_first_year, inv_last_year, obs_first_year, obs_last_year,
       CASE WHEN i.station_id IS NOT NULL AND o.station_id IS NOT NULL THEN 'both'
            WHEN i.station_id IS NOT NULL THEN 'inventory_only' ELSE 'daily_only' END AS status,
       CASE WHEN i.station_id IS NOT NULL AND o.station_id IS NOT NULL
            THEN coalesce(inv_first_year <= obs_first_year AND obs_last_year <= inv_last_year, false) END AS within_range
FROM i FULL OUTER JOIN o ON i.station_id = o.station_id AND i.element = o.element
"""


def station_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stations with their inventory counts joined to all their readings; silent stations kept once."""
    station_rows = st.with_inventory(tables.stations(spark, root), tables.inventory(spark, root))
    return st.with_observations(station_rows, tables.raw_daily(spark, root))


STATION_DAILY_SQL = f"""
WITH stations AS ({sql.STATIONS}), inventory AS ({sql.INVENTORY}),
pairs AS (SELECT DISTINCT station_id, element FROM inventory WHERE station_id IS NOT NULL),
summary AS (
  SELECT station_id, count(element) AS element_count,
         count(*) FILTER (WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS core_element_count,
         count(*) FILTER (WHERE element IS NOT NULL AND element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
           AS other_element_count
  FROM pairs GROUP BY station_id
)
SELECT s.*, m.element_count, m.core_element_count, m.other_element_count,
       d.obs_date, d.year, d.element, d.value, d.measurement_flag, d.quality_flag, d.source_flag, d.obs_time
FROM stations s
LEFT JOIN summary m ON s.station_id = m.station_id
LEFT JOIN ({sql.DAILY_TYPED}) d ON s.station_id = d.station_id
"""



def temperature_range_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: days with both TMAX and TMIN, and the mean daily temperature range."""
    return climate.daily_temperature_range(tables.raw_daily(spark, root))


TEMPERATURE_RANGE_BY_STATION_YEAR_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
         max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM ({sql.CLEAN_CURRENT}) WHERE element IN ('TMAX', 'TMIN') GROUP BY station_id, obs_date
)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS day_count, avg(tmax - tmin) AS mean_range
FROM days WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY 1, 2
"""


def annual_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: total precipitation and days reported, from clean current readings."""
    return climate.annual_precipitation(tables.raw_daily(spark, root))


ANNUAL_PRECIPITATION_TOTALS_SQL = f"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS day_count, sum(value) AS total_precipitation
FROM ({sql.CLEAN_CURRENT}) WHERE element = 'PRCP' GROUP BY 1, 2
"""


def monthly_element_means(spark: SparkSession, root: str, element: str = "TMAX") -> DataFrame:
    """Mean of a chosen element's distinct readings per country code, year and month."""
    return obs.mean_by_country_month(tables.raw_daily(spark, root), element)


MONTHLY_MAXIMUM_TEMPERATURE_SQL = f"""
SELECT substr(station_id, 1, 2) AS country_code, CAST(year({sql.OBS_DATE}) AS INTEGER) AS year,
       CAST(month({sql.OBS_DATE}) AS INTEGER) AS month, avg({sql.VALUE}) AS mean_value
FROM ({sql.DISTINCT_READINGS}) WHERE element = 'TMAX' AND {sql.OBS_DATE} IS NOT NULL GROUP BY 1, 2, 3
"""


def station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station, core element and year: reported days, missing days and runs of missing days."""
    return climate.coverage_gaps(tables.raw_daily(spark, root))


STATION_COVERAGE_GAPS_SQL = f"""
WITH days AS (
  SELECT DISTINCT station_id, element, obs_date FROM ({sql.DAILY_TYPED})
  WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND obs_date IS NOT NULL AND station_id IS NOT NULL
), flagged AS (
  SELECT d.*, EXISTS (
    SELECT 1 FROM days n
    WHERE n.station_id = d.station_id AND n.element = d.element AND n.obs_date = d.obs_date + INTERVAL 1 DAY
      AND year(n.obs_date) = year(d.obs_date)
  ) AS next_reported
  FROM days d
)
SELECT station_id, element, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS reported_days,
       CAST(max(obs_date) - min(obs_date) + 1 - count(*) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE NOT next_reported) - 1 AS gap_count
FROM flagged GROUP BY 1, 2, 3
"""


def temperature_extremes_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year: highest TMAX and lowest TMIN among clean current readings, with station and date."""
    return climate.temperature_extremes(tables.raw_daily(spark, root))


TEMPERATURE_EXTREMES_BY_COUNTRY_YEAR_SQL = f"""
WITH r AS (
  SELECT substr(station_id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year, element, value,
         station_id, obs_date
  FROM ({sql.CLEAN_CURRENT}) WHERE element IN ('TMAX', 'TMIN')
), hi AS (
  SELECT country_code, year, value, station_id, obs_date,
         row_number() OVER (PARTITION BY country_code, year ORDER BY value DESC, station_id, obs_date) AS rn
  FROM r WHERE element = 'TMAX'
), lo AS (
  SELECT country_code, year, value, station_id, obs_date,
         row_number() OVER (PARTITION BY country_code, year ORDER BY value, station_id, obs_date) AS rn
  FROM r WHERE element = 'TMIN'
), keys AS (SELECT DISTINCT country_code, year FROM r)
SELECT k.country_code, k.year, hi.value AS max_tmax, hi.station_id AS max_tmax_station, hi.obs_date AS max_tmax_date,
       lo.value AS min_tmin, lo.station_id AS min_tmin_station, lo.obs_date AS min_tmin_date
FROM keys k
LEFT JOIN hi ON hi.country_code = k.country_code AND hi.year = k.year AND hi.rn = 1
LEFT JOIN lo ON lo.country_code = k.country_code AND lo.year = k.year AND lo.rn = 1
"""


def station_record_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per station and core element: the highest and lowest clean current reading, with dates."""
    return climate.record_extremes(tables.raw_daily(spark, root))


STATION_RECORD_EXTREMES_SQL = f"""
WITH r AS (
  SELECT station_id, element, value, obs_date FROM ({sql.CLEAN_CURRENT})
  WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, element ORDER BY value DESC, obs_date) AS hi_rank,
            row_number() OVER (PARTITION BY station_id, element ORDER BY value, obs_date) AS lo_rank,
            count(*) OVER (PARTITION BY station_id, element) AS reading_count
  FROM r
)
SELECT h.station_id, h.element, h.reading_count, h.value AS max_value, h.obs_date AS max_date,
       l.value AS min_value, l.obs_date AS min_date
FROM ranked h JOIN ranked l ON h.station_id = l.station_id AND h.element = l.element AND l.lo_rank = 1
WHERE h.hi_rank = 1
"""


def tmin_without_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year: station-days with a minimum temperature, and those without a maximum."""
    return coverage.minimum_without_maximum(tables.raw_daily(spark, root))


TMIN_WITHOUT_TMAX_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, bool_or(element = 'TMIN') AS tmin, bool_or(element = 'TMAX') AS tmax
  FROM ({sql.DAILY_TYPED})
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND station_id IS NOT NULL AND obs_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT substr(station_id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS tmin_days,
       count(*) FILTER (WHERE NOT tmax) AS missing_tmax_days, count(DISTINCT station_id) FILTER (WHERE NOT tmax) AS station_count
FROM days WHERE tmin GROUP BY 1, 2
"""

_VALUED_DAYS_SQL = f"""
SELECT DISTINCT station_id, element, obs_date FROM ({sql.DAILY_TYPED})
WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') AND value IS NOT NULL AND station_id IS NOT NULL AND obs_date IS NOT NULL
"""
_ARCHIVE_RANGE_SQL = f"SELECT min({sql.OBS_DATE}) AS low, max({sql.OBS_DATE}) AS high FROM daily_obs"


def decade_element_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per country, decade and core element: the share of station-days with a reading."""
    return coverage.decade_availability(tables.raw_daily(spark, root))


DECADE_ELEMENT_AVAILABILITY_SQL = f"""
WITH days AS ({_VALUED_DAYS_SQL}), span AS ({_ARCHIVE_RANGE_SQL}),
stations AS (SELECT substr(station_id, 1, 2) AS country_code, element, count(DISTINCT station_id) AS station_count FROM days GROUP BY 1, 2),
decades AS (
  SELECT CAST(d AS INTEGER) AS decade,
         least(make_date(d + 9, 12, 31), high) - greatest(make_date(d, 1, 1), low) + 1 AS days
  FROM (SELECT unnest(range(year(low) // 10 * 10, year(high) + 1, 10)) AS d, low, high FROM span)
),
reported AS (
  SELECT substr(station_id, 1, 2) AS country_code, year(obs_date) // 10 * 10 AS decade, element, count(*) AS n FROM days GROUP BY 1, 2, 3
)
SELECT s.country_code, d.decade, s.element, s.station_count, coalesce(r.n, 0) AS reported_days,
       coalesce(r.n, 0) / (s.station_count * d.days) AS share
FROM stations s CROSS JOIN decades d
LEFT JOIN reported r ON r.country_code = s.country_code AND r.decade = d.decade AND r.element = s.element
"""


def inventory_span_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station and core element: the days missing from the years that the inventory claims."""
    return coverage.span_gaps(tables.inventory(spark, root), tables.raw_daily(spark, root))


INVENTORY_SPAN_GAPS_SQL = f"""
WITH days AS ({_VALUED_DAYS_SQL}), span AS ({_ARCHIVE_RANGE_SQL}),
claimed AS (
  SELECT station_id, element, min(first_year) AS first_year, max(last_year) AS last_year FROM ({sql.INVENTORY})
  WHERE station_id IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY 1, 2
),
spans AS (
  SELECT c.*, make_date(first_year, 1, 1) AS a, make_date(last_year, 12, 31) AS b, low, high,
         (SELECT count(*) FROM days d WHERE d.station_id = c.station_id AND d.element = c.element
            AND year(d.obs_date) BETWEEN first_year AND last_year) AS reported
  FROM claimed c CROSS JOIN span
),
counted AS (SELECT *, greatest(least(b, high) - greatest(a, low) + 1, 0) AS checked FROM spans)
SELECT station_id, element, first_year, last_year,
       CASE WHEN first_year <= last_year THEN reported END AS reported_days,
       CASE WHEN first_year <= last_year THEN CAST(checked - reported AS BIGINT) END AS missing_days,
       CASE WHEN first_year <= last_year THEN CAST(b - a + 1 - checked AS BIGINT) END AS unchecked_days
FROM counted
"""
