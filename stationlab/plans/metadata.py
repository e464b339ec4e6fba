"""Runnable queries over the station, inventory, country and state files of an archive folder.

Each function takes a session and the archive folder and returns a lazy
DataFrame; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import inventory as inv
from stationlab.operators import stations as st
from stationlab.plans import sql
from stationlab.sources import tables

CORE_LIST_SQL = "('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')"


def stations_scan(spark: SparkSession, root: str) -> DataFrame:
    """The station file parsed into one typed row per station."""
    return tables.stations(spark, root)


STATIONS_SCAN_SQL = sql.STATIONS


def countries_scan(spark: SparkSession, root: str) -> DataFrame:
    """The country file parsed into code and name."""
    return tables.countries(spark, root)


COUNTRIES_SCAN_SQL = sql.COUNTRIES


def states_scan(spark: SparkSession, root: str) -> DataFrame:
    """The state file parsed into code and name."""
    return tables.states(spark, root)


STATES_SCAN_SQL = sql.STATES


def inventory_scan(spark: SparkSession, root: str) -> DataFrame:
    """The inventory file parsed into one typed row per line, repeats kept."""
    return tables.inventory(spark, root)


INVENTORY_SCAN_SQL = sql.INVENTORY


def inventory_core_flag(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows flagged 1 for a core element, else 0."""
    return inv.with_core_flag(tables.inventory(spark, root))


INVENTORY_CORE_FLAG_SQL = f"""
SELECT *, CASE WHEN element IN {CORE_LIST_SQL} THEN 1 ELSE 0 END AS core_flag FROM ({sql.INVENTORY})
"""


def inventory_other_elements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct inventory rows of elements other than the core five."""
    return inv.other_elements(tables.inventory(spark, root))


INVENTORY_OTHER_ELEMENTS_SQL = f"""
SELECT DISTINCT * FROM ({sql.INVENTORY}) WHERE element IS NOT NULL AND element NOT IN {CORE_LIST_SQL}
"""


def element_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each station's distinct elements: all, core and other."""
    return inv.element_summary(tables.inventory(spark, root))


ELEMENT_SUMMARY_SQL = f"""
WITH pairs AS (SELECT DISTINCT station_id, element FROM ({sql.INVENTORY}) WHERE station_id IS NOT NULL)
SELECT station_id, count(element) AS element_count,
       count(*) FILTER (WHERE element IN {CORE_LIST_SQL}) AS core_element_count,
       count(*) FILTER (WHERE element IS NOT NULL AND element NOT IN {CORE_LIST_SQL}) AS other_element_count
FROM pairs GROUP BY station_id
"""


def stations_all_core(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose inventory lists all five core elements."""
    return inv.stations_with_all_core(tables.inventory(spark, root))


STATIONS_ALL_CORE_SQL = f"SELECT station_id FROM ({ELEMENT_SUMMARY_SQL}) WHERE core_element_count = 5"


def active_station_count(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Stations whose inventory starts or ends in ``year``."""
    return inv.active_station_count(tables.inventory(spark, root), year, "boundary")


ACTIVE_STATION_COUNT_SQL = f"""
SELECT count(DISTINCT station_id) AS station_count FROM ({sql.INVENTORY})
WHERE station_id IS NOT NULL AND (first_year = 2017 OR last_year = 2017)
"""


def active_station_count_span(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Stations whose inventory span covers ``year``."""
    return inv.active_station_count(tables.inventory(spark, root), year, "span")


ACTIVE_STATION_COUNT_SPAN_SQL = f"""
SELECT count(DISTINCT station_id) AS station_count FROM ({sql.INVENTORY})
WHERE station_id IS NOT NULL AND first_year <= 2017 AND last_year >= 2017
"""


def station_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Each station's earliest first year and latest last year."""
    return inv.station_year_range(tables.inventory(spark, root))


STATION_YEAR_RANGE_SQL = f"""
SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year
FROM ({sql.INVENTORY}) WHERE station_id IS NOT NULL GROUP BY station_id
"""


def station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stations with their inventory element counts, NULL where they have none."""
    return st.with_inventory(tables.stations(spark, root), tables.inventory(spark, root))


STATION_INVENTORY_SQL = f"""
SELECT s.*, e.element_count, e.core_element_count, e.other_element_count
FROM ({sql.STATIONS}) s LEFT JOIN ({ELEMENT_SUMMARY_SQL}) e ON s.station_id = e.station_id
"""


def element_coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Listed stations reporting each core element, per country code."""
    return inv.element_coverage_by_country(tables.stations(spark, root), tables.inventory(spark, root))


ELEMENT_COVERAGE_BY_COUNTRY_SQL = f"""
SELECT substr(i.station_id, 1, 2) AS country_code, i.element, count(DISTINCT i.station_id) AS station_count
FROM ({sql.INVENTORY}) i
WHERE i.element IN {CORE_LIST_SQL}
  AND i.station_id IN (SELECT station_id FROM ({sql.STATIONS}) WHERE station_id IS NOT NULL)
GROUP BY 1, 2
"""


def station_country(spark: SparkSession, root: str) -> DataFrame:
    """Stations with their country code and name."""
    return st.with_country(tables.stations(spark, root), tables.countries(spark, root))


STATION_COUNTRY_SQL = f"""
SELECT s.*, substr(s.station_id, 1, 2) AS country_code, c.country_name
FROM ({sql.STATIONS}) s LEFT JOIN ({sql.COUNTRIES}) c ON substr(s.station_id, 1, 2) = c.country_code
"""


def station_state(spark: SparkSession, root: str) -> DataFrame:
    """Stations with their state name."""
    return st.with_state(tables.stations(spark, root), tables.states(spark, root))


STATION_STATE_SQL = f"""
SELECT s.*, t.state_name FROM ({sql.STATIONS}) s LEFT JOIN ({sql.STATES}) t ON s.state_code = t.state_code
"""


def station_lookup(spark: SparkSession, root: str, ids: Sequence[str] = ("EOW94669947", "ZZX00000000")) -> DataFrame:
    """Stations looked up by id."""
    return st.lookup_stations(tables.stations(spark, root), ids)


STATION_LOOKUP_SQL = f"""
SELECT * FROM ({sql.STATIONS}) WHERE station_id IN ('EOW94669947', 'ZZX00000000')
"""


def country_stations(spark: SparkSession, root: str, country: str = "SG") -> DataFrame:
    """The stations of one country, chosen by id prefix."""
    return st.in_country(tables.stations(spark, root), country)


COUNTRY_STATIONS_SQL = f"SELECT * FROM ({sql.STATIONS}) WHERE starts_with(station_id, 'SG')"


def stations_missing_wmo(spark: SparkSession, root: str) -> DataFrame:
    """Stations without a WMO id."""
    return st.missing_wmo(tables.stations(spark, root))


STATIONS_MISSING_WMO_SQL = f"SELECT station_id FROM ({sql.STATIONS}) WHERE wmo_id IS NULL"


def network_counts(spark: SparkSession, root: str) -> DataFrame:
    """Station census by network membership."""
    return st.network_counts(tables.stations(spark, root))


NETWORK_COUNTS_SQL = f"""
SELECT count(*) AS total_stations,
       count(*) FILTER (WHERE gsn_flag = 'GSN') AS gsn,
       count(*) FILTER (WHERE hcn_crn_flag = 'HCN') AS hcn,
       count(*) FILTER (WHERE hcn_crn_flag = 'CRN') AS crn,
       count(*) FILTER (WHERE hcn_crn_flag IS NULL) AS blank_hcn_crn,
       count(*) FILTER (WHERE hcn_crn_flag IS DISTINCT FROM 'HCN' AND hcn_crn_flag IS DISTINCT FROM 'CRN')
         AS neither_hcn_crn,
       count(*) FILTER (WHERE gsn_flag = 'GSN' AND hcn_crn_flag = 'HCN') AS gsn_and_hcn,
       count(*) FILTER (WHERE gsn_flag = 'GSN' AND hcn_crn_flag = 'CRN') AS gsn_and_crn
FROM ({sql.STATIONS})
"""


def western_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Stations in the western hemisphere."""
    return st.western_station_count(tables.stations(spark, root))


WESTERN_STATION_COUNT_SQL = f"SELECT count(*) FILTER (WHERE longitude < 0) AS western_count FROM ({sql.STATIONS})"


def countries_with_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every country with its number of stations, zero included."""
    return st.countries_with_counts(tables.countries(spark, root), tables.stations(spark, root))


COUNTRIES_WITH_COUNTS_SQL = f"""
SELECT c.country_code, c.country_name,
       (SELECT count(*) FROM ({sql.STATIONS}) s WHERE substr(s.station_id, 1, 2) = c.country_code) AS station_count
FROM ({sql.COUNTRIES}) c
"""


def states_with_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every state with its number of stations, zero included."""
    return st.states_with_counts(tables.states(spark, root), tables.stations(spark, root))


STATES_WITH_COUNTS_SQL = f"""
SELECT t.state_code, t.state_name,
       (SELECT count(*) FROM ({sql.STATIONS}) s WHERE s.state_code = t.state_code) AS station_count
FROM ({sql.STATES}) t
"""


def territories(spark: SparkSession, root: str, sovereign: str = "Corvania") -> DataFrame:
    """A sovereign's territories with their station counts."""
    return st.territories(countries_with_counts(spark, root), sovereign)


TERRITORIES_SQL = f"""
SELECT * FROM ({COUNTRIES_WITH_COUNTS_SQL})
WHERE ends_with(trim(country_name), '[Corvania]') OR ends_with(trim(country_name), '[Corvania}}')
"""


def stations_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Stations per country name, unmatched codes under NULL."""
    return st.stations_per_country(tables.stations(spark, root), tables.countries(spark, root))


STATIONS_PER_COUNTRY_SQL = f"SELECT country_name, count(*) AS station_count FROM ({STATION_COUNTRY_SQL}) GROUP BY 1"


def stations_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Stations per state name, no known state under NULL."""
    return st.stations_per_state(tables.stations(spark, root), tables.states(spark, root))


STATIONS_PER_STATE_SQL = f"SELECT state_name, count(*) AS station_count FROM ({STATION_STATE_SQL}) GROUP BY 1"


def station_census(spark: SparkSession, root: str, year: int = 2017, sovereign: str = "Corvania") -> DataFrame:
    """Station census figures as metric-value rows."""
    return st.census(
        tables.stations(spark, root),
        tables.inventory(spark, root),
        tables.countries(spark, root),
        tables.states(spark, root),
        year,
        sovereign,
    )


STATION_CENSUS_SQL = f"""
WITH n AS ({NETWORK_COUNTS_SQL})
SELECT 'stations' AS metric, total_stations AS value FROM n
UNION ALL SELECT 'active_boundary', station_count FROM ({ACTIVE_STATION_COUNT_SQL})
UNION ALL SELECT 'active_span', station_count FROM ({ACTIVE_STATION_COUNT_SPAN_SQL})
UNION ALL SELECT 'total_stations', total_stations FROM n
UNION ALL SELECT 'gsn', gsn FROM n
UNION ALL SELECT 'hcn', hcn FROM n
UNION ALL SELECT 'crn', crn FROM n
UNION ALL SELECT 'blank_hcn_crn', blank_hcn_crn FROM n
UNION ALL SELECT 'neither_hcn_crn', neither_hcn_crn FROM n
UNION ALL SELECT 'gsn_and_hcn', gsn_and_hcn FROM n
UNION ALL SELECT 'gsn_and_crn', gsn_and_crn FROM n
UNION ALL SELECT 'western', western_count FROM ({WESTERN_STATION_COUNT_SQL})
UNION ALL SELECT 'territories', count(*) FROM ({TERRITORIES_SQL})
UNION ALL SELECT 'countries_without_stations', count(*) FROM ({COUNTRIES_WITH_COUNTS_SQL}) WHERE station_count = 0
UNION ALL SELECT 'states_without_stations', count(*) FROM ({STATES_WITH_COUNTS_SQL}) WHERE station_count = 0
"""
