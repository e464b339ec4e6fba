"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL over the tables."""

import datetime as dt
import math

import duckdb
import pytest

from stationlab.plans import climate, distances, jobs, metadata, readings

TABLES = ["daily_obs", "station_lines", "inventory_lines", "country_lines", "state_lines", "archive_files"]

CASES = [
    (readings.quality_flag_report, readings.QUALITY_FLAG_REPORT_SQL),
    (readings.country_core_element_counts, readings.COUNTRY_CORE_ELEMENT_COUNTS_SQL),
    (readings.mean_precipitation_by_state, readings.MEAN_PRECIPITATION_BY_STATE_SQL),
    (readings.station_element_year_counts, readings.STATION_ELEMENT_YEAR_COUNTS_SQL),
    (readings.inventory_daily_reconcile, readings.INVENTORY_DAILY_RECONCILE_SQL),
    (readings.core_observations, readings.CORE_OBSERVATIONS_SQL),
    (readings.core_element_counts, readings.CORE_ELEMENT_COUNTS_SQL),
    (readings.temperature_extract, readings.TEMPERATURE_EXTRACT_SQL),
    (readings.temperature_year_counts, readings.TEMPERATURE_YEAR_COUNTS_SQL),
    (readings.temperature_years_covered, readings.TEMPERATURE_YEARS_COVERED_SQL),
    (readings.mean_precipitation, readings.MEAN_PRECIPITATION_SQL),
    (readings.mean_element_by_country_year, readings.MEAN_MAXIMUM_TEMPERATURE_SQL),
    (readings.station_daily, readings.STATION_DAILY_SQL),
    (readings.station_year_activity, readings.STATION_YEAR_ACTIVITY_SQL),
    (readings.orphan_observations, readings.ORPHAN_OBSERVATIONS_SQL),
    (readings.duplicate_observation_report, readings.DUPLICATE_OBSERVATION_REPORT_SQL),
    (readings.daily_year_scan, readings.DAILY_YEAR_SCAN_SQL),
    (readings.daily_range_scan, readings.DAILY_RANGE_SCAN_SQL),
    (readings.daily_archive_count, readings.DAILY_ARCHIVE_COUNT_SQL),
    (readings.archive_profile, readings.ARCHIVE_PROFILE_SQL),
    (readings.daily_head, readings.DAILY_HEAD_SQL),
    (readings.late_arrival_report, readings.LATE_ARRIVAL_REPORT_SQL),
    (readings.daily_validation_report, readings.DAILY_VALIDATION_REPORT_SQL),
    (readings.temperature_range_by_station_year, readings.TEMPERATURE_RANGE_BY_STATION_YEAR_SQL),
    (readings.annual_precipitation_totals, readings.ANNUAL_PRECIPITATION_TOTALS_SQL),
    (readings.monthly_element_means, readings.MONTHLY_MAXIMUM_TEMPERATURE_SQL),
    (readings.station_coverage_gaps, readings.STATION_COVERAGE_GAPS_SQL),
    (readings.temperature_extremes_by_country_year, readings.TEMPERATURE_EXTREMES_BY_COUNTRY_YEAR_SQL),
    (readings.station_record_extremes, readings.STATION_RECORD_EXTREMES_SQL),
    (metadata.stations_scan, metadata.STATIONS_SCAN_SQL),
    (metadata.countries_scan, metadata.COUNTRIES_SCAN_SQL),
    (metadata.states_scan, metadata.STATES_SCAN_SQL),
    (metadata.inventory_scan, metadata.INVENTORY_SCAN_SQL),
    (metadata.inventory_core_flag, metadata.INVENTORY_CORE_FLAG_SQL),
    (metadata.inventory_other_elements, metadata.INVENTORY_OTHER_ELEMENTS_SQL),
    (metadata.element_summary, metadata.ELEMENT_SUMMARY_SQL),
    (metadata.stations_all_core, metadata.STATIONS_ALL_CORE_SQL),
    (metadata.active_station_count, metadata.ACTIVE_STATION_COUNT_SQL),
    (metadata.active_station_count_span, metadata.ACTIVE_STATION_COUNT_SPAN_SQL),
    (metadata.station_year_range, metadata.STATION_YEAR_RANGE_SQL),
    (metadata.station_inventory, metadata.STATION_INVENTORY_SQL),
    (metadata.element_coverage_by_country, metadata.ELEMENT_COVERAGE_BY_COUNTRY_SQL),
    (metadata.station_country, metadata.STATION_COUNTRY_SQL),
    (metadata.station_state, metadata.STATION_STATE_SQL),
    (metadata.station_lookup, metadata.STATION_LOOKUP_SQL),
    (metadata.country_stations, metadata.COUNTRY_STATIONS_SQL),
    (metadata.stations_missing_wmo, metadata.STATIONS_MISSING_WMO_SQL),
    (metadata.network_counts, metadata.NETWORK_COUNTS_SQL),
    (metadata.western_station_count, metadata.WESTERN_STATION_COUNT_SQL),
    (metadata.countries_with_counts, metadata.COUNTRIES_WITH_COUNTS_SQL),
    (metadata.states_with_counts, metadata.STATES_WITH_COUNTS_SQL),
    (metadata.territories, metadata.TERRITORIES_SQL),
    (metadata.stations_per_country, metadata.STATIONS_PER_COUNTRY_SQL),
    (metadata.stations_per_state, metadata.STATIONS_PER_STATE_SQL),
    (metadata.station_census, metadata.STATION_CENSUS_SQL),
    (distances.station_distance, distances.STATION_DISTANCE_SQL),
    (distances.stations_within_radius, distances.STATIONS_WITHIN_RADIUS_SQL),
    (distances.station_pair_distances, distances.STATION_PAIR_DISTANCES_SQL),
    (distances.closest_station_pair, distances.CLOSEST_STATION_PAIR_SQL),
    (distances.closest_pair_per_country, distances.CLOSEST_PAIR_PER_COUNTRY_SQL),
    (distances.nearest_station, distances.NEAREST_STATION_SQL),
    (distances.station_proximity_groups, distances.STATION_PROXIMITY_GROUPS_SQL),
    (readings.tmin_without_tmax, readings.TMIN_WITHOUT_TMAX_SQL),
    (readings.decade_element_availability, readings.DECADE_ELEMENT_AVAILABILITY_SQL),
    (readings.inventory_span_gaps, readings.INVENTORY_SPAN_GAPS_SQL),
    (jobs.daily_ingest, jobs.DAILY_INGEST_SQL),
    (jobs.station_enrichment, jobs.STATION_ENRICHMENT_SQL),
    (jobs.csv_export_roundtrip, jobs.CSV_EXPORT_ROUNDTRIP_SQL),
    (jobs.temperature_extract_export, readings.TEMPERATURE_EXTRACT_SQL),
    (jobs.mean_precipitation_export, readings.MEAN_PRECIPITATION_SQL),
    (jobs.daily_latest_upsert, jobs.DAILY_LATEST_UPSERT_SQL),
    (jobs.archive_layout, jobs.ARCHIVE_LAYOUT_SQL),
    (climate.reading_history, climate.READING_HISTORY_SQL),
    (climate.neighbour_temperature_check, climate.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
    (climate.quality_check_run, climate.QUALITY_CHECK_RUN_SQL),
    (climate.climate_indices, climate.CLIMATE_INDICES_SQL),
    (climate.temperature_anomaly_series, climate.TEMPERATURE_ANOMALY_SERIES_SQL),
    (climate.station_temperature_trends, climate.STATION_TEMPERATURE_TRENDS_SQL),
    (climate.daily_weather_table, climate.DAILY_WEATHER_TABLE_SQL),
    (climate.station_break_detection, climate.STATION_BREAK_DETECTION_SQL),
    (climate.unusual_temperature_days, climate.UNUSUAL_TEMPERATURE_DAYS_SQL),
    (climate.gridded_daily_temperature, climate.GRIDDED_DAILY_TEMPERATURE_SQL),
    (climate.climate_zones, climate.CLIMATE_ZONES_SQL),
    (climate.rain_return_levels, climate.RAIN_RETURN_LEVELS_SQL),
    (climate.archive_storage_profile, climate.ARCHIVE_STORAGE_PROFILE_SQL),
]


def normal(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((v is None, str(type(v)), "" if v is None else (round(v, 4) if isinstance(v, float) else v)) for v in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_expected_sql(spark, duck, folder, query, expected_sql):
    df = query(spark, folder)
    got = [tuple(normal(v) for v in r) for r in df.collect()]
    res = duck.execute(expected_sql)
    assert df.columns == [d[0] for d in res.description]
    want = [tuple(normal(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)
