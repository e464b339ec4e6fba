"""Reports over a small invented archive, against answers worked out by hand from its rows."""

from datetime import date, datetime, timezone

import pytest

from stationlab.plans import metadata, readings
from tests import edge_cases

KANSAS, COAST, HARBOUR, UNKNOWN = "US000000001", "NZ000000001", "NZ000000002", "FR000000009"

# Invented readings: a late copy, a missing value, two bad dates, a bad value and a station that no file lists.
READINGS = [
    # station_id, obs_date, element, value, measurement, quality, source, obs_time, file, arrival
    (KANSAS, "20150101", "PRCP", "10", None, None, "7", None, 2015, (2015, 1, 2)),
    (KANSAS, "20150101", "PRCP", "10", None, None, "7", None, 2015, (2015, 3, 1)),
    (KANSAS, "20150102", "PRCP", "20", "T", None, "7", "0700", 2015, (2015, 1, 3)),
    (KANSAS, "20150103", "PRCP", None, None, None, "7", None, 2015, (2015, 1, 4)),
    (KANSAS, "20150230", "PRCP", "99", None, None, "7", None, 2015, (2015, 3, 2)),
    (COAST, "20150101", "TMAX", "215", None, None, "G", None, 2015, (2015, 1, 1)),
    (COAST, "20150131", "TMAX", "225", None, "X", "G", None, 2015, (2015, 3, 2)),
    (COAST, "20160201", "TMAX", "abc", None, None, "G", None, 2016, (2016, 2, 2)),
    (HARBOUR, "20160201", "PRCP", "5", None, None, "G", None, 2016, (2016, 2, 2)),
    (UNKNOWN, "20160105", "PRCP", "8", None, None, "E", None, 2016, (2016, 1, 6)),
    (UNKNOWN, "20160103", "WT01", "1", None, None, "E", None, 2016, (2016, 1, 4)),
    (UNKNOWN, "2016", "SNOW", "3", None, None, "E", None, 2016, (2016, 1, 4)),
]
# One more copy of the line of an element outside the core.
INVENTORY = [*edge_cases.INVENTORY, ("NZ000000003", -16.25, -179.25, "WT01", 1950, 1960)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    rows = [(*r[:8], f"{r[8]}.csv.gz", datetime(*r[9], 12, tzinfo=timezone.utc)) for r in READINGS]
    columns = "station_id obs_date element value measurement_flag quality_flag source_flag obs_time source_file".split()
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", loaded_at timestamp").write.parquet(f"{folder}/daily_obs.parquet")
    lines = {
        "station_lines": map(edge_cases.station_line, edge_cases.STATIONS),
        "inventory_lines": map(edge_cases.inventory_line, INVENTORY),
        "country_lines": (edge_cases.code_line(*r) for r in edge_cases.COUNTRIES),
        "state_lines": (edge_cases.code_line(*r) for r in edge_cases.STATES),
    }
    for table, found in lines.items():
        spark.createDataFrame([(line,) for line in found], "line string").write.parquet(f"{folder}/{table}.parquet")
    return folder


COUNTS = [
    # A copy that differs only in its arrival counts once; bad dates and values are readings too.
    (readings.quality_flag_report, [("PRCP", None, 6), ("SNOW", None, 1), ("TMAX", None, 2), ("TMAX", "X", 1)]),
    (
        readings.country_core_element_counts,
        [("FR", "PRCP", 1), ("FR", "SNOW", 1), ("NZ", "PRCP", 1), ("NZ", "TMAX", 3), ("US", "PRCP", 4)],
    ),
    # The mean leaves the missing value out; the reading of 30 February has no year.
    (readings.mean_precipitation_by_state, [("KS", "KANSAS", None, 99.0), ("KS", "KANSAS", 2015, 15.0)]),
    (
        readings.station_element_year_counts,
        [
            (UNKNOWN, "PRCP", 2016, 1),
            (UNKNOWN, "WT01", 2016, 1),
            (COAST, "TMAX", 2015, 2),
            (COAST, "TMAX", 2016, 1),
            (HARBOUR, "PRCP", 2016, 1),
            (KANSAS, "PRCP", 2015, 3),
        ],
    ),
    (readings.station_year_activity, [("FR", 2016, 1), ("NZ", 2015, 1), ("NZ", 2016, 2), ("US", 2015, 1)]),
    (readings.monthly_element_means, [("NZ", 2015, 1, 220.0), ("NZ", 2016, 2, None)]),
    (readings.orphan_observations, [(UNKNOWN, 3, date(2016, 1, 3), date(2016, 1, 5))]),
    # A delay of exactly 30 days is not late.
    (readings.late_arrival_report, [("2015.csv.gz", 6, 1, 59), ("2016.csv.gz", 4, 0, 1)]),
    (
        readings.daily_validation_report,
        [
            ("2015.csv.gz", None, 6),
            ("2015.csv.gz", "bad_date", 1),
            ("2016.csv.gz", None, 3),
            ("2016.csv.gz", "bad_date", 1),
            ("2016.csv.gz", "bad_value", 1),
        ],
    ),
    (
        metadata.element_coverage_by_country,
        [
            *[("NZ", element, 2 if element == "PRCP" else 1) for element in ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")],
            *[("US", element, 1) for element in ("PRCP", "SNOW", "TMAX", "TMIN")],
        ],
    ),
]


@pytest.mark.parametrize("query,expected", COUNTS, ids=[query.__name__ for query, _ in COUNTS])
def test_report(spark, archive, query, expected):
    assert sorted(map(tuple, query(spark, archive).collect()), key=repr) == sorted(expected, key=repr)


def test_inventory_years_against_readings(spark, archive):
    rows = {(r.station_id, r.element): tuple(r)[2:] for r in readings.inventory_daily_reconcile(spark, archive).collect()}
    assert len(rows) == 14
    assert rows[KANSAS, "PRCP"] == (2000, 2018, 2015, 2015, "both", True)
    assert rows[COAST, "TMAX"] == (1972, 2016, 2015, 2016, "both", True)
    assert rows[HARBOUR, "PRCP"] == (2017, 2018, 2016, 2016, "both", False)
    assert rows[UNKNOWN, "WT01"] == (None, None, 2016, 2016, "daily_only", None)
    assert rows[COAST, "TAVG"] == (1980, 2010, None, None, "inventory_only", None)


def test_core_flag_keeps_repeated_lines(spark, archive):
    flags = sorted((r.element, r.core_flag) for r in metadata.inventory_core_flag(spark, archive).collect())
    assert len(flags) == 14 and [f for f in flags if not f[1]] == [("TAVG", 0), ("WT01", 0), ("WT01", 0)]


def test_other_elements_are_listed_once(spark, archive):
    rows = metadata.inventory_other_elements(spark, archive).collect()
    assert sorted((r.station_id, r.element, r.first_year, r.last_year) for r in rows) == [
        (COAST, "TAVG", 1980, 2010),
        ("NZ000000003", "WT01", 1950, 1960),
    ]


def test_lookup_skips_unknown_ids(spark, archive):
    rows = metadata.station_lookup(spark, archive, (KANSAS, UNKNOWN)).collect()
    assert [(r.station_id, r.state_code, r.latitude, r.longitude) for r in rows] == [(KANSAS, "KS", 40.0, -100.0)]


def test_head_is_the_first_rows_in_order(spark, archive):
    rows = readings.daily_head(spark, archive, 3).collect()
    assert [(r.station_id, r.obs_date, r.element) for r in rows] == [
        (UNKNOWN, "2016", "SNOW"),
        (UNKNOWN, "20160103", "WT01"),
        (UNKNOWN, "20160105", "PRCP"),
    ]


def test_census(spark, archive):
    found = {r.metric: r.value for r in metadata.station_census(spark, archive, 2017, "United States").collect()}
    assert found == {
        "stations": 8,
        "total_stations": 8,
        "active_boundary": 2,
        "active_span": 3,
        "gsn": 2,
        "hcn": 1,
        "crn": 1,
        "blank_hcn_crn": 6,
        "neither_hcn_crn": 6,
        "gsn_and_hcn": 1,
        "gsn_and_crn": 0,
        "western": 4,
        "territories": 2,
        "countries_without_stations": 1,
        "states_without_stations": 1,
    }
