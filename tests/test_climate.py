"""Climate summaries on small built archives with known answers."""

import datetime as dt

import pytest

from stationlab.operators import climate
from stationlab.schemas import DAILY_RAW_SCHEMA

T0 = dt.datetime(2016, 2, 1)


def raw_rows(spark, rows):
    """Made-up readings: (station, date, element, value, quality flag, loaded_at)."""
    full = [(s, d, e, v, None, q, "S", None, "2016.csv.gz", t) for s, d, e, v, q, t in rows]
    return spark.createDataFrame(full, DAILY_RAW_SCHEMA)


def test_coverage_gaps_counts_runs(spark):
    days = [1, 2, 5, 6, 10]
    rows = [("AA000000001", f"201601{d:02d}", "PRCP", "1", None, T0) for d in days]
    rows += [("AA000000001", "20160102", "PRCP", "2", None, T0)]  # a second version of one day
    rows += [("AA000000001", "2016013", "PRCP", "1", None, T0)]  # malformed date, ignored
    rows += [("AA000000001", "20161231", "TMAX", "1", None, T0), ("AA000000001", "20170101", "TMAX", "1", None, T0)]
    got = {(r.element, r.year): tuple(r)[3:] for r in climate.coverage_gaps(raw_rows(spark, rows)).collect()}
    assert got[("PRCP", 2016)] == (5, 5, 2)
    assert got[("TMAX", 2016)] == (1, 0, 0) and got[("TMAX", 2017)] == (1, 0, 0)


def test_temperature_range_pairs_current_clean_readings(spark):
    rows = [
        ("AA000000001", "20160101", "TMAX", "200", None, T0),
        ("AA000000001", "20160101", "TMAX", "250", None, T0 + dt.timedelta(days=3)),  # later correction wins
        ("AA000000001", "20160101", "TMIN", "50", None, T0),
        ("AA000000001", "20160102", "TMAX", "210", None, T0),
        ("AA000000001", "20160102", "TMIN", "10", "X", T0),  # failed a check
        ("AA000000001", "20160103", "TMIN", "10", None, T0),  # no maximum that day
    ]
    got = climate.daily_temperature_range(raw_rows(spark, rows)).collect()
    assert [(r.station_id, r.year, r.day_count) for r in got] == [("AA000000001", 2016, 1)]
    assert got[0].mean_range == pytest.approx(200.0)


def test_annual_precipitation_uses_latest_versions(spark):
    rows = [
        ("AA000000001", "20160101", "PRCP", "10", None, T0),
        ("AA000000001", "20160101", "PRCP", "10", None, T0),
        ("AA000000001", "20160101", "PRCP", "30", None, T0 + dt.timedelta(days=1)),
        ("AA000000001", "20160102", "PRCP", "5", None, T0),
        ("AA000000001", "20160103", "PRCP", "T", None, T0),
    ]
    got = climate.annual_precipitation(raw_rows(spark, rows)).collect()
    assert [(r.day_count, r.total_precipitation) for r in got] == [(2, 35.0)]


def test_temperature_extremes_break_ties_by_station_then_day(spark):
    rows = [
        ("BB000000002", "20160105", "TMAX", "300", None, T0),
        ("BB000000001", "20160107", "TMAX", "300", None, T0),
        ("BB000000001", "20160106", "TMAX", "300", None, T0),
        ("BB000000003", "20160101", "TMAX", "400", "X", T0),  # failed a check, ignored
        ("BB000000002", "20160103", "TMIN", "-50", None, T0),
        ("BB000000001", "20160104", "TMIN", "-50", None, T0),
        ("CC000000001", "20160101", "TMIN", "-10", None, T0),
    ]
    got = {(r.country_code, r.year): tuple(r)[2:] for r in climate.temperature_extremes(raw_rows(spark, rows)).collect()}
    assert got[("BB", 2016)] == (300.0, "BB000000001", dt.date(2016, 1, 6), -50.0, "BB000000001", dt.date(2016, 1, 4))
    assert got[("CC", 2016)] == (None, None, None, -10.0, "CC000000001", dt.date(2016, 1, 1))


def test_record_extremes_take_earliest_day_on_ties(spark):
    rows = [
        ("AA000000001", "20160105", "PRCP", "30", None, T0),
        ("AA000000001", "20160103", "PRCP", "30", None, T0),
        ("AA000000001", "20160104", "PRCP", "0", None, T0),
        ("AA000000001", "20160106", "PRCP", "0", None, T0),
        ("AA000000001", "20160107", "PRCP", "90", "X", T0),  # failed a check, ignored
    ]
    got = [tuple(r) for r in climate.record_extremes(raw_rows(spark, rows)).collect()]
    assert got == [("AA000000001", "PRCP", 4, 30.0, dt.date(2016, 1, 3), 0.0, dt.date(2016, 1, 4))]
