"""A reading copied into a third of all rows, and a station holding most readings, give whole, exact results."""

import datetime as dt
from collections import Counter

import pytest

from stationlab.operators import observations as obs
from stationlab.operators import stations as st
from stationlab.schemas import DAILY_RAW_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up archive: one reading repeated 6,000 times among 18,000 rows, one busy station."""
    loaded = dt.datetime(2016, 1, 5)
    hot = ("HOT00000001", "20160101", "PRCP", "7", None, None, "S", None, "2016.csv.gz", loaded)
    rows = [hot] * 6000
    for i in range(12000):
        station = "HOT00000001" if i % 3 else f"AA{i % 40:09d}"
        day = f"2016{1 + i % 12:02d}{1 + i % 28:02d}"
        rows.append((station, day, ["PRCP", "TMAX"][i % 2], str(i % 50), None, ["X", None][i % 5 > 0], "S", None, "2016.csv.gz", loaded))
    return rows, spark.createDataFrame(rows, DAILY_RAW_SCHEMA)


def test_duplicate_report_with_a_huge_group_of_copies(skewed):
    rows, raw = skewed
    distinct = set(r[:8] for r in rows)
    versions = Counter(r[:3] for r in distinct)
    got = obs.duplicate_report(raw).first()
    assert (got.row_count, got.distinct_row_count, got.conflicting_key_count) == (
        len(rows),
        len(distinct),
        sum(1 for v in versions.values() if v >= 2),
    )


def test_counts_and_means_with_a_busy_station(skewed):
    rows, raw = skewed
    distinct = set(r[:8] for r in rows)
    prcp = [int(r[3]) for r in distinct if r[2] == "PRCP"]
    got = {r.element: r.observation_count for r in obs.element_counts(raw).collect()}
    assert got["PRCP"] == len(prcp)
    means = {(r.country_code, r.year): r.mean_value for r in obs.mean_by_country_year(raw).collect()}
    hot_prcp = [int(r[3]) for r in distinct if r[2] == "PRCP" and r[0].startswith("HO")]
    assert means[("HO", 2016)] == pytest.approx(sum(hot_prcp) / len(hot_prcp))


def test_station_join_with_a_busy_station(spark, skewed):
    rows, raw = skewed
    stations = spark.createDataFrame(
        [("HOT00000001", 1.0, 2.0), ("AA000000001", 3.0, 4.0), ("ZZ000000001", 5.0, 6.0)],
        "station_id string, latitude double, longitude double",
    )
    joined = st.with_observations(stations, raw)
    want = sum(1 for r in rows if r[0] in {"HOT00000001", "AA000000001"}) + 1
    assert joined.count() == want


def test_salted_join_equals_plain_join(spark, skewed):
    from stationlab.operators.skew import hot_keys, salted_join

    rows, raw = skewed
    small = spark.createDataFrame(
        [("HOT00000001", "busy"), ("AA000000001", "quiet"), ("ZZ000000001", "silent")], "station_id string, label string"
    )
    assert [r.station_id for r in hot_keys(raw, "station_id", 1000).collect()] == ["HOT00000001"]
    for how in ("inner", "left"):
        plain = raw.join(small, "station_id", how)
        salted = salted_join(raw, small, "station_id", how, min_rows=1000)
        assert sorted(map(str, salted.collect())) == sorted(map(str, plain.collect()))


def test_station_join_salted_path(spark, skewed, monkeypatch):
    from stationlab.operators import stations as stations_module

    rows, raw = skewed
    monkeypatch.setattr(stations_module, "BROADCAST_ROW_LIMIT", 1)
    stations = spark.createDataFrame(
        [("HOT00000001", 1.0, 2.0), ("AA000000001", 3.0, 4.0), ("ZZ000000001", 5.0, 6.0)],
        "station_id string, latitude double, longitude double",
    )
    joined = stations_module.with_observations(stations, raw, salt_min_rows=1000)
    assert joined.count() == sum(1 for r in rows if r[0] in {"HOT00000001", "AA000000001"}) + 1
