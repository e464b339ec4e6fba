"""Sketch-based queries against exact answers computed by brute force in DuckDB."""

import bisect

import duckdb
import pytest

from stationlab.operators.observations import approx_station_counts
from stationlab.plans import readings, sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_obs AS SELECT * FROM read_parquet('{folder}/daily_obs.parquet')")
    return con


def test_distinct_station_sketch_within_bounds(spark, duck, folder):
    got = {(r.element, r.year): r.station_count for r in readings.approx_distinct_station_counts(spark, folder).collect()}
    exact = dict(
        ((e, y), n)
        for e, y, n in duck.execute(
            f"SELECT element, year, count(DISTINCT station_id) FROM ({sql.DAILY_TYPED}) WHERE year IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_have_ranks_within_one_percent(spark, duck, folder):
    got = {r.element: r for r in readings.approx_value_quantiles(spark, folder).collect()}
    values = {}
    for element, value in duck.execute(
        f"SELECT element, {sql.VALUE} FROM ({readings.CORE_OBSERVATIONS_SQL}) WHERE {sql.VALUE} IS NOT NULL"
    ).fetchall():
        values.setdefault(element, []).append(value)
    assert got.keys() == values.keys()
    for element, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[element]
        assert row.value_count == n
        for q, v in ((0.5, row.median_value), (0.95, row.p95_value)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_small_groups_are_counted_exactly(spark):
    # Made-up readings: 400 groups of exactly 100 stations, and one of 3,000.
    loaded = "timestamp'2015-01-05 00:00:00'"
    ids = spark.range(400 * 100).selectExpr("concat('E', id div 100) AS element", "concat('S', id) AS station_id")
    big = spark.range(3000).selectExpr("'BIG' AS element", "concat('S', id) AS station_id")
    raw = ids.unionByName(big).selectExpr(
        "station_id", "'20150101' AS obs_date", "element", "'1' AS value", "string(null) AS measurement_flag",
        "string(null) AS quality_flag", "'S' AS source_flag", "string(null) AS obs_time", "'2015.csv.gz' AS source_file", f"{loaded} AS loaded_at",
    )
    got = {r.element: r.station_count for r in approx_station_counts(raw).collect()}
    assert abs(got.pop("BIG") - 3000) <= 150
    assert len(got) == 400 and set(got.values()) == {100}
