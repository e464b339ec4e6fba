"""Physical plans: one scan where one suffices, pushed filters, broadcast small sides, no Python UDFs."""

import contextlib
import io

import pytest

from stationlab.plans import distances, metadata, readings
from tests.test_queries import CASES


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_census_counts_scan_stations_once(spark, folder):
    plan = plan_of(metadata.network_counts(spark, folder))
    assert plan.count("FileScan parquet") == 1


def test_element_counts_scan_once_with_pushed_filter(spark, folder):
    plan = plan_of(readings.core_element_counts(spark, folder))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(element, [PRCP,SNOW,SNWD,TMAX,TMIN])]" in plan


def test_year_scan_pushes_file_filter(spark, folder):
    plan = plan_of(readings.daily_year_scan(spark, folder))
    assert "EqualTo(source_file,2017.csv.gz)" in plan


def test_mean_reads_only_needed_columns(spark, folder):
    plan = plan_of(readings.mean_precipitation(spark, folder))
    assert "loaded_at" not in plan and "source_file" not in plan


def test_country_and_state_names_are_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan_of(metadata.station_country(spark, folder))
    assert "BroadcastHashJoin" in plan_of(metadata.station_state(spark, folder))


def test_station_daily_does_not_shuffle_readings_for_the_join(spark, folder):
    plan = plan_of(readings.station_daily(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_distance_searches_have_no_cartesian_product(spark, folder):
    for query in (
        distances.closest_pair_per_country,
        distances.nearest_station,
        distances.closest_station_pair,
        distances.station_pair_distances,
        distances.station_proximity_groups,
    ):
        plan = plan_of(query(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [c[0] for c in CASES if c[0].__module__ != "stationlab.plans.jobs"], ids=lambda q: q.__name__)
def test_no_python_udf_in_plans(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_duplicate_report_collapses_copies_before_shuffling(spark, folder):
    plan = plan_of(readings.duplicate_observation_report(spark, folder))
    assert "REPARTITION_BY_COL" not in plan
    lines = [line.strip(" :+-") for line in plan.splitlines()]
    scan = next(i for i, line in enumerate(lines) if line.startswith("FileScan parquet"))
    assert lines[scan - 1].startswith("HashAggregate") and "functions=[partial_count" in lines[scan - 1]


def test_laid_out_archive_prunes_year_files(spark, folder, tmp_dir):
    import shutil

    from stationlab.plans import jobs
    from stationlab.sources import tables

    root = f"{tmp_dir}/archive"
    jobs.run_archive_layout(tables.raw_daily(spark, folder), f"{root}/daily_obs.parquet")
    for name in ("station_lines", "inventory_lines", "country_lines", "state_lines"):
        shutil.copy(f"{folder}/{name}.parquet", f"{root}/{name}.parquet")
    plan = plan_of(readings.daily_year_scan(spark, root))
    assert "PartitionFilters: [isnotnull(source_file" in plan and "2017.csv.gz" in plan
    laid = sorted(map(tuple, readings.mean_precipitation(spark, root).collect()), key=str)
    flat = sorted(map(tuple, readings.mean_precipitation(spark, folder).collect()), key=str)
    assert laid == flat
    assert readings.daily_year_scan(spark, root).count() == readings.daily_year_scan(spark, folder).count()
