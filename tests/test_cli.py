"""The command line lists every query and runs one into a new folder."""

import contextlib
import io

from stationlab.__main__ import main
from stationlab.catalog import catalog
from tests.test_queries import CASES


def test_catalog_holds_every_checked_query():
    names = set(catalog())
    assert {query.__name__ for query, _ in CASES} <= names
    assert "approx_distinct_station_counts" in names and "metadata_ingest" in names
    assert not any(name.startswith("run_") for name in names)


def test_list_and_run(spark, data_dir, tmp_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    assert "network_counts" in out.getvalue()
    target = f"{tmp_dir}/census"
    assert main(["run", "network_counts", str(data_dir / "sf0.001"), "--out", target, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(target).count() == 1
    assert main(["run", "no_such_query", str(data_dir / "sf0.001")]) == 2


def test_run_with_parameters(spark, data_dir, tmp_dir):
    target = f"{tmp_dir}/extract"
    folder = str(data_dir / "sf0.001")
    assert main(["run", "active_station_count", folder, "--param", "year=2010", "--out", target]) == 0
    assert spark.read.parquet(target).count() == 1
    assert main(["run", "station_lookup", folder, "--param", "ids=EOW94669947,ZZX00000000", "--show", "5"]) == 0
    assert main(["run", "active_station_count", folder, "--param", "colour=red"]) == 2
