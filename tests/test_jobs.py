"""Writing jobs: current-readings upserts, CSV exports, ingest outputs and metadata counts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationlab.operators.latest import LatestReadings, dated_readings, latest_by_key
from stationlab.plans import jobs
from stationlab.schemas import DAILY_RAW_SCHEMA, READING_FIELDS
from stationlab.sinks import read_csv_text, write_csv
from stationlab.sources.daily import type_readings


def made_up_raw(spark, seed=11, n=400):
    """Made-up raw readings with re-deliveries, corrections, ties in arrival time and bad dates."""
    rng = random.Random(seed)
    base = dt.datetime(2015, 1, 1)
    rows = []
    for _ in range(n):
        sid = rng.choice(["AA000000001", "AA000000002", "BB000000001"])
        day = rng.choice(["20150101", "20150102", "20150103", "2015013", "20150230"])
        element = rng.choice(["PRCP", "TMAX"])
        value = rng.choice(["1", "2", "3", None, "x"])
        qflag = rng.choice([None, "X"])
        loaded = base + dt.timedelta(days=rng.choice([1, 2, 3, 400]))
        rows.append((sid, day, element, value, None, qflag, "S", None, "2015.csv.gz", loaded))
    return spark.createDataFrame(rows, DAILY_RAW_SCHEMA)


def brute_latest(rows):
    """Rows are typed (station, date, element, value, four flags and time, loaded_at)."""

    def rank(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[8], r[3], r[4], r[5], r[6], r[7]))

    best = {}
    for r in rows:
        key = (r[0], r[1], r[2])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return best


def current_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_upsert_is_split_and_replay_invariant(spark, tmp_dir):
    raw = made_up_raw(spark)
    dated = type_readings(raw).where(F.col("obs_date").isNotNull()).select(
        "station_id", "obs_date", "element", "value", "measurement_flag", "quality_flag", "source_flag", "obs_time", "loaded_at"
    )
    whole = current_rows(latest_by_key(dated))
    table = LatestReadings(spark, f"{tmp_dir}/latest")
    late = dated.where(F.col("loaded_at") >= F.lit(dt.datetime(2015, 1, 3)))
    early = dated.where(F.col("loaded_at") < F.lit(dt.datetime(2015, 1, 3)))
    table.upsert(late)
    table.upsert(early)
    assert current_rows(table.current()) == whole
    table.upsert(late)
    assert current_rows(table.current()) == whole
    table = LatestReadings(spark, f"{tmp_dir}/latest")
    table.upsert(early)
    assert current_rows(table.current()) == whole
    assert whole == sorted(brute_latest([tuple(r) for r in dated.collect()]).values())


def test_deliveries_to_one_table_add_up(spark, tmp_dir):
    first, second = made_up_raw(spark, seed=21, n=60), made_up_raw(spark, seed=22, n=60)
    later = second.withColumn("obs_date", F.regexp_replace("obs_date", "^2015", "2016"))
    whole = current_rows(latest_by_key(dated_readings(first.unionByName(second).unionByName(later))))
    path = f"{tmp_dir}/deliveries"
    jobs.run_latest_upsert(spark, first, path)
    jobs.run_latest_upsert(spark, second, path, batches=3)
    files = lambda year: {f for f in LatestReadings(spark, path).current().inputFiles() if f"year={year}/" in f}
    before = files(2015)
    table = jobs.run_latest_upsert(spark, later, path, batches=1)
    assert current_rows(table.current()) == whole
    # The last delivery touches one year, so the files of the other one stay.
    assert before and files(2015) == before and files(2016)
    jobs.run_latest_upsert(spark, first, path)
    assert current_rows(table.current()) == whole


def test_batches_of_other_elements_add_up(spark, tmp_dir):
    rows = dated_readings(made_up_raw(spark, seed=23, n=80))
    table = LatestReadings(spark, f"{tmp_dir}/again")
    for element in ("PRCP", "TMAX"):
        table.upsert(rows.where(F.col("element") == element))
    assert current_rows(table.current()) == current_rows(latest_by_key(rows))


def test_csv_export_keeps_line_breaks_quotes_and_backslashes(spark, tmp_dir):
    # Made-up texts that a careless export would split or alter.
    texts = ['a\nb', 'say "x"', "back\\slash", 'end\\', '"', "a,b\n\n\"c\\\"", "plain"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    write_csv(df, f"{tmp_dir}/texts")
    back = {r.id: r.text for r in read_csv_text(spark, f"{tmp_dir}/texts", ["id", "text"]).collect()}
    assert back == {str(i): t for i, t in enumerate(texts)}


def test_temperature_export_writes_counts_per_year(spark, tmp_dir):
    raw = made_up_raw(spark, seed=24)
    extract, per_year = jobs.run_temperature_export(raw, "AA", f"{tmp_dir}/temperature")
    written = read_csv_text(spark, f"{tmp_dir}/temperature/per_year", per_year.columns)
    assert sum(int(r[-1]) for r in written.collect()) == extract.count()


def test_daily_ingest_replaces_its_output(spark, data_dir):
    root = str(data_dir / "sf0.001")
    count = jobs.daily_ingest(spark, root).count()
    assert jobs.daily_ingest(spark, root).count() == count


def test_csv_export_refuses_existing_folder_and_round_trips(spark, tmp_dir):
    # Made-up readings, including blanks, spaces, a comma and a quote.
    rows = [
        ("AA000000001", "20150101", "TMAX", " 12", None, "", "S", "0700"),
        ("AA000000001", "20150102", "TMIN", "1,5", 'q"x', None, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in READING_FIELDS))
    path = f"{tmp_dir}/export"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, mode="overwrite")
    back = sorted(tuple(r) for r in read_csv_text(spark, path, READING_FIELDS).collect())
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert back == want


def test_daily_ingest_writes_table_and_quarantine(spark, tmp_dir):
    raw = made_up_raw(spark, seed=12)
    out = jobs.run_daily_ingest(raw, f"{tmp_dir}/ingest")
    clean = spark.read.parquet(out.root).where(F.col("status") == "clean")
    bad = spark.read.parquet(out.root).where(F.col("status") == "quarantine")
    typed = type_readings(raw)
    assert clean.count() == typed.where(F.col("problem").isNull()).count()
    assert bad.count() == typed.where(F.col("problem").isNotNull()).count()
    assert clean.where(F.col("problem").isNotNull()).count() == 0
    assert {f.name for f in spark.read.parquet(out.table).schema.fields} >= {"year", "obs_date", "value"}
    jobs.run_daily_ingest(raw, f"{tmp_dir}/ingest")
    assert jobs.read_ingested(spark, out).count() == raw.count()


def test_metadata_ingest_counts(spark, tmp_dir):
    # Made-up metadata lines: a repeated inventory line and a bad year.
    inv = ["AA000000001  10.0000   20.0000 PRCP 1990 2000"] * 2 + ["AA000000001  10.0000   20.0000 TMAX 19x0 2000"]
    lines = {
        "stations": spark.createDataFrame([("AA000000001  10.0000   20.0000  100.0    NAME",), ("   ",)], "line string"),
        "inventory": spark.createDataFrame([(x,) for x in inv], "line string"),
        "countries": spark.createDataFrame([("AA Alpha",)], "line string"),
        "states": spark.createDataFrame([("ST STATE",)], "line string"),
    }
    report = {r.table_name: tuple(r)[1:] for r in jobs.run_metadata_ingest(spark, lines, f"{tmp_dir}/meta").collect()}
    assert report == {"stations": (2, 2, 1), "inventory": (3, 2, 1), "countries": (1, 1, 0), "states": (1, 1, 0)}


def test_work_dirs_are_new_folders_under_the_shared_location(spark):
    from stationlab.session import checkpoint_dir, work_dir

    base = checkpoint_dir(spark)
    a, b = work_dir(spark, "export"), work_dir(spark, "export")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/export-") and b.startswith(base.rstrip("/") + "/export-")
    spark.conf.set("stationlab.output.dir", "/data/out")
    try:
        assert work_dir(spark, "x").startswith("/data/out/x-")
    finally:
        spark.conf.unset("stationlab.output.dir")
