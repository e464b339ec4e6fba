"""Streaming jobs: restarts resume from the checkpoint and the final result equals the batch result."""

import datetime as dt
import random

from stationlab.operators import observations as obs
from stationlab.schemas import DAILY_RAW_SCHEMA
from stationlab.sources.daily import ingest_readings
from stationlab.streaming import daily as streaming


def made_up_slices(spark, slices=4, per_slice=120, seed=21):
    """Made-up arrival slices; later slices re-deliver earlier readings and carry late, old dates."""
    rng = random.Random(seed)
    out, seen = [], []
    for s in range(slices):
        rows = []
        for _ in range(per_slice):
            if seen and rng.random() < 0.2:
                row = list(rng.choice(seen))
            else:
                row = [
                    rng.choice(["AA000000001", "BB000000002", "CC000000003"]),
                    rng.choice(["20100101", "20100102", "20170505", "2017055", "19990101"]),
                    rng.choice(["PRCP", "TMAX", "SNOW", "WT01"]),
                    rng.choice(["0", "5", "12", None, "T"]),
                    None,
                    rng.choice([None, "X"]),
                    "S",
                    None,
                    "2010.csv.gz",
                    None,
                ]
                seen.append(tuple(row))
            row[9] = dt.datetime(2020, 1, 1) + dt.timedelta(days=s, seconds=len(rows))
            rows.append(tuple(row))
        out.append(spark.createDataFrame(rows, DAILY_RAW_SCHEMA))
    return out


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def land(frames, folder, start, stop):
    for i in range(start, stop):
        frames[i].coalesce(1).write.parquet(f"{folder}/slice-{i:04d}")


def test_stream_ingest_restart_equals_batch(spark, tmp_dir):
    frames = made_up_slices(spark)
    land(frames, f"{tmp_dir}/landing", 0, 2)
    out, ckpt = f"{tmp_dir}/observations", f"{tmp_dir}/ckpt"
    streaming.start_daily_ingest(streaming.read_daily_stream(spark, f"{tmp_dir}/landing"), out, ckpt).awaitTermination()
    assert streaming.read_ingested_stream(spark, out).count() == 240
    land(frames, f"{tmp_dir}/landing", 2, 4)
    streaming.start_daily_ingest(streaming.read_daily_stream(spark, f"{tmp_dir}/landing"), out, ckpt).awaitTermination()
    streaming.start_daily_ingest(streaming.read_daily_stream(spark, f"{tmp_dir}/landing"), out, ckpt).awaitTermination()
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    got = ordered(streaming.read_ingested_stream(spark, out).collect())
    want = ordered(ingest_readings(everything).collect())
    assert got == want


def test_streaming_distinct_counts_and_means_after_restart(spark, tmp_dir):
    frames = made_up_slices(spark, seed=22)
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    land(frames, f"{tmp_dir}/landing", 0, 3)
    counts_out, means_out = f"{tmp_dir}/counts", f"{tmp_dir}/means"

    def run():
        stream = streaming.read_daily_stream(spark, f"{tmp_dir}/landing")
        streaming.start_current_result(streaming.distinct_element_counts(stream), counts_out, f"{tmp_dir}/c1").awaitTermination()
        stream = streaming.read_daily_stream(spark, f"{tmp_dir}/landing")
        streaming.start_current_result(
            streaming.distinct_mean_by_country_year(stream), means_out, f"{tmp_dir}/c2"
        ).awaitTermination()

    run()
    land(frames, f"{tmp_dir}/landing", 3, 4)
    run()
    got = ordered(spark.read.parquet(counts_out).collect())
    want = ordered(obs.element_counts(everything).collect())
    assert got == want
    got_means = {(r.country_code, r.year): r.mean_value for r in spark.read.parquet(means_out).collect()}
    want_means = {(r.country_code, r.year): r.mean_value for r in obs.mean_by_country_year(everything).collect()}
    assert got_means.keys() == want_means.keys()
    for k, v in want_means.items():
        assert (v is None and got_means[k] is None) or abs(got_means[k] - v) < 1e-9
