"""Session helpers: shared work folders and a session for command-line runs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Optional session setting naming where jobs write their outputs when the
# caller gives no path. Without it, outputs go under spark.checkpoint.dir.
OUTPUT_DIR_CONF = "stationlab.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``. When unset and Spark runs in
    local mode, a fresh local folder is made and set; on a cluster an unset
    folder is an error, since executors need storage they all share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="stationlab-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the shared output folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def fixed_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job's output for one source, the same on every run, under the shared output folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every query that ends within the block, so that long jobs don't pile them up.

    For jobs of several passes whose results are written or checkpointed; a
    DataFrame that is run twice shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def build_session(app_name: str = "stationlab", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for.

    Adaptive execution stays on so shuffle partitions are coalesced and
    skewed join partitions split at run time; the UI is off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Sketches of a few thousand groups stay in hash aggregation instead of sorting the input.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
