"""The current version of every reading, kept up to date by merging batches.

Per (station, date, element) the current row is the one with the greatest
``loaded_at``; equal arrival times are settled by value, then the
measurement, quality and source flags and the observation time, NULL
lowest. Taking that maximum is associative, commutative and idempotent, so
any split of the input into batches, in any order, and any replay of a
batch give the same table.

The table is plain Parquet, partitioned by year. An upsert rewrites only the
years that its batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.session import checkpoint_dir
from stationlab.sources.daily import type_readings

KEY = ("station_id", "obs_date", "element")
VERSION_ORDER = ("loaded_at", "value", "measurement_flag", "quality_flag", "source_flag", "obs_time")
CURRENT_COLUMNS = KEY + ("value", "measurement_flag", "quality_flag", "source_flag", "obs_time", "loaded_at")
CURRENT_SCHEMA = (
    "station_id string, obs_date date, element string, value double, measurement_flag string, "
    "quality_flag string, source_flag string, obs_time string, loaded_at timestamp"
)


def dated_readings(raw: DataFrame) -> DataFrame:
    """Typed readings whose date parses, in the current-table columns."""
    return type_readings(raw).where(F.col("obs_date").isNotNull()).select(*CURRENT_COLUMNS)


def latest_by_key(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest version by arrival time, then the tie-break fields.

    A struct ``max`` orders NULL lowest and combines map-side, so a key's
    versions are never gathered in one place.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (
        rows.groupBy(*KEY)
        .agg(F.max(version).alias("v"))
        .select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER])
        .select(*CURRENT_COLUMNS)
    )


class LatestReadings:
    """A current-readings table under one path, updated by batch upserts that may be repeated.

    One writer at a time; readers should not read years that are being rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # An empty append makes a new table readable and leaves an existing one as it is.
        self._write(spark.createDataFrame([], CURRENT_SCHEMA), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        years = rows.withColumn("year", F.year("obs_date")).hint("rebalance", "year")
        years.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(self.path)

    def current(self) -> DataFrame:
        """The current readings."""
        return self._years().select(*CURRENT_COLUMNS)

    def _years(self) -> DataFrame:
        return self.spark.read.schema(f"{CURRENT_SCHEMA}, year int").parquet(self.path)

    def upsert(self, batch: DataFrame) -> None:
        """Merge typed, dated readings; only the years that they touch are rewritten.

        The merged years are complete in the checkpoint folder before any of
        them is replaced in the table.
        """
        checkpoint_dir(self.spark)
        touched = [year for year, in batch.select(F.year("obs_date")).distinct().collect()]
        old = self._years().where(F.col("year").isin(touched)).select(*CURRENT_COLUMNS)
        self._write(latest_by_key(old.unionByName(batch.select(*CURRENT_COLUMNS))).checkpoint(), "overwrite")
