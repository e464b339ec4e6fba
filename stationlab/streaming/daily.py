"""Structured Streaming jobs over daily readings arriving as files.

The source is a folder of Parquet files in the raw archive schema; files
are taken oldest first, ``files_per_trigger`` at a time, so a folder filled
in arrival order is read in arrival order. No watermark is set: a reading
arriving months or years late is never dropped.

Restarting a job with the same checkpoint folder resumes after the last
committed batch. The ingest job writes through the file sink, whose log
makes every input row appear exactly once; the aggregate jobs rewrite
their whole (small) result each batch, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions.readings import country_code, parse_obs_date, parse_value
from stationlab.schemas import CORE_ELEMENTS, DAILY_RAW_SCHEMA, INGESTED_COLUMNS, READING_FIELDS
from stationlab.sources.daily import ingest_readings

# State store for the de-duplication state, which holds every distinct
# reading seen so far and so must be able to live on disk.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_daily_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw readings from a folder of Parquet files (searched recursively), as a stream in file arrival order."""
    reader = (
        spark.readStream.schema(DAILY_RAW_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_daily_ingest(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append typed readings to ``<output>`` partitioned by status and year.

    ``status=clean`` holds the observation table, ``status=quarantine`` the
    rows with a problem. Read the result with ``read_ingested_stream``.
    """
    typed = ingest_readings(stream).withColumn(
        "status", F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status", "year")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_ingested_stream(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of a streaming ingest, clean and quarantined, in ingest column order.

    The root folder is read so the sink's log filters out files of batches
    that never committed.
    """
    return spark.read.parquet(output).select(*INGESTED_COLUMNS)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk, rather than in executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def distinct_element_counts(stream: DataFrame, elements=CORE_ELEMENTS) -> DataFrame:
    """Streaming count of distinct readings per element; re-deliveries count once."""
    readings = stream.where(F.col("element").isin(list(elements))).select(*READING_FIELDS)
    return readings.dropDuplicates(list(READING_FIELDS)).groupBy("element").agg(
        F.count(F.lit(1)).alias("observation_count")
    )


def distinct_mean_by_country_year(stream: DataFrame, element: str = "PRCP") -> DataFrame:
    """Streaming mean of an element's distinct readings per country code and year."""
    readings = stream.where(F.col("element") == element).select(*READING_FIELDS)
    distinct = readings.dropDuplicates(list(READING_FIELDS))
    return distinct.groupBy(
        country_code(F.col("station_id")).alias("country_code"),
        F.year(parse_obs_date(F.col("obs_date"))).alias("year"),
    ).agg(F.avg(parse_value(F.col("value"))).alias("mean_value"))


def start_current_result(
    aggregate: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``output`` equal to the aggregate's current full result after every batch."""

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()
