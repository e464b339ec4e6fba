"""Writers: headerless CSV exports and partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> str:
    """Write a DataFrame as a folder of CSV files; NULL becomes an empty field.

    The default mode fails when the folder already exists, so an export
    never lands on top of an earlier one; pass ``mode="overwrite"`` to replace.
    """
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a headerless CSV export back with every column as text, empty as NULL.

    Texts may hold line breaks, so each file is read by one task.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "overwrite") -> str:
    """Write a Parquet table partitioned by columns, with evenly sized files.

    The rebalance hint shuffles on the partition columns and lets adaptive
    execution merge small partitions and split large ones, so no task
    writes a file for every partition value and no value lands in one task.
    """
    df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)
    return path
