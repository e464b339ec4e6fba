"""Rain against what is usual for a station: a drought index, and how much falls once in many years."""

from __future__ import annotations

import math
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.climate import clean_readings

# Years that a station needs to be judged.
MIN_YEARS = 5
# Months that a drought index looks back over, itself included.
DROUGHT_MONTHS = 3
RETURN_YEARS = (10, 50, 100)
EULER = 0.5772156649


def _normal_quantile(share: Column) -> Column:
    """The standard normal quantile of shares between 0 and 1."""

    @F.arrow_udf("double")
    def quantile(shares: pa.Array) -> pa.Array:
        return pa.array(map(NormalDist().inv_cdf, shares.to_pylist()), pa.float64())

    return quantile(share)


def drought_index(raw: DataFrame) -> DataFrame:
    """Per station and month: rain per day over three months, and its place among the same months of other years.

    A month has a value if it and the two before it have readings. Values are
    ranked from the driest, equal ones share their average rank, and the rank
    becomes a standard normal quantile: below 0 is drier than usual.
    """
    value = F.col("value")
    months = clean_readings(raw, ["PRCP"]).groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(F.sum(value).alias("sum"), F.count(value).alias("readings"))
    number = F.col("year") * 12 + F.col("month")
    recent = Window.partitionBy("station_id").orderBy("number").rangeBetween(1 - DROUGHT_MONTHS, 0)
    season = Window.partitionBy("station_id", "month")
    totals = (
        months.repartition("station_id").withColumn("number", number)
        .withColumns({"filled": F.count(F.lit(1)).over(recent), "daily": F.sum("sum").over(recent) / F.sum("readings").over(recent) / 10})
        .where(F.col("filled") == DROUGHT_MONTHS)
        # Sums of decimals may differ in their last digits; means of different readings differ by far more.
        .withColumn("shown", F.round("daily", 7))
    )
    ranked = totals.withColumns({
        "n": F.count(F.lit(1)).over(season), "lower": F.rank().over(season.orderBy("shown")), "ties": F.count(F.lit(1)).over(Window.partitionBy("station_id", "month", "shown")),
    }).where(F.col("n") >= MIN_YEARS)
    rank = F.col("lower") + (F.col("ties") - 1) / 2
    return ranked.select(
        "station_id", "year", "month", F.col("n").alias("year_count"), F.col("daily").alias("prcp_mm_per_day"),
        _normal_quantile((rank - 0.44) / (F.col("n") + 0.12)).alias("drought_index"),
    )


def return_levels(raw: DataFrame) -> DataFrame:
    """Per station: the daily rain in mm that is exceeded once in 10, 50 and 100 years.

    A Gumbel distribution is fitted to the largest reading of every year by
    L-moments. Only yearly maxima meet in an array.
    """
    yearly = clean_readings(raw, ["PRCP"]).groupBy("station_id", F.year("obs_date").alias("year")).agg((F.max("value") / 10).alias("highest"))
    stations = yearly.groupBy("station_id").agg(F.count(F.lit(1)).alias("year_count"), F.avg("highest").alias("mean"), F.array_sort(F.collect_list("highest")).alias("maxima")).where(F.col("year_count") >= MIN_YEARS)
    n = F.col("year_count")
    weighted = F.aggregate(F.transform("maxima", lambda x, i: x * i), F.lit(0.0), lambda a, b: a + b)
    # Equal maxima have no scale; rounding could leave them one.
    scale = F.when(F.array_min("maxima") < F.array_max("maxima"), (2 * weighted / (n * (n - 1)) - F.col("mean")) / math.log(2)).otherwise(0.0)
    levels = [(F.col("mean") - EULER * scale - scale * math.log(-math.log(1 - 1 / years))).alias(f"level_{years}_mm") for years in RETURN_YEARS]
    return stations.select("station_id", "year_count", F.array_max("maxima").alias("highest_mm"), *levels)
