"""Readings that were delivered as clean but do not fit: in themselves, in their series, or among their neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.geo import unit_vector
from stationlab.operators.climate import clean_readings
from stationlab.operators.sizing import broadcast_if_small, tasks_for
from stationlab.operators.surroundings import sums_within

# Equal values in a row that make a sensor look stuck.
STUCK_RUN = 10
# Sample standard deviations from the month's mean that make an outlier.
OUTLIER_DEVIATIONS = 4
# Minimum temperature, in tenths of a degree, from which snowfall is suspect.
WARM = 70


def suspect_readings(raw: DataFrame) -> DataFrame:
    """One row per clean reading and check that it fails.

    ``I``: the day's maximum temperature is below its minimum; both fail.
    ``K``: a temperature in a run of equal values in date order, whatever days
    are missing between them. ``O``: a temperature far from the mean of its
    station, element and calendar month. ``W``: snowfall on a day whose
    minimum temperature is well above freezing.

    Repeats are gone before readings move to their station, so a station has
    at most one row per day and element, and all checks share that shuffle.
    Its tasks grow in number with the archive, not in size.
    """
    clean = clean_readings(raw, ["TMAX", "TMIN", "SNOW"]).repartition(tasks_for(raw), "station_id")
    day = Window.partitionBy("station_id", "obs_date")
    series = Window.partitionBy("station_id", "element").orderBy("obs_date")
    month = Window.partitionBy("station_id", "element", F.month("obs_date"))
    value, element = F.col("value"), F.col("element")
    highest, lowest = (F.max(F.when(element == e, value)).over(day) for e in ("TMAX", "TMIN"))
    seen = (
        clean.withColumns({"highest": highest, "lowest": lowest})
        .withColumns({"place": F.row_number().over(series), "before": F.lag("value").over(series)})
        .withColumn("equal", F.col("place") + 1 - F.max(F.when(F.col("before").isNull() | (value != F.col("before")), F.col("place"))).over(series))
        # A long run reaches its full length here or within the next few readings; no other run can.
        .withColumn("equal", F.max("equal").over(series.rowsBetween(0, STUCK_RUN - 1)))
        .withColumns({"mean": F.avg("value").over(month), "spread": F.stddev_samp("value").over(month)})
    )
    temperature = element != "SNOW"
    failed = {
        "I": temperature & (F.col("highest") < F.col("lowest")),
        "K": temperature & (F.col("equal") >= STUCK_RUN),
        "O": temperature & (F.col("spread") > 0) & (F.abs(value - F.col("mean")) > OUTLIER_DEVIATIONS * F.col("spread")),
        "W": ~temperature & (value > 0) & (F.col("lowest") >= WARM),
    }
    codes = F.array_compact(F.array(*[F.when(test, F.lit(code)) for code, test in failed.items()]))
    return seen.select("station_id", "obs_date", "element", F.explode(codes).alias("check_code"), "value")


def neighbour_differences(raw: DataFrame, stations: DataFrame, radius_m: float = 100_000.0, element: str = "TMAX") -> DataFrame:
    """Every clean reading beside the mean of the same day's readings within a radius.

    ``stations`` has one row per id, with both coordinates. Each day's readings
    meet in one task, at most one per station, and only stations that report
    that day are looked at. Readings without a neighbour that day are left out.
    """

    def compare(day: pa.Table) -> pa.Table:
        value = day["value"].to_numpy()
        count, total = sums_within(np.column_stack([day[c].to_numpy() for c in "xyz"]), value, radius_m)
        # A reading is no neighbour of its own.
        count, total = count - 1, total - value
        mean = total / np.maximum(count, 1)
        found = day.select(["station_id", "obs_date", "value"])
        for name, column in (("neighbour_count", count), ("neighbour_mean", mean), ("difference", value - mean)):
            found = found.append_column(name, pa.array(column))
        return found.filter(pa.array(count > 0))

    places = stations.select("station_id", *[c.alias(n) for c, n in zip(unit_vector(F.col("latitude"), F.col("longitude")), "xyz")])
    placed = clean_readings(raw, [element]).join(broadcast_if_small(places), "station_id").select("station_id", "obs_date", "value", *"xyz")
    schema = "station_id string, obs_date date, value double, neighbour_count long, neighbour_mean double, difference double"
    return placed.groupBy("obs_date").applyInArrow(compare, schema)
