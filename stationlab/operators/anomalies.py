"""Temperatures against what is normal for the station and month: worldwide series, trends and breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.climate import clean_readings
from stationlab.operators.sizing import broadcast_if_small
from stationlab.operators.surroundings import nearest_within
from stationlab.session import checkpoint_dir

# Side of the cells that a worldwide mean is built from, in degrees.
CELL_DEGREES = 5
# Neighbours that a station is compared with, and how far away they may be.
NEIGHBOURS = 10
NEIGHBOUR_RADIUS_M = 500_000.0
# Months needed to look for a break, and the statistic that proves one.
BREAK_MONTHS = 10
BREAK_STATISTIC = 9
# Differences that count as none.
TOLERANCE = 1e-6


def monthly_anomalies(raw: DataFrame, element: str = "TMAX") -> DataFrame:
    """Per station, year and month: the monthly mean in °C less the mean of that calendar month over all years.

    Calendar months that a station has in one year only are left out.
    """
    means = clean_readings(raw, [element]).groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg((F.avg("value") / 10).alias("mean"))
    normal = Window.partitionBy("station_id", "month")
    compared = means.withColumns({"normal": F.avg("mean").over(normal), "years": F.count(F.lit(1)).over(normal)})
    return compared.where("years > 1").select("station_id", "year", "month", (F.col("mean") - F.col("normal")).alias("anomaly"))


def worldwide_anomalies(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year and month: stations and cells with an anomaly, and the mean of the cells weighted by their area.

    ``stations`` has one row per id; those without a position on the globe are
    left out. A cell's anomaly is the mean of its stations.
    """
    rows, columns = 180 // CELL_DEGREES, 360 // CELL_DEGREES
    row = F.least(F.floor((F.col("latitude") + 90) / CELL_DEGREES), F.lit(rows - 1))
    column = F.pmod(F.floor((F.col("longitude") + 180) / CELL_DEGREES), F.lit(columns))
    placed = stations.where("abs(latitude) <= 90 and abs(longitude) <= 180").select("station_id", row.alias("row"), column.alias("column"))
    cells = monthly_anomalies(raw).join(broadcast_if_small(placed), "station_id").groupBy("year", "month", "row", "column").agg(F.count(F.lit(1)).alias("stations"), F.avg("anomaly").alias("anomaly"))
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES - 90))
    return cells.groupBy("year", "month").agg(
        F.sum("stations").alias("station_count"), F.count(F.lit(1)).alias("cell_count"), (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("anomaly_c")
    )


def warming_trends(raw: DataFrame) -> DataFrame:
    """Per station with two years or more: the least-squares slope of its yearly anomalies, in °C per decade."""
    yearly = monthly_anomalies(raw).groupBy("station_id", "year").agg(F.avg("anomaly").alias("anomaly"))
    trends = yearly.groupBy("station_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("year_count"),
        (10 * F.regr_slope("anomaly", "year")).alias("trend_c_per_decade"),
    )
    return trends.where("year_count > 1")


def station_breaks(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: the month from which its temperatures differ most from its neighbours', and whether that is a break.

    A standard normal homogeneity test: a station's anomalies less the mean of
    its neighbours' are cut in two at every month, and the statistic is largest
    where the means of the parts lie furthest apart. ``stations`` has one row
    per id, with both coordinates; only those with anomalies take part. The
    sums run along each station's months, of which there are few.
    """
    checkpoint_dir(raw.sparkSession)
    located = broadcast_if_small(stations.select("station_id", "latitude", "longitude"))
    anomalies = monthly_anomalies(raw).join(located, "station_id").withColumn("date", F.make_date("year", "month", F.lit(1))).checkpoint()
    points = anomalies.select(F.col("station_id").alias("id"), "latitude", "longitude").distinct().checkpoint()
    pairs = nearest_within(points, NEIGHBOURS, NEIGHBOUR_RADIUS_M).select("id", F.col("other").alias("station_id"))
    around = anomalies.join(pairs, "station_id").groupBy("id", "date").agg(F.avg("anomaly").alias("around")).withColumnRenamed("id", "station_id")
    differences = anomalies.join(around, ["station_id", "date"]).select("station_id", "date", (F.col("anomaly") - F.col("around")).alias("x"))

    station = Window.partitionBy("station_id")
    months = station.orderBy("date")
    running = (
        differences.repartition("station_id")
        .withColumns({"n": F.count(F.lit(1)).over(station), "mean": F.avg("x").over(station), "spread": F.stddev_samp("x").over(station), "range": F.max("x").over(station) - F.min("x").over(station)})
        .where((F.col("n") >= BREAK_MONTHS) & (F.col("range") > TOLERANCE))
        .withColumns({"k": F.row_number().over(months), "before": F.avg("x").over(months.rowsBetween(Window.unboundedPreceding, 0)),
                      "after": F.avg("x").over(months.rowsBetween(1, Window.unboundedFollowing)), "next": F.lead("date").over(months)})
        .where("k < n")
    )
    scaled = [F.pow((F.col(c) - F.col("mean")) / F.col("spread"), 2) for c in ("before", "after")]
    tested = running.withColumn("statistic", F.col("k") * scaled[0] + (F.col("n") - F.col("k")) * scaled[1]).withColumn("largest", F.max("statistic").over(station))
    first = F.min(F.struct("k", "n", "next", "statistic", (F.col("after") - F.col("before")).alias("shift")))
    found = tested.where(F.col("statistic") >= F.col("largest") - TOLERANCE).groupBy("station_id").agg(first.alias("b"))
    return found.select(
        "station_id", F.col("b.n").alias("month_count"), F.col("b.next").alias("break_month"), "b.statistic", F.col("b.shift").alias("shift_c"),
        (F.col("b.statistic") > BREAK_STATISTIC).alias("is_break"),
    )
