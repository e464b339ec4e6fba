"""Monthly climate normals of stations, and the main climate zones that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.climate import clean_readings

# Days of every month in a common year.
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def monthly_normals(raw: DataFrame) -> DataFrame:
    """Per station and calendar month, all years together: ``temp_c``, halfway between mean maximum and minimum, and ``prcp_mm``.

    Either is null without readings of its elements.
    """
    means = clean_readings(raw, ["TMAX", "TMIN", "PRCP"]).groupBy("station_id", F.month("obs_date").alias("month")).agg(
        *[(F.avg(F.when(F.col("element") == e, F.col("value"))) / 10).alias(e) for e in ("TMAX", "TMIN", "PRCP")]
    )
    days = F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), F.col("month"))
    return means.select("station_id", "month", ((F.col("TMAX") + F.col("TMIN")) / 2).alias("temp_c"), (F.col("PRCP") * days).alias("prcp_mm"))


def climate_zones(normals: DataFrame) -> DataFrame:
    """Per station with normals for all months: mean temperature, yearly rain and zone.

    ``E`` is polar, ``B`` dry, ``A`` tropical, ``C`` temperate, ``D``
    continental. What counts as dry depends on the half-year that the rain
    falls in.
    """
    summer = F.col("month").between(4, 9)
    temp, rain = F.col("temp_c"), F.col("prcp_mm")
    year = normals.where(temp.isNotNull() & rain.isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("months"), F.avg(temp).alias("mean_temp_c"), F.sum(rain).alias("annual_prcp_mm"), F.min(temp).alias("coldest"), F.max(temp).alias("warmest"),
        F.avg(F.when(summer, temp)).alias("north"), F.avg(F.when(~summer, temp)).alias("south"),
        F.sum(F.when(summer, rain)).alias("north_rain"), F.sum(F.when(~summer, rain)).alias("south_rain"),
    ).where("months = 12")
    warm = F.when(F.col("south") > F.col("north"), F.col("south_rain")).otherwise(F.col("north_rain"))
    total = F.col("annual_prcp_mm")
    dryness = F.when(warm >= 0.7 * total, 280).when(warm <= 0.3 * total, 0).otherwise(140)
    zone = (
        F.when(F.col("warmest") < 10, "E").when(total < 20 * F.col("mean_temp_c") + dryness, "B")
        .when(F.col("coldest") >= 18, "A").when(F.col("coldest") > 0, "C").otherwise("D")
    )
    return year.select("station_id", "mean_temp_c", "annual_prcp_mm", zone.alias("zone"))
