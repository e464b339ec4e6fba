"""Yearly climate figures of a station: counted days, spells, and days that are unusual for their season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.climate import clean_readings

# Precipitation of a wet day, in tenths of mm.
WET = 10
# Days on either side that count as the same season, and the share of the season's readings that an unusual day passes.
SEASON_DAYS = 2
UNUSUAL_SHARE = 90


def _longest_run(days: Column) -> Column:
    """The most consecutive numbers in an array of distinct days of a year."""

    def step(run: Column, day: Column) -> Column:
        length = F.when(day == run["last"] + 1, run["length"] + 1).otherwise(F.lit(1))
        return F.struct(day.alias("last"), length.alias("length"), F.greatest(run["longest"], length).alias("longest"))

    start = F.struct(*[F.lit(0).alias(n) for n in ("last", "length", "longest")])
    return F.aggregate(F.array_sort(days), start, step, lambda run: run["longest"].cast("long"))


def yearly_indices(raw: DataFrame) -> DataFrame:
    """Per station and year: days with readings, frost, icing, summer and heavy rain days, tropical nights, and longest spells.

    A spell ends on a day without a clean precipitation reading, and with the
    year. An index is null in a year without a clean reading of its element.
    """
    value = F.col("value")

    def of(element: str) -> Column:
        return F.col("element") == element

    def days(element: str, test: Column) -> Column:
        return F.when(F.count_if(of(element)) > 0, F.count_if(of(element) & test))

    def spell(test: Column) -> Column:
        # At most 366 days meet in an array.
        return F.when(F.count_if(of("PRCP")) > 0, _longest_run(F.collect_list(F.when(of("PRCP") & test, F.dayofyear("obs_date")))))

    return clean_readings(raw, ["TMAX", "TMIN", "PRCP"]).groupBy("station_id", F.year("obs_date").alias("year")).agg(
        *[F.count_if(of(e)).alias(f"{e.lower()}_days") for e in ("TMAX", "TMIN", "PRCP")],
        days("TMIN", value < 0).alias("frost_days"),
        days("TMAX", value < 0).alias("icing_days"),
        days("TMAX", value > 250).alias("summer_days"),
        days("TMIN", value > 200).alias("tropical_nights"),
        days("PRCP", value >= 100).alias("heavy_rain_days"),
        (F.max(F.when(of("PRCP"), value)) / 10).alias("wettest_day_mm"),
        spell(value < WET).alias("longest_dry_spell"),
        spell(value >= WET).alias("longest_wet_spell"),
    )


def unusual_days(raw: DataFrame) -> DataFrame:
    """Per station and year: days with readings, unusually warm days and unusually cold nights.

    A reading is compared with all readings of its station and element, of any
    year, at most two days of the year away, around New Year too. 29 February
    counts as 28 February. It is unusual if it passes at least 90% of them.
    """
    date = F.col("obs_date")
    leap = F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))) == 366
    common = F.dayofyear(date) - F.when(leap & (F.dayofyear(date) > 59), 1).otherwise(0)
    clean = clean_readings(raw, ["TMAX", "TMIN"]).repartition("station_id")
    # Every reading joins the seasons of the days around it; one sort per season tells how many are below or above.
    spread = clean.select("*", F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS))).alias("step"))
    seasons = spread.withColumn("season", F.pmod(common - 1 + F.col("step"), F.lit(365)))
    season = Window.partitionBy("station_id", "element", "season")
    signed = F.when(F.col("element") == "TMAX", F.col("value")).otherwise(-F.col("value"))
    passed = F.rank().over(season.orderBy("signed")) - 1
    judged = (
        seasons.withColumn("signed", signed)
        .withColumns({"passed": passed, "all": F.count(F.lit(1)).over(season)})
        .where("step = 0")
        .withColumn("unusual", F.col("passed") * 100 >= F.col("all") * UNUSUAL_SHARE)
    )

    def days(element: str) -> tuple[Column, Column]:
        here = F.col("element") == element
        return F.count_if(here), F.when(F.count_if(here) > 0, F.count_if(here & F.col("unusual")))

    (highs, warm), (lows, cold) = days("TMAX"), days("TMIN")
    return judged.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        highs.alias("tmax_days"), warm.alias("warm_days"), lows.alias("tmin_days"), cold.alias("cold_nights")
    )
