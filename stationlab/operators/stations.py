"""Operators over stations: enrichment joins, census counts, lookups and territories.

Country and state files have a fixed, small number of rows, so they are
broadcast behind a size check. Station counts are joined back to the
country and state lists by code, so a country without stations keeps its
name and gets 0, and two codes sharing a name stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.readings import country_code
from stationlab.operators.inventory import active_station_counts, element_summary, inventory_summary
from stationlab.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, has_at_most
from stationlab.operators.skew import ROWS_PER_SALT, salted_join
from stationlab.schemas import STATIONS_LAYOUT
from stationlab.sources.daily import typed_readings

STATION_COLUMNS: list[str] = STATIONS_LAYOUT.columns

# Networks of the station file: GSN in one flag, HCN or CRN in the other.
NETWORK_FLAGS = {"GSN": "gsn_flag", "HCN": "hcn_crn_flag", "CRN": "hcn_crn_flag"}


def with_country_code(df: DataFrame) -> DataFrame:
    """Add ``country_code``: the first two characters of ``station_id``."""
    return df.withColumn("country_code", country_code(F.col("station_id")))


def with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations with ``country_code`` and ``country_name`` (NULL when the code is unknown).

    Country codes are unique, so the left join never repeats a station.
    """
    names = countries.select("country_code", "country_name")
    return with_country_code(stations).join(broadcast_if_small(names), "country_code", "left").select(
        *stations.columns, "country_code", "country_name"
    )


def with_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Stations with ``state_name`` (NULL for no state code or an unknown one)."""
    names = states.select("state_code", "state_name")
    return stations.join(broadcast_if_small(names), "state_code", "left").select(*stations.columns, "state_name")


def with_inventory(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stations with their element counts; NULL counts for stations without inventory.

    The inventory is summarised per station before the join, so at most one
    row meets each station.
    """
    summary = element_summary(inventory)
    return stations.join(summary, "station_id", "left").select(
        *stations.columns, "element_count", "core_element_count", "other_element_count"
    )


def with_observations(station_rows: DataFrame, raw_daily: DataFrame, salt_min_rows: int = ROWS_PER_SALT) -> DataFrame:
    """Every station row joined to all its typed readings; stations without readings kept once.

    Written as an inner join plus the stations that have no readings rather
    than a left join, because a left join must shuffle the readings by
    station and a station holding a large share of them lands in one task.
    The inner join broadcasts the station side when its size allows;
    otherwise the readings of busy stations (``salt_min_rows`` or more) are
    spread over several tasks by a salted join. The stations without
    readings come from an anti-join against the distinct station ids of the
    readings, which are reduced map-side.
    """
    reading_cols = ["obs_date", "year", "element", "value", "measurement_flag", "quality_flag", "source_flag", "obs_time"]
    typed = typed_readings(raw_daily).where(F.col("station_id").isNotNull())
    if has_at_most(station_rows, BROADCAST_ROW_LIMIT):
        matched = typed.join(F.broadcast(station_rows), "station_id", "inner")
    else:
        matched = salted_join(typed, station_rows, "station_id", "inner", min_rows=salt_min_rows)
    matched = matched.select(*station_rows.columns, *reading_cols)
    reporting = typed.select("station_id").distinct()
    silent = station_rows.join(reporting, "station_id", "left_anti").select(
        *station_rows.columns, *[F.lit(None).cast(typed.schema[c].dataType).alias(c) for c in reading_cols]
    )
    return matched.unionByName(silent)


def station_counts(stations: DataFrame, key: str) -> DataFrame:
    """Stations per value of ``key`` (``country_code`` or ``state_code``), NULL keys left out."""
    keyed = with_country_code(stations) if key == "country_code" else stations
    return keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("station_count"))


def countries_with_counts(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """Every country with its station count, 0 included; joined on the code, not the name."""
    counts = station_counts(stations, "country_code")
    return countries.select("country_code", "country_name").join(
        broadcast_if_small(counts), "country_code", "left"
    ).select("country_code", "country_name", F.coalesce("station_count", F.lit(0)).alias("station_count"))


def states_with_counts(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Every state with its station count, 0 included; joined on the code."""
    counts = station_counts(stations, "state_code")
    return states.select("state_code", "state_name").join(broadcast_if_small(counts), "state_code", "left").select(
        "state_code", "state_name", F.coalesce("station_count", F.lit(0)).alias("station_count")
    )


def territories(country_counts: DataFrame, sovereign: str) -> DataFrame:
    """Rows whose trimmed name ends with ``[sovereign]`` or the misspelt ``[sovereign}``.

    The sovereign's own row has no brackets and does not match.
    """
    name = F.trim(F.col("country_name"))
    return country_counts.where(name.endswith(f"[{sovereign}]") | name.endswith(f"[{sovereign}}}"))


def stations_per_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations per country name; unmatched codes form a NULL group, shared names merge."""
    return with_country(stations, countries).groupBy("country_name").agg(F.count(F.lit(1)).alias("station_count"))


def stations_per_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Stations per state name; no state or an unknown one forms a NULL group."""
    return with_state(stations, states).groupBy("state_name").agg(F.count(F.lit(1)).alias("station_count"))


def _network_metrics() -> list[tuple[str, Column]]:
    """The network census counts as (name, aggregate) pairs.

    "Neither HCN nor CRN" is null-safe, so a blank flag counts as neither.
    """
    gsn = F.col("gsn_flag") == "GSN"
    hcn = F.col("hcn_crn_flag") == "HCN"
    crn = F.col("hcn_crn_flag") == "CRN"
    neither = ~F.col("hcn_crn_flag").eqNullSafe("HCN") & ~F.col("hcn_crn_flag").eqNullSafe("CRN")
    return [
        ("total_stations", F.count(F.lit(1))),
        ("gsn", F.count_if(gsn)),
        ("hcn", F.count_if(hcn)),
        ("crn", F.count_if(crn)),
        ("blank_hcn_crn", F.count_if(F.col("hcn_crn_flag").isNull())),
        ("neither_hcn_crn", F.count_if(neither)),
        ("gsn_and_hcn", F.count_if(gsn & hcn)),
        ("gsn_and_crn", F.count_if(gsn & crn)),
    ]


def network_counts(stations: DataFrame) -> DataFrame:
    """One row of network census counts, computed in a single pass over the stations."""
    return stations.agg(*[expr.alias(name) for name, expr in _network_metrics()])


def in_networks(stations: DataFrame, *networks: str) -> DataFrame:
    """Stations that belong to every named network (GSN, HCN, CRN)."""
    test = F.lit(True)
    for name in networks:
        test = test & (F.col(NETWORK_FLAGS[name]) == name)
    return stations.where(test)


def western_stations(stations: DataFrame) -> DataFrame:
    """Stations with a longitude below 0 (the western hemisphere); NULL never counts."""
    return stations.where(F.col("longitude") < 0)


def western_station_count(stations: DataFrame) -> DataFrame:
    """One row: the number of stations in the western hemisphere."""
    return stations.agg(F.count_if(F.col("longitude") < 0).alias("western_count"))


def missing_wmo(stations: DataFrame) -> DataFrame:
    """Ids of stations without a WMO id (blank or cut off)."""
    return stations.where(F.col("wmo_id").isNull()).select("station_id")


def lookup_stations(stations: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Stations whose id equals one of ``ids`` exactly; each station once."""
    return stations.where(F.col("station_id").isin(sorted(set(ids))))


def in_country(stations: DataFrame, code: str) -> DataFrame:
    """Stations whose id starts with a country code (case-sensitive)."""
    return stations.where(F.col("station_id").startswith(code))


def enrich_stations(stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per station with country, state, element counts and inventory year range."""
    summary = inventory_summary(inventory)
    named = with_state(with_country(stations, countries), states)
    return named.join(summary, "station_id", "left").select(
        *STATION_COLUMNS,
        "country_code",
        "country_name",
        "state_name",
        "element_count",
        "core_element_count",
        "other_element_count",
        "first_year",
        "last_year",
    )


def census(
    stations: DataFrame,
    inventory: DataFrame,
    countries: DataFrame,
    states: DataFrame,
    year: int,
    sovereign: str,
) -> DataFrame:
    """Station census figures as (metric, value) rows.

    The station-level figures come from one aggregation over the stations,
    both activity counts from one pass over the inventory, and the rest from
    the country and state counts. The metrics always come in the same order.
    """
    networks = _network_metrics()
    station_metrics = [("stations", F.count(F.lit(1))), *networks, ("western", F.count_if(F.col("longitude") < 0))]
    parts = [
        _metric_rows(stations.agg(*[e.alias(m) for m, e in station_metrics]), [m for m, _ in station_metrics]),
        _metric_rows(active_station_counts(inventory, year), ["active_boundary", "active_span"]),
    ]
    country_counts = countries_with_counts(countries, stations)
    parts.append(_single_metric(territories(country_counts, sovereign), "territories"))
    parts.append(_single_metric(country_counts.where(F.col("station_count") == 0), "countries_without_stations"))
    parts.append(
        _single_metric(states_with_counts(states, stations).where(F.col("station_count") == 0), "states_without_stations")
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    order = ["stations", "active_boundary", "active_span", *[m for m, _ in networks]] + [
        "western",
        "territories",
        "countries_without_stations",
        "states_without_stations",
    ]
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    return out.orderBy(rank).select("metric", "value")


def _metric_rows(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    stack = "stack({n}, {pairs}) as (metric, value)".format(
        n=len(metrics), pairs=", ".join(f"'{m}', cast(`{m}` as bigint)" for m in metrics)
    )
    return one_row.selectExpr(stack)


def _single_metric(rows: DataFrame, metric: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value")
