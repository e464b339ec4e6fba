"""Distances between stations: to a point, all pairs, closest pairs, nearest neighbours, groups.

All searches are exact, and only the listing of all pairs of a set
compares every pair. Points become 3-D unit vectors, where chord length
grows with great-circle distance and there is no seam at the poles or the
180° meridian. A hierarchy of grids with cell sides 8·2^-j bounds each
search:

* if a cell of side s holds two points, those two are at most √3·s apart,
  so the answer lies within the 27 cells of side 2s around a point;
* busy cells of a nearest-neighbour search are opened into sub-cells and
  pruned by distance bounds instead of being compared point by point;
* for proximity groups, cells small enough that all their points are
  linked are joined to each other rather than their points;
* stations at identical coordinates are merged first, keeping their
  smallest id, so a pile of co-located stations never becomes all-pairs work.

Distances are the haversine formula on a 6,371 km sphere (see
``stationlab.functions.geo``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.geo import chord_for_distance, haversine_m, unit_vector
from stationlab.functions.readings import country_code
from stationlab.operators.components import connected_components
from stationlab.operators.sizing import broadcast_if_small
from stationlab.session import checkpoint_dir
from stationlab.schemas import EARTH_RADIUS_M

# Finest grid level: cells of side 8·2^-30 on the unit sphere, about 5 cm.
FINEST_LEVEL = 30

# Stations per bucket when all pairs of a set are listed.
PAIR_BUCKET_ROWS = 2_000

# Shifted copies of the grid used to find each point's search scale.
GRID_SHIFTS = 4

# Cells holding at most this many coordinates are compared point by point in
# the nearest-neighbour search; busier cells are opened into sub-cells first.
LEAF_POINTS = 256

# Levels up to here have cells of side s >= 8·2^-9. A cell meeting the unit
# sphere lies in the shell of radii 1 ± √3·s, so a level has at most
# 8π√3/s² of them: fewer than 250,000 per grid over all these levels
# together, whatever the data. Their counts may therefore be broadcast;
# they are also the cells holding many points each, which a shuffle join
# would send to few tasks.
COARSE_LEVEL = 9

_NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def located(stations: DataFrame, *extra: str) -> DataFrame:
    """Stations with both coordinates: id, latitude, longitude and any extra columns."""
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        *extra, "station_id", "latitude", "longitude"
    )


def distance_to_point(stations: DataFrame, latitude: float, longitude: float) -> DataFrame:
    """Every located station with its distance in metres to a point."""
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.lit(float(latitude)), F.lit(float(longitude)))
    return located(stations).select("station_id", d.alias("distance_m"))


def station_coordinates(stations: DataFrame, station_id: str) -> tuple[float, float] | None:
    """The coordinates of one station, or None when it is absent or lacks them.

    Station ids are unique, so at most one row reaches the driver.
    """
    rows = (
        located(stations)
        .where(F.col("station_id") == station_id)
        .select("latitude", "longitude")
        .limit(2)
        .collect()
    )
    if not rows:
        return None
    if len(rows) > 1:
        raise ValueError(f"station id {station_id!r} is not unique")
    return float(rows[0][0]), float(rows[0][1])


def distance_to_station(stations: DataFrame, station_id: str) -> DataFrame:
    """Every located station with its distance to one station, itself included with 0."""
    spot = station_coordinates(stations, station_id)
    if spot is None:
        return stations.sparkSession.createDataFrame([], "station_id string, distance_m double")
    lat, lon = spot
    d = haversine_m(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return located(stations).select("station_id", d.alias("distance_m"))


def within_radius(stations: DataFrame, station_id: str, radius_m: float) -> DataFrame:
    """Located stations other than ``station_id`` within ``radius_m`` metres of it.

    A latitude band prefilter (distance is never less than the north-south
    separation) discards most stations before any trigonometry.
    """
    spot = station_coordinates(stations, station_id)
    if spot is None:
        return stations.sparkSession.createDataFrame([], "station_id string, distance_m double")
    lat, lon = spot
    band = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9
    d = haversine_m(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return (
        located(stations)
        .where((F.col("station_id") != station_id) & (F.abs(F.col("latitude") - F.lit(lat)) <= band))
        .select("station_id", d.alias("distance_m"))
        .where(F.col("distance_m") <= radius_m)
    )


def pairwise_distances(
    stations: DataFrame, group_cols: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Distance between every two located stations of a set (or of each group).

    The output has n(n-1)/2 rows for n stations, so this is only for sets
    whose pairs are wanted. The work is spread over a triangle of bucket
    pairs: stations are hashed into B buckets and bucket pair (i, j), i <= j,
    is one join key, so no task holds more than two buckets' stations.
    """
    pts = located(stations, *group_cols)
    if buckets is None:
        buckets = max(1, math.ceil(pts.count() / PAIR_BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("station_id"), F.lit(buckets)).cast("int")
    pts = pts.withColumn("bucket", bucket)
    # Left copies pair bucket b with every bucket k >= b, right copies every k <= b.
    left = pts.select(
        *group_cols,
        F.col("station_id").alias("id_l"),
        F.col("latitude").alias("lat_l"),
        F.col("longitude").alias("lon_l"),
        F.col("bucket").alias("lo"),
        F.explode(F.sequence(F.col("bucket"), F.lit(buckets - 1))).alias("hi"),
    )
    right = pts.select(
        *group_cols,
        F.col("station_id").alias("id_r"),
        F.col("latitude").alias("lat_r"),
        F.col("longitude").alias("lon_r"),
        F.col("bucket").alias("hi"),
        F.explode(F.sequence(F.lit(0), F.col("bucket"))).alias("lo"),
    )
    joined = left.join(right, [*group_cols, "lo", "hi"]).where(
        (F.col("lo") != F.col("hi")) | (F.col("id_l") < F.col("id_r"))
    )
    a_is_left = F.col("id_l") < F.col("id_r")
    lat_a = F.when(a_is_left, F.col("lat_l")).otherwise(F.col("lat_r"))
    lon_a = F.when(a_is_left, F.col("lon_l")).otherwise(F.col("lon_r"))
    lat_b = F.when(a_is_left, F.col("lat_r")).otherwise(F.col("lat_l"))
    lon_b = F.when(a_is_left, F.col("lon_r")).otherwise(F.col("lon_l"))
    return joined.select(
        *group_cols,
        F.least("id_l", "id_r").alias("station_a"),
        F.greatest("id_l", "id_r").alias("station_b"),
        haversine_m(lat_a, lon_a, lat_b, lon_b).alias("distance_m"),
    )


def _distinct_points(stations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per distinct coordinate (per group): smallest station id and station count."""
    pts = located(stations, *group_cols)
    return pts.groupBy(*group_cols, "latitude", "longitude").agg(
        F.min("station_id").alias("rep"), F.count(F.lit(1)).alias("stations")
    )


def _with_vector(points: DataFrame) -> DataFrame:
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return points.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def _side(level: Column) -> Column:
    return F.lit(8.0) * F.pow(F.lit(2.0), -level.cast("double"))


def _cell(level: Column) -> list[Column]:
    side = _side(level)
    return [F.floor((F.col(c) + F.lit(1.0)) / side).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]


def _level_cells(points: DataFrame, keys: Sequence[str], finest: int) -> DataFrame:
    """Each point's cell at every level 0..finest."""
    levels = points.select(*keys, "x", "y", "z", F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level"))
    return levels.select(*keys, "level", *_cell(F.col("level")))


def _shifted_level_cells(points: DataFrame, keys: Sequence[str], finest: int, shifts: int) -> DataFrame:
    """Each point's cell at every level in ``shifts`` grids offset by i/shifts of a cell along each axis.

    Two close points split by a cell face at every level of one grid share a
    cell of a shifted grid, so the finest shared level reflects their distance.
    """
    levels = points.select(
        *keys,
        "x",
        "y",
        "z",
        F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(shifts - 1))).alias("shift"))
    side = _side(F.col("level"))
    offset = F.col("shift").cast("double") * side / F.lit(float(shifts))
    cells = [F.floor((F.col(c) + F.lit(1.0) + offset) / side).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]
    return levels.select(*keys, "shift", "level", *cells)


def _neighbour_cells(points: DataFrame, keys: Sequence[str], level: Column) -> DataFrame:
    """Each point's 27 cells (its own and the adjacent ones) at a per-row level."""
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _NEIGHBOURS])
    base = points.select(*keys, level.alias("level"), *_cell(level)).select(
        *keys, "level", "cx", "cy", "cz", F.explode(offsets).alias("o")
    )
    return base.select(
        *keys,
        "level",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )


def closest_pairs(stations: DataFrame, group_cols: Sequence[str] = ("country_code",), finest: int = FINEST_LEVEL) -> DataFrame:
    """Per group, the two stations closest together at a positive distance.

    Ties go to the smallest ``station_a``, then ``station_b``. A group with
    fewer than two distinct coordinates gives no row. ``country_code`` is
    derived from the station id when it is asked for and absent.

    Per group, the finest level at which some cell holds two coordinates
    bounds the answer (one level finer, every cell holds at most one, so a
    cell two levels coarser holds at most 64). Each coordinate is then
    joined only with the coordinates in its 27 neighbouring cells at that
    scale, and the minimum is reduced map-side.
    """
    if not group_cols:
        raise ValueError("closest_pairs needs at least one group column; use closest_pair for one set")
    if "country_code" in group_cols and "country_code" not in stations.columns:
        stations = stations.withColumn("country_code", country_code(F.col("station_id")))
    keys = list(group_cols)
    pts = _with_vector(_distinct_points(stations, keys))
    cells = _level_cells(pts, [*keys, "rep"], finest)
    shared = cells.groupBy(*keys, "level", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    scale = shared.groupBy(*keys).agg((F.max("level") - 1).alias("search_level"))
    scaled = pts.join(broadcast_if_small(scale), keys)
    return _closest_within(scaled, keys)


def _closest_within(scaled: DataFrame, keys: list[str]) -> DataFrame:
    """The closest positive pair per group, searching each point's 27 cells at its ``search_level``."""
    own = scaled.select(*keys, "rep", "latitude", "longitude", F.col("search_level").alias("level"), *_cell(F.col("search_level")))
    around = _neighbour_cells(scaled, [*keys, "rep", "latitude", "longitude"], F.col("search_level")).select(
        *keys,
        "level",
        "cx",
        "cy",
        "cz",
        F.col("rep").alias("rep_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"),
    )
    pairs = own.join(around, [*keys, "level", "cx", "cy", "cz"]).where(F.col("rep") < F.col("rep_b"))
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    candidates = pairs.select(
        *keys, dist.alias("distance_m"), F.col("rep").alias("station_a"), F.col("rep_b").alias("station_b")
    ).where(F.col("distance_m") > 0)
    if keys:
        best = candidates.groupBy(*keys).agg(F.min(F.struct("distance_m", "station_a", "station_b")).alias("best"))
    else:
        best = candidates.agg(F.min(F.struct("distance_m", "station_a", "station_b")).alias("best")).where(
            F.col("best").isNotNull()
        )
    return best.select(*keys, "best.station_a", "best.station_b", "best.distance_m")


def closest_pair(stations: DataFrame, finest: int = FINEST_LEVEL) -> DataFrame:
    """The two stations of a set closest together at a positive distance (zero or one row).

    The search scale of a single set is one number, computed first and used
    as a literal.
    """
    pts = _with_vector(_distinct_points(stations, []))
    cells = _level_cells(pts, ["rep"], finest)
    shared = cells.groupBy("level", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    top = shared.agg(F.max("level").alias("top")).first()["top"]
    if top is None:
        return stations.sparkSession.createDataFrame([], "station_a string, station_b string, distance_m double")
    return _closest_within(pts.withColumn("search_level", F.lit(int(top) - 1)), [])


def nearest_stations(stations: DataFrame, finest: int = FINEST_LEVEL) -> DataFrame:
    """Each located station's nearest other station and the distance; zero allowed, ties to the smallest id.

    Stations sharing coordinates are each other's nearest at distance 0.
    Every other station starts from the 27 cells around it at twice the
    finest scale where one of its cells holds a second coordinate, and
    narrows busy cells down by a best-first descent.
    """
    pts = located(stations)
    # The distinct coordinates feed several jobs of the search; materialise them once.
    checkpoint_dir(stations.sparkSession)
    points = _with_vector(_distinct_points(stations, [])).checkpoint()
    # Co-located stations: the smallest other id at the same coordinates.
    firsts = points.select("latitude", "longitude", F.col("rep").alias("m1"), "stations")
    shared = firsts.where(F.col("stations") >= 2)
    seconds = (
        pts.join(broadcast_if_small(shared.select("latitude", "longitude", "m1")), ["latitude", "longitude"])
        .where(F.col("station_id") != F.col("m1"))
        .groupBy("latitude", "longitude")
        .agg(F.min("station_id").alias("m2"))
    )
    colocated = (
        pts.join(broadcast_if_small(shared.join(seconds, ["latitude", "longitude"])), ["latitude", "longitude"])
        .select(
            "station_id",
            F.when(F.col("station_id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("nearest_station_id"),
            F.lit(0.0).alias("distance_m"),
        )
    )
    # Stations alone at their coordinates: search the distinct coordinates.
    cells = _level_cells(points, ["rep", "latitude", "longitude", "x", "y", "z"], finest)
    shifted = _shifted_level_cells(points, ["rep"], finest, GRID_SHIFTS)
    cell_keys = ["shift", "level", "cx", "cy", "cz"]
    shared_cells = (
        shifted.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*cell_keys)
    )
    coarse = F.col("level") <= COARSE_LEVEL
    in_shared = shifted.where(coarse).join(F.broadcast(shared_cells.where(coarse)), cell_keys).unionByName(
        shifted.where(~coarse).join(shared_cells.where(~coarse), cell_keys)
    )
    levels = in_shared.groupBy("rep").agg((F.max("level") - 1).alias("search_level"))
    alone = points.where(F.col("stations") == 1).join(levels, "rep")
    best = _nearest_by_descent(alone, cells, finest)
    return colocated.unionByName(best)


def _occupied_cells(cells: DataFrame) -> DataFrame:
    """Per occupied cell of every level: its coordinate count and two of its points."""
    point = F.struct("rep", "x", "y", "z")
    return cells.groupBy("level", "cx", "cy", "cz").agg(
        F.count(F.lit(1)).alias("n"), F.min(point).alias("r1"), F.max(point).alias("r2")
    )


def _chord_to(point: str) -> Column:
    return F.sqrt(
        F.pow(F.col("qx") - F.col(f"{point}.x"), 2)
        + F.pow(F.col("qy") - F.col(f"{point}.y"), 2)
        + F.pow(F.col("qz") - F.col(f"{point}.z"), 2)
    )


def _box_chord() -> Column:
    """Smallest chord from the query point to any point of the row's cell box."""
    side = _side(F.col("level"))
    total = F.lit(0.0)
    for axis in ("x", "y", "z"):
        low = F.col(f"c{axis}").cast("double") * side - F.lit(1.0)
        gap = F.greatest(low - F.col(f"q{axis}"), F.lit(0.0), F.col(f"q{axis}") - (low + side))
        total = total + gap * gap
    return F.sqrt(total)


def _nearest_by_descent(queries: DataFrame, cells: DataFrame, finest: int) -> DataFrame:
    """Nearest other coordinate for each query point, by a best-first descent over occupied cells.

    Each point starts from the occupied cells among the 27 around it at its
    search level. Every round, each kept cell gives a lower bound (the
    distance to its box) and an upper bound (the distance to one of its
    points); cells whose lower bound exceeds the point's best upper bound so
    far are dropped, cells with at most ``LEAF_POINTS`` coordinates are kept
    for the final comparison, and busier cells are opened into their
    occupied sub-cells. A dense cluster next to a lone station is thus
    narrowed down to the few sub-cells that can hold the nearest point,
    instead of being compared point by point. Rounds are checkpointed.
    """
    spark = queries.sparkSession
    checkpoint_dir(spark)
    occupied = _occupied_cells(cells).checkpoint()
    query_cols = [
        F.col("rep").alias("q"),
        F.col("latitude").alias("qlat"),
        F.col("longitude").alias("qlon"),
        F.col("x").alias("qx"),
        F.col("y").alias("qy"),
        F.col("z").alias("qz"),
    ]
    q_keys = ["q", "qlat", "qlon", "qx", "qy", "qz"]
    start = _neighbour_cells(
        queries.select(*query_cols, "search_level", "x", "y", "z"), q_keys, F.col("search_level")
    )
    frontier = start.join(occupied, ["level", "cx", "cy", "cz"])
    children = occupied.select(
        (F.col("level") - 1).alias("parent_level"),
        F.floor(F.col("cx") / 2).cast("long").alias("pcx"),
        F.floor(F.col("cy") / 2).cast("long").alias("pcy"),
        F.floor(F.col("cz") / 2).cast("long").alias("pcz"),
        "level",
        "cx",
        "cy",
        "cz",
        "n",
        "r1",
        "r2",
    )
    upper = F.when(F.col("r1.rep") != F.col("q"), _chord_to("r1")).when(F.col("n") >= 2, _chord_to("r2"))
    margin = F.col("ub") * F.lit(1 + 1e-9) + F.lit(1e-12)
    bound = None
    leaves = []
    for _ in range(finest + 2):
        scored = frontier.withColumn("lb", _box_chord()).withColumn("cell_ub", upper).checkpoint()
        round_bound = scored.groupBy("q").agg(F.min("cell_ub").alias("ub"))
        merged = round_bound if bound is None else bound.unionByName(round_bound)
        bound = merged.groupBy("q").agg(F.min("ub").alias("ub")).checkpoint()
        kept = scored.join(bound, "q").where(F.col("ub").isNull() | (F.col("lb") <= margin))
        is_leaf = (F.col("n") <= LEAF_POINTS) | (F.col("level") >= finest)
        leaves.append(kept.where(is_leaf).select(*q_keys, "level", "cx", "cy", "cz", "lb"))
        opened = kept.where(~is_leaf).select(
            *q_keys,
            F.col("level").alias("parent_level"),
            F.col("cx").alias("pcx"),
            F.col("cy").alias("pcy"),
            F.col("cz").alias("pcz"),
        )
        if opened.isEmpty():
            break
        frontier = opened.join(children, ["parent_level", "pcx", "pcy", "pcz"]).select(
            *q_keys, "level", "cx", "cy", "cz", "n", "r1", "r2"
        )
    leaf_cells = leaves[0]
    for part in leaves[1:]:
        leaf_cells = leaf_cells.unionByName(part)
    leaf_cells = leaf_cells.join(bound, "q").where(F.col("ub").isNull() | (F.col("lb") <= margin))
    members = cells.select(
        "level", "cx", "cy", "cz", F.col("rep").alias("rep_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b")
    )
    # Few leaves are coarse, but every station lies in a coarse cell: only the cells asked for go on.
    keys, coarse = ["level", "cx", "cy", "cz"], F.col("level") <= COARSE_LEVEL
    leaf_cells = leaf_cells.checkpoint()
    asked = leaf_cells.where(coarse).select(*keys).distinct()
    members = members.where(coarse).join(F.broadcast(asked), keys, "left_semi").unionByName(members.where(~coarse))
    pairs = leaf_cells.join(members, keys).where(F.col("q") != F.col("rep_b"))
    dist = haversine_m(F.col("qlat"), F.col("qlon"), F.col("lat_b"), F.col("lon_b"))
    return (
        pairs.select("q", dist.alias("distance_m"), "rep_b")
        .groupBy("q")
        .agg(F.min(F.struct("distance_m", "rep_b")).alias("best"))
        .select(
            F.col("q").alias("station_id"),
            F.col("best.rep_b").alias("nearest_station_id"),
            F.col("best.distance_m").alias("distance_m"),
        )
    )


def _clique_cells(points: DataFrame, link_m: float) -> DataFrame:
    """Each distinct coordinate with its cell in a grid whose cells are cliques under ``link_m``.

    The cell side is the link chord over √3 (shrunk a little against
    rounding), so any two points of one cell are within ``link_m`` of each
    other, and linked points are at most two cells apart along each axis.
    """
    side = chord_for_distance(link_m) / math.sqrt(3.0) * (1 - 1e-6)
    cells = [F.floor((F.col(c) + F.lit(1.0)) / F.lit(side)).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]
    return _with_vector(points).select("rep", "stations", "latitude", "longitude", *cells)


def proximity_cell_links(points: DataFrame, link_m: float) -> DataFrame:
    """Pairs of occupied clique cells with some point of one within ``link_m`` of some point of the other.

    Each point looks at the cells up to two steps away on one side only
    (the link relation is symmetric) and keeps a neighbouring cell when a
    left semi join finds any point there within ``link_m``: the join stops
    at the first such point, and its output is one row per point and
    neighbouring cell, never one per pair of points.
    """
    cells = _clique_cells(points, link_m)
    offsets = [
        (a, b, c)
        for a in range(-2, 3)
        for b in range(-2, 3)
        for c in range(-2, 3)
        if (a, b, c) > (0, 0, 0)
    ]
    offset_array = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offsets])
    probes = cells.select(
        "cx", "cy", "cz", "latitude", "longitude", F.explode(offset_array).alias("o")
    ).select(
        F.struct("cx", "cy", "cz").alias("cell"),
        "latitude",
        "longitude",
        (F.col("cx") + F.col("o.dx")).alias("nx"),
        (F.col("cy") + F.col("o.dy")).alias("ny"),
        (F.col("cz") + F.col("o.dz")).alias("nz"),
    )
    targets = cells.select(
        F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("cz").alias("nz"),
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
    )
    close = (
        (probes["nx"] == targets["nx"])
        & (probes["ny"] == targets["ny"])
        & (probes["nz"] == targets["nz"])
        & (haversine_m(probes["latitude"], probes["longitude"], targets["lat_b"], targets["lon_b"]) <= F.lit(float(link_m)))
    )
    linked = probes.join(targets, close, "left_semi")
    return linked.select(
        F.col("cell").alias("src"), F.struct(F.col("nx").alias("cx"), F.col("ny").alias("cy"), F.col("nz").alias("cz")).alias("dst")
    ).distinct()


def proximity_groups(stations: DataFrame, link_m: float = 1_000.0) -> DataFrame:
    """Stations chained together by links of at most ``link_m`` metres, in groups of two or more.

    ``group_id`` is the smallest station id of the group and ``group_size``
    its number of stations. Co-located stations are linked at distance 0.
    Stations are merged into distinct coordinates and those into clique
    cells (all points of a cell are linked), so the graph whose connected
    components are taken has one node per occupied cell and one edge per
    pair of linked neighbouring cells.
    """
    points = _distinct_points(stations, [])
    cells = _clique_cells(points, link_m).withColumn("cell", F.struct("cx", "cy", "cz"))
    labels = connected_components(proximity_cell_links(points, link_m))
    grouped = cells.join(labels.withColumnRenamed("node", "cell"), "cell", "left").select(
        "latitude", "longitude", "rep", "stations", F.coalesce("component", "cell").alias("component")
    )
    sizes = grouped.groupBy("component").agg(
        F.sum("stations").alias("group_size"), F.min("rep").alias("group_id")
    ).where(F.col("group_size") >= 2)
    coords = grouped.join(sizes, "component").select("latitude", "longitude", "group_id", "group_size")
    return located(stations).join(broadcast_if_small(coords), ["latitude", "longitude"]).select(
        "station_id", "group_id", F.col("group_size").cast("long").alias("group_size")
    )
