"""Distance search: fixed answers, and grid searches against brute force on built point sets."""

import math
import random
from pathlib import Path

import pytest

from stationlab.operators import geo
from stationlab.operators.components import connected_components
from stationlab.session import checkpoint_dir

# Made-up island stations (latitude, longitude), on both sides of the 180° meridian.
ISLANDS = [
    (-12.5, 96.25),
    (-15.75, 179.5),
    (-16.25, -179.25),
    (-14.0, -170.5),
    (-20.5, 57.25),
    (-18.75, 169.0),
    (-18.5, 169.25),
    (5.25, -162.0),
    (-27.0, -109.5),
]

SCHEMA = "station_id string, latitude double, longitude double"


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(h, 1.0)))


def island_stations(spark):
    rows = [(f"IS{i:09d}", lat, lon) for i, (lat, lon) in enumerate(ISLANDS, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pairwise_distances_fixed_answers(spark):
    pairs = geo.pairwise_distances(island_stations(spark), buckets=3).collect()
    assert len(pairs) == 36
    by_pair = {(r.station_a, r.station_b): r.distance_m for r in pairs}
    assert by_pair[("IS000000006", "IS000000007")] == pytest.approx(38297.7, abs=0.1)
    assert by_pair[("IS000000002", "IS000000003")] == pytest.approx(144714.6, abs=0.1)
    assert max(by_pair.values()) == pytest.approx(15452639.8, abs=0.1)
    assert max(by_pair, key=by_pair.get) == ("IS000000005", "IS000000008")


def test_pairwise_bucket_count_does_not_change_pairs(spark):
    one = sorted(tuple(r) for r in geo.pairwise_distances(island_stations(spark), buckets=1).collect())
    many = sorted(tuple(r) for r in geo.pairwise_distances(island_stations(spark), buckets=5).collect())
    assert one == many


def test_closest_pair_fixed_answer(spark):
    row = geo.closest_pair(island_stations(spark)).collect()
    assert [(r.station_a, r.station_b) for r in row] == [("IS000000006", "IS000000007")]
    assert row[0].distance_m == pytest.approx(38297.7, abs=0.1)


def made_up_points(seed, n=160):
    """Made-up stations: clusters, exact copies of coordinates, poles, both sides of 180° and NULLs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        country = rng.choice(["AA", "BB", "CC"])
        kind = rng.random()
        if kind < 0.15 and rows:
            src = rng.choice([r for r in rows if r[1] is not None] or rows)
            lat, lon = src[1], src[2]
        elif kind < 0.25:
            lat, lon = rng.choice([90.0, -90.0, 89.9999]), round(rng.uniform(-180, 180), 4)
        elif kind < 0.4:
            lat, lon = round(rng.uniform(-10, 10), 4), rng.choice([180.0, -180.0, 179.9999, -179.9999])
        elif kind < 0.45:
            lat, lon = None, None
        else:
            lat, lon = round(rng.uniform(40, 40.05), 4), round(rng.uniform(10, 10.05), 4)
        rows.append((f"{country}{i:09d}", lat, lon))
    rows.append(("DD000000001", 1.0, 1.0))
    return rows


def brute_closest(rows):
    best = {}
    located = [r for r in rows if r[1] is not None]
    for i, a in enumerate(located):
        for b in located[i + 1 :]:
            if a[0][:2] != b[0][:2]:
                continue
            x, y = sorted([a, b])
            d = haversine(x[1:], y[1:])
            if d > 0:
                cand = (d, x[0], y[0])
                best[a[0][:2]] = min(best.get(a[0][:2], cand), cand)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closest_pairs_match_brute_force(spark, seed):
    rows = made_up_points(seed)
    got = {r.country_code: (r.distance_m, r.station_a, r.station_b) for r in geo.closest_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_closest(rows)
    assert got.keys() == want.keys()
    for code in want:
        assert got[code][1:] == want[code][1:]
        assert got[code][0] == pytest.approx(want[code][0], rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("seed", [4, 5])
def test_nearest_stations_match_brute_force(spark, seed):
    rows = made_up_points(seed)
    got = {r.station_id: (r.distance_m, r.nearest_station_id) for r in geo.nearest_stations(spark.createDataFrame(rows, SCHEMA)).collect()}
    located = [r for r in rows if r[1] is not None]
    want = {}
    for a in located:
        cands = [(haversine(a[1:], b[1:]), b[0]) for b in located if b[0] != a[0]]
        want[a[0]] = min(cands)
    assert got.keys() == want.keys()
    for sid in want:
        assert got[sid][1] == want[sid][1]
        assert got[sid][0] == pytest.approx(want[sid][0], rel=1e-9, abs=1e-6)


def union_find_groups(rows, link_m):
    located = [r for r in rows if r[1] is not None]
    parent = {r[0]: r[0] for r in located}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(located):
        for b in located[i + 1 :]:
            if haversine(a[1:], b[1:]) <= link_m:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for r in located:
        members.setdefault(find(r[0]), []).append(r[0])
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for sid in group:
                out[sid] = (min(group), len(group))
    return out


@pytest.mark.parametrize("seed,link_m", [(6, 1000.0), (7, 2500.0)])
def test_proximity_groups_match_union_find(spark, seed, link_m):
    rows = made_up_points(seed)
    got = {r.station_id: (r.group_id, r.group_size) for r in geo.proximity_groups(spark.createDataFrame(rows, SCHEMA), link_m).collect()}
    assert got == union_find_groups(rows, link_m)


def test_connected_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "src long, dst long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(labels[i] == 0 for i in range(61))
    assert labels[100] == 100 and labels[101] == 100
    assert len(labels) == 63


def test_rounds_over_few_edges_write_few_files(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        folder = Path(checkpoint_dir(spark).removeprefix("file:"))
        before = set(folder.rglob("rdd-*"))
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(60)], "src long, dst long"))
        files = [len(list(d.glob("part-*"))) for d in set(folder.rglob("rdd-*")) - before]
    finally:
        spark.conf.unset(setting)
    assert len(files) > 3 and sum(n > 1 for n in files) <= 1


def test_distance_to_station_and_radius(spark):
    stations = island_stations(spark)
    dist = {r.station_id: r.distance_m for r in geo.distance_to_station(stations, "IS000000006").collect()}
    assert dist["IS000000006"] == 0.0 and dist["IS000000007"] == pytest.approx(38297.7, abs=0.1)
    near = {r.station_id for r in geo.within_radius(stations, "IS000000006", 160_000).collect()}
    want = {sid for sid, d in dist.items() if d <= 160_000 and sid != "IS000000006"}
    assert near == want
    assert geo.distance_to_station(stations, "XX000000000").count() == 0


def test_symmetry_and_bounds(spark):
    pairs = geo.pairwise_distances(island_stations(spark)).collect()
    rev = {(r.station_a, r.station_b): r.distance_m for r in geo.pairwise_distances(island_stations(spark), buckets=2).collect()}
    for r in pairs:
        assert r.distance_m == rev[(r.station_a, r.station_b)]
        assert 0 <= r.distance_m <= math.pi * 6371000.0


def test_with_distance_column(spark):
    from stationlab.functions import with_distance

    rows = spark.createDataFrame([(-18.75, 169.0, -18.5, 169.25), (10.0, 179.9, 10.0, -179.9)], "a double, b double, c double, d double")
    got = [r.distance_m for r in with_distance(rows, lat1="a", lon1="b", lat2="c", lon2="d").collect()]
    assert got[0] == pytest.approx(38297.7, abs=0.1)
    assert got[1] == pytest.approx(haversine((10.0, 179.9), (10.0, -179.9)), rel=1e-12) and got[1] < 25_000


def test_proximity_groups_dense_cluster_and_chain(spark):
    # Made-up sites: a dense cluster of 300 points within ~300 m, a chain of links 900 m
    # apart that reaches the cluster, a separate pair, and loners.
    rng = random.Random(9)
    rows = [(f"CL{i:09d}", round(45.0 + rng.uniform(0, 0.0027), 4), round(7.0 + rng.uniform(0, 0.0038), 4)) for i in range(300)]
    step = 900 / 6371000.0 * 180 / math.pi
    rows += [(f"CH{i:09d}", round(45.0 - step * (i + 1), 6), 7.0) for i in range(8)]
    rows += [("PA000000001", -10.0, 100.0), ("PA000000002", -10.0, 100.005), ("LO000000001", 0.0, 0.0), ("LO000000002", 60.0, -60.0)]
    got = {r.station_id: (r.group_id, r.group_size) for r in geo.proximity_groups(spark.createDataFrame(rows, SCHEMA), 1000.0).collect()}
    assert got == union_find_groups(rows, 1000.0)


def test_nearest_lone_station_next_to_dense_cluster(spark):
    import numpy as np

    # Made-up sites: 1,500 distinct points packed within ~1 km, lone stations a few km
    # away on either side of the cluster, and one far away.
    rng = random.Random(10)
    coords = set()
    while len(coords) < 1500:
        coords.add((round(52.0 + rng.uniform(0, 0.009), 4), round(13.0 + rng.uniform(0, 0.014), 4)))
    rows = [(f"CL{i:09d}", lat, lon) for i, (lat, lon) in enumerate(sorted(coords))]
    rows += [("LO000000001", 52.03, 13.0), ("LO000000002", 51.98, 13.03), ("LO000000003", -33.0, 151.0)]
    got = {r.station_id: (r.nearest_station_id, r.distance_m) for r in geo.nearest_stations(spark.createDataFrame(rows, SCHEMA)).collect()}
    lat = np.radians([r[1] for r in rows])
    lon = np.radians([r[2] for r in rows])
    for i, row in enumerate(rows):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371000.0 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
        d[i] = np.inf
        best = min((d[j], rows[j][0]) for j in np.flatnonzero(d <= d.min() * (1 + 1e-12)))
        assert got[row[0]][0] == best[1]
        assert got[row[0]][1] == pytest.approx(best[0], rel=1e-9)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("AA000000001", 1.0, 2.0)],
        [("AA000000001", 1.0, 2.0), ("AA000000002", 1.0, 2.0), ("AA000000003", None, 5.0)],
    ],
    ids=["empty", "one", "colocated"],
)
def test_distance_operators_on_degenerate_sets(spark, rows):
    stations = spark.createDataFrame(rows, SCHEMA)
    assert geo.closest_pair(stations).count() == 0
    assert geo.closest_pairs(stations).count() == 0
    nearest = {r.station_id: (r.nearest_station_id, r.distance_m) for r in geo.nearest_stations(stations).collect()}
    groups = {r.station_id: (r.group_id, r.group_size) for r in geo.proximity_groups(stations).collect()}
    pairs = geo.pairwise_distances(stations).collect()
    if len(rows) == 3:
        assert nearest == {"AA000000001": ("AA000000002", 0.0), "AA000000002": ("AA000000001", 0.0)}
        assert groups == {"AA000000001": ("AA000000001", 2), "AA000000002": ("AA000000001", 2)}
        assert [(r.station_a, r.station_b, r.distance_m) for r in pairs] == [("AA000000001", "AA000000002", 0.0)]
    else:
        assert nearest == {} and groups == {} and pairs == []
