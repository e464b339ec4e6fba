"""Quality checks, climate figures and weather tables against plain Python over a made-up archive."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import NormalDist, mean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.functions.geo import chord_for_distance
from stationlab.operators import anomalies, history, indices, quality, rainfall, sizing, weather, zones
from stationlab.operators.climate import clean_readings
from stationlab.operators.latest import KEY, dated_readings, latest_by_key
from stationlab.operators.surroundings import nearest_within, pairs_within, sums_within
from stationlab.schemas import DAILY_RAW_SCHEMA

# Made-up stations: a cluster, two at one place, one on a cell's centre, the poles and both sides of the 180° meridian.
PLACES = {
    "AA1": (50.0, 10.0), "AA2": (50.3, 10.2), "AA3": (50.3, 10.2), "AA4": (50.9, 9.1), "AA5": (51.0, 11.0), "BB1": (-17.0, 179.9), "BB2": (-17.2, -179.8),
    "CC1": (90.0, 0.0), "CC2": (89.6, 170.0), "CC3": (-90.0, 180.0), "DD1": (1.0, 1.0), "DD2": (95.0, 0.0),
}


@pytest.fixture(scope="module")
def archive(spark):
    """Made-up readings of three years with seasons, stuck values, gaps, corrections, flags, shifts and odd codes."""
    rng, rows = random.Random(7), []
    for number, station in enumerate([*PLACES, "EE1", " "]):
        for day in range(0, 1096 if number < 9 else 420, 1 if number < 4 else 5):
            date = dt.date(2015, 1, 1) + dt.timedelta(day)
            if rng.random() < 0.07:
                continue
            season = 120 * math.cos(day / 58.1) - (40 if station == "AA2" and day > 600 else 0)
            high, low = round(100 - season + rng.gauss(0, 30)), round(60 - season + rng.gauss(0, 30))
            if day % 200 < 14:
                high = 111
            if rng.random() < 0.003:
                high += 900
            values = {"TMAX": high, "TMIN": low, "PRCP": max(0, round(rng.gauss(0, 60))), "SNOW": rng.choice([0, 0, 12]), "SNWD": 3, "TAVG": 1}
            for element, value in values.items():
                loaded = dt.datetime(2018, 1, 1) + dt.timedelta(days=rng.randrange(3))
                code = f"{element} " if rng.random() < 0.05 else element
                rows.append((station, date.strftime("%Y%m%d"), code, str(value), None, rng.choice([None] * 30 + ["X"]), "S", None, "f", loaded))
                while rng.random() < 0.1:
                    loaded += dt.timedelta(days=rng.randrange(2))
                    rows.append((station, date.strftime("%Y%m%d"), element, rng.choice([str(value), str(value + 5), "x"]), None, None, rng.choice("SG"), None, "f", loaded))
    return spark.createDataFrame(rows, DAILY_RAW_SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def clean(archive):
    """(station, date, element) -> value."""
    return {(r.station_id, r.obs_date, r.element): r.value for r in clean_readings(archive, ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]).collect()}


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(s, lat, lon, -999.9 if s == "AA1" else 5.0) for s, (lat, lon) in PLACES.items()], "station_id string, latitude double, longitude double, elevation double")


def metres(a, b):
    (p, l), (q, m) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want)):
        assert g == pytest.approx(w, abs=1e-6) if all(isinstance(x, (int, float)) for x in g) else all(
            x == pytest.approx(y, abs=1e-6) if isinstance(y, float) else x == y for x, y in zip(g, w)
        ), (g, w)


def test_history_gives_every_earlier_state(spark, archive):
    versions = history.reading_versions(archive).cache()
    content = ["value", "measurement_flag", "quality_flag", "source_flag", "obs_time"]
    order = lambda df: sorted(map(tuple, df.select(*KEY, *content).collect()), key=repr)
    for day in range(1, 8):
        at = F.lit(dt.datetime(2018, 1, day))
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert order(valid) == order(latest_by_key(dated_readings(archive.where(F.col("loaded_at") <= at))))
    assert versions.where("valid_to is not null").count() > 50


def test_history_of_one_reading(spark):
    t = [dt.datetime(2018, 1, d) for d in range(1, 7)]
    # Made-up deliveries: first content, a repeat, a change, two at once, and back to the first.
    seen = [("5", None, t[0]), ("5", None, t[1]), ("5", "X", t[2]), ("7", None, t[3]), ("9", None, t[3]), ("5", None, t[4])]
    rows = [("AA1", "20150101", "TMAX", v, None, q, None, None, "f", at) for v, q, at in seen]
    got = history.reading_versions(spark.createDataFrame(rows, DAILY_RAW_SCHEMA)).orderBy("valid_from").collect()
    assert [(r.value, r.quality_flag, r.valid_from, r.valid_to) for r in got] == [(5.0, None, t[0], t[2]), (5.0, "X", t[2], t[3]), (9.0, None, t[3], t[4]), (5.0, None, t[4], None)]


def test_suspect_readings(archive, clean):
    want, series, months = set(), defaultdict(list), defaultdict(list)
    for (s, day, e), v in sorted(clean.items()):
        if e in ("TMAX", "TMIN"):
            series[s, e].append((day, v))
            months[s, e, day.month].append((day, v))
            if clean.get((s, day, "TMAX"), math.inf) < clean.get((s, day, "TMIN"), -math.inf):
                want.add((s, day, e, "I", v))
        if e == "SNOW" and v > 0 and clean.get((s, day, "TMIN"), -999) >= 70:
            want.add((s, day, e, "W", v))
    for (s, e), found in series.items():
        for i in range(len(found) - 9):
            if len({v for _, v in found[i : i + 10]}) == 1:
                want |= {(s, day, e, "K", v) for day, v in found[i : i + 10]}
    for (s, e, _), found in months.items():
        values = [v for _, v in found]
        if len(values) > 1:
            want |= {(s, day, e, "O", v) for day, v in found if abs(v - mean(values)) > 4 * stdev(values)}
    assert {row[3] for row in want} == set("IKOW")
    assert rows_of(quality.suspect_readings(archive)) == sorted(want)


def test_quality_checks_keep_tasks_small(archive, monkeypatch):
    want = rows_of(quality.suspect_readings(archive))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", archive.count() // 20)
    found = quality.suspect_readings(archive)
    assert found.rdd.getNumPartitions() > 20 and rows_of(found) == want


def test_neighbour_differences(archive, clean, stations):
    want = []
    for (s, day, e), v in clean.items():
        if e == "TMAX" and s in PLACES:
            near = [clean[o, day, e] for o in PLACES if o != s and (o, day, e) in clean and metres(PLACES[s], PLACES[o]) <= 100_000]
            if near:
                want.append((s, day, v, len(near), mean(near), v - mean(near)))
    assert {row[0] for row in want} >= {"AA1", "AA3", "BB2", "CC1"}
    same_rows(rows_of(quality.neighbour_differences(archive, stations)), want)


def test_neighbours_in_a_crowded_place(spark):
    """Made-up stations, all at one place but one; those that do not report that day cost nothing."""
    places = spark.range(30_000).selectExpr("format_string('AA%05d', id) AS station_id", "50.0 + if(id = 0, 2, 0) AS latitude", "10.0 AS longitude")
    read = places.where("station_id < 'AA06001'").selectExpr(
        "station_id", "'20150101' AS obs_date", "'TMAX' AS element", "string(int(substring(station_id, 3)) % 2) AS value", "string(null) AS measurement_flag",
        "string(null) AS quality_flag", "string(null) AS source_flag", "string(null) AS obs_time", "'f' AS source_file", "timestamp'2015-01-02' AS loaded_at",
    )
    got = quality.neighbour_differences(read, places).groupBy("value", "neighbour_count", "neighbour_mean", "difference").count().collect()
    same_rows(sorted(map(tuple, got)), [(0.0, 5999, 3000 / 5999, -3000 / 5999, 3000), (1.0, 5999, 2999 / 5999, 3000 / 5999, 3000)])


@pytest.mark.parametrize("count", [1, 16, 17, 1500])
def test_sums_within_a_radius(count):
    rng = np.random.default_rng(count)
    places = rng.normal([0.6, 0.5, 0.62], 0.02, (count, 3))
    places /= np.linalg.norm(places, axis=1)[:, None]
    places[count // 2 :: 3] = places[0]
    values = rng.integers(-300, 400, count).astype(float)
    near = ((places[:, None] - places[None]) ** 2).sum(axis=2) <= chord_for_distance(100_000) ** 2
    found, total = sums_within(places, values, 100_000)
    assert (found == near.sum(axis=1)).all() and total == pytest.approx(near @ values)


def test_yearly_indices(archive, clean):
    years = defaultdict(lambda: defaultdict(dict))
    for (s, day, e), v in clean.items():
        if e in ("TMAX", "TMIN", "PRCP"):
            years[s, day.year][e][day] = v

    def spell(days, test):
        longest = run = 0
        for n in range(367):
            run = run + 1 if (d := dt.date(year, 1, 1) + dt.timedelta(n)) in days and d.year == year and test(days[d]) else 0
            longest = max(longest, run)
        return longest

    want = []
    for (s, year), found in years.items():
        high, low, rain = (found.get(e, {}) for e in ("TMAX", "TMIN", "PRCP"))
        count = lambda days, test: sum(map(test, days.values())) if days else None
        want.append((s, year, len(high), len(low), len(rain), count(low, lambda v: v < 0), count(high, lambda v: v < 0), count(high, lambda v: v > 250),
                     count(low, lambda v: v > 200), count(rain, lambda v: v >= 100), max(rain.values()) / 10, spell(rain, lambda v: v < 10), spell(rain, lambda v: v >= 10)))
    same_rows(rows_of(indices.yearly_indices(archive)), want)


def test_unusual_days(archive, clean):
    def number(day):
        leap = day.year % 4 == 0
        return day.timetuple().tm_yday - (leap and day >= dt.date(day.year, 2, 29))

    pools = defaultdict(list)
    for (s, day, e), v in clean.items():
        for step in range(-2, 3):
            pools[s, e, (number(day) + step) % 365].append(v)
    years = defaultdict(lambda: [0, 0, 0, 0])
    for (s, day, e), v in clean.items():
        if e in ("TMAX", "TMIN"):
            pool, at = pools[s, e, number(day) % 365], 0 if e == "TMAX" else 2
            years[s, day.year][at] += 1
            years[s, day.year][at + 1] += 10 * sum(p < v if e == "TMAX" else p > v for p in pool) >= 9 * len(pool)
    same_rows(rows_of(indices.unusual_days(archive)), [(*k, *v) for k, v in years.items()])


def monthly(clean):
    """(station, year, month) -> anomaly."""
    days, means = defaultdict(list), defaultdict(dict)
    for (s, day, e), v in clean.items():
        if e == "TMAX":
            days[s, day.year, day.month].append(v / 10)
    for (s, year, month), values in days.items():
        means[s, month][year] = mean(values)
    return {(s, year, month): v - mean(found.values()) for (s, month), found in means.items() if len(found) > 1 for year, v in found.items()}


def test_worldwide_anomalies(archive, clean, stations):
    cells = defaultdict(lambda: defaultdict(list))
    for (s, year, month), v in monthly(clean).items():
        if s in PLACES and abs(PLACES[s][0]) <= 90:
            lat, lon = PLACES[s]
            cells[year, month][min((lat + 90) // 5, 35), (lon + 180) // 5 % 72].append(v)
    want = []
    for key, found in cells.items():
        weights = [math.cos(math.radians(row * 5 - 87.5)) for row, _ in found]
        want.append((*key, sum(map(len, found.values())), len(found), sum(w * mean(v) for w, v in zip(weights, found.values())) / sum(weights)))
    same_rows(rows_of(anomalies.worldwide_anomalies(archive, stations)), want)


def test_trends(archive, clean):
    years = defaultdict(lambda: defaultdict(list))
    for (s, year, _), v in monthly(clean).items():
        years[s][year].append(v)
    want = []
    for s, found in years.items():
        if len(found) > 1:
            x, y = list(found), [mean(v) for v in found.values()]
            slope = sum((a - mean(x)) * (b - mean(y)) for a, b in zip(x, y)) / sum((a - mean(x)) ** 2 for a in x)
            want.append((s, min(x), max(x), len(x), 10 * slope))
    same_rows(rows_of(anomalies.warming_trends(archive)), want)


def test_breaks(archive, clean, stations):
    monthlies = monthly(clean)
    with_data = {s for s, _, _ in monthlies if s in PLACES}
    want = []
    for s in with_data:
        near = sorted((metres(PLACES[s], PLACES[o]), o) for o in with_data if o != s)
        near = [o for d, o in near if d <= 500_000][:10]
        x = []
        for (t, year, month), v in sorted(monthlies.items()):
            around = [monthlies[o, year, month] for o in near if (o, year, month) in monthlies]
            if t == s and around:
                x.append((dt.date(year, month, 1), v - mean(around)))
        values = [v for _, v in x]
        if len(x) < 10 or max(values) - min(values) <= 1e-6:
            continue
        z = [(v - mean(values)) / stdev(values) for v in values]
        statistic = [k * mean(z[:k]) ** 2 + (len(z) - k) * mean(z[k:]) ** 2 for k in range(1, len(z))]
        k = next(i for i, t in enumerate(statistic, 1) if t >= max(statistic) - 1e-6)
        want.append((s, len(x), x[k][0], statistic[k - 1], mean(values[k:]) - mean(values[:k]), statistic[k - 1] > 9))
    got = rows_of(anomalies.station_breaks(archive, stations.where("latitude <= 90")))
    same_rows(got, want)
    # The station that was made 4 °C warmer from late August 2016 on.
    [shifted] = [r for r in got if r[0] == "AA2"]
    assert shifted[2] in (dt.date(2016, 8, 1), dt.date(2016, 9, 1)) and shifted[5] and shifted[4] > 3


def test_daily_weather(archive, clean, stations):
    days = defaultdict(dict)
    for (s, day, e), v in clean.items():
        days[s, day][e] = v / 10 if e in ("PRCP", "TMAX", "TMIN") else v
    want = [(*k, *PLACES.get(k[0], (None, None)), 5.0 if k[0] in PLACES and k[0] != "AA1" else None, *[v.get(e) for e in ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")]) for k, v in days.items()]
    assert {k for k, _ in days} >= {"EE1", "DD2"}
    assert sorted(map(repr, map(tuple, weather.daily_weather(archive, stations).collect()))) == sorted(map(repr, want))


def test_gridded_temperature(archive, clean, stations):
    centres = [(float(lat), float(lon)) for lat in range(-89, 90, 2) for lon in range(-179, 180, 2)]
    reach = {s: [(c, d) for c in centres if (d := metres(p, c)) <= 400_000] for s, p in PLACES.items() if p[0] <= 90}
    cells = defaultdict(list)
    for (s, day, e), v in clean.items():
        if e == "TMAX" and s in reach and day.day % 9 == 1:
            for c, d in reach[s]:
                cells[day, *c].append((d, s, v / 10))
    want = []
    for key, found in cells.items():
        near = sorted(found)[:4]
        centre = [v for d, _, v in near if d == 0]
        value = mean(centre) if centre else sum(v / d**2 for d, _, v in near) / sum(1 / d**2 for d, _, _ in near)
        want.append((*key, len(near), near[0][0], value))
    assert any(row[4] == 0 for row in want) and any(row[3] == 4 for row in want)
    same_rows(rows_of(weather.gridded_temperature(archive.where("substring(obs_date, 7, 2) in ('01', '10', '19', '28')"), stations)), want)


@pytest.fixture(scope="module")
def rain(spark):
    """Made-up rain of nine years at four stations: one with missing months, one always dry, one with short readings."""
    rng, rows = random.Random(3), []
    for day in range(0, 9 * 365, 6):
        date = dt.date(2001, 1, 1) + dt.timedelta(day)
        for station, amount in {"A": rng.choice([0, 0, 5, 80]), "B": rng.randrange(300), "C": 0, "D": 12.5 if date.year < 2005 else 0.1}.items():
            if station != "B" or (date.year + date.month) % 7:
                rows.append((station, date.strftime("%Y%m%d"), "PRCP", str(amount), None, None, None, None, "f", dt.datetime(2018, 1, 1)))
    return spark.createDataFrame(rows, DAILY_RAW_SCHEMA).cache()


def test_drought_index(rain):
    months, seasons = defaultdict(list), defaultdict(dict)
    for r in clean_readings(rain, ["PRCP"]).collect():
        months[r.station_id, r.obs_date.year * 12 + r.obs_date.month - 1].append(r.value)
    for s, n in list(months):
        if all((s, n - i) in months for i in range(3)):
            seasons[s, n % 12][n // 12] = mean([v for i in range(3) for v in months[s, n - i]]) / 10
    want = []
    for (s, month), found in seasons.items():
        if len(found) >= 5:
            for year, v in found.items():
                rank = mean([1 + sum(w < v - 1e-6 for w in found.values()), sum(w < v + 1e-6 for w in found.values())])
                want.append((s, year, month + 1, len(found), v, NormalDist().inv_cdf((rank - 0.44) / (len(found) + 0.12))))
    assert len(want) > 200
    same_rows(rows_of(rainfall.drought_index(rain)), want)


def test_return_levels(rain):
    years = defaultdict(dict)
    for r in clean_readings(rain, ["PRCP"]).collect():
        years[r.station_id][r.obs_date.year] = max(r.value / 10, years[r.station_id].get(r.obs_date.year, 0))
    got = rows_of(rainfall.return_levels(rain))
    assert [r[0] for r in got] == ["A", "B", "C", "D"]
    for station, count, highest, *levels in got:
        x = sorted(years[station].values())
        scale = (2 * sum(i * v for i, v in enumerate(x)) / (len(x) * (len(x) - 1)) - mean(x)) / math.log(2)
        assert (count, highest) == (len(x), x[-1])
        assert levels == pytest.approx([mean(x) - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / t)) for t in (10, 50, 100)], abs=1e-6)
    assert got[2][3:] == (0.0, 0.0, 0.0)


def test_climate_zones(spark):
    # Made-up normals: (temperature, rain) in the northern summer half-year, then in the other half.
    halves = {"polar": ((9, 50), (-20, 50)), "dry": ((25, 10), (10, 10)), "tropical": ((26, 200), (19, 100)), "temperate": ((18, 60), (4, 60)),
              "continental": ((18, 60), (-9, 60)), "dry in its winter": ((20, 50), (10, 1)), "dry in its summer": ((20, 1), (10, 55)), "southern": ((10, 1), (20, 50))}
    rows = [(s, m, float(half[0]), float(half[1])) for s, (north, south) in halves.items() for m in range(1, 13) for half in [north if 4 <= m <= 9 else south]]
    rows += [("eleven months", m, 20.0, 50.0) for m in range(1, 12)] + [("no rain known", m, 20.0, None) for m in range(1, 13)]
    got = {r.station_id: r.zone for r in zones.climate_zones(spark.createDataFrame(rows, "station_id string, month int, temp_c double, prcp_mm double")).collect()}
    assert got == {"polar": "E", "dry": "B", "tropical": "A", "temperate": "C", "continental": "D", "dry in its winter": "B", "dry in its summer": "C", "southern": "B"}


def test_points_within_a_radius_and_nearest_few(spark):
    rng = random.Random(9)
    points = {i: (rng.choice([rng.uniform(-90, 90), 89.9, 40 + rng.random()]), rng.choice([rng.uniform(-180, 180), 179.99, -179.99, 7 + rng.random()])) for i in range(250)}
    points |= {300 + i: (40.5, 7.5) for i in range(15)}
    frame = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, latitude double, longitude double")
    distances = {(i, j): metres(p, q) for i, p in points.items() for j, q in points.items()}
    assert {(r.id, r.other) for r in pairs_within(frame, frame, 300_000).collect()} == {k for k, d in distances.items() if d <= 300_000}
    want = set()
    for i in points:
        want |= {(i, j) for _, j in sorted((round(d, 4), j) for (a, j), d in distances.items() if a == i != j and d <= 2_000_000)[:6]}
    assert {(r.id, r.other) for r in nearest_within(frame, 6, 2_000_000).collect()} == want
