"""Which stations lie near a point: pairs within a radius, and the nearest few.

Points become unit vectors in cells as wide as the radius, so that all points
within the radius lie in the 27 cells around a point, at the poles and at the
180° meridian too. Only points that share a cell are compared.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.geo import cell_index, chord_for_distance, haversine_m, unit_vector
from stationlab.session import checkpoint_dir

_AROUND = list(product((-1, 0, 1), repeat=3))
# Points that are compared one by one, and pairs of boxes looked at together.
_LEAF, _BOX_PAIRS = 16, 4096


def pairs_within(points: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """``id``, ``other`` and ``distance_m`` of every point and every other at most ``radius_m`` metres from it.

    Both sides have ``id``, ``latitude`` and ``longitude``, none of them null.
    """
    side = chord_for_distance(radius_m) * (1 + 1e-9) + 1e-12
    cell = [cell_index(c, side) for c in unit_vector(F.col("latitude"), F.col("longitude"))]
    placed = points.select("id", "latitude", "longitude", F.struct(*[c.alias(n) for c, n in zip(cell, "xyz")]).alias("cell"))
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cell, step, "xyz")]) for step in _AROUND])
    spread = others.select(F.col("id").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.explode(around).alias("cell"))
    distance = haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return placed.join(spread, "cell").select("id", "other", distance.alias("distance_m")).where(F.col("distance_m") <= radius_m)


def nearest_within(points: DataFrame, count: int, radius_m: float) -> DataFrame:
    """For every point the up to ``count`` nearest others within ``radius_m`` metres: ``id``, ``other`` and ``distance_m``.

    Ties go to the smallest ``other``. Points look within a small radius
    first, and only those that find too few look further, so a dense network
    is not paired over the whole radius.
    """
    checkpoint_dir(points.sparkSession)
    nearest = Window.partitionBy("id").orderBy("distance_m", "other")
    radii = [radius_m / 4**i for i in (3, 2, 1, 0)]
    waiting, found = points, None
    for radius in radii:
        pairs = pairs_within(waiting, points, radius).where("id != other")
        best = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).checkpoint()
        served = best.where(F.col("rank") == count).select("id")
        settled = best if radius == radius_m else best.join(served, "id", "left_semi")
        found = settled if found is None else found.unionByName(settled)
        waiting = waiting.join(served, "id", "left_anti")
    return found.select("id", "other", "distance_m")


def _curve_order(places: np.ndarray) -> np.ndarray:
    """The order of points along a curve that keeps near points together."""
    cells, key = ((places + 1) * (1 << 19)).astype(np.int64), np.zeros(len(places), np.int64)
    for bit in range(20, -1, -1):
        for axis in range(3):
            key = key << 1 | cells[:, axis] >> bit & 1
    return np.argsort(key, kind="stable")


def sums_within(places: np.ndarray, values: np.ndarray, radius_m: float) -> tuple[np.ndarray, np.ndarray]:
    """For every point the number of points at most ``radius_m`` metres away, itself included, and the sum of their values.

    ``places`` are unit vectors. Points are held in boxes of boxes. A box that
    lies within the radius of a whole other box is added to it at once, so
    only points near the edge of a radius are compared one by one, and a
    dense network costs little more per point than a thin one.
    """
    reach = chord_for_distance(radius_m) ** 2
    depth = max(0, int(np.ceil(np.log2(max(len(places), 1) / _LEAF))))
    order = _curve_order(places)
    # The last point fills up the boxes, without a weight.
    filled = np.pad(order, (0, (_LEAF << depth) - len(order)), mode="edge")
    points, weights = places[filled], np.column_stack([np.ones(len(filled)), values[filled]])
    weights[len(order) :] = 0
    low, high, held = ([f(x.reshape(-1, _LEAF, x.shape[1]), axis=1)] for f, x in ((np.min, points), (np.max, points), (np.sum, weights)))
    for _ in range(depth):
        for f, levels in ((np.minimum, low), (np.maximum, high), (np.add, held)):
            levels.append(f(levels[-1][::2], levels[-1][1::2]))
    sums = [np.zeros_like(x) for x in held]
    found = np.zeros((len(filled) // _LEAF, _LEAF, 2))
    leaves, leaf_weights = points.reshape(-1, _LEAF, 3), weights.reshape(-1, _LEAF, 2)

    def visit(level: int, a: np.ndarray, b: np.ndarray) -> None:
        for i in range(0, len(a), _BOX_PAIRS):
            one, other = a[i : i + _BOX_PAIRS], b[i : i + _BOX_PAIRS]
            up, down = high[level][one] - low[level][other], high[level][other] - low[level][one]
            within = (np.maximum(up, down) ** 2).sum(axis=1) <= reach
            np.add.at(sums[level], one[within], held[level][other[within]])
            apart = (np.maximum(0, np.maximum(-up, -down)) ** 2).sum(axis=1) > reach
            one, other = one[~within & ~apart], other[~within & ~apart]
            if level:
                visit(level - 1, (2 * one[:, None] + [0, 0, 1, 1]).ravel(), (2 * other[:, None] + [0, 1, 0, 1]).ravel())
            elif len(one):
                distances = sum((leaves[one, :, None, k] - leaves[other, None, :, k]) ** 2 for k in range(3))
                np.add.at(found, one, (distances <= reach).astype(float) @ leaf_weights[other])

    visit(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))
    for level in range(depth, 0, -1):
        sums[level - 1] += np.repeat(sums[level], 2, axis=0)
    total = np.empty((len(order), 2))
    total[order] = (found + sums[0][:, None]).reshape(-1, 2)[: len(order)]
    return total[:, 0].astype(np.int64), total[:, 1]
