"""Nearest-neighbour search along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each under another projection and shift. Spark range-partitions every
ordering, and the vectors around a query on each curve are scored in full.
The best of all curves give every query a floor that its true neighbours must
reach. On data without clusters those windows find only part of them, so a
last pass scores the queries against all vectors block by block and keeps
what reaches the floor: the result is exact for any data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.session import checkpoint_dir

CURVES = 4
DIMENSIONS = 8
BITS = 7
# Vectors looked at on either side of a query on each curve.
REACH = 128
# Vectors and queries that are scored against each other at a time.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 16_384
_SCORED = "query_id long, vec_id long, score double"


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points (rows, each below 2**bits) on the Hilbert curve through their grid.

    Skilling's transform: undo the rotations from the highest bit down, Gray
    encode, then interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            flip = (x[i] >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    fix = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        fix ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= fix
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert keys of vectors under the projection and shift of one curve; length does not matter."""
    draw = np.random.default_rng([curve, vectors.shape[1]])
    width = min(DIMENSIONS, vectors.shape[1])
    basis = np.linalg.qr(draw.normal(size=(vectors.shape[1], width)))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Coordinates of a random direction spread by 1 / sqrt(length); three such steps fill half of the grid.
    spread = unit @ basis * math.sqrt(vectors.shape[1]) / 12 + 0.5 + draw.uniform(-0.1, 0.1, width)
    return hilbert_index(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    if len(np.unique(np.diff(column.offsets.to_numpy()))) > 1:
        raise ValueError("vectors must all have the same number of components")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, vector, score) of the k best vectors that reach each query's floor; ties go to smaller ids."""
    if queries.shape[1] != vectors.shape[1]:
        raise ValueError("vectors must all have the same number of components")
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    # The product may round equal vectors differently, so near ties are kept and scored one by one.
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * max(1.0, np.linalg.norm(vectors, axis=1).max())
    limit = floors
    if vectors.shape[0] > k:
        limit = np.maximum(limit, np.partition(rough, -k, axis=1)[:, -k])
    q, v = np.nonzero((rough >= (limit - slack)[:, None]) & np.isfinite(rough))
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return query_ids[q[keep]], ids[v[keep]], score[keep]


def _batch(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows whose vector is neither null nor zero and has finite components."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
        .where(v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
    )


def curve_neighbours(vectors: DataFrame, k: int, curves: int = CURVES, reach: int = REACH) -> DataFrame:
    """The best vectors near each query on the curves: ``query_id``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``is_query``. Windows end at
    the edges of a partition; the other curves are cut elsewhere.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column("embedding"))
                for curve in range(curves):
                    columns = [pa.array(np.full(len(matrix), curve, np.int32)), pa.array(curve_keys(matrix, curve)), *batch.columns]
                    yield pa.RecordBatch.from_arrays(columns, names=["curve", "key", *batch.schema.names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        matrix = _matrix(table["embedding"].combine_chunks())
        curve, ids = table["curve"].to_numpy(), table["vec_id"].to_numpy()
        wanted = np.flatnonzero(table["is_query"].to_numpy(zero_copy_only=False))
        for at in range(0, len(ids), reach):
            here = wanted[(wanted >= at) & (wanted < at + reach)]
            low, high = max(0, at - reach), at + 2 * reach
            for c in np.unique(curve[here]):
                near = np.arange(low, min(high, len(ids)))
                near, own = near[curve[near] == c], here[curve[here] == c]
                yield _batch(_best(matrix[own], ids[own], matrix[near], ids[near], np.full(len(own), -np.inf), k))

    ordered = vectors.mapInArrow(keyed, "curve int, key long, vec_id long, embedding array<double>, is_query boolean")
    return ordered.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id").mapInArrow(scan, _SCORED)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double precision.

    Rows for which the expression ``is_query`` over ``vec_id`` holds are
    searched for among all others; ties go to the smaller id. Queries with
    fewer than ``k`` others get them all. Vectors that are null, zero or not
    finite take no part. Ids must be unique and vectors of one length.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors, vec_id, embedding).withColumn("is_query", F.expr(is_query)).checkpoint()
    sizes = usable.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks, query_blocks = sizes["all"] // BLOCK_VECTORS + 1, sizes["queries"] // BLOCK_QUERIES + 1

    near = _top(curve_neighbours(usable, k).distinct(), k)
    floors = near.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("found"))
    queries = usable.where("is_query").join(
        floors.where(F.col("found") == k).select(F.col("query_id").alias("vec_id"), "floor"), "vec_id", "left"
    )
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    asked = queries.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        "vec_id", "embedding", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
    )
    searched = usable.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("queries"), dealt,
        F.col("vec_id").alias("found_id"), F.col("embedding").alias("vector"),
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.Table.from_batches([_batch((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))])
        matrix, ids = _matrix(right["vector"].combine_chunks()), right["found_id"].to_numpy()
        own, own_ids, own_floors = _matrix(left["embedding"].combine_chunks()), left["vec_id"].to_numpy(), left["floor"].to_numpy()
        parts = [
            _batch(_best(own[i : i + 512], own_ids[i : i + 512], matrix, ids, own_floors[i : i + 512], k)) for i in range(0, len(own), 512)
        ]
        return pa.Table.from_batches(parts)

    found = asked.groupBy("queries", "block").cogroup(searched.groupBy("queries", "block")).applyInArrow(score, _SCORED)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
