"""Compressing vectors to short codes with codebooks of small integers.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its codebook. To find it, space is divided into coarse
cells. For each cell that holds a part, the entries that could be nearest to
some point of the cell are worked out once: an entry is dominated if even its
smallest distance to the cell exceeds the largest distance of another. Only
the others are compared with the parts in the cell. All arithmetic is on
integers, so codes do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Integers per unit of a component.
SCALE = 256
# Components are smaller than this, so that no squared distance passes 64 bits.
LARGEST = float(1 << 16)
# Side of a cell, in integers.
CELL = 32
# Cells of one part that a task remembers before it starts anew.
REMEMBERED_CELLS = 50_000
# Vectors that are compared at a time.
BLOCK = 4096


class NearestEntry:
    """Finds the nearest entry of one codebook, and remembers the candidates of every cell it met."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.known: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that no other one dominates, in the order of the codebook."""
        low = cells[:, None, :] * CELL
        before, after = low - self.entries, self.entries - (low + CELL - 1)
        least = (np.maximum(np.maximum(before, after), 0) ** 2).sum(axis=2)
        most = (np.maximum(-before, -after) ** 2).sum(axis=2)
        return [np.flatnonzero(row) for row in least <= most.min(axis=1, keepdims=True)]

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, the first of equally near ones, and its squared distance."""
        cells, cell = np.unique(points // CELL, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        if len(self.known) + len(keys) > REMEMBERED_CELLS:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        self.known.update(zip([keys[i] for i in new], self.candidates(cells[new])))
        found = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        # One comparison for each point and candidate of its cell, point by point.
        count = sizes[cell]
        starts = np.cumsum(count) - count
        point = np.repeat(np.arange(len(points)), count)
        within = np.arange(len(point)) - starts[point]
        entry = np.concatenate(found)[(np.cumsum(sizes) - sizes)[cell][point] + within]
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, starts)
        return np.minimum.reduceat(np.where(distance == least[point], entry, len(self.entries)), starts), least


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def whole_parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as integers: vector, part, component."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if width % PARTS or (lengths != width).any():
        raise ValueError(f"vectors must all have the same number of components, a multiple of {PARTS}; found {width} and {sorted(set(lengths.tolist()))[:5]}")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must lie between -{LARGEST:.0f} and {LARGEST:.0f}")
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), PARTS, width // PARTS)


def _assigned(vectors: pa.Array, finders: list[NearestEntry]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of parts with the entry and the squared distance of each."""
    width = PARTS * finders[0].entries.shape[1]
    for i in range(0, len(vectors), BLOCK):
        parts = whole_parts(vectors.slice(i, BLOCK), width)
        entries, distances = zip(*(find(parts[:, p]) for p, find in enumerate(finders)))
        yield parts, np.stack(entries, axis=1), np.stack(distances, axis=1)


def fit_codebooks(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of all parts: part, entry, component.

    They start as the parts of the vectors with the smallest ids, fewer if
    there are fewer vectors. In each round every entry becomes the floored
    mean of the parts nearest to it; one without parts stays. Only sums per
    entry leave the tasks. Unusable vectors are left out, repeated rows count
    each time, and without vectors the codebooks are empty.
    """
    kept = vectors.where(usable(F.col(vector))).select(F.col(vec_id).alias("id"), F.col(vector).alias("v"))
    first = kept.orderBy(F.asc_nulls_last("id"), "v").limit(entries).toArrow()["v"].combine_chunks()
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    books = whole_parts(first, len(first[0])).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for part, entry, count, *sums in _sums(kept.select("v"), books).collect():
            books[part, entry] = [total // count for total in sums]
    return books


def _sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Per part and entry with parts nearest to it: their number and the sum of each component."""
    parts, entries, width = books.shape
    finders = [NearestEntry(book) for book in books]
    names = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for found, entry, _ in _assigned(batch["v"], finders):
                place = entry + np.arange(parts) * entries
                np.add.at(totals, place, np.concatenate([np.ones((*place.shape, 1), np.int64), found], axis=2))
        used = np.flatnonzero(totals[:, 0])
        yield pa.record_batch([pa.array(c) for c in (used // entries, used % entries, *totals[used].T)], ["part", "entry", "count", *names])

    schema = ", ".join(f"{c} long" for c in ("part", "entry", "count", *names))
    return vectors.mapInArrow(add, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("count", *names)])


def encode(vector: Column, books: np.ndarray) -> Column:
    """``code``, the number of the nearest entry for each part in two hexadecimal digits, and ``error``, the sum of squared distances.

    The vectors must be usable and as long as those of the codebooks.
    """
    finders = [NearestEntry(book) for book in books]

    @F.arrow_udf("struct<code:string,error:bigint>")
    def codes(vectors: pa.Array) -> pa.Array:
        found, errors = [], []
        for _, entry, distance in _assigned(vectors, finders):
            found += [row.tobytes().hex() for row in entry.astype(np.uint8)]
            errors += distance.sum(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    return codes.asNondeterministic()(vector)
