"""Vector codes against a comparison of every part with every entry."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from stationlab.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute(rows, entries=64, rounds=2):
    kept = sorted((r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    if not kept:
        return []
    width = len(kept[0][1]) // 16
    parts = [[v[p * width : (p + 1) * width] for p in range(16)] for _, v, _ in kept]
    books = [[v[p] for v in parts[:entries]] for p in range(16)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in parts:
                members.setdefault(near(v[p], book)[1], []).append(v[p])
            for i, found in members.items():
                book[i] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    coded = [(i, [near(v[p], books[p]) for p in range(16)], label) for (i, _, label), v in zip(kept, parts)]
    errors = Counter()
    for _, found, label in coded:
        errors[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), errors[label], digest) for i, found, label in coded)


def made_up_vectors(seed, count, width):
    """Made-up vectors with ties, repeats, missing and infinite components, and values around zero."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    vector = lambda: [float(np.float32(round(x + rng.gauss(0, 0.2), rng.choice([1, 7])))) for x in rng.choice(centres)]
    rows = [(i * 13 - 50, vector(), rng.choice([None, 0, 1, -7]), "x") for i in range(count)]
    odd = [None, [None] + [0.0] * (width - 1), [math.nan] * width, [0.5] * (width - 1) + [math.inf], [0.0] * width, [-200.25] * width]
    return rows + [(-100 + i, v, 1, "x") for i, v in enumerate(odd)] + [(10_000 + i, rows[3][1], 0, "x") for i in range(5)]


@pytest.mark.parametrize("count,width", [(300, 32), (20, 16), (400, 64)])
def test_matches_full_comparison(spark, tmp_dir, count, width):
    rows = made_up_vectors(count, count, width)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert sorted(tuple(r) for r in queries.compressed_vectors(spark, tmp_dir).collect()) == brute(rows)


def test_candidates_are_few_and_hold_the_nearest():
    rng = np.random.default_rng(5)
    entries, points = rng.integers(-90, 90, (64, 4)), rng.integers(-100, 100, (3000, 4))
    find = vector_codes.NearestEntry(entries)
    got, least = find(points)
    distances = ((points[:, None, :] - entries) ** 2).sum(axis=2)
    assert (got == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    assert np.mean([len(c) for c in find.known.values()]) < 32


def test_no_vectors(spark, tmp_dir):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert queries.compressed_vectors(spark, tmp_dir).collect() == []


def test_vectors_of_unequal_length_are_refused(spark):
    frame = spark.createDataFrame([(1, [0.0] * 16), (2, [0.0] * 32)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="same number of components"):
        vector_codes.fit_codebooks(frame)
