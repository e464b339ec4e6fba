"""SimHash groups against all pairs of fingerprints."""

import random

import numpy as np
import xxhash

from stationlab.llm.simhash import drop_near_duplicates, fingerprint, golay_keys, near_duplicate_groups


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_docs(seed=3):
    """Made-up texts with exact and near copies, one common text, odd white space, null and empty."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["Red", "blue", "green", "é", "STOP", "x"]) + str(rng.randrange(50)) for _ in range(rng.randint(1, 300))) for _ in range(40)]
    for _ in range(80):
        words = rng.choice(texts[:40]).split(" ")
        words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [texts[5]] * 30 + ["a\tb \n c", "A b C", "", None, " \n", " "]
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_docs()
    prints = {d: plain_fingerprint(t or "") for d, t in rows}
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string").repartition(4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {d: (prints[d], find(d)) for d in prints}
    kept = drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {find(d) for d in prints} and kept.columns == docs.columns


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    for bits in ((), (3,), (0, 1), (5, 40), (22, 23), (45, 63), (62, 63)):
        b = a ^ np.uint64(sum(1 << i for i in bits))
        keys = [set(zip(*map(np.ndarray.tolist, golay_keys(x)))) for x in (a, b)]
        assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_odd_texts_and_empty_table(spark):
    assert fingerprint(None) == fingerprint("") == fingerprint(" \t") == 0
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
