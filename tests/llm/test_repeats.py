"""Repeated passages against a brute-force search, and the order merge against plain sorting."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stationlab.llm.repeats import _hashed_windows, cut_repeats, repeated_windows
from stationlab.llm.suffixes import merge, sorted_shard

WIDTH = 40


def brute(texts):
    """Kept bytes of each (id, text), by looking at every window in order."""
    seen, out = set(), {}
    for doc, text in sorted(texts, key=lambda t: t[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - WIDTH + 1):
            window = raw[i : i + WIDTH]
            if window in seen:
                gone[i : i + WIDTH] = [True] * WIDTH
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    return out


def made_up_texts(seed):
    """Made-up texts: copies, near copies, shared passages, runs of one letter, accents, null and empty."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(25)]
    for _ in range(40):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = word()
        a, b = sorted(rng.randrange(len(words) + 1) for _ in range(2))
        texts.append(" ".join(words if rng.random() < 0.5 else words[a:b]))
    texts += [texts[0]] * 5 + ["x" * 300, "ab" * 200, "x" * 90, "", None, "é" * 60]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts], "doc_id long, text string, kept string").repartition(5)
    left = cut_repeats(docs, WIDTH)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in left.collect()}
    assert got == brute(texts)
    assert left.columns == ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"]


def test_a_passage_in_many_surroundings(spark):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, texts = some(70), made_up_texts(4)
    texts += [(1000 + i, some(50) + passage[: rng.choice((70, 55))] + rng.choice("xyz") + some(50)) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    found = {}
    for busy in (10, 10**6):
        runs = repeated_windows(docs, WIDTH, busy=busy).collect()
        found[busy] = {(r.doc_id, at) for r in runs for at in range(r.first, r.last + 1)}
    seen, again = set(), set()
    for doc, text in texts:
        raw = (text or "").encode()
        for at in range(len(raw) - WIDTH + 1):
            again |= {(doc, at)} if raw[at : at + WIDTH] in seen else set()
            seen.add(raw[at : at + WIDTH])
    assert found[10] == found[10**6] == again


def test_a_frequent_window_meets_others_once_per_batch():
    strings = [bytes(range(60)) + i.to_bytes(2) for i in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "first": [7] * 500, "string": strings})
    rows = pa.Table.from_batches(_hashed_windows(WIDTH)(iter([batch]))).to_pylist()
    different = {s[at : at + WIDTH] for s in strings for at in range(len(s) - WIDTH + 1)}
    assert sum(not r["known"] for r in rows) == len(different)
    assert {(r["doc_id"], r["first"]) for r in rows if r["known"]} == {(i, 7) for i in range(1, 500)}


def test_repeated_rows_and_missing_ids_keep_their_text(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in cut_repeats(docs, WIDTH).collect()] == [0, 0, 0]


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_cut_characters_are_dropped(spark):
    # Both letters begin with the same byte, which repeats along with the passage before them.
    passage = "".join(chr(0x4E00 + i) for i in range(20))
    docs = spark.createDataFrame([(1, passage + "é"), (2, passage + "è!")], "doc_id long, text string")
    left = {r.doc_id: (r.kept, r.n_removed) for r in cut_repeats(docs, WIDTH, as_text=True).collect()}
    assert left == {1: (passage + "é", 0), 2: ("!", 61)}


def test_merged_order_equals_sorted_order():
    rng = np.random.default_rng(0)
    for _ in range(60):
        step, depth, shards, truth = int(rng.integers(1, 4)), int(rng.integers(1, 5)), [], {}
        for shard in range(int(rng.integers(1, 5))):
            lengths = rng.integers(1, 14, int(rng.integers(1, 5)))
            symbols = rng.integers(1, 3, lengths.sum()).astype(np.uint16)
            follows = np.concatenate([(n - 1 - np.arange(n)) // step + 1 for n in lengths])
            shards.append(sorted_shard(symbols, follows, step))
            for p in range(len(symbols)):
                truth[shard, p] = [int(symbols[p + k * step]) if k < follows[p] else 0 for k in range(depth)]
        source, place, new = merge(shards, depth)
        keys = [truth.get((int(s), int(p)), [0] * depth) for s, p in zip(source, place)]
        assert keys == sorted(keys)
        full = [i for i in range(1, len(keys)) if 0 not in keys[i]]
        assert all(bool(new[i]) == (keys[i] != keys[i - 1]) for i in full)
