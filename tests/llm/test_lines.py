"""Line deduplication against a plain loop over all lines."""

import random

import pytest

from stationlab.llm import lines

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs):
    key = lambda line: line.strip(BLANK).translate(LOWER)
    first = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc, first.get(key(line), doc))
    out = []
    for doc, text in docs:
        found = (text or "").split("\n")
        kept = [line for line in found if len(key(line)) < 10 or first[key(line)] == doc]
        out.append((doc, len(found), len(found) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_docs(seed):
    """Made-up texts whose lines repeat within and across documents, with odd blanks and characters."""
    rng = random.Random(seed)
    known = ["A shared line of text", "É" * 9, "É" * 10, "日本語日本語日本語日", "short", "tail\x85  tail tail", "", "\r", "one more SHARED line"]
    known += [f"line number {i} of many" for i in range(30)]
    line = lambda: rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper, str.lower])(rng.choice(known)) + rng.choice(["", "\r", " \x0b"])
    docs = [(i * 7 % 101 - 20, "\n".join(line() for _ in range(rng.randint(1, 12)))) for i in range(90)]
    return docs + [(500, None), (501, ""), (502, "\n" * 5), (503, "\n".join(["the busiest line of all"] * 4000))]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_loop(spark, seed):
    docs = made_up_docs(seed)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, kept int").repartition(4)
    got = lines.drop_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped", "kept"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got.collect()) == brute(docs)


def test_a_line_in_several_partitions(spark):
    docs = [(i, f"the one line that everybody has\nown line number {i}") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got) == brute(docs)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a line that repeats\nx"), (2, "a line that repeats\ny"), (2, "a line that repeats\ny"), (2, "z\nA line that repeats"), (None, "a line that repeats"), (None, None)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept) for r in got) == [(0, 0, ""), (0, 0, "a line that repeats"), (1, 0, "a line that repeats\nx"), (2, 1, "y"), (2, 1, "y"), (2, 1, "z")]
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
