"""WARC round trips, and nearest neighbours against brute force."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.llm.neighbours import hilbert_index, nearest_neighbours
from stationlab.llm.warc import RECORD_URN, WarcError, format_record, gzip_members, parse_record, read_archives, write_archives


def test_archives_round_trip(spark, tmp_dir):
    # Made-up pages: one very common payload, line breaks that look like frames, odd addresses, null and empty.
    html = ["<p>é</p>", "\r\n\r\nWARC/1.1\r\n", "", None, "x" * 3_000_000] + ["same"] * 40
    pages = spark.createDataFrame([(9 * i + 2, f"http://a/{i}\r\nX: y" if i % 2 else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    records = {int(r.record_id.removeprefix(RECORD_URN)): r for r in read_archives(write_archives(pages.repartition(4), f"file://{tmp_dir}/warc")).collect()}
    assert len(records) == len(html)
    first = {}
    for i, h in enumerate(html):
        page, payload = 9 * i + 2, (h or "").encode()
        original = first.setdefault(payload, page)
        r = records[page]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if original == page else ("revisit", f"{RECORD_URN}{original}"))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload


def test_damaged_archives_are_errors():
    record = format_record("urn:x-page:1", None, b"payload", None)
    assert parse_record(next(gzip_members(io.BytesIO(record * 2))))["payload"] == b"payload"
    with pytest.raises(WarcError):
        list(gzip_members(io.BytesIO(record + record[:-9])))
    # Deliberately corrupted text: the payload no longer fits its digest.
    with pytest.raises(WarcError):
        parse_record(next(gzip_members(io.BytesIO(record))).replace(b"payload\r\n", b"PAYLOAD\r\n"))


def test_archives_written_by_others(spark, tmp_dir):
    def record(kind, content_type, block, **fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{kind}>", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
        lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    # Made-up records of a crawl: its description, a request, an answer without a digest, notes, a picture, and a revisit of unknown size.
    records = [
        record("warcinfo", "application/warc-fields", b"software: x\r\n"),
        record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\nhello", WARC_Target_URI="http://a/"),
        record("metadata", "application/warc-fields", b"via: b", WARC_Payload_Digest="md5:00"),
        record("resource", "image/png", b"\x89PNG\r\n\r\n"),
        record("revisit", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Refers_To="<urn:x:response>", WARC_Payload_Digest="sha1:ABC"),
    ]
    with open(f"{tmp_dir}/crawl.warc.gz", "wb") as archive:
        archive.write(b"".join(records))
    got = read_archives(spark.createDataFrame([(f"file://{tmp_dir}/crawl.warc.gz",)], "path string")).collect()
    assert [(r.record_type, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in got] == [
        ("warcinfo", 13, None, b"software: x\r\n"), ("request", 0, None, b""), ("response", 5, None, b"hello"), ("metadata", 6, "md5:00", b"via: b"),
        ("resource", 8, None, b"\x89PNG\r\n\r\n"), ("revisit", None, "ABC", None),
    ]
    assert (got[2].url, got[5].refers_to) == ("http://a/", "urn:x:response")
    with pytest.raises(WarcError, match="lacks"):
        parse_record(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n\r\n\r\n")


def test_vectors_of_unequal_length_are_refused(spark):
    vectors = spark.createDataFrame([(i, [1.0] * (3 + i % 2)) for i in range(8)], "vec_id long, embedding array<float>").coalesce(1)
    with pytest.raises(Exception, match="same number of components"):
        nearest_neighbours(vectors, "vec_id % 2 = 0", 3).collect()


def test_empty_tables(spark, tmp_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, f"file://{tmp_dir}/none")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, "vec_id % 2 = 0", 3).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("count", [5, 700])
def test_neighbours_equal_brute_force(spark, count):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 12)).astype(np.float32)
    vectors[count // 2 :: 3] = vectors[0]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(10_000, None, "x"), (10_002, [0.0] * 12, "x"), (10_004, [float("nan")] * 12, "x"), (10_006, [None] * 12, "x"), (10_008, [float("inf")] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(3)
    got = {}
    for r in nearest_neighbours(table, "vec_id % 5 = 0", 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    for q in range(0, count, 5):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(count), -scores)) if i != q][:20]
        assert [v for v, _ in got.pop(q)] == order
    assert not got
