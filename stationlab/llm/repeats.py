"""Removal of byte strings that repeat across a corpus.

A byte goes if it lies in a ``width``-byte string that also starts earlier,
in a document with a smaller id or before it in the same one. Texts are cut
into segments at content-defined anchors (see ``anchors``), which bring equal
strings together without moving the texts:

1. Segments meet by anchor. Copies of a whole segment repeat throughout.
2. Different segments under one anchor may still share strings. Only their
   bytes are fetched; the suffixes of each shard of them are sorted, the
   shards' transforms merged (see ``suffixes``), and every interval of the
   merged order with a common prefix of ``width`` bytes is one repeated string.
   An anchor with very many segments, as a passage in much of the corpus has,
   would fill one task. Its windows meet by their own hash instead.
3. What repeats is cut from each document.

Copies within a batch are settled before anything is moved, so a text copied
any number of times costs every task one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.anchors import segments, window_hashes
from stationlab.llm.suffixes import merge, sorted_shard
from stationlab.llm.workers import each, held
from stationlab.session import work_dir

WIDTH = 100
# Bytes of text that one bucket of segments stands for.
BUCKET_BYTES = 8 << 20
# Bytes cut into segments at a time; longer texts are taken in slices.
_CHUNK = 1 << 18
# Bytes of text whose repeats are settled before anything is moved.
_PART = 8 << 20
# Suffixes per shard, and those merged at a time; anchors merged are not split.
_SHARD = 1 << 14
_MERGED = 3 << 14
# Different segments of one anchor that are merged; with more, windows meet by hash.
BUSY = 1 << 12
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_SEGMENT = "doc_id long, first long, last long"


def _slices(texts: list[bytes], width: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of (text number, offset, bytes) of about ``_CHUNK`` bytes that together hold every window once."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - width + 1, 0), _CHUNK):
            part = text[at : at + _CHUNK + width - 1]
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            size += len(part)
            if size >= _CHUNK:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
    if parts:
        yield rows, offsets, parts


def _firsts(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by anchor, content and place, and whether each in it is the first of its content.

    A segment listed twice, as a repeated row does, is taken once.
    """
    order = np.lexsort((first, doc, content, anchor))
    a, c, d, f = anchor[order], content[order], doc[order], first[order]
    new, other = np.ones(len(order), bool), np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    other[1:] = new[1:] | (d[1:] != d[:-1]) | (f[1:] != f[:-1])
    return order[other], new[other]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``_PART`` bytes."""
    for batch in batches:
        rows = max(1, batch.num_rows * _PART // max(batch.nbytes, 1))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _segment_rows(width: int, buckets: int):
    """Cut batches of documents into one row per bucket: new segments by anchor, known repeats by document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        for batch in _parts(batches):
            docs, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            found = []
            for rows, offsets, parts in _slices(texts, width):
                bounds = np.cumsum([0, *map(len, parts)])
                s = segments(np.frombuffer(b"".join(parts), np.uint8), bounds, width)
                shift = np.array(offsets) - bounds[:-1]
                found.append((docs[np.array(rows)[s.text]], s.first + shift[s.text], s.last + shift[s.text], s.anchor, s.content))
            if not found:
                continue
            doc, first, last, anchor, content = (np.concatenate(x) for x in zip(*found))
            order, new = _firsts(anchor, content, doc, first)
            kept, known = order[new], order[~new]
            # A frequent segment would fill its bucket, so its known repeats go by document.
            for rows, keys, hashed in ((kept, anchor[kept], True), (known, doc[known].astype(np.uint64) * _MIX, False)):
                bucket = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
                by = np.argsort(bucket, kind="stable")
                rows, bucket = rows[by], bucket[by]
                cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(rows) else []
                for a, b in zip(cuts, [*cuts[1:], len(rows)]):
                    r = rows[a:b]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([bucket[a]], pa.int32()),
                        "place": [doc[r].astype("<i8").tobytes()],
                        "first": [first[r].astype("<i8").tobytes() if last[r].max() >> 31 else first[r].astype("<i4").tobytes()],
                        "windows": [(last[r] - first[r]).astype("<u2").tobytes() if (last[r] - first[r]).max() < 1 << 16 else (last[r] - first[r]).astype("<i8").tobytes()],
                        "hashes": [anchor[r].tobytes() + content[r].tobytes() if hashed else b""],
                    })

    return cut


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, {2: "<u2", 4: "<i4", 8: "<i8"}[len(raw) // n]).astype(np.int64)


def _compared(table: pa.Table, busy: int = BUSY) -> pa.Table:
    """Repeats among the segments of one bucket; those that only share an anchor keep it for a closer look.

    Anchors that more than ``busy`` different segments share are marked.
    """
    parts = {True: [], False: []}
    for row in table.to_batches():
        for place, first, windows, hashes in zip(*(row.column(c).to_pylist() for c in ("place", "first", "windows", "hashes"))):
            n = len(place) // 8
            start = _unpacked(first, n)
            both = np.frombuffer(hashes, np.uint64).reshape(2, -1) if hashes else np.zeros((2, 0), np.uint64)
            parts[bool(hashes)].append((np.frombuffer(place, "<i8"), start, start + _unpacked(windows, n), *both))
    rows = []
    if parts[False]:
        doc, first, last = (np.concatenate(x) for x in list(zip(*parts[False]))[:3])
        rows.append((doc, first, last, np.zeros(len(doc), np.int64), np.zeros(len(doc), bool), np.zeros(len(doc), bool)))
    if parts[True]:
        doc, first, last, anchor, content = (np.concatenate(x) for x in zip(*parts[True]))
        order, new = _firsts(anchor, content, doc, first)
        a = anchor[order]
        group = np.cumsum(np.append(True, a[1:] != a[:-1])) - 1
        sharing = np.bincount(group, weights=new)[group]
        keep = ~new | (sharing > 1)
        r = order[keep]
        rows.append((doc[r], first[r], last[r], anchor[r].view(np.int64), new[keep], (new & (sharing > busy))[keep]))
    columns = [np.concatenate(x) for x in zip(*rows)]
    return pa.table({
        "doc_id": columns[0], "first": columns[1], "last": columns[2], "anchor": pa.array(columns[3], mask=~columns[4]), "busy": columns[5],
    })


def repeated_strings(strings: list[bytes], width: int) -> Iterator[tuple[int, int, int]]:
    """(string, first, last): runs of ``width``-byte windows that also start in an earlier string or place.

    A string's windows are ``len - width + 1``; the strings' order decides
    which of equal windows is the first.
    """
    step = width // 4
    joined = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    length = np.array([len(s) for s in strings])
    offset = np.cumsum(length) - length
    n = int(length.sum())
    words = np.ascontiguousarray(np.lib.stride_tricks.as_strided(joined, (n, 8), (1, 1))).view("<u8").ravel()
    # The hash of every step-byte string, from 8-byte words that overlap at its end.
    grams = np.zeros(n, np.uint64)
    for k in [*range(0, step - 8, 8), step - 8]:
        part = np.zeros(n, np.uint64)
        part[: n - k] = words[k:]
        grams = (grams ^ part) * _MIX
        grams ^= grams >> np.uint64(29)
    symbols = np.unique(grams, return_inverse=True)[1] + 1
    symbols = symbols.astype(np.uint16 if symbols.max() < 1 << 16 else np.int64)
    owner = np.repeat(np.arange(len(strings)), length)
    within = np.arange(n) - offset[owner]
    follows = np.maximum(length[owner] - within, 0) // step
    shards, bases, start = [], [], 0
    for i in range(len(strings)):
        if i + 1 == len(strings) or offset[i + 1] - offset[start] >= _SHARD:
            a, b = offset[start], offset[i] + length[i]
            shards.append(sorted_shard(symbols[a:b], follows[a:b], step))
            bases.append(a)
            start = i + 1
    source, place, new = merge(shards, 4)
    at = place + np.array(bases)[source]
    full = (place >= 0) & (follows[at] >= 4) & (within[at] <= length[owner[at]] - width)
    run = np.cumsum(new)[full]
    at = at[full]
    earliest = np.full(int(run.max(initial=0)) + 1, n)
    np.minimum.at(earliest, run, at)
    again = np.sort(at[at != earliest[run]])
    for a, b in zip(*(x.tolist() for x in _runs(again, owner))):
        yield int(owner[a]), int(within[a]), int(within[b])


def _runs(places: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of each run of consecutive ``places`` with one owner."""
    breaks = np.ones(len(places) + 1, bool)
    breaks[1:-1] = (np.diff(places) != 1) | (owner[places[1:]] != owner[places[:-1]])
    return places[breaks[:-1]] if len(places) else places, places[breaks[1:]] if len(places) else places


def _hashed_windows(width: int):
    """Turn batches of segments into their windows, each with its hash as ``key``.

    Of equal windows in a batch only the first needs comparing. The others are
    ``known`` repeats, given as runs with their document as key, so that a
    window has one row per batch at most, however frequent it is.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, first, strings = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            if not strings:
                continue
            length = np.array([len(s) for s in strings])
            windows = length - width + 1
            owner = np.repeat(np.arange(len(strings)), windows)
            within = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
            key = window_hashes(np.frombuffer(b"".join(strings), np.uint8), (np.cumsum(length) - length)[owner] + within, width).view(np.int64)
            doc, place = doc[owner], first[owner] + within
            order = np.lexsort((place, doc, key))
            new = np.ones(len(order), bool)
            new[1:] = key[order[1:]] != key[order[:-1]]
            opened = order[new]
            a, b = _runs(np.sort(order[~new]), owner)
            yield pa.RecordBatch.from_pydict({
                "key": np.append(key[opened], doc[a]), "known": np.arange(len(opened) + len(a)) >= len(opened),
                "doc_id": np.append(doc[opened], doc[a]), "first": np.append(place[opened], place[a]), "last": np.append(place[opened], place[b]),
            })

    return find


def _merged(table: pa.Table, width: int) -> pa.Table:
    """Repeats between different segments under one anchor."""
    order = np.lexsort([table[c].to_numpy() for c in ("first", "doc_id", "anchor")])
    table = table.take(pa.array(order))
    anchor, strings = table["anchor"].to_numpy(), table["string"].to_pylist()
    size = np.cumsum([len(s) for s in strings])
    ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
    doc, first = table["doc_id"].to_numpy(), table["first"].to_numpy()
    rows, start = [], 0
    for end in ends.tolist():
        if end == len(anchor) or size[end - 1] - (size[start - 1] if start else 0) >= _MERGED:
            # Which copy is the first is told by place, whatever the anchor.
            part = start + np.lexsort((first[start:end], doc[start:end]))
            for s, a, b in repeated_strings([strings[i] for i in part], width):
                i = part[s]
                rows.append((doc[i], first[i] + a, first[i] + b))
            start = end
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("doc_id", "first", "last"), columns)))


def repeated_windows(docs: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text", busy: int = BUSY) -> DataFrame:
    """Runs of windows that repeat an earlier one: ``doc_id`` and byte offsets ``first`` and ``last`` of their starts.

    ``width`` is a multiple of 4, at least 40. Ids are unique integers; rows
    without one are skipped. Intermediate tables are kept in the session's
    shared folder, so a lost executor costs one stage at most.
    """
    if width % 4 or width < 40:
        raise ValueError("width must be a multiple of 4 and at least 40")
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "repeats")
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    texts = texts.where(F.octet_length("text") >= width)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    cut = texts.mapInArrow(_segment_rows(width, buckets), "bucket int, place binary, first binary, windows binary, hashes binary")
    compared = cut.groupBy("bucket").applyInArrow(lambda table: _compared(table, busy), f"{_SEGMENT}, anchor long, busy boolean")
    compared.write.parquet(f"{folder}/segments")
    compared = spark.read.parquet(f"{folder}/segments")

    string = F.substring("text", F.col("first").cast("int") + 1, (F.col("last") - F.col("first")).cast("int") + width)
    shared = compared.where("anchor is not null and not busy").join(texts, "doc_id").select(
        F.pmod("anchor", F.lit(buckets)).alias("bucket"), "anchor", "doc_id", "first", string.alias("string")
    )
    merged = shared.groupBy("bucket").applyInArrow(lambda table: _merged(table, width), _SEGMENT)
    merged.write.parquet(f"{folder}/merged")
    found = compared.where("anchor is null").drop("anchor", "busy").unionByName(spark.read.parquet(f"{folder}/merged"))
    if compared.where("busy").isEmpty():
        return found
    crowded = compared.where("busy").join(texts, "doc_id").select("doc_id", "first", string.alias("string"))
    windows = crowded.mapInArrow(_hashed_windows(width), f"key long, known boolean, {_SEGMENT}")
    place = F.rank().over(Window.partitionBy("known", "key").orderBy("doc_id", "first"))
    again = windows.withColumn("place", place).where("known or place > 1").select("doc_id", "first", "last")
    again.write.parquet(f"{folder}/crowded")
    return found.unionByName(spark.read.parquet(f"{folder}/crowded"))


def cut_repeats(
    docs: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text", as_text: bool = False
) -> DataFrame:
    """All columns of ``docs``, ``kept`` (the bytes left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Overlapping repeats are one span. A null text is empty. Bytes are
    removed whatever characters they belong to; with ``as_text`` what is left
    is a string without the characters that lost some of their bytes. Input
    columns with these names are replaced.
    """
    results = [("kept", pa.string() if as_text else pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    kept = [c for c in docs.columns if c not in dict(results)]
    runs = repeated_windows(docs, width, doc_id, text).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    joined = docs.select(*kept).join(runs.withColumnRenamed("doc_id", "_doc"), F.col(doc_id) == F.col("_doc"), "left")

    @F.arrow_udf(f"struct<kept:{'string' if as_text else 'binary'},n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = [_without(width, t or b"", r) for t, r in zip(each(texts), each(repeats))]
        if as_text:
            rows = [(left.decode("utf-8", "ignore"), *counts) for left, *counts in rows]
        columns = zip(*rows) if rows else [()] * len(results)
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, results)], [n for n, _ in results])

    # Taken as nondeterministic, so that a filter on the result doesn't make Spark run it twice.
    left = joined.select(*kept, remove.asNondeterministic()(F.col(text).cast("binary"), F.col("_runs")).alias("_left"))
    return left.select(*kept, *[F.col("_left")[n].alias(n) for n, _ in results])


def _without(width: int, text: bytes, runs: list[dict] | None) -> tuple[bytes, int, int, int]:
    """The text without the windows of ``runs``, its length, the bytes removed and the spans they form."""
    parts, at, removed, spans = [], 0, 0, 0
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        end = last + width
        if first > at or not spans:
            parts.append(text[at:first])
            spans += 1
            at = first
        if end > at:
            removed += end - at
            at = end
    return b"".join([*parts, text[at:]]), len(text), removed, spans

