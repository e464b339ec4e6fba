"""Dropping lines that an earlier document has.

Hashes of all lines are range-partitioned and sorted by hash, document and
position, so that a line that very many documents share may stretch over
several partitions. One pass over each partition streams the first document of
every line past the later ones. What comes back per document is a compressed
bitmap of the lines to keep, never the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.workers import each
from stationlab.session import checkpoint_dir

# Shorter lines always stay.
MIN_CHARS = 10
# Lines that a worker holds at a time, beyond one document.
BLOCK_LINES = 100_000
_BLANK = b" \t\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_KEY = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("key", pa.binary()), ("line", pa.int32())])


def line_key(line: bytes) -> bytes | None:
    """What makes two lines equal, as a 128-bit hash: the line without outer blanks, A-Z lower-cased. None for short lines."""
    bare = line.strip(_BLANK)
    if len(bare) < MIN_CHARS or len(bare) < 4 * MIN_CHARS and len(bare.decode(errors="replace")) < MIN_CHARS:
        return None
    return xxhash.xxh128_digest(bare.translate(_LOWER))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for id, version, text in zip(*(each(batch[c]) for c in ("id", "version", "text"))):
            rows += [(id, version, key, i) for i, line in enumerate(text.split(b"\n")) if (key := line_key(line))]
            if len(rows) > BLOCK_LINES:
                yield _batch(rows)
                rows = []
        yield _batch(rows)


def _batch(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, _KEY.types)], _KEY.names)


def _later(first_seen: dict[int, tuple[bytes | None, int]]):
    """Streams sorted lines and lets those pass that an earlier document has.

    ``first_seen`` holds, for every partition, the last line before it and
    that line's first document.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            if last is None:
                last, first = first_seen[batch["part"][0].as_py()]
            ids, keys = batch["id"].to_numpy(), batch["key"]
            halves = np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)
            starts = np.flatnonzero(np.append(True, (halves[1:] != halves[:-1]).any(axis=1)))
            firsts = ids[starts]
            if keys[0].as_py() == last:
                firsts = np.append(first, firsts[1:])
            earlier = np.repeat(firsts, np.diff(starts, append=len(ids))) != ids
            last, first = keys[-1].as_py(), firsts[-1]
            yield batch.select(["id", "version", "line"]).filter(pa.array(earlier))

    return stream


def _bitmap(dropped: Column) -> Column:
    @F.arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        out = []
        for lines in each(rows):
            keep = np.ones(8 * (max(lines) // 8 + 1), bool)
            keep[lines] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return pack(dropped)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that lose lines: ``id``, ``version`` (a hash of the text), ``n_dropped`` and ``keep``.

    ``keep`` is a compressed bitmap with a bit for each line, 1 if it stays;
    lines beyond its end stay too.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))
    keys = texts.where("id is not null and text is not null").mapInArrow(_keys, "id long, version long, key binary, line int").checkpoint()
    order = ["key", "id", "version", "line"]
    ranged = keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per partition: its last line, and the first document there that has it.
    ends = ranged.groupBy("part").agg(F.max(F.struct("key", (-F.col("id")).alias("id"))).alias("end")).select("part", "end.*").orderBy("part").collect()
    first_seen, last = {}, (None, 0)
    for part, key, id in ends:
        first_seen[part] = last
        if key != last[0]:
            last = (key, -id)
    dropped = ranged.mapInArrow(_later(first_seen), "id long, version long, line int")
    per_document = dropped.groupBy("id", "version").agg(F.collect_set("line").alias("lines"))
    return per_document.select("id", "version", F.size("lines").cast("long").alias("n_dropped"), _bitmap(F.col("lines")).alias("keep"))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that a bitmap keeps; null where either is."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for value, bitmap in zip(each(texts), each(bitmaps)):
            if value is None or bitmap is None:
                out.append(None)
                continue
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
            lines = value.split("\n")
            bits += [1] * (len(lines) - len(bits))
            out.append("\n".join([line for line, bit in zip(lines, bits) if bit]))
        return pa.array(out, pa.string())

    return kept(text, keep)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``n_lines``, ``n_dropped`` and ``kept``, the text without lines that an earlier document has.

    Lines are equal if they differ only in outer blanks and in the case of
    A-Z. A line of at least 10 characters that several documents have stays
    only in the one with the smallest id, there as often as it stands. A null
    or empty text is one empty line. Repeated rows are one document and come
    out alike, a row without an id keeps all its lines, and input columns named
    like the results are replaced.
    """
    found = repeated_lines(docs, doc_id, text).select(F.struct("id", "version").alias("_row"), F.struct("n_dropped", "keep").alias("_cut"))
    whole = F.coalesce(F.col(text), F.lit(""))
    # Only texts that lose lines go through Python.
    kept = kept_lines(F.when(F.col("_cut").isNotNull(), F.col(text)), F.col("_cut.keep"))
    return (
        docs.withColumn("_row", F.struct(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version")))
        .join(found, "_row", "left")
        .select(
            *[c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")],
            F.size(F.split(whole, "\n")).cast("long").alias("n_lines"),
            F.coalesce("_cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
            F.coalesce(kept, whole).alias("kept"),
        )
    )
