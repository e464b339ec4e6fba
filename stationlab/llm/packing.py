"""Packing tokenized documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
its smallest piece then makes way for two waiting pieces that fill the gap
more tightly, if there are such. Documents are cut only when they are longer
than a whole sequence.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.llm.workers import held

# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
# ASCII punctuation but the apostrophe, Latin letters and digits; the parts a
# word of these is cut into.
_PUNCTUATION, _LETTERS = r"!-&(-/:-@\[-`{-~", "a-zß-öø-ɏ"
_SIMPLE = re.compile(f"[{_PUNCTUATION}{_LETTERS}0-9]+")
_PARTS = re.compile(f"[{_LETTERS}]+|[0-9]|[{_PUNCTUATION}]+")
# Byte-level vocabularies write a byte that is no printable Latin-1 character
# as one from U+0100 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_UNITS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer:
    """Token ids of texts under a byte-level tokenizer that lower-cases, drops white space and never joins words.

    Each distinct word is encoded once; ids come as little-endian unsigned
    32-bit integers. Words of Latin letters, digits and punctuation are cut
    where the tokenizer cuts them and go straight to its vocabulary model;
    all others, those with an apostrophe among them, take the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, word: str) -> bytes:
        known, lower = self.known, word.lower()
        if not _SIMPLE.fullmatch(lower) or "<|" in word:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        out = []
        for part in _PARTS.findall(lower):
            ids = known.get(part)
            if ids is None:
                units = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_UNITS)
                ids = known[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(units)])
            out.append(ids)
        return b"".join(out)

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known[""] = b""
        out = []
        for text in texts:
            # Other white space stays in the words and is left to the tokenizer.
            words = text.replace("\n", " ").split(" ")
            ids = list(map(known.get, words))
            if None in ids:
                for i, found in enumerate(ids):
                    if found is None:
                        word = words[i]
                        ids[i] = known[word] = self._encode(word)
            out.append(b"".join(ids))
        return out


PIECES = "piece int, start long, length long, ids binary"


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length`` and its ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor has.
    ``end_id`` closes each document; a null or empty text consists of it
    alone. Documents over ``capacity`` tokens are cut into full pieces and a
    rest. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    key = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("doc_id", key), *T._parse_datatype_string(PIECES).fields])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(WordTokenizer, tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, raw in enumerate(encoder.ids([t or "" for t in part.column(1).to_pylist()])):
                    raw += end
                    for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                        chunk = raw[start : start + 4 * capacity]
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        lengths.append(len(chunk) // 4)
                        ids.append(chunk)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def _largest(mask: int, limit: int) -> int:
    """The largest length up to ``limit`` whose bit is set, or 0."""
    return (mask & ((1 << (limit + 1)) - 1)).bit_length() - 1 if limit > 0 else 0


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: sequences are numbered from 0 and have no gaps.

    Only the number of pieces of each length matters, so equal lengths are
    handed out in input order and the result is the same on every run.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).tolist()
    mask = 1 | sum(1 << n for n, c in enumerate(counts) if c and n)
    places: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequence = 0

    def take(n: int) -> None:
        nonlocal mask
        counts[n] -= 1
        if not counts[n]:
            mask ^= 1 << n

    while mask > 1:
        chosen, gap = [], capacity
        while n := max(_largest(mask, gap), 0):
            chosen.append(n)
            take(n)
            gap -= n
        if gap and mask > 1:
            smallest = chosen[-1]
            room = gap + smallest
            best = (smallest, 0, 0)
            a = _largest(mask, room - 1)
            while a > 0 and 2 * a > best[0] and best[0] < room:
                b = _largest(mask, min(a, room - a))
                if b == a and counts[a] < 2:
                    b = _largest(mask, a - 1)
                if b > 0 and a + b > best[0]:
                    best = (a + b, a, b)
                a = _largest(mask, a - 1)
            if best[1]:
                chosen[-1:] = best[1:]
                take(best[1])
                take(best[2])
                counts[smallest] += 1
                mask |= 1 << smallest
        offset = 0
        for n in chosen:
            places[n].append((sequence, offset))
            offset += n
        sequence += 1
    out = np.zeros((len(lengths), 2), np.int64)
    order = np.argsort(lengths, kind="stable")
    if len(lengths):
        out[order] = np.array([p for n in sorted(places) for p in places[n]])
    return out[:, 0], out[:, 1]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its place: all columns of ``pieces``, ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    Pieces are dealt by a hash of document and piece into groups that
    adaptive execution sizes by bytes, and each group is packed on its own;
    all but its last sequences are as full as in one global packing. Drop
    wide columns first, so that a group holds many pieces.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_two_fit(table["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 36
        table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=50_000)

    return pieces.repartition("doc_id", "piece").mapInArrow(place, schema)
