"""SimHash near-duplicate detection with Golay-code keys.

A document's fingerprint is 64 majority votes over the hashes of its word
shingles. Two fingerprints within two bits agree on one of three segments,
and differ by at most one bit on the next. The (23, 12) Golay code gives each
23-bit segment a few nearby codewords such that segments one bit apart share
one, so an exact segment with a codeword of the next is a key under which
all linked fingerprints meet. Fingerprints that meet another one there are
verified exactly: two are within two bits if some 64-bit value is within one
bit of both, which needs no comparison of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.lookups import attach
from stationlab.llm.workers import each
from stationlab.operators.components import connected_components
from stationlab.session import checkpoint_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
# Shingles whose bits are counted at a time.
_BLOCK = 8192

GOLAY_BITS = 23
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
_GENERATOR = 0b110001110101
# First bits of the three segments; the last has 18 bits and is padded with zeros.
_SEGMENTS = (0, 23, 46)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it is null or has no word.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if
    it is set in more than half of the shingle hashes, repeats included; a
    text of fewer words is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(joined[a : b - 1], seed) for a, b in zip(starts, ends[min(words, len(tokens)) - 1 :])], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (_GENERATOR << (bit - 11))
    return rest


def _error_table() -> np.ndarray:
    """The one error of at most three bits for each of the 2048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(GOLAY_BITS), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_syndrome(errors)] = errors
    return table


_ERRORS = _error_table()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each 23-bit word."""
    return (words ^ _ERRORS[_syndrome(words)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints within two bits of each other share at least one key."""
    values = prints.astype(np.uint64)
    parts = [((values >> np.uint64(s)) & np.uint64((1 << GOLAY_BITS) - 1)).astype(np.int64) for s in _SEGMENTS]
    flips = np.array([0, *(1 << b for b in range(GOLAY_BITS))])
    rows, keys = [], []
    for i, exact in enumerate(parts):
        near = np.sort(nearest_codeword((parts[(i + 1) % 3][:, None] ^ flips).ravel()).reshape(-1, len(flips)), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 35) | (exact[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = golay_keys(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(prints[rows]), pa.array(keys)], names=["fingerprint", "key"])


def links(prints: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint`` values within two bits.

    Values that share a neighbour at one bit are linked to the smallest of
    them, at most 65, so the links grow with the values and not with pairs.
    """
    keyed = prints.select("fingerprint").mapInArrow(_keyed, "fingerprint long, key long")
    met = keyed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b")
    near = keyed.join(met.select("key"), "key", "left_semi").select("fingerprint").distinct()
    ball = F.expr("concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))")
    meeting = near.select("fingerprint", F.explode(ball).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    groups = meeting.groupBy("point").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return groups.select(F.array_min("all").alias("src"), F.explode("all").alias("dst")).where("src != dst").distinct()


def with_fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t) for t in each(texts)], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), prints(F.col(text)).alias("fingerprint"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest id reachable over links. Null, empty
    and blank texts share fingerprint 0. Work and links grow with distinct
    fingerprints, however many copies there are.
    """
    checkpoint_dir(docs.sparkSession)
    marked = with_fingerprint(docs, doc_id, text).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    parts = connected_components(links(prints)).select(F.col("node").alias("fingerprint"), "component")
    rooted = prints.join(parts, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    lookup = rooted.join(smallest, "root").select("fingerprint", "copies", "component_id").checkpoint()
    return attach(marked, lookup, "fingerprint", "doc_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id. Ids must be unique."""
    kept = near_duplicate_groups(docs, doc_id, text).where("doc_id = component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(kept, doc_id, "left_semi").select(*docs.columns)
