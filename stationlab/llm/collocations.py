"""Collocations: phrases whose words stand together more often than chance explains, per language.

Texts are parsed into chunks that begin and end where a window of words hashes
to a trigger, so that equal passages give equal chunks wherever they stand.
The distinct chunks form a dictionary with their number of copies, and all
counting runs over the dictionary. Neighbouring chunks overlap by the window,
one word less than the longest phrase, and a phrase belongs to the chunk that
holds it before its last window: each occurrence is counted once.

A phrase can only be frequent if its parts are. Phrases are therefore counted
by a short hash first, longer ones only where their parts may be frequent, and
a bitmap of fixed size remembers which may. Only those are then counted word
for word: the bitmap may admit too many phrases, never too few.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.workers import each
from stationlab.operators.sizing import broadcast_if_small
from stationlab.session import checkpoint_dir, freed_shuffles, work_dir

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Words that neighbouring chunks share.
OVERLAP = MAX_WORDS - 1
# Average number of words from trigger to trigger.
SPACING = 128
# Numbers that phrases are hashed to, and bits of the map of those that may be frequent (8 MB).
PLACES = 1 << 40
ADMITTED = 1 << 26
# Bytes of text that a worker looks at together, beyond one text.
BLOCK_BYTES = 1 << 21

_FACTOR = 1_000_003
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)
# Stands between pieces of text that no phrase crosses; it is itself a separator, so no word equals it.
_BREAK = b"."
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _SEPARATORS, b"abcdefghijklmnopqrstuvwxyz " + _BREAK * len(_SEPARATORS)
)

_CHUNK = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("last", pa.bool_()), ("words", pa.int64()), ("copies", pa.int64())])
_PLACE = pa.schema([("place", pa.int64()), ("copies", pa.int64())])
_PHRASE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("copies", pa.int64())])


def normal_text(text: bytes) -> bytes:
    """Lower-cased words of a UTF-8 text between single spaces, with a break wherever pieces of text end."""
    return b" ".join(text.translate(_NORMAL).replace(b"..", _BREAK).replace(_BREAK, b" . ").split())


class _Words:
    """Where the words of a normal text start and end, which are no breaks, and a hash of each."""

    def __init__(self, text: bytes):
        self.text = text
        codes = np.frombuffer(text + bytes(8), np.uint8)
        self.ends = np.append(np.flatnonzero(codes[: len(text)] == 32), len(text))
        self.starts = np.append(0, self.ends[:-1] + 1)
        length = self.ends - self.starts
        self.fit = (length != 1) | (codes[self.starts] != _BREAK[0])
        # Long words are told apart by their length and both ends; equal hashes only admit a few phrases more.
        unused = (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
        head, tail = (codes[at[:, None] + np.arange(8)].view("<u8")[:, 0] << unused for at in (self.starts, np.maximum(self.starts, self.ends - 8)))
        mixed = (head ^ (head >> np.uint64(29))) * _MIX[0] + (tail ^ (tail >> np.uint64(31))) * _MIX[1] + length.astype(np.uint64) * _MIX[2]
        self.hashes = ((mixed ^ (mixed >> np.uint64(32))) * _MIX[0] >> np.uint64(24)).astype(np.int64)

    def places(self, size: int) -> np.ndarray:
        """One number for each run of ``size`` words, below ``PLACES``."""
        count = max(len(self.starts) - size + 1, 0)
        place = np.zeros(count, np.int64)
        for i in range(size):
            place = (place * _FACTOR + self.hashes[i : i + count]) % PLACES
        return place


def chunks(text: bytes) -> Iterator[tuple[bytes, bool, int]]:
    """Overlapping chunks of a normal text, whether they are its last, and how many words they count."""
    words = _Words(text)
    before = np.append(0, np.cumsum(words.fit))
    triggers = np.flatnonzero(words.places(OVERLAP) % SPACING == 0)
    bounds = [0, *triggers[triggers > 0].tolist()]
    for start, end in zip(bounds, bounds[1:]):
        yield text[words.starts[start] : words.ends[end + OVERLAP - 1]], False, int(before[end] - before[start])
    yield text[words.starts[bounds[-1]] :], True, int(before[-1] - before[bounds[-1]])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(rows: list[tuple[str, bytes, bool, int]]) -> list[pa.RecordBatch]:
        return _summed([pa.array(c, t) for c, t in zip((*zip(*rows), [1] * len(rows)), _CHUNK.types)], _CHUNK)

    for batch in batches:
        rows, held = [], 0
        for lang, text in zip(each(batch["lang"]), each(batch["text"])):
            normal = normal_text(text or b"")
            if normal:
                # Deflated, since the dictionary is as large as the texts; equal chunks stay equal.
                rows += [(lang, zlib.compress(chunk, 1), *counts) for chunk, *counts in chunks(normal)]
                held += len(normal)
            if held > BLOCK_BYTES:
                yield from counted(rows)
                rows, held = [], 0
        if rows:
            yield from counted(rows)


def parse(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The dictionary of distinct chunks per language: ``chunk`` (deflated), ``last``, ``words`` (those it counts) and ``copies``."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    found = texts.mapInArrow(_parsed, "lang string, chunk binary, last boolean, words long, copies long")
    return found.groupBy("lang", "chunk", "last", "words").agg(F.sum("copies").alias("copies"))


class _Block(_Words):
    """Several chunks in a row, with what is needed to find their phrases."""

    def __init__(self, rows: list[tuple[str, bytes, bool, int]]):
        langs, chunks, last, copies = zip(*rows)
        super().__init__(b" ".join(chunks))
        self.langs, self.copies = pa.array(langs, pa.string()), np.array(copies, np.int64)
        chunk_ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1) - 1
        after = np.searchsorted(self.ends, chunk_ends) + 1
        self.chunk = np.repeat(np.arange(len(chunks)), np.diff(after, prepend=0))
        self.left = after[self.chunk] - np.arange(len(self.chunk))
        self.own = self.left > np.where(last, 0, OVERLAP)[self.chunk]

    def at(self, size: int, part: int, admitted: np.ndarray) -> np.ndarray:
        """Where the phrases of ``size`` words start that the chunks count and whose runs of ``part`` words are all admitted."""
        count = max(len(self.starts) - size + 1, 0)
        chosen = self.own[:count] & (self.left[:count] >= size)
        for i in range(size):
            chosen &= self.fit[i : i + count]
        if part:
            place = self.places(part) % ADMITTED
            good = (admitted[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            for i in range(size - part + 1):
                chosen &= good[i : i + count]
        return np.flatnonzero(chosen)

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        return pa.array([self.text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + size - 1].tolist())], pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        rows, held = [], 0
        for lang, chunk, last, copies in zip(*(each(batch[c]) for c in ("lang", "chunk", "last", "copies"))):
            rows.append((lang, zlib.decompress(chunk), last, copies))
            held += len(rows[-1][1])
            if held > BLOCK_BYTES:
                yield _Block(rows)
                rows, held = [], 0
        if rows:
            yield _Block(rows)


def _summed(columns: list[pa.Array], schema: pa.Schema) -> list[pa.RecordBatch]:
    """Rows that are equal but for their copies, the last column, as one."""
    keys = schema.names[:-1]
    return pa.table(columns, schema.names).group_by(keys).aggregate([("copies", "sum")]).rename_columns(schema.names).cast(schema).to_batches()


def _admit(dictionary: DataFrame, sizes: Sequence[int], part: int, admitted: np.ndarray, min_count: int) -> np.ndarray:
    """``admitted`` with the bits of all phrases of ``sizes`` words that may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for size in sizes:
                at = block.at(size, part, admitted)
                yield from _summed([pa.array(block.places(size)[at]), pa.array(block.copies[block.chunk[at]])], _PLACE)

    places = dictionary.mapInArrow(count, "place long, copies long").groupBy("place").agg(F.sum("copies").alias("copies")).where(F.col("copies") >= min_count)
    bit = F.col("place") % ADMITTED + 1
    maps = places.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    admitted = admitted.copy()
    for block, bits in maps.collect():
        admitted[(block - 1) * len(bits) : block * len(bits)] |= np.frombuffer(bits, np.uint8)
    return admitted


def frequent_phrases(dictionary: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to 5 words that occur ``min_count`` times."""
    admitted = np.zeros(ADMITTED // 8, np.uint8)
    for sizes, part in (([1], 0), ([2], 1), (range(3, MAX_WORDS + 1), 2)):
        admitted = _admit(dictionary, sizes, part, admitted, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for size in range(1, MAX_WORDS + 1):
                at = block.at(size, size, admitted)
                chunk = pa.array(block.chunk[at])
                yield from _summed([block.langs.take(chunk), block.phrases(at, size), pa.array(block.copies).take(chunk)], _PHRASE)

    found = dictionary.mapInArrow(count, "lang string, phrase string, copies long")
    return found.groupBy("lang", "phrase").agg(F.sum("copies").alias("count")).where(F.col("count") >= min_count)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are runs without space or tab, A-Z lower-cased; phrases of 2 to 5
    words that occur ``min_count`` times (``a``) within pieces of text between
    punctuation marks and line ends are candidates. Cut in two parts that
    occur ``l`` and ``r`` times among ``n`` words, a phrase scores the floor of
    1000 * a * n / (l * r); its weakest cut counts, the first of equal ones.
    A candidate that only ever occurs inside a longer one is left out.

    Null and empty texts have no words, a null language is ``und``, repeated
    rows count each time, and equal scores go by ``a``, then by phrase. Without
    a frequent phrase the result is empty. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = work_dir(spark, "chunks")
    with freed_shuffles(spark):
        parse(docs, text, lang).write.parquet(path)
        dictionary = spark.read.parquet(path)
        counts = frequent_phrases(dictionary.select("lang", "chunk", "last", "copies"), min_count).checkpoint()
    total = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("copies")).alias("n"))
    candidates = counts.where(F.contains("phrase", F.lit(" ")))
    scored = _scored(candidates, counts, broadcast_if_small(total))

    # Within a longer phrase that is as frequent, so is every phrase in between: one word more decides.
    parts = F.split("phrase", " ")
    within = candidates.where(F.size(parts) > 2).select("lang", F.explode(F.array(_join(F.slice(parts, 1, F.size(parts) - 1)), _join(F.slice(parts, 2, F.size(parts))))).alias("phrase"), F.col("count").alias("a"))
    return _ranked(scored.join(within, ["lang", "phrase", "a"], "left_anti"), top)


def _join(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(candidates: DataFrame, counts: DataFrame, total: DataFrame) -> DataFrame:
    """Candidates with the counts and the score of their weakest cut."""
    parts = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), parts.alias("parts"), F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"))
    halves = cuts.select("lang", "phrase", "a", "k", _join(F.expr("slice(parts, 1, k)")).alias("first"), _join(F.expr("slice(parts, k + 1, size(parts))")).alias("rest"))
    sized = (
        halves.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
        .join(total, "lang")
    )
    # Decimal numbers, since the products pass 64 bits.
    wide = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "n", "l", "r")}
    exact = sized.withColumn("over", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)")).withColumn("under", wide["l"] * wide["r"])
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    return exact.groupBy("lang", "phrase", "a", "n").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language; those of every share of a language first, so that no task sorts them all."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    first = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
