"""MinHash document fingerprints and near-duplicate links.

A text's word shingles are hashed and sent through a family of universal hash
functions; the smallest value under each is kept. Two texts agree on a value
with the probability of the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.workers import each
from stationlab.operators.components import connected_components
from stationlab.operators.sizing import broadcast_if_small, tasks_for
from stationlab.session import checkpoint_dir, freed_shuffles

SHINGLE_WORDS = 5
PERMUTATIONS = 128
SIMILARITY = 0.8
# Values per band: texts of similarity 0.8 share one of 25 bands but once in 20,000 times.
BAND_VALUES = 5
# Share of equal fingerprint values below which shingles are not compared. Texts of
# similarity 0.8 fall below it once in 10 million times, far less often than they share no band.
ALIKE_ENOUGH = 0.6
# How often one class leads each band before those still apart are compared pair by pair.
LEADER_TURNS = 2
# Classes of one band that are compared pair by pair; in a larger band, rare shingles choose the pairs.
CROWD = 50
# Shingles sent through all hash functions at a time.
_BLOCK = 1024

_COEFFICIENTS = np.random.default_rng(20240229).integers(0, 1 << 64, (2, PERMUTATIONS), dtype=np.uint64)
_FACTOR, _OFFSET = (_COEFFICIENTS[0] | np.uint64(1))[:, None], _COEFFICIENTS[1][:, None]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the word shingles of a lower-cased text, repeats included; a shorter text is one shingle."""
    tokens = (text or "").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    each = np.array(list(map(xxhash.xxh64_intdigest, tokens)), np.uint64)
    span = min(words, len(each))
    count = len(each) - span + 1
    out = np.zeros(count, np.uint64)
    for i in range(span):
        out = (out ^ each[i : i + count]) * _STEP
        out ^= out >> np.uint64(32)
    return out


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, as 16 bits; all ones without shingles."""
    lowest = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), _BLOCK):
        values = hashes[i : i + _BLOCK] * _FACTOR
        values += _OFFSET
        np.minimum(lowest, values.min(axis=1), out=lowest)
    # The smallest values share their leading bits, so the fingerprint keeps a mix of all.
    return ((lowest * _STEP) >> np.uint64(48)).astype(">u2")


def fingerprint(text: Column) -> Column:
    """The MinHash fingerprint of a text column: 128 values as 512 hexadecimal digits.

    Equal texts have equal fingerprints. Null, empty and blank texts share one.
    """

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([signature(shingle_hashes(t)).tobytes().hex() for t in each(texts)], pa.string())

    return prints(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of values on which two fingerprints agree, an estimate of the texts' Jaccard similarity."""

    @F.arrow_udf("double")
    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        values = [np.frombuffer("".join(x.to_pylist()).encode(), "S4").reshape(-1, PERMUTATIONS) for x in (left, right)]
        return pa.array((values[0] == values[1]).mean(axis=1))

    return agree(a, b)


def _sketched(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, a digest of the shingle set (null without a word), its size and the fingerprint's bytes, for every text."""
    checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("struct<content:binary,size:int,print:binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for t in each(texts):
            hashes = np.unique(shingle_hashes(t))
            found = (xxhash.xxh128_digest(hashes.tobytes()), len(hashes), signature(hashes).tobytes())
            rows.append(dict(zip(("content", "size", "print"), found if len(hashes) else (None, 0, None))))
        return pa.array(rows, pa.struct([("content", pa.binary()), ("size", pa.int32()), ("print", pa.binary())]))

    found = docs.select(F.col(doc_id).alias("id"), sketch.asNondeterministic()(F.col(text)).alias("s"))
    return found.select("id", "s.*").checkpoint()


def _bands(prints: Column) -> Column:
    """A hash of each band of a fingerprint's bytes."""
    width = 2 * BAND_VALUES
    return F.array(*[F.xxhash64(F.substring(prints, i * width + 1, width), F.lit(i)) for i in range(PERMUTATIONS // BAND_VALUES)])


def _shingles(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(shingle_hashes(t)).view(np.int64) for t in each(texts)], pa.list_(pa.int64()))

    return shingles(text)


def _sharing_rare_shingles(classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes of different groups, among them all whose shingle sets are alike.

    Each set is put in order of how many sets hold a shingle. The first one
    that two alike sets share stands early in both, since all they share follows it.
    """
    held = classes.join(sets, "id").select("id", "size", "group", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("id").orderBy("holders", "shingle")
    rest = F.col("size") - F.row_number().over(order) + 1
    placed = held.join(counts, "shingle").withColumn("rest", rest).where((F.col("holders") > 1) & (F.col("rest") >= similarity * F.col("size") - 1e-6))
    shared = similarity / (1 + similarity)
    src = placed.select("shingle", F.col("id").alias("src"), F.col("size").alias("m"), "group", F.col("rest").alias("left"))
    dst = placed.select("shingle", F.col("id").alias("dst"), F.col("size").alias("n"), F.col("group").alias("other"), F.col("rest").alias("right"))
    near = (src["shingle"] == dst["shingle"]) & (F.col("group") != F.col("other")) & (F.col("m") <= F.col("n"))
    enough = F.least("left", "right") >= shared * (F.col("m") + F.col("n")) - 1e-6
    return src.where(F.col("left") >= 2 * shared * F.col("m") - 1e-6).join(dst, near & enough).select("src", "m", "dst", "n")


def near_duplicate_links(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Verified links (``src``, ``dst``, ``similarity``) that connect texts with different shingle sets.

    Texts with equal sets are one class, named by its smallest id. Classes
    that share a band are candidates. First one class of each band is compared
    with all others there, which joins large groups of near copies without
    comparing every pair. Then every two classes of a band that are still
    apart are compared too, but in crowded bands only if they share one of
    their rarest shingles, as all alike sets do. So the links join just those texts that
    all links would join, but not every linked pair is among them.
    Texts without a word are left out.
    """
    with freed_shuffles(docs.sparkSession):
        return _links(_sketched(docs, doc_id, text), docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), similarity)


def _links(sketched: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    classes = sketched.where("content is not null").groupBy("content", "size").agg(F.min("id").alias("id"), F.first("print").alias("print"))
    banded = classes.select("id", "size", F.explode(_bands(F.col("print"))).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # The text that a large group was copied from agrees with most of the group, so it has the most company.
    company = F.sum("n").over(Window.partitionBy("id"))
    members = banded.join(shared, "band").select("band", "id", "size", company.alias("company")).checkpoint()
    # Every task of a checkpoint writes a file; pairs are small, so few tasks write them.
    tasks = tasks_for(members)
    # Only texts that share a band are looked at again.
    wanted = broadcast_if_small(members.select("id").distinct())
    sets = texts.join(wanted, "id", "left_semi").select("id", _shingles(F.col("text")).alias("shingles")).checkpoint()
    prints = sketched.join(wanted, "id", "left_semi").select("id", "print").checkpoint()
    least_alike = ALIKE_ENOUGH / SIMILARITY * similarity
    compared = None

    def linked(pairs: DataFrame) -> DataFrame:
        nonlocal compared
        # Sets of very different size cannot be alike.
        sized = pairs.where(F.least("m", "n") >= similarity * F.greatest("m", "n"))
        new = sized.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        if compared is not None:
            new = new.join(compared, ["src", "dst"], "left_anti")
        new = new.repartition(tasks).checkpoint()
        compared = new if compared is None else compared.unionByName(new)
        # Fingerprints are a small part of the size of shingle sets, so they travel first.
        alike = (
            new.join(prints.select(F.col("id").alias("src"), F.hex("print").alias("a")), "src")
            .join(prints.select(F.col("id").alias("dst"), F.hex("print").alias("b")), "dst")
            .where(likeness(F.col("a"), F.col("b")) >= least_alike).select("src", "dst").repartition(tasks).checkpoint()
        )
        both = F.size(F.array_intersect("a", "b"))
        return (
            alike.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
            .select("src", "dst", (both / (F.size("a") + F.size("b") - both)).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .repartition(tasks).checkpoint()
        )

    found, placed = None, members.withColumn("group", F.col("id"))
    for turn in range(LEADER_TURNS + 1):
        apart = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("band")
        mixed = placed.join(apart, "band", "left_semi")
        one, rare = mixed, None
        if turn == LEADER_TURNS:
            crowded = mixed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("band")
            rare = _sharing_rare_shingles(mixed.join(crowded, "band", "left_semi").select("id", "size", "group").distinct(), sets, similarity)
            one = mixed = mixed.join(crowded, "band", "left_anti")
        else:
            # At first the text with the most company leads all its bands, which joins what was copied from it
            # and saves comparisons; then each band has its own leader, so that texts unlike the first hang together too.
            rank = F.xxhash64("id", "band", F.lit(turn)) if turn else -F.col("company")
            first = F.min(F.struct(rank.alias("order"), "id", "size", "group"))
            one = mixed.groupBy("band").agg(first.alias("leader")).select("band", "leader.*")
        src = one.select("band", F.col("id").alias("src"), F.col("size").alias("m"), "group")
        dst = mixed.select("band", F.col("id").alias("dst"), F.col("size").alias("n"), F.col("group").alias("other"))
        pairs = src.join(dst, "band").where("group != other" if turn < LEADER_TURNS else "group < other")
        links = linked(pairs if rare is None else pairs.select("src", "m", "dst", "n").unionByName(rare))
        found = links if found is None else found.unionByName(links)
        if turn < LEADER_TURNS:
            groups = connected_components(found).select(F.col("node").alias("id"), "component")
            placed = members.join(groups, "id", "left").select("band", "id", "size", "company", F.coalesce("component", "id").alias("group")).checkpoint()
    return found


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``node``, ``class`` and ``component`` of every text, copies and texts without a duplicate included.

    ``class`` is the smallest id with the same shingles and ``component`` the
    smallest id that near duplicates lead to. A text without a word stands alone.
    """
    with freed_shuffles(docs.sparkSession):
        sketched = _sketched(docs, doc_id, text)
        links = _links(sketched, docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), similarity)
        components = connected_components(links).withColumnRenamed("node", "class")
    worded = sketched.where("content is not null").select("id", "content")
    classes = worded.groupBy("content").agg(F.min("id").alias("class")).join(components, "class", "left")
    found = worded.join(classes, "content").select(F.col("id").alias("node"), "class", F.coalesce("component", "class").alias("component"))
    alone = sketched.where("content is null").select(F.col("id").alias("node"), F.col("id").alias("class"), F.col("id").alias("component"))
    return found.unionByName(alone)
