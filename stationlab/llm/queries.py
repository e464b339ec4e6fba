"""The operators applied to the tables of a folder, one function per query.

Each takes the session and a folder holding ``documents``, ``pages`` and
``embeddings`` as Parquet, and returns one row per document, page or match.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import collocations, language, licenses, lines, neighbours, packing, repeats, secret_scan, simhash, subwords, vector_codes, warc
from stationlab.llm.lookups import attach
from stationlab.session import checkpoint_dir, work_dir
from stationlab.sources.tables import read_table

SEQUENCE_TOKENS = 4096
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the three fixed patterns, their digest, and all spans.

    Spans are written kind:start:end in code points, ordered by start and
    joined by commas; ``base_sha256`` digests those of the fixed patterns.
    """
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.NAMED)
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens.

    One row per piece: where it starts in its document, its length, the
    CRC-32 of its token ids, its sequence and its offset there.
    """
    docs = read_table(spark, root, "documents")
    pieces = packing.tokenized_pieces(docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives under the session's shared folder and list the records read back."""
    records = warc.archive_pages(spark, read_table(spark, root, "pages"), work_dir(spark, "warc"))
    return records.select(
        warc.page_of(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document's three-word shingles, and the smallest id linked to it within two bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, told by a checksum of their id, is held out:
    their labels are never read, so they measure the accuracy.
    """
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    samples = language.language_samples(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), samples)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    short names alone, ``labels`` and ``score`` (the closest match, 0 without
    one) also passages of license texts.
    """
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    base = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(base, lambda m: m["start"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["likeness"])), F.lit(0.0)).alias("score"),
    )


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very text."""
    model = tokenizer_file(PIECE_MODEL)
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", subwords.segment(F.col("text"), F.col("doc_id"), model).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_pieces"), "found.lossless", "found.ids")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), "vec_id % 20 = 0", 20)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that an earlier one has."""
    left = repeats.cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one has."""
    left = lines.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every vector, its error and that of all vectors with the same label.

    ``codebooks_sha256`` digests the codebooks behind the codes: all integers
    in order, joined by commas.
    """
    vectors = read_table(spark, root, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    checkpoint_dir(spark)
    # A null label is a label of its own.
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = vectors.where(vector_codes.usable(F.col("embedding"))).select("vec_id", label.alias("label"), vector_codes.encode(F.col("embedding"), books).alias("found"))
    coded = coded.select("vec_id", "label", "found.*").checkpoint()
    errors = coded.groupBy("label").agg(F.count(F.lit(1)).alias("copies"), F.sum("error").alias("label_error")).checkpoint()
    return attach(coded, errors, "label", "vec_id").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(read_table(spark, root, "documents"))
