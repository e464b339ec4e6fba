"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. It returns documents with the same columns;
the last one returns the place of every document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import language, packing, repeats, secret_scan, simhash
from stationlab.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER, tokenizer_file
from stationlab.session import work_dir
from stationlab.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, such as empty ones and rows of digits; fill in missing labels where any are known."""
    lettered, names = _set_aside(docs.where(F.col("text").rlike(r"\p{L}")), "lang_pred", "lang_score")
    found = language.identify(lettered, language.language_samples(docs))
    learned = F.when(F.col("lang_score") > 0, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", learned)).select(*names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    own, names = _set_aside(docs, "kept", "n_bytes", "n_removed", "n_spans")
    left = repeats.cut_repeats(own, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _with_text(left.withColumn("text", text), docs).where((F.col("n_removed") == 0) | (F.col("text") != "")).select(*names)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark."""
    return _with_text(secret_scan.redact_secrets(docs), docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in sequences of 4096 tokens."""
    pieces = packing.tokenized_pieces(docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length"), SEQUENCE_TOKENS)


def _set_aside(docs: DataFrame, *results: str) -> tuple[DataFrame, list[Column]]:
    """Documents whose columns don't clash with an operator's results, and what to select to have them back as they were."""
    aside = {c: f"documents' {c}" for c in results if c in docs.columns}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where documents have it, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
