"""License detection by diagonal voting, in DataFrame operations alone.

Every pair and every eight neighbouring words of a document are hashed. Pairs
are joined with their positions in license phrases, eights with theirs in whole
license texts. A copy puts its votes on one diagonal, the document position
less the position in the phrase or text. Neighbouring diagonals, as inserted or
dropped words leave them, are merged, and the words are then compared.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Short names that must stand word for word.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Sentences of licenses and their usual notices, found with small changes too.
PASSAGES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
# Whole license texts, <label>.txt or <label>-<version>.txt.
TEXTS = Path(__file__).parent / "license_texts"
# Words hashed together to find parts of whole texts, and the words in a row that make a quotation.
GRAM = 8
QUOTED_WORDS = 20
# Share of a passage's words that must stand at their place, and the words a
# diagonal may shift within one copy.
MIN_LIKENESS = 0.7
SHIFT = 3
# Words of a document whose pairs are hashed together, and words seen on either
# side of them; phrases must be shorter.
WINDOW = 256
CONTEXT = 64
# Pairs of these words are too common to vote.
COMMON = frozenset("a and any are as by except for in is it may not of or that the this to under with you".split())

# Number of the pseudo-phrase whose pair, two empty words, ends every document;
# its position is the number of words.
_COUNT = -1

# What lies between words: ASCII characters that are neither letter nor digit.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Phrase:
    words: tuple[str, ...]
    label: str
    exact: bool

    def votes(self) -> list[int]:
        """Positions of the word pairs that vote."""
        pairs = range(len(self.words) - 1)
        return [i for i in pairs if self.exact or not COMMON.issuperset(self.words[i : i + 2])]


PHRASES = tuple(
    Phrase(tuple(text.split()), label, exact) for group, exact in ((NAMES, True), (PASSAGES, False)) for text, label in group.items()
)


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


_VOTERS = "phrase int, at int, lead int, needed double, phrase_words array<string>, label string, exact boolean"


def phrase_pairs(spark: SparkSession, phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """One row per voting word pair of each phrase, and one for the end mark; its size is that of the phrase list.

    ``needed`` is the least number of votes, and ``lead`` how many words
    before the pair ``phrase_words`` begin.
    """
    rows = []
    for n, p in enumerate(phrases):
        votes = p.votes()
        needed = float(len(votes)) if p.exact else MIN_LIKENESS * len(votes) / 2
        rows += [(n, i, i, needed, list(p.words), p.label, p.exact, *p.words[i : i + 2]) for i in votes]
    rows.append((_COUNT, 0, 0, 1.0, [], "", True, "", ""))
    return spark.createDataFrame(rows, f"{_VOTERS}, a string, b string").withColumn("pair", _pair(F.col("a"), F.col("b"))).drop("a", "b")


@cache
def text_grams(folder: Path = TEXTS) -> tuple[tuple[int, int, tuple[str, ...], str], ...]:
    """(text, position, words, label) of every ``GRAM`` words in a row of the license texts, but for those of several labels."""
    grams, labels = [], defaultdict(set)
    for n, path in enumerate(sorted(folder.glob("*.txt"))):
        words, label = [w for w in re.split(_BETWEEN, path.read_text().lower()) if w], path.stem.partition("-")[0]
        for at in range(len(words) - GRAM + 1):
            gram = tuple(words[at : at + GRAM])
            grams.append((n, at, gram, label))
            labels[gram].add(label)
    return tuple(g for g in grams if len(labels[g[2]]) == 1)


def quoted_grams(spark: SparkSession) -> DataFrame:
    """The rows of ``text_grams`` as voters like those of ``phrase_pairs``; texts are numbered from -2 downwards."""
    rows = [(-2 - n, at, 0, float(QUOTED_WORDS - GRAM + 1), list(words), label, False) for n, at, words, label in text_grams()]
    hashes = [_pair(F.col("phrase_words")[i], F.col("phrase_words")[i + 1]) for i in range(0, GRAM, 2)]
    while len(hashes) > 1:
        hashes = [_pair(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)]
    return spark.createDataFrame(rows, _VOTERS).withColumn("pair", hashes[0])


def document_words(text: Column) -> Column:
    """The lower-cased words of a text, runs of letters and digits of any script; an empty array if it has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: tuple[Phrase, ...] = PHRASES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``matches``.

    A match has ``label``, ``exact`` (one of the short names), ``start`` (its
    first word, from 0) and ``likeness`` (share of the phrase's words found
    in its span, 1 for names). At least ``QUOTED_WORDS`` words in a row from
    any part of a whole license text are a match with likeness 1; words that
    texts of several labels share tell nothing and are not counted. Passages
    inside a quotation are matches of their own unless they begin where it does. Null and empty texts have no words and no
    match. Document ids must be unique.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), document_words(F.col(text)).alias("words"))
    # Each word is joined with only the words around it, so that time grows with a text's length and no faster.
    count = F.size("words")
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(WINDOW)),
        lambda i: F.struct(i.alias("first"), F.greatest(i - CONTEXT, F.lit(0)).alias("base"), F.slice("words", F.greatest(i - CONTEXT, F.lit(0)) + 1, WINDOW + 2 * CONTEXT).alias("near"),
                           (i + WINDOW >= count).alias("last")),
    )
    own = F.slice("near", F.col("first") - F.col("base") + 1, WINDOW + GRAM - 1)
    ended = (
        words.select("doc_id", F.inline(windows))
        .withColumn("own", own)
        .withColumn("twos", F.zip_with("own", F.slice("own", 2, WINDOW + GRAM), _pair))
        .withColumn("fours", F.zip_with("twos", F.slice("twos", 3, WINDOW + GRAM), _pair))
    )
    pairs = F.slice("twos", 1, F.least(F.greatest(F.size("own") - 1, F.lit(0)), F.lit(WINDOW)))
    eights = F.slice(F.zip_with("fours", F.slice("fours", 5, WINDOW + GRAM), _pair), 1, F.greatest(F.size("own") - GRAM + 1, F.lit(0)))
    # The word before the end mark has no pair of its own, so that positions stay word numbers.
    padding = F.when(F.size("own") > 0, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    end = F.array(_pair(F.lit(""), F.lit("")))
    hashed = ended.select("doc_id", "first", "base", "near", F.when(F.col("last"), F.concat(pairs, padding, end)).otherwise(pairs).alias("pairs"), eights.alias("eights"))
    # Eights follow the pairs in one array, so that documents are gone through once.
    rolling = hashed.select("doc_id", "first", "base", "near", F.size("pairs").alias("n_pairs"), F.posexplode(F.concat("pairs", "eights")).alias("step", "pair"))
    voters = phrase_pairs(docs.sparkSession, phrases).unionByName(quoted_grams(docs.sparkSession))
    hits = rolling.join(F.broadcast(voters), "pair")

    quoted = F.col("phrase") < _COUNT
    place = F.col("first") + F.col("step") - F.when(F.col("step") >= F.col("n_pairs"), F.col("n_pairs")).otherwise(0)
    begin, length = place - F.col("lead"), F.size("phrase_words")
    standing = (begin >= 0) & (F.slice("near", F.greatest(begin - F.col("base"), F.lit(0)) + 1, length) == F.col("phrase_words"))
    span = F.slice("near", F.greatest(begin - SHIFT - F.col("base"), F.lit(0)) + 1, length + 2 * SHIFT)
    share = F.size(F.array_intersect("phrase_words", span)) / F.size(F.array_distinct("phrase_words"))
    diagonals = (
        hits.select("doc_id", "phrase", "label", "exact", "needed", (place - F.col("at")).alias("start"), begin.alias("begin"),
                    F.when(F.col("exact") | quoted, standing.cast("double")).otherwise(share).alias("likeness"))
        .groupBy("doc_id", "phrase", "label", "exact", "needed", "start")
        .agg(F.count(F.lit(1)).alias("votes"), F.max("likeness").alias("likeness"), F.min("begin").alias("begin"))
        .where(F.when(F.col("exact"), (F.col("likeness") == 1) & (F.col("votes") == F.col("needed"))).otherwise(F.col("votes") > 1))
    )
    # Names stay on their own; of a passage, diagonals at most SHIFT apart are one copy.
    copies = Window.partitionBy("doc_id", "phrase").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -(1 << 30)).over(copies) > SHIFT)
    matches = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("copy", F.sum("apart").over(copies.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "phrase", "label", "exact", "needed", "copy")
        .agg(F.greatest(F.min("begin"), F.lit(0)).alias("start"), F.sum("votes").alias("votes"), F.max("likeness").alias("likeness"))
        .where(F.col("exact") | ((F.col("votes") >= F.col("needed")) & (F.col("likeness") >= MIN_LIKENESS)))
    )
    found = F.when(F.col("phrase") != _COUNT, F.struct("start", "label", "exact", "likeness"))
    return matches.groupBy("doc_id").agg(
        F.max(F.when(F.col("phrase") == _COUNT, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(found)).alias("matches"),
    )
