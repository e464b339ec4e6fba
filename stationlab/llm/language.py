"""Language identification by cross-parsing.

A suffix automaton per language holds sample text of that language. A text is
parsed greedily into the longest phrases that occur in the sample; the
language that needs the fewest bits wins. A phrase takes log2(sample size)
bits to point at and some for its length, so samples may differ in size. A
letter that the sample lacks takes as much as a phrase of a full sample, or
tiny samples would win by knowing nothing.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.workers import each, held

UNDETERMINED = "und"
# The sample of each language: so many documents at most, so many leading
# characters of each, and so many letters of distinct words in the end.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 4_000
SAMPLE_LETTERS = 30_000
# Words whose phrase counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# Bits for the length of a phrase.
LENGTH_BITS = 2
# Costs are whole numbers of 1 / _UNIT bits.
_UNIT = 256
_COST_BITS = 48

_WORD = re.compile(r"[^\W\d_]+")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text`` from state 0."""
    moves: list[dict[str, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for ch in text:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p != -1 and ch not in moves[p]:
            moves[p][ch] = state
            p = link[p]
        if p != -1:
            q = moves[p][ch]
            if longest[q] == longest[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(moves[q].copy())
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(ch) == q:
                    moves[p][ch] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return moves


def phrase_count(text: str, moves: list[dict[str, int]]) -> int:
    """Phrases of a greedy parse of ``text`` into longest matches; an unknown character is one phrase."""
    count, state = 0, 0
    start = moves[0]
    for ch in text:
        following = moves[state].get(ch) if state else None
        if following is None:
            count += 1
            following = start.get(ch, 0)
        state = following
    return count


def phrase_cost(size: int) -> int:
    """What a phrase in a sample of ``size`` letters costs."""
    return round((math.log2(size) + LENGTH_BITS) * _UNIT)


class LanguageModel:
    """Costs of words under the automaton of every language.

    The costs of one word are kept in one integer, ``_COST_BITS`` bits for
    each language, so that a text is summed up without arrays.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        self.automata = [suffix_automaton(text) for _, text in samples]
        self.phrase_costs = [phrase_cost(len(text)) for _, text in samples]
        self.known: dict[str, int] = {}

    def _learn(self, word: str) -> None:
        padded = f" {word} "
        full, costs = phrase_cost(SAMPLE_LETTERS), 0
        for i, (moves, cost) in enumerate(zip(self.automata, self.phrase_costs)):
            unknown = sum(ch not in moves[0] for ch in padded)
            costs += ((phrase_count(padded, moves) - unknown) * cost + unknown * full) << (_COST_BITS * i)
        self.known[word] = costs

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0.5 (a tie) to 1; ``und`` and 0 without letters or languages.

        Ties go to the language first in alphabetical order. Phrases do not
        cross words, so each distinct word is parsed once.
        """
        words = _WORD.findall((text or "").lower())
        # Numerals such as ½ count as word characters, but not as letters.
        if not self.languages or not any(ch.isalpha() for word in words for ch in word):
            return UNDETERMINED, 0.0
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            self._learn(word)
        total = sum(map(known.__getitem__, words))
        costs = [total >> (_COST_BITS * i) & ((1 << _COST_BITS) - 1) for i in range(len(self.languages))]
        if len(costs) == 1:
            return self.languages[0], 1.0
        best, second = sorted(costs)[:2]
        return self.languages[costs.index(best)], second / (best + second)


def language_samples(labelled: DataFrame, language: str = "lang", text: str = "text", doc_id: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Sample text per language, from rows with a label and a text.

    Documents are taken in order of a hash of their id. Only the sample
    reaches the driver: ``SAMPLE_DOCUMENTS`` times ``SAMPLE_CHARACTERS`` per
    language. Each language has up to ``SAMPLE_LETTERS`` letters, however few others have.
    """
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(language).alias("language"), F.col(doc_id).alias("id"), F.substring(F.col(text), 1, SAMPLE_CHARACTERS).alias("text")
    )
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    picked = usable.select("language", "id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
    words: dict[str, dict[str, None]] = {}
    for row in usable.join(F.broadcast(picked), ["language", "id"]).orderBy("language", "place", "text").collect():
        words.setdefault(row["language"], {}).update(dict.fromkeys(_WORD.findall(row["text"].lower())))
    return tuple((language, " " + " ".join(words[language])[:SAMPLE_LETTERS] + " ") for language in sorted(words) if words[language])


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """All columns of ``docs``, ``lang_pred`` and ``lang_score``; the label columns of ``docs`` are not read.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = held(LanguageModel, samples)
        found = [model.predict(t) for t in each(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "_found")]
    # Taken as nondeterministic, so that a filter on the result doesn't run the model twice.
    found = docs.select(*kept, predict.asNondeterministic()(F.col(text)).alias("_found"))
    return found.select(*kept, F.col("_found.language").alias("lang_pred"), F.col("_found.score").alias("lang_score"))
