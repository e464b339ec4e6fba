"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

from stationlab.llm import collocations

LOW = 4


def brute(rows, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[" ".join(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = []
        wanted = {p: a for p, a in f.items() if a >= LOW and " " in p}
        for phrase, a in wanted.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in wanted.items() if len(longer.split(" ")) > len(phrase.split(" "))):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            found.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    """Made-up texts with repeated passages, long runs of one word, odd blanks, accents, nulls and copies."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "New", "York", "État", "é", "city", " x", "a'b", "日本", "w1", "w2", "w3", "w4", "w5"]
    some = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(n))
    passage = some(150)
    rows = [(rng.choice(["en", "en", "fr", None]), some(rng.randint(0, 60)) + rng.choice(["", passage, passage[40:]])) for _ in range(60)]
    return rows + [("en", "go " * 3000), ("en", ""), ("en", None), ("fr", " ... \n\n"), ("de", "ein Wort"), rows[0], rows[0]]


def test_matches_plain_counts(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
        for top in (7, 2000):
            assert sorted(tuple(r) for r in collocations.collocations(docs, min_count=LOW, top=top).collect()) == brute(rows, top)


def test_chunks_overlap_and_cover_the_text():
    rng = random.Random(3)
    words = [rng.choice([b"a", b"b", b"c", b"longer-than-eight", b"."]) for _ in range(5000)]
    found = list(collocations.chunks(b" ".join(words)))
    assert len(found) > 10 and [last for _, last, _ in found] == [False] * (len(found) - 1) + [True]
    own = [chunk.split(b" ")[: None if last else -collocations.OVERLAP] for chunk, last, _ in found]
    assert [w for part in own for w in part] == words
    assert [len(part) - part.count(b".") for part in own] == [count for _, _, count in found]
    # The same passage elsewhere gives the same chunks, but for the first.
    moved = list(collocations.chunks(b" ".join([b"x"] * 77 + words)))
    assert moved[-len(found) + 1 :] == found[1:]


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 4 * 10**15), ("en", "a", 5 * 10**15), ("en", "b", 6 * 10**15)], "lang string, phrase string, count long")
    total = spark.createDataFrame([("en", 9 * 10**15)], "lang string, n long")
    [row] = collocations._scored(counts.where("phrase = 'a b'"), counts, total).collect()
    assert row.score == 1000 * 4 * 9 // 30 and (row.l, row.r) == (5 * 10**15, 6 * 10**15)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
