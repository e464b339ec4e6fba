"""Language, secrets, licenses, fingerprints, segmentation and packing on small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlab.llm import fingerprints, language, licenses, packing, queries, secret_scan, subwords

ODD = ["", None, " ", "\n\t", "é" * 50, "z" * 5000, "<|endoftext|> it's 'S 12½ K İx", "日本語 🎉 \x00 ▁ <0x41>", "x y\x1cz\x85 ."]


def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, secrets string")


def test_language_tells_held_out_texts_apart(spark, data_dir):
    found = queries.document_languages(spark, str(data_dir / "sf0.01"))
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    share = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "xx"), (4, "x", None)], "doc_id long, text string, lang string")
    samples = language.language_samples(labelled)
    assert [s[0] for s in samples] == ["en", "fr"]
    got = [r.lang_pred for r in language.identify(odd_docs(spark), samples).orderBy("doc_id").collect()]
    assert got[:4] == ["und"] * 4 and set(got) <= {"en", "fr", "und"}
    assert language.language_samples(labelled.limit(0)) == ()
    assert [r.lang_score for r in language.identify(odd_docs(spark), ()).collect()] == [0.0] * len(ODD)


@pytest.mark.parametrize("rare", ["abc", "documentaçãoessi"])
def test_a_rare_label_leaves_other_languages_alone(spark, data_dir, rare):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang", "text").where("lang is not null")
    labelled = docs.where("doc_id % 2 = 0").unionByName(spark.createDataFrame([(-1, "pt", rare)], docs.schema))
    start = F.substring_index("text", " ", 30)
    found = language.identify(docs.where("doc_id % 2 = 1").withColumn("text", start), language.language_samples(labelled))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_are_kept_when_no_language_is_known(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "clean words", None), (2, "12 34", None), (3, None, None), (4, "日本", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, schema), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]
    labelled = spark.createDataFrame([*rows, (5, "other words", "und"), (6, "", "en")], schema)
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, labelled, "").collect()) == [(1, "und"), (4, "und"), (5, "und")]


def test_numerals_are_no_language():
    model = language.LanguageModel((("en", " the cat "), ("fr", " le chat ")))
    assert [model.predict(t)[0] for t in ("½ ²", "Ⅷ 12", "½ the")] == ["und", "und", "en"]


def test_phrases_are_longest_matches():
    moves = language.suffix_automaton("abcabx")
    assert [language.phrase_count(t, moves) for t in ("abcab", "abxabc", "zz", "")] == [1, 2, 2, 0]


# All secrets below are made up for the tests.
@pytest.mark.parametrize(
    "text,kinds",
    [
        ('password = "hunter2hunter2"', ["assign"]),
        ("token:short token=longenough1", ["assign"]),
        ("id AKIAABCDEFGHIJKL and AKIASHORT", ["access"]),
        ("f" * 31 + " " + "0a" * 16, ["hex"]),
        ('seed = "Zk39fjQ0plmX"\ndb_passphrase = seed', ["named"]),
        ('{"clientCredential": "q8ZtY2xx91Lm"}', ["named"]),
        ('passphrase = "changeme-example"', []),
        ("a = b\nb = a\npwd = a", []),
        ("the secret of the sea", []),
        ("SECRET_KEY=k3yA9xQ27LmZ", ["named"]),
        ("db_pwd: Tr0ub4dor3x\nhost: db1", ["named"]),
        ("db_pwd = read_Pwd1(path)\nconnect(user_pwd=user_pwd)", []),
    ],
)
def test_secrets_found(text, kinds):
    assert [s[0] for s in secret_scan.secret_spans(text)] == kinds


def test_a_name_given_anew_brings_its_latest_secret():
    first, second, third = "Zk39fjQ0plmX", "Qw9xx77abZpp", "mN4rT8vLs2Kd"
    text = f'x = "{first}"\ndb_pwd = x\nx = "{second}"\nx = strip(x)\napi_pwd = x\nlog_pwd = later\nlater = "{third}"\nlater = "no-Secret-at-all1"'
    assert [text[a:b] for _, a, b, _ in secret_scan.secret_spans(text)] == [first, second, third]


def test_secrets_are_redacted_and_odd_texts_kept(spark):
    docs = odd_docs(spark)
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == ODD
    assert all(r.secrets == [] for r in secret_scan.find_secrets(docs).collect())
    one = spark.createDataFrame([('é pwd: "Qw9xx77abZ" and token=abcdefgh12.',)], "text string")
    assert secret_scan.redact_secrets(one).first().text == 'é pwd: "[SECRET]" and [SECRET]'


def test_license_names_match_brute_force(spark):
    rng = random.Random(4)
    words = ["MIT", "mit", "License", "license", "apache", "general", "public", "the", "é", "K"]
    texts = ODD + [rng.choice([" ", ", ", "-\n"]).join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [(m.start, m.label) for m in r.matches if m.exact]) for r in licenses.find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        tokens = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        places = [(p, label) for p in range(len(tokens)) for name, label in licenses.NAMES.items() if tokens[p : p + len(name.split())] == name.split()]
        assert got[i] == (len(tokens), sorted(places)), text


def test_licenses_anywhere_in_a_long_text(spark):
    # Made-up text: names and a passage that start at every distance from where the text is divided.
    passage = next(iter(licenses.PASSAGES))
    words, starts = [], []
    for gap in range(250, 300):
        words += ["w"] * gap
        starts.append(len(words))
        words += ["mit", "license"] if gap % 2 else passage.split()
    rows = [(1, " ".join(words)), (2, "mit license"), (3, "mit"), (4, " ".join(["w"] * 256)), (5, " ".join(["w"] * 254 + ["mit", "license"]))]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [m.start for m in found[1].matches] == starts
    assert [found[i].n_words for i in range(1, 6)] == [len(words), 2, 1, 256, 256]
    assert [[m.start for m in found[i].matches] for i in range(2, 6)] == [[0], [], [], [254]]


def test_secrets_of_a_long_text():
    # Made-up keys: many fixed patterns and many named literals side by side.
    text = "\n".join(f'password = "pA55w0rd{i:06d}"\ndb_pwd = "k3yA9xQ{i:06d}"\n' for i in range(20_000))
    spans = secret_scan.secret_spans(text)
    assert Counter(kind for kind, *_ in spans) == {"assign": 20_000, "named": 20_000}


def test_parts_of_whole_licenses(spark):
    """Forty words from the middle of each license are found where they stand, with one word changed too; 19 words are not."""
    rows, expected = [], {}
    for n, path in enumerate(sorted(licenses.TEXTS.glob("*.txt"))):
        grams = {at: words for text, at, words, _ in licenses.text_grams() if text == n}
        middle = next(at for at in sorted(grams) if at >= max(grams) // 2 and all(at + i in grams for i in range(33)))
        part = [*grams[middle], *(grams[middle + i][-1] for i in range(1, 33))]
        label = path.stem.partition("-")[0]
        rows += [(3 * n, " ".join(["word"] * 250 + part)), (3 * n + 1, " ".join(part[:19])), (3 * n + 2, " ".join([*part[:16], "changed", *part[17:]]))]
        expected |= {3 * n: ({label}, 250), 3 * n + 1: (set(), None), 3 * n + 2: ({label}, 0)}
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), phrases=()).collect()
    assert {r.doc_id: ({m.label for m in r.matches}, min((m.start for m in r.matches), default=None)) for r in found} == expected


def test_licenses_of_odd_rows(spark):
    """Null and empty texts have no words, columns named like inner ones don't matter, and an empty table gives no row."""
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "...", 5), (4, "MIT License", None)], "doc_id long, text string, phrase int")
    got = {r.doc_id: (r.n_words, [m.label for m in r.matches]) for r in licenses.find_licenses(docs).collect()}
    assert got == {1: (0, []), 2: (0, []), 3: (0, []), 4: (2, ["mit"])}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_license_passages_with_changes(spark):
    passage = next(p for p, label in licenses.PASSAGES.items() if label == "bsd")
    changed = passage.replace("binary forms", "compiled binary forms").replace("permitted", "allowed")
    docs = spark.createDataFrame([(1, "Intro. " + changed.upper()), (2, "source and binary forms")], "doc_id long, text string")
    got = {r.doc_id: [m.label for m in r.matches] for r in licenses.find_licenses(docs).collect()}
    assert got == {1: ["bsd"], 2: []}


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:360] + ["z"] * 40), " ".join(reversed(words)), "", None]
    prints = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("p", fingerprints.fingerprint(F.col("text")))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.id") <= F.col("b.id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.id", "b.id", fingerprints.likeness(F.col("a.p"), F.col("b.p"))).collect()}
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts[:2]]
    assert abs(near[0, 1] - len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])) < 0.12
    assert near[0, 0] == near[3, 4] == 1 and near[0, 2] < 0.05 and near[0, 3] < 0.05


def test_near_duplicate_links_are_verified(spark):
    rng = random.Random(8)
    base = [[f"{rng.randrange(10**6)}" for _ in range(300)] for _ in range(4)]
    texts = [" ".join(b[:i] + ["edit"] + b[i + 1 :]) for b in base for i in range(0, 60, 10)] + ["", None, "alone here", " ".join(base[0][:150])]
    texts += ["copies of one text"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for r in fingerprints.near_duplicate_groups(docs).collect():
        groups.setdefault(r.component, set()).add(r.node)
    linked = {6 * g: set(range(6 * g, 6 * g + 6)) for g in range(4)}
    assert groups == linked | {i: {i} for i in range(24, 28)} | {28: set(range(28, 58))}
    assert fingerprints.near_duplicate_links(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_groups_are_those_of_all_linked_pairs(spark, seed):
    # Made-up texts: windows of one list of words that slide apart, so that groups hang together by single links.
    rng = random.Random(seed)
    words = [f"{rng.randrange(10**6)}" for _ in range(700)]
    starts = [*range(95, 59, -1), *range(145, 181), 100, 140]
    texts = [" ".join(words[start : start + 400]) for start in starts]
    hashes = [set(fingerprints.shingle_hashes(t).tolist()) for t in texts]
    bands = [{(i, tuple(p[i : i + 5])) for i in range(0, 125, 5)} for p in (fingerprints.signature(fingerprints.shingle_hashes(t)).tolist() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bands[i] & bands[j] and len(hashes[i] & hashes[j]) >= 0.8 * len(hashes[i] | hashes[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component for r in fingerprints.near_duplicate_groups(docs).orderBy("node").collect()] == group


def test_sampled_pieces_decode_to_the_text(spark):
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    docs = odd_docs(spark).withColumn("text", F.concat("text", F.lit(" and ordinary words, twice  spaced")))
    ids = subwords.sample_pieces(F.col("text"), F.col("doc_id"), model)
    rows = docs.select("doc_id", "text", ids.alias("ids"), subwords.decode_pieces(ids, model).alias("back")).collect()
    assert all(r.back == r.text for r in rows) and sum(r.ids is None for r in rows) == 1
    again = docs.repartition(3).select("doc_id", ids.alias("ids")).collect()
    assert {r.doc_id: r.ids for r in again} == {r.doc_id: r.ids for r in rows}
    other = docs.select("doc_id", subwords.sample_pieces(F.col("text"), F.col("doc_id"), model, seed=1).alias("ids")).collect()
    assert {r.doc_id: r.ids for r in other} != {r.doc_id: r.ids for r in rows}


def test_crowds_of_half_alike_texts_are_not_compared_pair_by_pair(spark):
    """Made-up texts: one of 40 words with a word or two of its own in each copy, some of them changed once more at the end."""
    rng, texts = random.Random(3), {}
    base = [f"w{i}" for i in range(40)]
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(5, 35), 2):
            words[place] = f"x{i}"
        texts[2 * i] = " ".join(words)
        if i % 10 == 0:
            texts[2 * i + 1] = " ".join([*words, f"y{i}"])
    sets = {i: set(fingerprints.shingle_hashes(t).view(np.int64).tolist()) for i, t in texts.items()}
    alike = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    classes = spark.createDataFrame([(i, len(x), i) for i, x in sets.items()], "id long, size int, group long")
    shingles = spark.createDataFrame([(i, list(x)) for i, x in sets.items()], "id long, shingles array<long>")
    found = {(min(r.src, r.dst), max(r.src, r.dst)) for r in fingerprints._sharing_rare_shingles(classes, shingles, 0.8).collect()}
    assert len(alike) >= 30 and alike <= found and len(found) < 10 * len(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {i: i for i in texts}
    for a, b in sorted(alike) * 3:
        groups[a] = groups[b] = min(groups[a], groups[b])
    assert {r.node: r.component for r in fingerprints.near_duplicate_groups(docs).collect()} == groups


def test_copies_of_one_text_leave_few_pairs_to_compare(spark, monkeypatch):
    """Made-up texts: one of 150 words and many copies of it, each with one to six words changed."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = {400: " ".join(base)}
    for i in range(400):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(1, 6)):
            words[place] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    sets = {i: set(fingerprints.shingle_hashes(t).tolist()) for i, t in texts.items()}
    groups = {i: i for i in texts}
    for a in sorted(texts):
        for b in range(a):
            if groups[a] != groups[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = {i: low if g == high else g for i, g in groups.items()}
    pairs, sharing = [], fingerprints._sharing_rare_shingles

    def counted(*args):
        found = sharing(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(fingerprints, "_sharing_rare_shingles", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.node: r.component for r in fingerprints.near_duplicate_groups(docs).collect()} == groups
    assert len(set(groups.values())) > 100 and sum(pairs) < len(texts)


def test_cuts_are_drawn_with_their_probabilities(spark):
    sampler = subwords.PieceSampler(queries.tokenizer_file(queries.PIECE_MODEL), 1.0)
    pieces = {p.decode(): w for p, w in zip(sampler.content.to_pylist(), sampler.weights) if w > 1e-8}

    def cuts(text):
        if not text:
            return {(): 1.0}
        return {(text[:n], *rest): pieces[text[:n]] * w for n in range(1, len(text) + 1) if text[:n] in pieces for rest, w in cuts(text[n:]).items()}

    expected, n = cuts(" then"), 20_000
    ids, counts = sampler.encode(["then"] * n, list(range(n)))
    drawn = Counter(tuple(sampler.content[i].as_py().decode() for i in part.tolist()) for part in np.split(ids, np.cumsum(counts)[:-1]))
    assert set(drawn) <= set(expected) and len(drawn) > 3
    for cut, weight in expected.items():
        share = weight / sum(expected.values())
        assert abs(drawn[cut] - n * share) <= 5 * (n * share * (1 - share)) ** 0.5 + 1


def test_segmentations_do_not_depend_on_the_texts_beside_them(monkeypatch):
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    texts = [t or "" for t in ODD] + [f"row {i} has some words" for i in range(50)]
    ids, counts = subwords.PieceSampler(model, 1.0).encode(texts, list(range(len(texts))))
    # So few that the tables are started anew again and again.
    monkeypatch.setattr(subwords, "REMEMBERED_WORDS", 9)
    alone = subwords.PieceSampler(model, 1.0)
    for key, part in reversed(list(enumerate(np.split(ids, np.cumsum(counts)[:-1])))):
        assert alone.encode([texts[key]], [key])[0].tolist() == part.tolist()


def test_words_are_tokenized_as_whole_texts_are(data_dir, spark):
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    texts = [r.text or "" for r in spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("text").collect()]
    texts += [t or "" for t in ODD]
    for text, ids in zip(texts, words.ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_tight_and_gapless(spark):
    rng = random.Random(2)
    lengths = [min(100, int(rng.expovariate(0.04)) + 1) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces.coalesce(1), 100).orderBy("sequence_id", "offset").collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) <= 1.03 * sum(lengths) / 100 + 8


def test_a_smallest_piece_makes_way_for_two():
    sequence, _ = packing.best_two_fit(np.array([60, 25, 24, 14, 1]), 100)
    assert np.bincount(sequence, np.array([60, 25, 24, 14, 1])).max() == 100
    assert [len(x) for x in packing.best_two_fit(np.zeros(0, np.int64), 100)] == [0, 0]


def test_long_documents_are_cut(spark):
    docs = spark.createDataFrame([(1, "word " * 25), (2, None)], "doc_id long, text string")
    rows = packing.tokenized_pieces(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), 10).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [(1, 0, 0, 10), (1, 1, 10, 10), (1, 2, 20, 6), (2, 0, 0, 1)]
