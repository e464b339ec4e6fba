"""Pipeline stages keep the columns of the documents."""

import corpus_pipeline


def test_columns_named_like_results_keep_their_values(spark):
    names = ["lang_pred", "lang_score", "kept", "n_bytes", "n_removed", "n_spans", "secrets"]
    # Made-up documents; the second repeats the first one's long passage.
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text, "en", *[f"{n} {i}" for n in names]) for i, text in enumerate([f"first {passage}", f"{passage} second", "third text"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.cut_repeats, corpus_pipeline.redact_secrets):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert sorted(tuple(r)[3:] for r in left.collect()) == sorted(r[3:] for r in rows)
