"""Language identification: accuracy on held-out documents and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchbook.llm.language import identify, is_held_out, keep_identified, learn_prototypes


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    prototypes = learn_prototypes(docs.where(~held_out))
    assert sorted(prototypes) == ["de", "en", "es", "fr"]
    found = identify(docs.where(held_out), prototypes).join(docs, "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                             F.count("*")).first()
    assert total > 300 and right / total > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    # Made-up texts in two languages; columns named like the results are ignored.
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"),
            (3, None, "en", "x"), (4, "", "de", None), (5, "12 %% 3", "en", None),
            (6, "the cat", None, ""), (6, "the cat", None, ""), (None, "und der Hund " * 20000, "de", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    prototypes = learn_prototypes(df)
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify(df, prototypes).collect())
    assert got == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"),
                   (6, "en")]
    kept = keep_identified(df, prototypes)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 6, 6]
    assert {r.lang for r in kept.where("doc_id = 6").collect()} == {"en"}  # was null
    german = keep_identified(df, prototypes, languages=["de"]).collect()
    assert sorted(r.doc_id or 0 for r in german) == [0, 2]
    assert learn_prototypes(df.limit(0)) == {}
    unlabelled = keep_identified(df, {}).collect()
    assert sorted(r.doc_id or 0 for r in unlabelled) == [0, 1, 2, 6, 6]
    assert {r.lang_pred for r in identify(df, {}).collect()} == {"und"}
    assert identify(df.limit(0), prototypes).collect() == []
