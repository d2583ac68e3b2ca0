"""The corpus pipeline on made-up documents: each stage's decision, odd rows, no rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copy int, _runs int, _bucket int"


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    """Invented documents: copies, a shared passage, a quoted benchmark item, rows without words."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    passage, item = prose(60), prose(20)
    texts = {1: prose(90), 2: prose(40) + "\n" + passage, 3: passage + "\n" + prose(40), 5: prose(30) + " " + item,
             6: prose(800) + " " + item, 7: None, 8: "", 9: "12 %%", 10: "short one", 12: "short one"}
    texts[4] = texts[1]  # long enough to go as a repeated passage
    rows = [(i, t, "en", "made up", len(t or ""), None, None, None) for i, t in texts.items()]
    rows += [(10, "short one", "en", None, None, None, None, None), (None, "no id here", None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id or 0 for r in docs.collect())
    assert kept == {
        "language identification": [0, 1, 2, 3, 4, 5, 6, 10, 10, 12],
        "repeated passages": [0, 1, 2, 3, 5, 6, 10, 10, 12],
        "near duplicates": [0, 1, 2, 3, 5, 6, 10],
        "benchmark decontamination": [0, 1, 2, 3, 6, 10]}
    cut = docs.where("doc_id = 3").first()
    assert len(cut.text.split()) == 40 and cut.n_chars == len(cut.text)
    encoded = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id or 0 for r in encoded.where(F.size("ids") > 0).collect()) == \
        kept["benchmark decontamination"]


def test_documents_without_languages_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.STAGES[0][1](spark, docs, folder)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 10, 10, 12]


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []
