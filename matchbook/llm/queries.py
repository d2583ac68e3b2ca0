"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per row of its table,
or as many as its docstring says, with the columns that downstream jobs compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm import (
    bpe, language, neighbours, pages, passages, personal, phrases, secrets, sharding, simhash)
from matchbook.session import Workspace
from matchbook.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the least document id of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens and checksums of its ids and of their decoded text."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_path(),
                                 with_ids=False)


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages of over 50 words that an earlier document has."""
    found = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in windows of 13 benchmark words, and of which items."""
    found = phrases.contamination(read_table(spark, data_dir, "documents"),
                                  read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 16 shards of near-equal size in bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learnt from the two thirds not held out."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language.learn_prototypes(docs.where(~language.is_held_out(F.col("doc_id"))))
    return language.identify(docs, prototypes).select(
        "doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal.BASE_KINDS],
        F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = pages.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in the documents; the forest learns from findings of certain nature and examples."""
    docs = read_table(spark, data_dir, "documents")
    with Workspace(spark) as work:  # the candidates don't outlive the training
        findings = work.stored(secrets.find_candidates(docs), "findings")
        forest = secrets.train_forest(secrets.label_by_rule(findings), examples=secrets.example_findings(spark))
    return secrets.find_secrets(docs, forest)
