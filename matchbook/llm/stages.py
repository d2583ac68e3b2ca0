"""Stages that filter and clean documents for training; each returns the documents it keeps.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm import bpe, language, passages, phrases, simhash
from matchbook.llm.lists import free_name
from matchbook.llm.queries import vocabulary_path
from matchbook.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, and fill in the language of those that lack its name."""
    prototypes = language.learn_prototypes(docs.where(~language.is_held_out(F.col("doc_id"))))
    return language.keep_identified(docs, prototypes)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that an earlier document has; drop documents left empty."""
    removed = free_name(docs, "_removed_lines")
    cut = passages.drop_repeated_passages(docs, removed_col=removed)
    kept = cut.where((F.col(removed) == 0) | (F.trim("text") != "")).drop(removed)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else kept


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of least id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth lies in passages of the benchmark."""
    return phrases.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with checksums of the ids and of their decoded text."""
    return bpe.encode_and_decode(docs, vocabulary_path())
