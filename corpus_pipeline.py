"""Prepare the documents of a data folder for language-model training.

``STAGES`` lists the steps in order; ``run`` applies them to the ``documents`` table.
Each step's result is written as Parquet to the shared checkpoint folder and read again,
so a lost executor or a failed step never repeats the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchbook.llm import stages
from matchbook.session import stored
from matchbook.sources.tables import read_table

STAGES = [
    ("language identification", stages.keep_identified_languages),
    ("repeated passages", stages.cut_repeated_passages),
    ("near duplicates", stages.keep_one_near_duplicate),
    ("benchmark decontamination", stages.drop_benchmark_copies),
    ("token encoding", stages.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
