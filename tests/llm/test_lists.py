"""Lists of ids applied to a table through their hash buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchbook.llm.lists import BUCKETS, drop_listed, split_by_list


def test_long_lists_are_broadcast_as_bits(spark):
    table = spark.range(-1000, 300_000).select(F.when(F.col("id") >= 0, F.col("id")).alias("doc_id"))
    ids = spark.range(0, 300_000, 2)
    maybe, others = split_by_list(table, "doc_id", ids)
    assert maybe.where("doc_id % 2 = 0").count() == 150_000
    assert maybe.count() + others.count() == table.count()
    assert others.where("doc_id is not null").count() > 100_000  # most unlisted ids stay where they are
    sent = max(spark.read.parquet(path).count() for path in {
        f.rsplit("/", 1)[0] for f in others.inputFiles()})
    assert sent <= BUCKETS / 64
    few, _ = split_by_list(table, "doc_id", spark.range(0, 300_000, 6))
    assert 50_000 <= few.where("doc_id is not null").count() < 52_500
    kept = drop_listed(table, "doc_id", ids)
    assert kept.where("doc_id % 2 = 1").count() == 150_000
    assert kept.where("doc_id is null").count() == 1000 and kept.count() == 151_000
