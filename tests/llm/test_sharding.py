"""Shards: near-equal sizes, gapless slots, every row placed once."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchbook.llm import sharding
from matchbook.llm.sharding import assign_shards


def check(rows, docs, shards):
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in docs)
    text = dict(docs)
    slots, sizes = defaultdict(list), Counter({s: 0 for s in range(shards)})
    for r in rows:
        data = (text[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_hot_text_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 40)
    docs = [(i, "one text that a third of all rows have" if i % 3 else f"é {i} " * (i % 50))
            for i in range(3000)] + [(3000, None), (3001, ""), (None, "without id")]
    df = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, size int")
    check(assign_shards(df, 16).collect(), docs, 16)


@pytest.mark.parametrize("one_id", [False, True])
def test_many_rows_of_few_bytes_are_divided(spark, one_id):
    """A third of the rows have the same empty text, among long texts that hold nearly all bytes."""
    hot, size = F.col("id") % 3 == 0, F.lit(10_000)
    rows = spark.range(9000).select(
        F.when(hot & F.lit(one_id), 0).otherwise(F.col("id")).alias("id"), F.when(hot, 1).otherwise(size).alias("size"),
        F.when(hot, 7).otherwise(F.xxhash64("id")).alias("key"),
        F.pmod(F.xxhash64("id"), F.lit(sharding.STEPS)).alias("step"))
    counts = sharding.divide(rows, 40, 9000, 6000 * 10_000 + 3000).groupBy("range", "part").count()
    assert counts.agg(F.max("count")).first()[0] < 3 * 9000 / 40


def test_repeated_rows_fill_all_shards(spark):
    df = spark.range(5000).select(F.lit(1).alias("doc_id"), F.lit("again").alias("text"))
    sizes = [r["count"] for r in assign_shards(df, 16).groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_sample_documents(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = assign_shards(df, 8).collect()
    check(rows, [(r.doc_id, r.text) for r in df.collect()], 8)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert len({(r.shard, r.slot) for r in assign_shards(df, 4).collect()}) == 2
    assert assign_shards(df.where(F.lit(False)), 4).collect() == []
