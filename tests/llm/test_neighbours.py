"""Nearest neighbours: recall against brute force, ties, copies and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from matchbook.llm import neighbours
from matchbook.llm.neighbours import nearest


def brute_force(rows, query_ids, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    out = {}
    for q in query_ids:
        scores = vectors @ vectors[ids == q][0]
        order = np.lexsort((ids, -np.round(scores, 12)))
        out[q] = [(int(ids[i]), float(scores[i])) for i in order if ids[i] != q][:k]
    return out


def test_recall_of_sample_vectors(spark, sf_small, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 200)
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    got = {}
    for r in nearest(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score, r.rank))
    assert got.keys() == want.keys()
    assert all([r for _, _, r in found] == list(range(1, 21)) for found in got.values())
    hits = sum(len({i for i, _, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (20 * len(want)) > 0.97
    exact = {(q, i): s for q, found in want.items() for i, s in found}
    assert all(abs(s - exact.get((q, i), s)) < 1e-12 for q, found in got.items() for i, s, _ in found)


def test_copies_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], "x") for i in range(40)] + [(i, [2.0, 1.0], "x") for i in range(40, 43)]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [nan, 1.0]), (53, [inf, 1.0]), (54, [None, 1.0]), (55, []),
           (56, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows + [(*r, "y") for r in odd], "vec_id long, embedding array<float>, score string")
    got = nearest(df.where(F.col("vec_id").isin(0, 41, 50, 51, 56)), df, k=5).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
             for q in (0, 41)}
    assert len(got) == 10
    assert found[0] == [(40, 2.0), (41, 2.0), (42, 2.0), (1, 1.0), (2, 1.0)]
    assert found[41] == [(40, 5.0), (42, 5.0), (0, 2.0), (1, 2.0), (2, 2.0)]
    few = df.where(F.col("vec_id").isin(1, 2, 40))
    assert [r.vec_id for r in nearest(few.where("vec_id = 1"), few).orderBy("rank").collect()] == [40, 2]
    assert nearest(df.limit(0), df.limit(0)).collect() == []


def test_equal_scores_of_different_vectors(spark):
    """A hundred vectors that differ where the query is zero: the least ids come first."""
    df = spark.createDataFrame([(0, [1.0, 0.0])] + [(i, [1.0, i / 7]) for i in range(1, 101)],
                               "vec_id long, embedding array<double>")
    got = nearest(df.where("vec_id = 0"), df).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21))


def test_rows_of_one_id_are_all_found(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [5.0, 0.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0])],
                               "vec_id long, embedding array<double>")
    got = nearest(df.where("vec_id = 1"), df).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 5.0), (3, 2.0), (3, 2.0), (2, 1.0)]


def test_one_very_long_vector(spark):
    rng = np.random.Generator(np.random.PCG64(6))
    vectors = rng.normal(size=(3000, 16))
    vectors[7] *= 10_000
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = brute_force(rows, range(0, 3000, 100), 20)
    got = nearest(df.where("vec_id % 100 = 0"), df).collect()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in got)
    assert hits / (20 * len(want)) > 0.95
