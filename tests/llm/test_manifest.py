"""The manifest: roots and proofs equal to those of a plain tree; changed rows don't verify."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchbook.llm import manifest
from matchbook.session import Workspace

SCHEMA = "id long, source string, tree string, place int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings in order."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 16
            proofs[leaf] += level[run:i] + level[i + 1:run + 16]
        at, level = [i // 16 for i in at], [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [
    {None: 1}, {None: 3, "": 1, "é": 17, "a": 16, "b": 257, "hot": 4400}, {f"s{i:03}": 1 for i in range(300)}])
def test_equals_plain_tree(spark, sizes):
    rows = [(i if i else None, source, f"tree {i % 3}" if i % 5 else None, i)
            for source, n in sizes.items() for i in range(n)]
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(sha(*map(text, r)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree(by_source[s]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    expected = {(leaf, trees[s][0], root, sha(*proof, *up)) for s, up in zip(names, above)
                for leaf, proof in zip(by_source[s], trees[s][1])}

    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    with Workspace(spark) as work:
        leaves = df.withColumn("leaf", manifest.row_digest([F.col(c) for c in df.columns]))
        proved = manifest.prove_rows(leaves, "source", ["id"], "leaf", work.stored)
        assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
        got = proved.select("leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof"),
                            manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                            manifest.fold(F.sha2("leaf", 256), F.col("proof")).alias("changed")).collect()
    assert len(got) == len(rows) and {tuple(r)[:4] for r in got} == expected
    assert all(r.folded == root != r.changed for r in got)


def test_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", None, 1)] * 40, SCHEMA) \
        .withColumn("leaf", manifest.row_digest([F.col("id")]))
    with Workspace(spark) as work:
        again = manifest.prove_rows(df, "source", ["id"], "leaf", work.stored).collect()
        assert len(again) == 40 and {r.root for r in again} == {plain_tree([sha("1:1")] * 40)[0]}
        assert manifest.prove_rows(df.where(F.lit(False)), "source", ["id"], "leaf", work.stored).collect() == []
