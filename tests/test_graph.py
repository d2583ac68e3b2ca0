"""Connected invoice clusters checked against union-find in Python."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from matchbook import jobs
from matchbook.operators.graph import (
    bipartite_components, component_sizes, connected_components)
from matchbook.session import Workspace


def union_find_groups(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for inv, tx in edges:
        a, b = find(("i", inv)), find(("t", tx))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        invs = sorted((n[1] for n in nodes if n[0] == "i"), key=lambda s: s.encode("utf-8"))
        txs = [n for n in nodes if n[0] == "t"]
        for inv in invs:
            out[inv] = (invs[0], len(invs), len(txs))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    m = pd.read_parquet(os.path.join(data_dir, "invoice_transaction_matches.parquet"))
    m = m[m.invoice_id.notna() & m.transaction_id.notna()]
    want = union_find_groups(zip(m.invoice_id, m.transaction_id))
    got = {r.invoice_id: (r.group_id, r.group_invoices, r.group_transactions)
           for r in jobs.transaction_invoice_groups(spark, data_dir).collect()}
    assert got == want


def chain(order):
    """A made-up chain of invoices, each linked to the next by a transaction of its own."""
    return [(f"i{a:04d}", f"t{k:04d}") for k, pair in enumerate(zip(order, order[1:]))
            for a in pair]


@pytest.mark.parametrize("order", [
    list(range(300, 0, -1)),
    random.Random(5).sample(range(1000), 1000),
], ids=["least at the end", "random order"])
def test_long_chain_settles_in_few_rounds(spark, monkeypatch, order):
    steps = []
    store = Workspace.stored
    monkeypatch.setattr(Workspace, "stored",
                        lambda self, df, name: steps.append(name) or store(self, df, name))
    df = spark.createDataFrame(chain(order) + [(None, "t9999")],
                               "invoice_id string, transaction_id string")
    inv, tx = bipartite_components(df, "invoice_id", "transaction_id")
    sizes = component_sizes(inv, tx, "invoice_id", "transaction_id").collect()
    assert {r.label for r in sizes} == {f"i{min(order):04d}"}
    assert {(r.left_nodes, r.right_nodes) for r in sizes} == {(len(order), len(order) - 1)}
    assert steps.count("hooks") < 20


def test_components_of_no_links(spark):
    none = spark.createDataFrame([(None, 1), (2, None)], "a long, b long")
    assert connected_components(none, "a", "b").collect() == []
    alone = spark.createDataFrame([(4, 4), (7, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(alone, "a", "b").collect())) == [
        (4, 4), (5, 5), (7, 5)]
