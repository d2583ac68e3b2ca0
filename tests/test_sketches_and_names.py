"""Reports with no plain SQL statement, checked against brute force in pandas."""

from __future__ import annotations

import math
import os
import unicodedata

import pandas as pd
import pytest

from matchbook import jobs


def _invoices(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, "invoices.parquet"))


def _form(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).split()).lower()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_company_name_variants_brute_force(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    inv = _invoices(data_dir)
    inv = inv[inv.company_name.notna()]
    expected = {}
    for cid, grp in inv.groupby("company_id", dropna=False):
        counts = grp.company_name.value_counts()
        if len(counts) < 2:
            continue
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]
        forms = {_form(n) for n in counts.index}
        expected[cid] = (len(counts), len(forms), best)
    got = {r.company_id: (r.spellings, r.forms, r.top_name)
           for r in jobs.company_name_variants(spark, data_dir).collect()}
    assert got == expected
    assert all(f <= s for s, f, _ in got.values())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    inv = _invoices(data_dir)
    exact = inv.groupby("company_id", dropna=False).agg(
        rows=("company_id", "size"), ids=("invoice_id", "nunique"))
    got = {r.company_id: (r.rows, r.invoices_estimate)
           for r in jobs.approx_distinct_invoices_per_company(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for cid, row in exact.iterrows():
        rows, est = got[None if pd.isna(cid) else cid]
        assert rows == row.rows
        assert est <= rows
        assert math.floor(row.ids * 0.95) <= est <= math.ceil(row.ids * 1.05)


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return any(v == got and abs((i + 1) - target) <= slack for i, v in enumerate(values))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_amount_quantiles_rank_error(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    inv = _invoices(data_dir)
    inv = inv[inv.currency.isin(["EUR", "GBP", "USD"]) & inv.totalAmount.notna()]
    for r in jobs.approx_amount_quantiles(spark, data_dir).collect():
        vals = inv[inv.currency == r.currency].totalAmount.tolist()
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got), (r.currency, q, got)


def test_hours_quantiles_rank_error(spark, sf_small):
    firsts = jobs.time_to_first_approval(spark, sf_small).toPandas()
    for r in jobs.approx_hours_to_approval_quantiles(spark, sf_small).collect():
        grp = firsts[firsts.approved_by.isna()] if r.approved_by is None else \
            firsts[firsts.approved_by == r.approved_by]
        vals = grp.hours.tolist()
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)
