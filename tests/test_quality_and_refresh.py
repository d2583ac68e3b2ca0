"""Data checks, freshness and the refresh job on the hand-sized case and its dirty variants."""

from __future__ import annotations

import datetime as dt

import pytest

from matchbook import jobs
from matchbook.operators import quality as Q
from matchbook.plans import checks, marts, rates, refresh, staging
from tests import hand_case as H


def _marts(spark):
    inv, mat, rat = H.frames(spark)
    si, sm, sr = staging.stage_invoices(inv), staging.stage_matches(mat), staging.stage_rates(rat)
    daily = rates.daily_exchange_rates(sr, H.AS_OF)
    return si, sm, daily


def test_hand_case_marts(spark):
    si, sm, daily = _marts(spark)
    pct = marts.system_match_percentage(si, sm).first()[0]
    assert pct == pytest.approx(400 / 7)
    assert marts.rejected_amount_eur(si, sm, daily, H.AS_OF).first()[0] == 1120.00
    top = [tuple(r) for r in marts.top_customer_reconciliation(si, sm).collect()]
    assert top == [("Alder", 3, 66.67, 33.33), (None, 1, 0.0, 100.0)]


def test_hand_case_daily_rates(spark):
    _si, _sm, daily = _marts(spark)
    counts = {r.from_currency: r["count"] for r in daily.groupBy("from_currency").count().collect()}
    assert counts == {"USD": 1899, "GBP": 1898}


def test_refresh_builds_clean_marts_and_reruns_identically(spark, scratch_dir):
    inv, mat, rat = H.frames(spark)
    first = {r.mart: (r.status, r.row_count)
             for r in refresh.refresh_marts(spark, inv, mat, rat, scratch_dir, H.AS_OF).collect()}
    assert first == {m: ("built", 1 if m != "top_5_customer_reconciliation" else 2)
                     for m in refresh.MARTS}
    assert spark.table("monetary_amount_active_rejected_matches").first()[0] == 1120.00
    assert spark.read.parquet(f"{scratch_dir}/run-*/models/calendar").count() == 47190
    assert spark.read.parquet(f"{scratch_dir}/run-*/models/exchange_rates").count() == 3797
    again = {r.mart: (r.status, r.row_count)
             for r in refresh.refresh_marts(spark, inv, mat, rat, scratch_dir, H.AS_OF).collect()}
    assert again == first


def test_refresh_skips_only_marts_reading_a_failed_table(spark, scratch_dir):
    inv, mat, rat = H.frames(spark)
    refresh.refresh_marts(spark, inv, mat, rat, scratch_dir, H.AS_OF)
    bad_rates = H.rate_rows() + [("R5", "EUR", "GBP", -1.0, "European Central Bank",
                                  dt.date(2024, 2, 1))]
    _i, _m, rat_bad = H.frames(spark, rates=bad_rates)
    out = {r.mart: r.status for r in
           refresh.refresh_marts(spark, inv, mat, rat_bad, scratch_dir, H.AS_OF).collect()}
    assert out == {"system_match_percentage": "built",
                   "monetary_amount_active_rejected_matches": "skipped",
                   "top_5_customer_reconciliation": "built"}
    assert spark.table("monetary_amount_active_rejected_matches").first()[0] == 1120.00


def _report(spark, invoices=None, matches=None):
    inv, mat, rat = H.frames(spark, invoices=invoices, matches=matches)
    rep = checks.source_quality_report(inv, mat, {
        "stage_invoices": staging.stage_invoices(inv), "stage_matches": staging.stage_matches(mat),
        "stage_rates": staging.stage_rates(rat)})
    return {(r.table_name, r.column_name, r.check_name): r.failures for r in rep.collect()}


def _with(rows, index, **changes):
    cols = ["invoice_id", "company_id", "company_name", "counter_party", "currency",
            "invoice_number", "totalAmount", "created_at", "invoice_date", "invoice_due_date"]
    row = list(rows[index])
    for k, v in changes.items():
        row[cols.index(k)] = v
    return tuple(row)


def test_clean_case_passes_all_thirty_checks(spark):
    rep = _report(spark)
    assert len(rep) == 30
    assert sum(rep.values()) == 0


def test_dirty_variants_fail_as_expected(spark):
    inv = H.invoice_rows()
    nulls = [_with(inv, 0, currency=None), _with(inv, 1, currency=None)] + inv[2:]
    assert _report(spark, invoices=nulls)[("stage_invoices", "currency", "not_null")] == 2
    dup = inv + [inv[0], inv[0], _with(inv, 1, invoice_id=None), _with(inv, 2, invoice_id=None)]
    assert _report(spark, invoices=dup)[("stage_invoices", "invoice_id", "unique")] == 1
    chf = [_with(inv, 0, currency="CHF"), _with(inv, 1, currency="CHF"),
           _with(inv, 2, currency=None)] + inv[3:]
    assert _report(spark, invoices=chf)[("stage_invoices", "currency", "accepted_values")] == 1
    amounts = [_with(inv, 0, totalAmount=0.0), _with(inv, 1, totalAmount=-1.0),
               _with(inv, 2, totalAmount=None)] + inv[3:]
    assert _report(spark, invoices=amounts)[
        ("stage_invoices", "invoice_total_amount", "accepted_range")] == 2
    due = [_with(inv, 0, invoice_due_date=inv[0][8]), _with(inv, 1, invoice_due_date=None)] + inv[2:]
    assert _report(spark, invoices=due)[
        ("stage_invoices", "invoice_due_date", "expression_is_true")] == 1
    mat = H.match_rows()
    orphans = mat + [("I9", "TX", None, "approved", "system", dt.datetime(2024, 3, 1)),
                     (None, "TY", None, "approved", "system", dt.datetime(2024, 3, 1)),
                     ("I9", "TZ", None, "approved", "system", dt.datetime(2024, 3, 2))]
    assert _report(spark, matches=orphans)[("stage_matches", "invoice_id", "relationships")] == 2
    repeats = mat + [mat[0], ("I1", "T1", None, "approved", "system", None),
                     ("I1", "T1", None, "rejected", "user", None)]
    assert _report(spark, matches=repeats)[
        ("invoice_transaction_matches", "invoice_id,transaction_id,created_at",
         "unique_combination")] == 2


def test_freshness_boundaries(spark):
    _inv, mat, _r = H.frames(spark)
    newest = dt.datetime(2024, 3, 6, 9, 0, 0)
    for delta, status in [(dt.timedelta(hours=24), "pass"),
                          (dt.timedelta(hours=24, seconds=1), "warn"),
                          (dt.timedelta(days=15), "warn"),
                          (dt.timedelta(days=15, seconds=1), "error"),
                          (dt.timedelta(seconds=-5), "pass")]:
        row = Q.check_freshness(mat, "created_at", newest + delta, checks.WARN_AFTER,
                                checks.ERROR_AFTER, "m").first()
        assert (row.status, row.age_seconds) == (status, int(delta.total_seconds()))
    empty = mat.where("false")
    assert Q.check_freshness(empty, "created_at", newest, checks.WARN_AFTER, checks.ERROR_AFTER,
                             "m").first().status == "error"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_agrees_with_row_listings(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    rep = {(r.table_name, r.column_name, r.check_name): r.failures
           for r in jobs.quality_report(spark, d).collect()}
    assert len(rep) == 30
    assert rep[("invoices", "invoice_id", "unique")] == jobs.duplicate_invoice_ids(spark, d).count()
    assert rep[("invoice_transaction_matches", "invoice_id,transaction_id,created_at",
                "unique_combination")] == jobs.duplicate_match_opinions(spark, d).count()
    assert rep[("stage_matches", "invoice_id", "relationships")] == \
        jobs.orphan_matches(spark, d).count()
    assert rep[("stage_invoices", "invoice_total_amount", "accepted_range")] == \
        jobs.nonpositive_amounts(spark, d).count()
    assert rep[("stage_invoices", "invoice_due_date", "expression_is_true")] == \
        jobs.invalid_due_dates(spark, d).count()
    nulls = jobs.null_required_fields(spark, d).collect()
    for raw, staged in [("company_id", "company_id"), ("currency", "currency"),
                        ("invoice_number", "invoice_number"),
                        ("totalAmount", "invoice_total_amount")]:
        assert rep[("stage_invoices", staged, "not_null")] == \
            sum(raw in r.null_columns for r in nulls)
    unexpected = {(r.table_name, r.column_name): 0 for r in []}
    for r in jobs.unexpected_category_values(spark, d).collect():
        unexpected[(r.table_name, r.column_name)] = unexpected.get((r.table_name, r.column_name), 0) + 1
    assert rep[("stage_invoices", "currency", "accepted_values")] == \
        unexpected.get(("invoices", "currency"), 0)
    assert rep[("stage_matches", "expert_type", "accepted_values")] == \
        unexpected.get(("invoice_transaction_matches", "expert_type"), 0)


def test_model_checks_pass_on_built_models(spark, sf_small):
    rep = jobs.model_quality_checks(spark, sf_small).collect()
    assert len(rep) == 35
    assert all(r.status == "pass" for r in rep)
