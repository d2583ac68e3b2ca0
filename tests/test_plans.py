"""Plan shape: no nested-loop joins, no Python in the SQL marts, pruned scans."""

from __future__ import annotations

import pytest

from matchbook import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_exchange_rates", "rejected_amount_eur",
                                  "invoice_amounts_eur", "overdue_unreconciled_invoices"])
def test_rate_lookups_use_equi_joins(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["system_match_percentage", "rejected_amount_eur",
                                  "top_customer_reconciliation", "latest_match_opinion",
                                  "quality_report", "ingest_invoice_pages_plan"])
def test_marts_stay_in_the_jvm(spark, sf_small, name):
    if name == "ingest_invoice_pages_plan":
        df = jobs.pages.ingest_invoice_pages(jobs.read_table(spark, sf_small, "invoice_api_pages"))
    else:
        df = getattr(jobs, name)(spark, sf_small)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.system_match_percentage(spark, sf_small))
    assert "ReadSchema: struct<invoice_id:string>" in plan
    assert "PushedFilters: [IsNotNull(expert_type), EqualTo(expert_type,system)" in plan


def test_newest_row_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.latest_match_opinion(spark, sf_small))
    assert "partial_min" in plan


READ_ONLY = [
    "stage_invoices", "stage_matches", "stage_rates", "system_match_percentage",
    "rejected_amount_eur", "top_customer_reconciliation", "company_reconciliation_summary",
    "invoice_system_match_flags", "rejected_amount_by_month_eur", "rejected_amount_eur_current",
    "latest_match_opinion", "latest_approval_per_invoice", "rate_validity_intervals",
    "daily_exchange_rates", "invoice_amounts_eur", "carried_rate_days", "invoices_without_rate",
    "rate_quote_conflicts", "exchange_rate_gaps", "quarterly_system_match_rate",
    "monthly_reconciliation_kpis", "period_to_date_reconciled", "unmatched_invoices",
    "overdue_unreconciled_invoices", "multi_invoice_transactions", "daily_match_activity",
    "invoice_reconciliation_status", "invoice_value_by_status_eur", "system_override_rate",
    "expert_workload", "time_to_first_approval", "user_rejected_invoices",
    "null_required_fields", "duplicate_invoice_ids", "unexpected_category_values",
    "orphan_matches", "nonpositive_amounts", "invalid_due_dates", "duplicate_match_opinions",
    "company_name_variants", "shared_company_names", "dedupe_invoices",
    "approx_distinct_invoices_per_company", "approx_amount_quantiles",
    "approx_hours_to_approval_quantiles", "reconciliation_backlog_age", "reviewer_agreement",
    "quality_report", "model_quality_checks", "source_freshness", "unwrap_page_bodies",
    "resume_points", "page_record_keys",
]
PYTHON_ALLOWED = {"company_name_variants"}


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_pairwise_joins_and_python_only_where_needed(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan
