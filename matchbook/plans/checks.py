"""The declared data checks of the sources, the staged tables and the derived models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.operators.quality import Check, check_freshness, quality_report

CURRENCIES = ("EUR", "GBP", "USD")
OPINIONS = ("approved", "rejected")
EXPERT_TYPES = ("system", "user")
PROVIDERS = ("European Central Bank",)


def _not_null(layer: str, table: str, *cols: str) -> list[Check]:
    return [Check(layer, table, c, "not_null") for c in cols]


def _due_after_invoice_date() -> F.Column:
    return F.col("invoice_due_date") > F.col("invoice_date")


def source_checks() -> list[Check]:
    """Thirty checks on the raw sources and their staged forms."""
    s, g = "source", "staged"
    return [
        Check(s, "invoices", "invoice_id", "unique"),
        *_not_null(s, "invoices", "invoice_id"),
        Check(s, "invoice_transaction_matches", "invoice_id,transaction_id,created_at",
              "unique_combination", columns=("invoice_id", "transaction_id", "created_at")),
        Check(g, "stage_invoices", "invoice_id", "unique"),
        *_not_null(g, "stage_invoices", "invoice_id", "company_id", "currency", "invoice_number",
                   "invoice_total_amount"),
        Check(g, "stage_invoices", "currency", "accepted_values", values=CURRENCIES),
        Check(g, "stage_invoices", "invoice_total_amount", "accepted_range", min_value=0),
        Check(g, "stage_invoices", "invoice_due_date", "expression_is_true",
              predicate=_due_after_invoice_date),
        Check(g, "stage_matches", "pk", "unique"),
        *_not_null(g, "stage_matches", "pk", "invoice_id"),
        Check(g, "stage_matches", "invoice_id", "relationships", parent="stage_invoices",
              parent_field="invoice_id"),
        *_not_null(g, "stage_matches", "transaction_id"),
        Check(g, "stage_matches", "expert_opinion", "accepted_values", values=OPINIONS),
        Check(g, "stage_matches", "expert_type", "accepted_values", values=EXPERT_TYPES),
        Check(g, "stage_rates", "exchange_rate_id", "unique"),
        *_not_null(g, "stage_rates", "exchange_rate_id", "to_currency"),
        Check(g, "stage_rates", "to_currency", "accepted_values", values=CURRENCIES),
        *_not_null(g, "stage_rates", "from_currency"),
        Check(g, "stage_rates", "from_currency", "accepted_values", values=CURRENCIES),
        *_not_null(g, "stage_rates", "exchange_rate"),
        Check(g, "stage_rates", "exchange_rate", "accepted_range", min_value=0),
        *_not_null(g, "stage_rates", "exchange_rate_provider"),
        Check(g, "stage_rates", "exchange_rate_provider", "accepted_values", values=PROVIDERS),
        *_not_null(g, "stage_rates", "valid_from"),
    ]


def model_checks() -> list[Check]:
    """Thirty-five checks on the calendar and the daily exchange rates."""
    m = "model"
    return [
        Check(m, "calendar", "calendar_date", "unique"),
        *_not_null(m, "calendar", "calendar_date", "year_actual", "day_of_year",
                   "first_day_of_year", "quarter_actual"),
        Check(m, "calendar", "quarter_actual", "accepted_values", values=(1, 2, 3, 4)),
        *_not_null(m, "calendar", "year_quarter", "day_of_quarter", "first_day_of_quarter",
                   "month_name", "month_actual"),
        Check(m, "calendar", "month_actual", "accepted_values", values=tuple(range(1, 13))),
        *_not_null(m, "calendar", "day_of_month", "first_day_of_month", "last_day_of_month",
                   "first_day_of_week", "day_of_week"),
        Check(m, "calendar", "day_of_week", "accepted_values", values=tuple(range(1, 8))),
        *_not_null(m, "calendar", "last_day_of_week", "day_name", "today_last_year",
                   "today_last_2_year"),
        Check(m, "exchange_rates", "pk", "unique"),
        *_not_null(m, "exchange_rates", "pk", "calendar_date"),
        Check(m, "exchange_rates", "calendar_date", "relationships", parent="calendar",
              parent_field="calendar_date"),
        *_not_null(m, "exchange_rates", "to_currency"),
        Check(m, "exchange_rates", "to_currency", "accepted_values", values=("EUR",)),
        *_not_null(m, "exchange_rates", "from_currency"),
        Check(m, "exchange_rates", "from_currency", "accepted_values", values=("GBP", "USD")),
        *_not_null(m, "exchange_rates", "exchange_rate"),
        Check(m, "exchange_rates", "exchange_rate", "accepted_range", min_value=0),
        *_not_null(m, "exchange_rates", "valid_from", "valid_to"),
    ]


def source_quality_report(raw_invoices: DataFrame, raw_matches: DataFrame,
                          staged: dict[str, DataFrame]) -> DataFrame:
    """The thirty source and staging checks; ``staged`` maps stage_* names to DataFrames."""
    tables = {"invoices": raw_invoices, "invoice_transaction_matches": raw_matches, **staged}
    return quality_report(tables, source_checks())


def model_quality_report(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """The thirty-five checks of the calendar and the daily rates."""
    return quality_report({"calendar": calendar, "exchange_rates": daily}, model_checks())


WARN_AFTER = dt.timedelta(hours=24)
ERROR_AFTER = dt.timedelta(days=15)


def source_freshness(raw_invoices: DataFrame, raw_matches: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Age of the newest invoice and newest opinion: pass up to 24 h, warn up to 15 days."""
    return check_freshness(raw_invoices, "created_at", now, WARN_AFTER, ERROR_AFTER,
                           "invoices").unionByName(
        check_freshness(raw_matches, "created_at", now, WARN_AFTER, ERROR_AFTER,
                        "invoice_transaction_matches"))
