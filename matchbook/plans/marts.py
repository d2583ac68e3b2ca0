"""The three reconciliation marts and their close relatives.

* system match coverage -- share of invoices the system gave any opinion on;
* rejected value -- EUR value of invoices a user has ever rejected a match for;
* top customers -- company names with the most reconciled invoices, and who
  reconciled them (credited to the type of each invoice's newest approval).

"Ever rejected" and "ever approved" are deliberate: the opinion filter comes
before the newest-row choice, so a rejection later overturned still counts.
The ``*_current`` variants judge each pair by its newest opinion instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.columns import exact_percent, rounded_percent
from matchbook.operators.relational import (
    count_by_category,
    keep_matching,
    latest_per_key,
    membership_flags,
    money_total,
    order_key,
    top_k,
)
from matchbook.plans.rates import amount_eur_decimal, with_daily_rate
from matchbook.plans.staging import filter_matches

# Newest opinion first; ties by transaction and expert so the choice is stable.
APPROVAL_ORDER = [
    ("created_at", "desc", "last"),
    ("transaction_id", "asc", "last"),
    ("expert_type", "asc", "last"),
    ("expert_email", "asc", "last"),
]
# Newest opinion of a pair over all its rows; NULL time is the oldest.
PAIR_ORDER = [
    ("created_at", "desc", "last"),
    ("expert_opinion", "asc", "last"),
    ("expert_type", "asc", "last"),
    ("expert_email", "asc", "last"),
]
# Newest delivered version of an invoice.
INVOICE_VERSION_ORDER = [
    ("created_at", "desc", "last"),
    ("invoice_total_amount", "desc", "last"),
    ("invoice_number", "asc", "last"),
]


def invoice_ids(invoices: DataFrame) -> DataFrame:
    """Distinct non-null invoice ids."""
    return invoices.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()


def invoice_system_match_flags(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Each distinct invoice id with ``has_system_match`` 1 or 0.

    Invoice ids and system-opinion ids meet in one grouped aggregation, so
    the opinions are shuffled once and a hot invoice is one row per map task.
    """
    system = filter_matches(matches, expert_type="system").select("invoice_id")
    flags = membership_flags("invoice_id", {"known": invoices.select("invoice_id"),
                                            "system": system})
    return flags.where("known").select(
        "invoice_id", F.col("system").cast("int").alias("has_system_match"))


def system_match_percentage(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Percentage of distinct invoices with any system opinion, approved or rejected."""
    flags = invoice_system_match_flags(invoices, matches)
    return flags.agg(
        exact_percent(F.sum("has_system_match"), F.count("invoice_id"))
        .alias("percentage_invoices_with_system_match")
    )


def user_rejected_ids(matches: DataFrame) -> DataFrame:
    """Invoice ids with at least one user rejection, at any time."""
    return filter_matches(matches, expert_type="user", opinion="rejected").select(
        "invoice_id"
    ).distinct()


def rejected_invoice_rows(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                          as_of: dt.date, qualifying: DataFrame | None = None) -> DataFrame:
    """Invoice rows of qualifying ids with their exact EUR value in ``amount_eur_dec``."""
    ids = user_rejected_ids(matches) if qualifying is None else qualifying
    rows = keep_matching(invoices, ids, "invoice_id")
    return with_daily_rate(rows, daily, as_of).withColumn("amount_eur_dec", amount_eur_decimal())


def rejected_amount_eur(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """EUR total of invoice rows that a user has ever rejected a match for."""
    rows = rejected_invoice_rows(invoices, matches, daily, as_of)
    return money_total(rows, "amount_eur_dec", "total_monetary_amount_active_rejected_in_eur")


def rejected_amount_by_month_eur(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                                 as_of: dt.date) -> DataFrame:
    """The rejected EUR value split by the month of the invoice date."""
    rows = rejected_invoice_rows(invoices, matches, daily, as_of)
    return rows.groupBy(F.trunc("invoice_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.round(F.sum("amount_eur_dec"), 2).cast("double").alias("amount_eur"),
    )


def latest_match_opinion(matches: DataFrame) -> DataFrame:
    """Newest opinion row of every (invoice_id, transaction_id), with its row count."""
    return latest_per_key(
        matches, ["invoice_id", "transaction_id"], PAIR_ORDER,
        payload=["expert_email", "expert_opinion", "expert_type", "created_at"],
        extra={"opinions": F.count(F.lit(1))},
    )


def rejected_amount_eur_current(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                                as_of: dt.date) -> DataFrame:
    """EUR total of invoices with a pair whose newest opinion is a user rejection."""
    current = latest_match_opinion(matches)
    ids = filter_matches(current, expert_type="user", opinion="rejected").select(
        "invoice_id").distinct()
    rows = rejected_invoice_rows(invoices, matches, daily, as_of, qualifying=ids)
    return money_total(rows, "amount_eur_dec", "total_amount_current_rejected_in_eur")


def latest_approval_per_invoice(matches: DataFrame) -> DataFrame:
    """Per invoice, its newest approval across transactions and the number of approvals."""
    approvals = filter_matches(matches, opinion="approved").where(F.col("invoice_id").isNotNull())
    return latest_per_key(
        approvals, ["invoice_id"], APPROVAL_ORDER,
        payload=["transaction_id", "expert_type", "expert_email", "created_at"],
        extra={"approvals": F.count(F.lit(1))},
    ).select("invoice_id", "transaction_id", "expert_type", "expert_email", "created_at",
             "approvals")


def credited_approvals(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Per known invoice with an approval: the newest approval's type and the company name.

    The newest approval per pair and then per invoice is the newest approval
    per invoice under one ordering, so one aggregation by invoice suffices.
    The invoice's name (from its newest delivered row) is also a per-invoice
    minimum, so approvals and invoice rows are unioned and reduced in one
    grouped aggregation: one shuffle, pre-aggregated on the map side, and no
    join.
    """
    approvals = filter_matches(matches, opinion="approved").where(F.col("invoice_id").isNotNull())
    rows = invoices.where(F.col("invoice_id").isNotNull())
    newest_approval = F.struct(*order_key(approvals, APPROVAL_ORDER), F.col("expert_type"))
    newest_row = F.struct(*order_key(rows, INVOICE_VERSION_ORDER), F.col("company_name"))
    union = approvals.select("invoice_id", newest_approval.alias("a")).unionByName(
        rows.select("invoice_id", newest_row.alias("n")), allowMissingColumns=True)
    best = union.groupBy("invoice_id").agg(F.min("a").alias("a"), F.min("n").alias("n"))
    return best.where(F.col("a").isNotNull() & F.col("n").isNotNull()).select(
        "invoice_id", F.col("a.expert_type").alias("expert_type"),
        F.col("n.company_name").alias("company_name"))


def company_reconciliation_summary(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Per company name: reconciled invoices and the shares credited to system and users."""
    credited = credited_approvals(invoices, matches)
    counts = count_by_category(
        credited, ["company_name"], "expert_type",
        {"system_count": "system", "user_count": "user"}, "invoice_id",
        total="total_reconciled_invoices",
    )
    return counts.select(
        "company_name", "total_reconciled_invoices", "system_count", "user_count",
        rounded_percent("system_count", "total_reconciled_invoices")
        .alias("percentage_reconciled_by_system"),
        rounded_percent("user_count", "total_reconciled_invoices")
        .alias("percentage_reconciled_by_user"),
    )


def top_customer_reconciliation(invoices: DataFrame, matches: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` company names with the most reconciled invoices (ties by name)."""
    summary = company_reconciliation_summary(invoices, matches)
    return top_k(summary, "total_reconciled_invoices", k, tiebreak=["company_name"]).select(
        "company_name", "total_reconciled_invoices",
        "percentage_reconciled_by_system", "percentage_reconciled_by_user",
    )
