"""How the reconciliation backlog stands and stood: month-end counts and revaluation.

The month-end report never joins opinions to months.  A pair's opinion only
matters at the end of the months in which it changes, so each pair is reduced
to one row per such month, each invoice to the months in which its status
changes, and running sums over those few rows give every month's counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.columns import money, rate_decimal, round_money
from matchbook.operators.relational import latest_per_key
from matchbook.plans.marts import PAIR_ORDER
from matchbook.plans.rates import RATE_FROM_CURRENCIES, lookup_daily_rate, with_daily_rate
from matchbook.plans.reports import (
    CURRENT_ROW,
    invoice_status,
    is_approved,
    is_rejected,
    reconciliation_status,
)

STATUSES = ("unmatched", "pending", "rejected", "reconciled")


def _month(ts: str | Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def _pair_changes(matches: DataFrame) -> DataFrame:
    """Per invoice and month: by how much its pair counts change in that month."""
    dated = matches.where(F.col("invoice_id").isNotNull() & F.col("created_at").isNotNull()) \
        .withColumn("month", _month("created_at"))
    newest = latest_per_key(dated, ["invoice_id", "transaction_id", "month"], PAIR_ORDER,
                            payload=["expert_opinion"])
    before = Window.partitionBy("invoice_id", "transaction_id").orderBy("month")
    flags = {"pairs": F.lit(1),
             "approved_pairs": F.coalesce(is_approved().cast("int"), F.lit(0)),
             "rejected_pairs": F.coalesce(is_rejected().cast("int"), F.lit(0))}
    return newest.select("invoice_id", "month", *[
        (flag - F.lag(flag, 1, 0).over(before)).alias(name) for name, flag in flags.items()])


def month_end_backlog(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoices by status as they stood at the end of each calendar month.

    An invoice counts from the month of its earliest row; its status follows from
    the newest opinion that each of its pairs had by then.  Months run from the
    first invoice's to the last event's, months without events included.
    """
    created = invoices.where(F.col("invoice_id").isNotNull() & F.col("created_at").isNotNull()) \
        .groupBy("invoice_id").agg(F.min("created_at").alias("created_at"))
    events = _pair_changes(matches).unionByName(
        created.select("invoice_id", _month("created_at").alias("month"), F.lit(1).alias("known")),
        allowMissingColumns=True)
    counts = ["pairs", "approved_pairs", "rejected_pairs", "known"]
    monthly = events.groupBy("invoice_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    so_far = Window.partitionBy("invoice_id").orderBy("month")
    running = monthly.select("invoice_id", "month", *[
        F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in counts])
    status = running.where(F.col("known") > 0).select(
        "invoice_id", "month", reconciliation_status().alias("status"))
    moves = status.withColumn("earlier", F.lag("status").over(so_far)) \
        .where(~F.col("status").eqNullSafe(F.col("earlier")))
    per_month = moves.groupBy("month").agg(*[
        (F.count_if(F.col("status") == s) - F.count_if(F.col("earlier") == s)).alias(s)
        for s in STATUSES])
    # One row for each calendar month: few enough for a running sum over all of them.
    months = _months(invoices, matches).join(per_month, "month", "left")
    all_before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.select("month", *[
        F.coalesce(F.sum(s).over(all_before), F.lit(0)).alias(s) for s in STATUSES])
    return totals.select(F.last_day("month").alias("month_end"),
                         sum(F.col(s) for s in STATUSES).alias("invoices"), *STATUSES)


def _months(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Every month from the first invoice's creation to the latest event of either table."""
    events = invoices.select(
        F.when(F.col("invoice_id").isNotNull(), F.col("created_at")).alias("start"),
        F.col("created_at").alias("event"),
    ).unionByName(matches.select(F.col("created_at").alias("event")), allowMissingColumns=True)
    span = events.agg(_month(F.min("start")).alias("first"), _month(F.max("event")).alias("last"))
    return span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))


def open_invoice_revaluation(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                             as_of: dt.date) -> DataFrame:
    """Open foreign-currency invoices per company, at the invoice date's and the run date's rate.

    Open means dated up to ``as_of`` and not reconciled.  Invoices without a rate on
    either day are counted in ``without_rate`` and left out of the four sums.
    """
    current = invoice_status(invoices, matches, newest_row=CURRENT_ROW)
    open_rows = current.where(
        (F.col("status") != "reconciled") & F.col("currency").isin(*RATE_FROM_CURRENCIES)
        & F.col("invoice_total_amount").isNotNull() & (F.col("invoice_date") <= F.lit(as_of)))
    rated = with_daily_rate(open_rows, daily, as_of) \
        .withColumnRenamed("exchange_rate", "invoice_rate").withColumn("run_date", F.lit(as_of))
    rated = lookup_daily_rate(rated, daily, "currency", "run_date", as_of) \
        .withColumnRenamed("exchange_rate", "run_rate")
    has_rates = F.col("invoice_rate").isNotNull() & F.col("run_rate").isNotNull()
    amount = F.when(has_rates, money("invoice_total_amount"))
    sums = rated.groupBy("company_id", "currency").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.count_if(~has_rates).alias("without_rate"),
        F.sum(amount).alias("amount"),
        F.sum(amount * rate_decimal("invoice_rate")).alias("then"),
        F.sum(amount * rate_decimal("run_rate")).alias("now"))
    return sums.select(
        "company_id", "currency", "open_invoices", "without_rate",
        round_money("amount").alias("open_amount"),
        round_money("then").alias("eur_at_invoice_date"),
        round_money("now").alias("eur_at_as_of"),
        round_money(F.col("now") - F.col("then")).alias("change_eur"))
