"""The EUR value of invoices with the subtotals of every combination of four columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.plans.rates import amount_eur_decimal, with_daily_rate
from matchbook.plans.reports import CURRENT_ROW, invoice_status

GROUPS = ("company_id", "currency", "status", "month_start")


def invoice_value_cube(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Invoices and their EUR value for each of the 16 subsets of company, currency, status and month.

    ``grouped_by`` names a row's columns; the others are null.  It tells a subtotal from a
    group of invoices without a currency or date.  Invoices are added up by all four columns
    first, so the subtotals are made from few rows.
    """
    current = invoice_status(invoices, matches, newest_row=CURRENT_ROW)
    valued = with_daily_rate(current, daily, as_of).select(
        "company_id", "currency", "status", F.trunc("invoice_date", "month").alias("month_start"),
        amount_eur_decimal().alias("eur"))
    finest = valued.groupBy(*GROUPS).agg(F.count("*").alias("n"), F.sum("eur").alias("eur"))
    used = [F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS]
    return finest.cube(*GROUPS).agg(
        F.concat_ws(",", *used).alias("grouped_by"), F.sum("n").alias("invoices"),
        F.sum("eur").cast("double").alias("amount_eur")).select("grouped_by", *GROUPS, "invoices", "amount_eur")
