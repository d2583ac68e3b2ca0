"""Exchange rates: validity intervals, the gap-filled daily table and conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.functions.columns import convert_currency, money, surrogate_key
from matchbook.functions.dates import shift_years_value
from matchbook.operators.temporal import (
    asof_lookup,
    expand_intervals,
    validity_intervals,
)
from matchbook.plans.calendar import CALENDAR_START, calendar_days, calendar_end

# Quotes used for conversion: the publisher, the source currencies and the target.
RATE_PROVIDER = "European Central Bank"
RATE_FROM_CURRENCIES = ("GBP", "USD")
RATE_TO_CURRENCY = "EUR"
BASE_CURRENCY = "EUR"
# The last quote of a series stays valid this many years past the run date.
OPEN_INTERVAL_YEARS = 10

INTERVAL_COLUMNS = ["exchange_rate_id", "to_currency", "from_currency", "exchange_rate",
                    "valid_from", "valid_to"]
DAILY_COLUMNS = ["pk", "calendar_date", "to_currency", "from_currency", "exchange_rate",
                 "valid_from", "valid_to"]


def filter_rates(rates: DataFrame, provider: str = RATE_PROVIDER,
                 from_currencies: tuple[str, ...] = RATE_FROM_CURRENCIES,
                 to_currency: str = RATE_TO_CURRENCY) -> DataFrame:
    """Keep quotes of one provider from the given currencies into one currency (exact text)."""
    return rates.where(
        (F.col("exchange_rate_provider") == F.lit(provider))
        & F.col("from_currency").isin(*from_currencies)
        & (F.col("to_currency") == F.lit(to_currency))
    )


def rate_validity_intervals(staged_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Each kept quote with ``[valid_from, valid_to)``; the last runs to ``as_of`` + 10 years.

    Quotes of one day are ordered by id, so the highest id is the one that
    counts and the others get empty intervals.  Quotes with a NULL rate are
    kept: they still end the interval of the quote before them.
    """
    kept = filter_rates(staged_rates)
    with_to = validity_intervals(
        kept, ["to_currency", "from_currency"], "valid_from",
        open_end=shift_years_value(as_of, OPEN_INTERVAL_YEARS), tiebreak=["exchange_rate_id"],
    )
    return with_to.select(*INTERVAL_COLUMNS)


def daily_rate_bound(as_of: dt.date) -> int:
    """Upper bound on rows of :func:`daily_exchange_rates`: calendar days x pairs."""
    return calendar_days(as_of) * len(RATE_FROM_CURRENCIES)


def daily_exchange_rates(staged_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """One GBP->EUR and one USD->EUR rate per calendar day, carried over gaps.

    Days before a pair's first quote, and days covered by a quote with a NULL
    rate, have no row.  The table is bounded by the calendar, whatever the
    size of the facts it is later joined to.
    """
    intervals = rate_validity_intervals(staged_rates, as_of).where(
        F.col("exchange_rate").isNotNull()
    )
    days = expand_intervals(intervals, "valid_from", "valid_to",
                            lower=CALENDAR_START, upper=calendar_end(as_of))
    return days.select(
        surrogate_key("calendar_date", "to_currency", "from_currency").alias("pk"),
        "calendar_date", "to_currency", "from_currency", "exchange_rate", "valid_from", "valid_to",
    )


def lookup_daily_rate(df: DataFrame, daily: DataFrame, currency_col: str, date_col: str,
                      as_of: dt.date) -> DataFrame:
    """Left join on currency and date that adds the day's ``exchange_rate`` (NULL if none).

    There is no condition on the target currency: the daily table only holds
    rates into EUR.  The daily table is broadcast under its calendar bound.
    """
    return asof_lookup(
        df, daily, fact_keys=[currency_col], daily_keys=["from_currency"],
        fact_day=date_col, daily_day="calendar_date", cols=["exchange_rate"],
        row_bound=daily_rate_bound(as_of),
    )


def with_daily_rate(invoices: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``exchange_rate``: the daily rate of the invoice's currency and invoice date."""
    return lookup_daily_rate(invoices, daily, "currency", "invoice_date", as_of)


def amount_eur_decimal(amount: str = "invoice_total_amount") -> F.Column:
    """Exact EUR value of a staged invoice row that carries ``exchange_rate``."""
    return convert_currency(amount, "currency", "exchange_rate", base=BASE_CURRENCY)


def invoice_amounts_eur(staged_invoices: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Every invoice row with its daily rate and EUR amount (0 where no rate applies)."""
    rated = with_daily_rate(staged_invoices, daily, as_of)
    return rated.select(
        "invoice_id", "currency", "invoice_date", "invoice_total_amount", "exchange_rate",
        amount_eur_decimal().cast("double").alias("amount_eur"),
    )


def carried_rate_days(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per source currency: days up to ``as_of`` on a quoted or a carried rate, longest carry."""
    upto = daily.where(F.col("calendar_date") <= F.lit(as_of))
    carry = F.datediff("calendar_date", "valid_from")
    return upto.groupBy("from_currency").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("calendar_date") == F.col("valid_from")).alias("quoted_days"),
        F.count_if(F.col("calendar_date") != F.col("valid_from")).alias("carried_days"),
        F.max(carry).cast("int").alias("max_carry_days"),
        F.min("calendar_date").alias("first_day"),
    )


def invoices_without_rate(staged_invoices: DataFrame, daily: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Non-EUR invoice rows that find no daily rate, counted per currency and reason."""
    candidates = staged_invoices.where(
        F.col("currency").isNull() | (F.col("currency") != F.lit(BASE_CURRENCY))
    )
    rated = with_daily_rate(candidates, daily, as_of).where(F.col("exchange_rate").isNull())
    reason = (
        F.when(~F.coalesce(F.col("currency").isin(*RATE_FROM_CURRENCIES), F.lit(False)),
               F.lit("unknown_currency"))
        .when(F.col("invoice_date").isNull(), F.lit("no_invoice_date"))
        .otherwise(F.lit("no_rate_for_date"))
    )
    return rated.groupBy("currency", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(money("invoice_total_amount")).cast("double").alias("amount"),
    )


def rate_quote_conflicts(staged_rates: DataFrame) -> DataFrame:
    """Pairs with several quotes of the provider on one day, and the quote that counts."""
    kept = staged_rates.where(
        (F.col("exchange_rate_provider") == F.lit(RATE_PROVIDER)) & F.col("valid_from").isNotNull()
    )
    grouped = kept.groupBy("to_currency", "from_currency", "valid_from").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.array_sort(F.collect_list("exchange_rate_id")).alias("ids"),
        F.max("exchange_rate_id").alias("chosen_id"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
    )
    return grouped.where(F.col("quotes") >= 2)


def exchange_rate_gaps(staged_rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Stretches of business days (Monday to Friday) without a quote, per currency pair.

    Between two consecutive kept quotes of a pair, every weekday strictly
    between their dates is a day on a carried rate.  One row per gap with at
    least one such weekday, cut at the run date: the pair, the first and last missing weekday, and
    how many there are.  Quote tables are small and bounded, so the days of
    each gap are generated and counted directly.
    """
    ends = F.least("valid_to", F.date_add(F.lit(as_of), 1))
    intervals = rate_validity_intervals(staged_rates, as_of) \
        .where(F.col("valid_to") < F.lit(shift_years_value(as_of, OPEN_INTERVAL_YEARS))) \
        .withColumn("valid_to", ends) \
        .where(F.col("valid_from").isNotNull() & (F.datediff("valid_to", "valid_from") > 1))
    days = intervals.select(
        "to_currency", "from_currency", "valid_from", "valid_to",
        F.explode(F.sequence(F.date_add("valid_from", 1), F.date_sub("valid_to", 1))).alias("d"))
    weekdays = days.where(F.weekday("d") < 5)
    return weekdays.groupBy("to_currency", "from_currency", "valid_from", "valid_to").agg(
        F.min("d").alias("gap_start"), F.max("d").alias("gap_end"),
        F.count(F.lit(1)).alias("missing_business_days"),
    ).select("to_currency", "from_currency", "gap_start", "gap_end", "missing_business_days")
