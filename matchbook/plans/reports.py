"""Operational reports over invoices and match opinions.

Most reports need a few yes/no facts per invoice (any system opinion, any
approval, any user rejection).  :func:`invoice_match_facts` computes them in
one aggregation over the opinions, pre-aggregated on the map side, and the
reports join that per-invoice table instead of the raw opinions, so a hot
invoice never multiplies rows in a join.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchbook.functions.columns import epoch_micros, year_quarter_label
from matchbook.functions.dates import YEARS_BACK_SUFFIX, period_to_date_flags, shift_years_value
from matchbook.operators.graph import bipartite_components, component_sizes
from matchbook.operators.relational import (
    drop_matching,
    keep_matching,
    latest_per_key,
    order_key,
)
from matchbook.plans.marts import INVOICE_VERSION_ORDER, invoice_ids, latest_match_opinion
from matchbook.plans.rates import BASE_CURRENCY, amount_eur_decimal, with_daily_rate
from matchbook.plans.staging import INVOICE_COLUMNS



def is_system() -> F.Column:
    return F.col("expert_type") == F.lit("system")


def is_user() -> F.Column:
    return F.col("expert_type") == F.lit("user")


def is_approved() -> F.Column:
    return F.col("expert_opinion") == F.lit("approved")


def is_rejected() -> F.Column:
    return F.col("expert_opinion") == F.lit("rejected")


def expert_name() -> F.Column:
    """A reviewer's e-mail, trimmed and in lower case."""
    return F.lower(F.regexp_replace("expert_email", r"(?U)^\s+|\s+$", ""))


def invoice_match_facts(matches: DataFrame) -> DataFrame:
    """Per invoice id: has_system, has_approved and has_user_rejected booleans."""
    return matches.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.coalesce(F.bool_or(is_system()), F.lit(False)).alias("has_system"),
        F.coalesce(F.bool_or(is_approved()), F.lit(False)).alias("has_approved"),
        F.coalesce(F.bool_or(is_user() & is_rejected()), F.lit(False)).alias("has_user_rejected"),
    )


def _with_facts(ids: DataFrame, matches: DataFrame) -> DataFrame:
    facts = invoice_match_facts(matches)
    joined = ids.join(facts, "invoice_id", "left")
    for c in ("has_system", "has_approved", "has_user_rejected"):
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return joined


def quarterly_system_match_rate(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """System match coverage per invoice quarter (``2024-q1``)."""
    ids = invoices.where(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull()) \
        .select(year_quarter_label("invoice_date").alias("year_quarter"), "invoice_id").distinct()
    flagged = _with_facts(ids, matches)
    return flagged.groupBy("year_quarter").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("has_system").alias("with_system_match"),
    ).withColumn("percentage", F.col("with_system_match") * 100.0 / F.col("invoices"))


def monthly_reconciliation_kpis(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Per invoice month: invoices, system-touched, approved and user-rejected counts."""
    ids = invoices.where(F.col("invoice_id").isNotNull() & F.col("invoice_date").isNotNull()) \
        .select(F.trunc("invoice_date", "month").alias("month_start"), "invoice_id").distinct()
    flagged = _with_facts(ids, matches)
    return flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("has_system").alias("system_matched"),
        F.count_if("has_approved").alias("reconciled"),
        F.count_if("has_user_rejected").alias("user_rejected"),
    )


PERIODS = ("mtd", "qtd", "ytd")


def period_to_date_reconciled(spark: SparkSession, invoices: DataFrame, matches: DataFrame,
                              as_of: dt.date, years_back: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Invoices and reconciled invoices dated month-, quarter- and year-to-date.

    Only invoice dates between the start of the oldest anchor's year and the
    run date can carry a flag, so that range is filtered first and reaches the
    Parquet scan.
    """
    earliest = dt.date(shift_years_value(as_of, -max(years_back)).year, 1, 1)
    dated = invoices.where(F.col("invoice_id").isNotNull()
                           & (F.col("invoice_date") >= F.lit(earliest))
                           & (F.col("invoice_date") <= F.lit(as_of)))
    flags = period_to_date_flags("invoice_date", as_of, years_back)
    tags = []
    for n in years_back:
        suffix = YEARS_BACK_SUFFIX.get(n, f"last_{n}_year")
        for p in PERIODS:
            tags.append(F.when(flags[f"in_{p}_{suffix}"],
                               F.struct(F.lit(p).alias("period"), F.lit(n).alias("years_back"))))
    tagged = dated.select("invoice_id", F.explode(F.array_compact(F.array(*tags))).alias("t")) \
        .select("t.period", "t.years_back", "invoice_id").distinct()
    counts = _with_facts(tagged, matches).groupBy("period", "years_back").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("has_approved").alias("reconciled"))
    grid = spark.createDataFrame([(p, n) for n in years_back for p in PERIODS],
                                 "period string, years_back int")
    return F.broadcast(grid).join(counts, ["period", "years_back"], "left").select(
        "period", "years_back",
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("reconciled", F.lit(0)).cast("long").alias("reconciled"),
    )


def unmatched_invoices(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoices with no match opinion at all, per currency, with their oldest date."""
    matched = matches.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()
    rows = drop_matching(invoices.where(F.col("invoice_id").isNotNull()), matched, "invoice_id")
    per_id = rows.groupBy("currency", "invoice_id").agg(F.min("invoice_date").alias("d"))
    return per_id.groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.min("d").alias("oldest_invoice_date"))


def dedupe_invoices(raw_invoices: DataFrame) -> DataFrame:
    """One row per invoice id, the newest delivered version; NULL ids dropped."""
    order = [("created_at", "desc", "last"), ("totalAmount", "desc", "last"),
             ("invoice_number", "asc", "last")]
    cols = raw_invoices.columns
    out = latest_per_key(raw_invoices.where(F.col("invoice_id").isNotNull()), ["invoice_id"], order)
    return out.select(*cols)


def current_invoices(invoices: DataFrame) -> DataFrame:
    """Staged invoices reduced to the newest version per id (the dedupe rule)."""
    cols = invoices.columns
    out = latest_per_key(invoices.where(F.col("invoice_id").isNotNull()), ["invoice_id"],
                         INVOICE_VERSION_ORDER)
    return out.select(*cols)


def overdue_unreconciled_invoices(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                                  as_of: dt.date) -> DataFrame:
    """Per company: invoices past due with no approval, their EUR value and oldest due date."""
    approved = matches.where(is_approved() & F.col("invoice_id").isNotNull()) \
        .select("invoice_id").distinct()
    current = current_invoices(invoices).where(F.col("invoice_due_date") < F.lit(as_of))
    overdue = drop_matching(current, approved, "invoice_id")
    valued = with_daily_rate(overdue, daily, as_of).withColumn("eur", amount_eur_decimal())
    return valued.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("overdue_invoices"),
        F.round(F.sum("eur"), 2).cast("double").alias("overdue_amount_eur"),
        F.min("invoice_due_date").alias("oldest_due_date"),
    )


def multi_invoice_transactions(matches: DataFrame) -> DataFrame:
    """Transactions linked to two or more distinct invoices."""
    pairs = matches.where(F.col("invoice_id").isNotNull() & F.col("transaction_id").isNotNull()) \
        .groupBy("transaction_id", "invoice_id").agg(
            F.count(F.lit(1)).alias("n"), F.bool_or(is_approved()).alias("approved"))
    per_tx = pairs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("n").alias("opinions"),
        F.count_if("approved").alias("approved_invoices"),
    )
    return per_tx.where(F.col("invoices") >= 2)


def daily_match_activity(matches: DataFrame) -> DataFrame:
    """Opinions per day of ``created_at`` by expert type and opinion."""
    return matches.where(F.col("created_at").isNotNull()).groupBy(
        F.to_date("created_at").alias("day")
    ).agg(*daily_count_columns())


def daily_count_columns() -> list:
    """The five per-day counts; ``other`` takes NULLs and unexpected spellings."""
    sa = F.count_if(is_system() & is_approved())
    sr = F.count_if(is_system() & is_rejected())
    ua = F.count_if(is_user() & is_approved())
    ur = F.count_if(is_user() & is_rejected())
    total = F.count(F.lit(1))
    return [sa.alias("system_approved"), sr.alias("system_rejected"), ua.alias("user_approved"),
            ur.alias("user_rejected"), (total - sa - sr - ua - ur).alias("other")]


# All fields of an invoice's newest delivered row, in the order that settles its last ties.
CURRENT_ROW = ["company_id", "company_name", "counter_party", "currency", "invoice_date",
               "invoice_due_date", "invoice_total_amount"]


def reconciliation_status() -> F.Column:
    """Status of an invoice from its number of pairs and of approved and rejected ones."""
    return (F.when(F.col("pairs") == 0, F.lit("unmatched"))
            .when(F.col("approved_pairs") > 0, F.lit("reconciled"))
            .when(F.col("rejected_pairs") == F.col("pairs"), F.lit("rejected"))
            .otherwise(F.lit("pending")))


def invoice_status(invoices: DataFrame, matches: DataFrame,
                   newest_row: list[str] | None = None) -> DataFrame:
    """Pair counts per known invoice, optionally with fields of its newest delivered row.

    The current opinion per pair comes from one aggregation by pair; its rows
    and the invoice rows then meet in one aggregation by invoice (a union, no
    join), so each input is shuffled once.
    """
    pairs = latest_match_opinion(matches).where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", F.lit(1).alias("pair"),
        is_approved().cast("int").alias("approved"), is_rejected().cast("int").alias("rejected"))
    rows = invoices.where(F.col("invoice_id").isNotNull())
    row_cols = [F.lit(True).alias("known")]
    if newest_row:
        row_cols.append(F.struct(*order_key(rows, INVOICE_VERSION_ORDER),
                                 *[F.col(c) for c in newest_row]).alias("row"))
    union = pairs.unionByName(rows.select("invoice_id", *row_cols), allowMissingColumns=True)
    aggs = [
        F.bool_or("known").alias("known"),
        F.coalesce(F.sum("pair"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.sum("approved"), F.lit(0)).cast("long").alias("approved_pairs"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected_pairs"),
    ]
    if newest_row:
        aggs.append(F.min("row").alias("row"))
    out = union.groupBy("invoice_id").agg(*aggs).where(F.col("known"))
    extra = [F.col(f"row.{c}").alias(c) for c in newest_row or []]
    return out.select("invoice_id", reconciliation_status().alias("status"), "pairs", "approved_pairs",
                      "rejected_pairs", *extra)


def invoice_reconciliation_status(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Each invoice's status from the current opinion of each of its pairs."""
    return invoice_status(invoices, matches)


def invoice_value_by_status_eur(invoices: DataFrame, matches: DataFrame, daily: DataFrame,
                                as_of: dt.date) -> DataFrame:
    """EUR value of invoices per current reconciliation status.

    Status and the newest delivered row of each invoice come from the same
    per-invoice aggregation; the daily rate is a bounded broadcast lookup.
    """
    current = invoice_status(invoices, matches, newest_row=CURRENT_ROW)
    valued = with_daily_rate(current, daily, as_of).withColumn("eur", amount_eur_decimal())
    no_rate = (F.col("currency").isNull() | (F.col("currency") != F.lit(BASE_CURRENCY))) \
        & F.col("exchange_rate").isNull()
    return valued.groupBy("status").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.round(F.sum("eur"), 2).cast("double").alias("amount_eur"),
        F.count_if(no_rate).alias("zero_rate_invoices"),
    )


def system_override_rate(matches: DataFrame) -> DataFrame:
    """How often a user later overturns the system's first opinion on a pair.

    One aggregation per pair finds the first row and, for each verdict, the
    newest user row with that verdict; a later user row with the other
    verdict marks the pair overridden.  No join back to the rows is needed.
    """
    rows = matches.where(F.col("invoice_id").isNotNull() & F.col("transaction_id").isNotNull()
                         & F.col("created_at").isNotNull())
    order = [("created_at", "asc", "last"), ("expert_type", "asc", "last"),
             ("expert_opinion", "asc", "last")]
    first = latest_per_key(
        rows, ["invoice_id", "transaction_id"], order,
        payload=["created_at", "expert_type", "expert_opinion"],
        extra={
            "user_approved_at": F.max(F.when(is_user() & is_approved(), F.col("created_at"))),
            "user_rejected_at": F.max(F.when(is_user() & is_rejected(), F.col("created_at"))),
        },
    )
    system_first = first.where(is_system() & F.col("expert_opinion").isin("approved", "rejected"))
    overridden = (
        (is_approved() & (F.col("user_rejected_at") > F.col("created_at")))
        | (is_rejected() & (F.col("user_approved_at") > F.col("created_at")))
    )
    return system_first.agg(
        F.count(F.lit(1)).alias("system_first_pairs"),
        F.count_if(F.coalesce(overridden, F.lit(False))).alias("overridden_pairs"),
    ).withColumn("override_percentage",
                 F.try_divide(F.col("overridden_pairs") * 100.0, F.col("system_first_pairs")))


def expert_workload(matches: DataFrame) -> DataFrame:
    """Per human expert (e-mail trimmed and lower-cased): opinions, verdicts, invoices, period."""
    return matches.where(F.col("expert_email").isNotNull()).withColumn("expert", expert_name()) \
        .groupBy("expert").agg(
            F.count(F.lit(1)).alias("opinions"),
            F.count_if(is_approved()).alias("approvals"),
            F.count_if(is_rejected()).alias("rejections"),
            F.count_distinct("invoice_id").alias("invoices"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )


def time_to_first_approval(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Hours from an invoice's creation to its first approved match."""
    created = invoices.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.min("created_at").alias("invoice_created_at"))
    approvals = matches.where(is_approved() & F.col("invoice_id").isNotNull()
                              & F.col("created_at").isNotNull())
    first = latest_per_key(approvals, ["invoice_id"],
                           [("created_at", "asc", "last"), ("expert_type", "asc", "last")],
                           payload=["created_at", "expert_type"])
    joined = first.join(created, "invoice_id", "inner")
    hours = (epoch_micros("created_at") - epoch_micros("invoice_created_at")) / 3.6e9
    return joined.select("invoice_id", "invoice_created_at",
                         F.col("created_at").alias("first_approved_at"),
                         hours.alias("hours"), F.col("expert_type").alias("approved_by"))


def match_latency_by_company(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Median hours from an invoice's creation to its first system and first user opinion.

    One row per company and month of creation.  Each invoice counts once, by its earliest
    row; opinions count whatever their verdict.  A median is NULL where no invoice has one.
    """
    created = invoices.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.min(F.struct("created_at", "company_id")).alias("first"))
    firsts = matches.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(*[
        F.min(F.when(F.col("expert_type") == kind, F.col("created_at"))).alias(kind)
        for kind in ("system", "user")])
    hours = lambda kind: (epoch_micros(kind) - epoch_micros("created_at")) / 3.6e9
    each = created.select("invoice_id", "first.*").join(firsts, "invoice_id", "left")
    return each.groupBy("company_id", F.trunc("created_at", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("system").alias("system_invoices"), F.count("user").alias("user_invoices"),
        F.median(hours("system")).alias("median_hours_to_system"),
        F.median(hours("user")).alias("median_hours_to_user"))


def user_rejected_invoices(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Invoices a user ever rejected a match for: how often, first and last time."""
    per_id = matches.where(is_user() & is_rejected() & F.col("invoice_id").isNotNull()) \
        .groupBy("invoice_id").agg(
            F.count(F.lit(1)).alias("rejections"),
            F.min("created_at").alias("first_rejected_at"),
            F.max("created_at").alias("last_rejected_at"))
    return keep_matching(per_id, invoice_ids(invoices), "invoice_id")


REQUIRED_INVOICE_FIELDS = ("invoice_id", "company_id", "currency", "invoice_number", "totalAmount")


def null_required_fields(raw_invoices: DataFrame) -> DataFrame:
    """Invoice rows missing a required field, naming the missing fields in sorted order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_INVOICE_FIELDS])
    missing = F.array_sort(F.array_compact(names))
    any_null = F.lit(False)
    for c in REQUIRED_INVOICE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return raw_invoices.where(any_null).select("invoice_id", "company_id", "created_at",
                                               missing.alias("null_columns"))


RAW_INVOICE_NAMES = [src for src, _, _ in INVOICE_COLUMNS]


def duplicate_invoice_ids(raw_invoices: DataFrame) -> DataFrame:
    """Invoice ids held by two or more rows, with the number of distinct versions."""
    versions = raw_invoices.where(F.col("invoice_id").isNotNull()) \
        .groupBy(*RAW_INVOICE_NAMES).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("invoice_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2)


# Accepted values per (table, column) for the category checks.
ACCEPTED_VALUES = [
    ("invoices", "currency", ("EUR", "GBP", "USD")),
    ("invoice_transaction_matches", "expert_opinion", ("approved", "rejected")),
    ("invoice_transaction_matches", "expert_type", ("system", "user")),
    ("ecb_exchange_rates", "to_currency", ("EUR", "GBP", "USD")),
    ("ecb_exchange_rates", "from_currency", ("EUR", "GBP", "USD")),
    ("ecb_exchange_rates", "provider", ("European Central Bank",)),
]


def unexpected_category_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, per table and column, with their counts."""
    parts = []
    for table, column, accepted in ACCEPTED_VALUES:
        df = tables[table]
        parts.append(
            df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_matches(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """Opinion rows whose invoice id is in no invoice row (NULL ids are not orphans)."""
    rows = matches.where(F.col("invoice_id").isNotNull())
    # Without a distinct, both sides are plain and an invoice with very many opinions is split.
    return drop_matching(rows, invoices.select("invoice_id"), "invoice_id")


def nonpositive_amounts(raw_invoices: DataFrame) -> DataFrame:
    """Invoice rows with a zero or negative total (NULL passes)."""
    return raw_invoices.where(F.col("totalAmount") <= 0).select("invoice_id", "currency",
                                                               "totalAmount")


def invalid_due_dates(raw_invoices: DataFrame) -> DataFrame:
    """Invoice rows whose due date is on or before the invoice date."""
    return raw_invoices.where(F.col("invoice_due_date") <= F.col("invoice_date")).select(
        "invoice_id", "invoice_date", "invoice_due_date",
        F.datediff("invoice_date", "invoice_due_date").alias("days_early"))


def duplicate_match_opinions(matches: DataFrame) -> DataFrame:
    """(invoice, transaction, time) tuples given more than once; conflicting opinions counted."""
    grouped = matches.groupBy("invoice_id", "transaction_id", "created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("expert_opinion")
         + F.max(F.col("expert_opinion").isNull().cast("long"))).alias("opinions"),
    )
    return grouped.where(F.col("rows") >= 2)


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """NFKC form, trimmed, inner white space collapsed to one space, lower-cased."""
    import unicodedata

    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).split()).lower()
    )


def company_name_variants(raw_invoices: DataFrame) -> DataFrame:
    """Companies whose name is spelled several ways, and how many normal forms remain.

    Names are first reduced to distinct (company, spelling) pairs with their
    row counts, so the Python normaliser only sees each spelling once per
    company.
    """
    spellings = raw_invoices.where(F.col("company_name").isNotNull()) \
        .groupBy("company_id", "company_name").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("form", normal_name("company_name"))
    top = latest_per_key(spellings, ["company_id"],
                         [("n", "desc", "last"), ("company_name", "asc", "last")],
                         payload=["company_name"],
                         extra={"spellings": F.count(F.lit(1)),
                                "forms": F.count_distinct("form")})
    return top.where(F.col("spellings") >= 2).select(
        "company_id", "spellings", "forms", F.col("company_name").alias("top_name"))


def shared_company_names(raw_invoices: DataFrame) -> DataFrame:
    """Company names carried by two or more company ids."""
    named = raw_invoices.where(F.col("company_name").isNotNull())
    grouped = named.groupBy("company_name").agg(
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct("invoice_id").alias("invoices"))
    return grouped.where(F.col("companies") >= 2)


# --- sketches ----------------------------------------------------------------

# Size of the distinct-count sketch: 2^14 buckets give a standard error of 0.8 %.
DISTINCT_LOG_BUCKETS = 14
# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_invoices_per_company(raw_invoices: DataFrame) -> DataFrame:
    """Per company: exact rows and a HyperLogLog estimate of distinct invoice ids.

    The sketch of a small company stays small: it only holds buckets that are filled.
    """
    grouped = raw_invoices.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_id", DISTINCT_LOG_BUCKETS)).alias("est"))
    return grouped.select("company_id", "rows",
                          F.least(F.col("est"), F.col("rows")).cast("long").alias("invoices_estimate"))


def approx_amount_quantiles(raw_invoices: DataFrame) -> DataFrame:
    """Per currency (EUR, GBP, USD): row count and approximate p50, p90, p99 of the amount."""
    rows = raw_invoices.where(F.col("currency").isin("EUR", "GBP", "USD")
                              & F.col("totalAmount").isNotNull())
    q = F.percentile_approx("totalAmount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_hours_to_approval_quantiles(first_approvals: DataFrame) -> DataFrame:
    """Per first approver type: invoice count and approximate p50, p90 of hours to approval."""
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return first_approvals.groupBy("approved_by").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "approved_by", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def transaction_invoice_groups(matches: DataFrame) -> DataFrame:
    """Invoices linked through shared transactions, grouped into connected clusters."""
    inv, tx = bipartite_components(matches, "invoice_id", "transaction_id")
    sizes = component_sizes(inv, tx, "invoice_id", "transaction_id")
    return sizes.select("invoice_id", F.col("label").alias("group_id"),
                        F.col("left_nodes").alias("group_invoices"),
                        F.col("right_nodes").alias("group_transactions"))


# Age buckets of open invoices, in days since the invoice date: (label, lowest, highest).
AGE_BUCKETS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-365", 91, 365), (">365", 366, None))


def reconciliation_backlog_age(invoices: DataFrame, matches: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Open invoices per company and age bucket as of the run date.

    An invoice is open when its current status is not ``reconciled``
    (unmatched, pending or rejected).  Each invoice counts once, by its newest
    delivered row; the age is the run date minus the invoice date in days.
    Invoices without a date fall in ``no_date``, invoices dated after the run
    date in ``future``.
    """
    open_rows = invoice_status(invoices, matches, newest_row=CURRENT_ROW) \
        .where(F.col("status") != "reconciled")
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    bucket = F.when(F.col("invoice_date").isNull(), F.lit("no_date")).when(age < 0, F.lit("future"))
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        bucket = bucket.when(cond, F.lit(label))
    return open_rows.groupBy("company_id", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.min("invoice_date").alias("oldest_invoice_date"),
    )


def reviewer_agreement(matches: DataFrame) -> DataFrame:
    """How often each human expert agrees with the system's earlier verdict on a pair.

    For every user opinion (approved or rejected) the system's latest verdict
    on the same pair strictly before it is looked up with a window over the
    pair, which holds a handful of rows.  Opinions with no earlier system
    verdict are not counted.  Experts are e-mails trimmed and lower-cased.
    """
    rows = matches.where(F.col("invoice_id").isNotNull() & F.col("transaction_id").isNotNull()
                         & F.col("created_at").isNotNull()
                         & F.col("expert_opinion").isin("approved", "rejected")) \
        .withColumn("t", epoch_micros("created_at"))
    before = Window.partitionBy("invoice_id", "transaction_id").orderBy("t") \
        .rangeBetween(Window.unboundedPreceding, -1)
    # Latest earlier system row; if that instant holds both verdicts, approved counts.
    latest = F.max(F.when(is_system(), F.struct(
        F.col("t"), F.when(is_approved(), F.lit(1)).otherwise(F.lit(0)).alias("k")))).over(before)
    prior = F.when(latest.isNotNull(),
                   F.when(latest["k"] == 1, F.lit("approved")).otherwise(F.lit("rejected")))
    judged = rows.withColumn("system_verdict", prior).where(
        is_user() & F.col("expert_email").isNotNull() & F.col("system_verdict").isNotNull())
    agree = F.col("expert_opinion") == F.col("system_verdict")
    return judged.groupBy(expert_name().alias("expert")).agg(
        F.count(F.lit(1)).alias("reviewed_after_system"),
        F.count_if(agree).alias("agreed"),
        F.count_if(~agree).alias("overturned"),
    ).withColumn("agreement_percentage",
                 F.col("agreed") * 100.0 / F.col("reviewed_after_system"))
