"""The full refresh: stage, check, build the calendar and daily rates, store the marts.

Output folder layout: ``run-<id>/staging/`` (typed sources) and
``run-<id>/models/`` (calendar and daily exchange rates), new for every run,
and ``marts/<mart>/v-<id>`` behind one stored table per built mart.

Staged tables are written once to the output folder and read back, so the
checks and the three marts scan the materialised staging instead of
re-reading and re-casting the raw sources; that also cuts the lineage if an
executor is lost late in the run.  A mart is stored only when every check on
a table it reads passes; a skipped mart keeps its earlier stored table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchbook.plans import marts, rates, staging
from matchbook.plans.calendar import calendar_dimension
from matchbook.plans.checks import source_quality_report
from matchbook.plans.merge import INVOICE_COLUMNS, merge_fetched_invoices
from matchbook.sources.tables import replace_table

# Stored name of each mart, the source tables it reads, and the checked
# tables (raw and staged) whose failures block it.
MARTS = ("system_match_percentage", "monetary_amount_active_rejected_matches",
         "top_5_customer_reconciliation")
MART_READS = {
    "system_match_percentage": ("invoices", "matches"),
    "monetary_amount_active_rejected_matches": ("invoices", "matches", "rates"),
    "top_5_customer_reconciliation": ("invoices", "matches"),
}
CHECKED_TABLES = {
    "invoices": "invoices", "stage_invoices": "invoices",
    "invoice_transaction_matches": "matches", "stage_matches": "matches",
    "stage_rates": "rates",
}


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def refresh_marts(spark: SparkSession, raw_invoices: DataFrame, raw_matches: DataFrame,
                  raw_rates: DataFrame, out_dir: str, as_of: dt.date) -> DataFrame:
    """Run the refresh and return one row per mart.

    Columns: mart, status (built or skipped), row_count of a built mart, failed_checks
    (checks that fail on the tables it reads) and the sum of their failures.
    """
    base = out_dir.rstrip("/")
    run = f"{base}/run-{uuid.uuid4().hex}"
    stg_invoices = materialise(staging.stage_invoices(raw_invoices), f"{run}/staging/invoices")
    stg_matches = materialise(staging.stage_matches(raw_matches), f"{run}/staging/matches")
    stg_rates = materialise(staging.stage_rates(raw_rates), f"{run}/staging/rates")
    report = source_quality_report(raw_invoices, raw_matches, {
        "stage_invoices": stg_invoices, "stage_matches": stg_matches, "stage_rates": stg_rates,
    })
    failed = {table: (0, 0) for table in CHECKED_TABLES.values()}
    for r in report.where("status = 'fail'").collect():  # one row for each declared check
        checks, failures = failed[CHECKED_TABLES[r.table_name]]
        failed[CHECKED_TABLES[r.table_name]] = (checks + 1, failures + r.failures)
    materialise(calendar_dimension(spark, as_of), f"{run}/models/calendar")
    daily = materialise(rates.daily_exchange_rates(stg_rates, as_of),
                        f"{run}/models/exchange_rates")
    builders = {
        "system_match_percentage": lambda: marts.system_match_percentage(stg_invoices,
                                                                         stg_matches),
        "monetary_amount_active_rejected_matches": lambda: marts.rejected_amount_eur(
            stg_invoices, stg_matches, daily, as_of),
        "top_5_customer_reconciliation": lambda: marts.top_customer_reconciliation(
            stg_invoices, stg_matches),
    }
    results = []
    for mart in MARTS:
        checks, failures = (sum(counts) for counts in zip(*[failed[t] for t in MART_READS[mart]]))
        if checks:
            results.append((mart, "skipped", None, checks, failures))
            continue
        stored = replace_table(builders[mart](), mart, f"{base}/marts/{mart}")
        results.append((mart, "built", stored.count(), checks, failures))
    return spark.createDataFrame(results, "mart string, status string, row_count bigint, "
                                          "failed_checks bigint, failures bigint")


def refresh_from_pages(spark: SparkSession, pages: DataFrame, raw_invoices: DataFrame,
                       raw_matches: DataFrame, raw_rates: DataFrame, out_dir: str,
                       as_of: dt.date, name: str = "invoices_refreshed") -> DataFrame:
    """Apply fetched API pages to the invoices, store them as table ``name``, then refresh.

    The result is that of :func:`refresh_marts` on the merged invoices.
    """
    merged = merge_fetched_invoices(raw_invoices, pages).select(*INVOICE_COLUMNS)
    invoices = replace_table(merged, name, f"{out_dir.rstrip('/')}/{name}")
    return refresh_marts(spark, invoices, raw_matches, raw_rates, out_dir, as_of)
