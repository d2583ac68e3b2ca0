"""Repair misspelt category values of the sources, then build the marts from all rows that pass.

A category value is one that the declared checks list, such as a currency or an opinion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.plans import staging
from matchbook.plans.checks import source_checks
from matchbook.plans.quarantine import quarantine_failed_rows
from matchbook.plans.refresh import refresh_marts
from matchbook.sources.tables import read_table

#: White space of any script at either end of a value.
OUTER_SPACE = r"(?U)^\s+|\s+$"

# The figure that each stored mart reports, in the order of MARTS.
MART_VALUES = {
    "system_match_percentage": "percentage_invoices_with_system_match",
    "monetary_amount_active_rejected_matches": "total_monetary_amount_active_rejected_in_eur",
    "top_5_customer_reconciliation": "total_reconciled_invoices",
}


def repair_categories(raw: DataFrame, staged_table: str, staged_names: dict[str, str]) -> DataFrame:
    """``raw`` with category values spelt as accepted, if only case and outer space differ.

    The accepted values are those of the checks on ``staged_table``; ``staged_names`` maps
    its columns to those of ``raw``.  Other values, nulls included, stay as they are.
    """
    repaired = {}
    for check in source_checks():
        if check.table == staged_table and check.kind == "accepted_values":
            name = staged_names[check.column]
            plain = F.lower(F.regexp_replace(name, OUTER_SPACE, ""))
            accepted = [F.when(plain == value.lower(), F.lit(value)) for value in check.values]
            repaired[name] = F.when(F.col(name).isin(*check.values), F.col(name)) \
                .otherwise(F.coalesce(*accepted, F.col(name)))
    return raw.withColumns(repaired)


def refresh_on_repaired_rows(spark: SparkSession, raw_invoices: DataFrame, raw_matches: DataFrame,
                             raw_rates: DataFrame, out_dir: str, as_of: dt.date) -> DataFrame:
    """Repair, set failing rows aside and build the three marts; return the rows of all marts.

    The new folder ``out_dir`` holds ``rows/kept`` and ``rows/failed`` for each source and the
    refresh in ``refresh``.  Columns: mart, position (by rank in the mart, from 1), company_name
    and value.
    """
    out_dir = out_dir.rstrip("/")
    quarantine_failed_rows(
        repair_categories(raw_invoices, "stage_invoices",
                          {dst: src for src, dst, _ in staging.INVOICE_COLUMNS}),
        repair_categories(raw_matches, "stage_matches",
                          {name: name for name, _ in staging.MATCH_COLUMNS}),
        repair_categories(raw_rates, "stage_rates",
                          {dst: src for src, dst, _ in staging.RATE_COLUMNS}),
        f"{out_dir}/rows")
    kept = [read_table(spark, f"{out_dir}/rows/kept", name)
            for name in ("invoices", "invoice_transaction_matches", "ecb_exchange_rates")]
    report = refresh_marts(spark, *kept, f"{out_dir}/refresh", as_of)
    skipped = [r.mart for r in report.where("status <> 'built'").collect()]  # three rows at most
    if skipped:
        raise RuntimeError(f"kept rows fail a check; not built: {', '.join(skipped)}")

    rank = F.row_number().over(Window.orderBy(
        F.desc("total_reconciled_invoices"), F.asc_nulls_last("company_name")))
    parts = []
    for mart, value in MART_VALUES.items():
        ranked = "company_name" in spark.table(mart).columns  # at most five rows
        parts.append(spark.table(mart).select(
            F.lit(mart).alias("mart"), (rank if ranked else F.lit(1)).alias("position"),
            (F.col("company_name") if ranked else F.lit(None).cast("string")).alias("company_name"),
            F.col(value).cast("double").alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
