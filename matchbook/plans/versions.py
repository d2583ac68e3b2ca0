"""Every version of each invoice with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.operators.relational import latest_per_key
from matchbook.plans.merge import INVOICE_COLUMNS, typed_invoice_fields
from matchbook.sources.pages import invoice_fields, kept_records

# The invoice fields whose change makes a new version.
VERSIONED = [c for c in INVOICE_COLUMNS if c not in ("invoice_id", "created_at")]


def deliveries(raw_invoices: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per invoice id and instant: what was delivered then.

    Invoice rows are delivered at their ``created_at``, fetched records at the time
    their page was fetched.  At one instant a fetched record goes before an invoice
    row; among several of a kind, the one that a merge or a deduplication keeps.
    """
    text = kept_records(pages).select("fetched_at", "page", "item_no",
                                      *invoice_fields(F.col("members")))
    fetched = latest_per_key(
        text.where(F.col("invoice_id").isNotNull()), ["invoice_id", "fetched_at"],
        [("page", "desc", "last"), ("item_no", "desc", "last")], payload=INVOICE_COLUMNS[1:])
    fetched = fetched.select(F.col("fetched_at").alias("at"), F.lit(0).alias("origin"),
                             *typed_invoice_fields())
    sent = raw_invoices.where(F.col("invoice_id").isNotNull())
    sent = latest_per_key(
        sent, ["invoice_id", "created_at"],
        [("totalAmount", "desc", "last"), ("invoice_number", "asc", "last")], payload=VERSIONED)
    sent = sent.select(F.col("created_at").alias("at"), F.lit(1).alias("origin"), "*")
    kept = ["at", "origin", "invoice_id", *VERSIONED]
    both = fetched.select(*kept).unionByName(sent.select(*kept))
    return latest_per_key(both, ["invoice_id", "at"], [("origin", "asc", "last")],
                          payload=VERSIONED)


def invoice_version_history(raw_invoices: DataFrame, pages: DataFrame) -> DataFrame:
    """Each invoice's versions, numbered from 1, with ``[valid_from, valid_to)``.

    A delivery that changes nothing extends the version before it.  The last version
    has no ``valid_to``.
    """
    in_time = Window.partitionBy("invoice_id").orderBy(F.col("at").asc_nulls_first())
    fields = F.struct(*VERSIONED)
    changed = deliveries(raw_invoices, pages) \
        .withColumn("fields", fields).withColumn("earlier", F.lag("fields").over(in_time)) \
        .where(~F.col("fields").eqNullSafe(F.col("earlier")))
    return changed.select(
        "invoice_id", F.row_number().over(in_time).alias("version"),
        F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), *VERSIONED)
