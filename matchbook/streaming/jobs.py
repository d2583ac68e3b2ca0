"""Streaming jobs: page ingestion, invoice upserts, current opinions, daily counts, coverage.

Each ``start_*`` function runs one stream until it has consumed everything
available and returns; calling it again with the same folders resumes from the
checkpoint.  Each ``read_*`` function returns the job's current output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.operators.relational import (
    flag_matching,
    flag_percentage,
    keep_matching,
    latest_per_key,
)
from matchbook.plans import marts, merge, reports, staging
from matchbook.session import Workspace
from matchbook.sources import pages
from matchbook.streaming.sinks import (
    VERSION,
    current_rows,
    read_versions,
    run_until_caught_up,
    stream_table,
    write_version,
)

PAIR_COLUMNS = ["invoice_id", "transaction_id", "expert_email", "expert_opinion", "expert_type",
                "created_at", "opinions"]


# --- page ingestion ------------------------------------------------------------
#
# Each micro-batch writes the records of its own pages and one index row per page,
# as a version of its own.  Which pages belong to a listing is decided when the
# table is read, from the index, which holds no record texts.

PAGE_KEY = ["endpoint", "page", VERSION]


def _apply_fetches(batch: DataFrame, batch_id: int, base: str) -> None:
    """Store the records of the pages fetched in a batch, and index these pages."""
    used = pages.used_fetches(batch)
    write_version(used.select("endpoint", "page", "fetched_at", "fetch_id", "n", "total_pages"),
                  f"{base}/index", batch_id)
    write_version(pages.page_records(used).select(
        "endpoint", "page", "item_no", "fetched_at", *pages.invoice_fields(F.col("members"))),
        f"{base}/records", batch_id)


def _listed_pages(index: DataFrame) -> DataFrame:
    """The page versions that make up the listings: of each page, its newest fetch."""
    newest = latest_per_key(index, ["endpoint", "page"],
                            [("fetched_at", "desc", "last"), ("fetch_id", "desc", "last"),
                             (VERSION, "desc", "last")], payload=["n", "total_pages", VERSION])
    return pages.inside_listing(newest).select(*PAGE_KEY)


def _current_records(spark: SparkSession, base: str) -> DataFrame | None:
    """Records of all listed pages (with the fetch time of their page)."""
    index = read_versions(spark, f"{base}/index")
    records = read_versions(spark, f"{base}/records")
    if index is None or records is None:
        return None
    return keep_matching(records, _listed_pages(index), PAGE_KEY).drop(VERSION)


def start_ingest_pages(spark: SparkSession, source_path: str, base: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest page fetches as they arrive into the versioned records table under ``base``."""
    stream = stream_table(spark, source_path, max_files_per_trigger)
    run_until_caught_up(stream, f"{base}/checkpoint", "append",
                        process=lambda df, bid: _apply_fetches(df, bid, base))


def read_ingested_pages(spark: SparkSession, base: str, source_path: str) -> DataFrame:
    """The current records: those of the newest fetch of every listed page."""
    current = _current_records(spark, base)
    if current is None:
        return pages.ingest_invoice_pages(spark.read.parquet(source_path).limit(0))
    return current.select(*pages.RECORD_COLUMNS)


# --- invoice upsert ------------------------------------------------------------

def _changed_ids(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """Invoice ids on page versions that a batch brought into a listing or took out of one."""
    index = read_versions(spark, f"{base}/index")
    records = read_versions(spark, f"{base}/records")
    if index is None or records is None:
        return None
    after = _listed_pages(index.where(F.col(VERSION) <= batch_id))
    before = _listed_pages(index.where(F.col(VERSION) < batch_id))
    moved = after.unionByName(before).groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("times")) \
        .where(F.col("times") == 1)
    return keep_matching(records.where(F.col("invoice_id").isNotNull()), moved, PAGE_KEY) \
        .select("invoice_id").distinct()


def start_invoice_upsert(spark: SparkSession, source_path: str, raw_invoices: DataFrame,
                         base: str, max_files_per_trigger: int | None = None) -> None:
    """Apply fetched records to the stored invoice table as fetches arrive.

    The stored table is a base snapshot (the deduplicated invoices, written on
    the first run) plus one version per micro-batch holding only the invoice
    ids that batch changed: their merged row, or a tombstone when an id no
    longer has a record and was not in the base.  The record chosen per id
    is the one from the latest fetch, so an older fetch arriving late never
    overwrites a newer record.
    """
    target_path = f"{base}/target"
    if read_versions(spark, target_path) is None:
        reports.dedupe_invoices(raw_invoices).select(*merge.INVOICE_COLUMNS) \
            .write.mode("errorifexists").parquet(target_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        _apply_fetches(batch, batch_id, base)
        changed = _changed_ids(spark, base, batch_id)
        if changed is None:
            return
        with Workspace(spark) as work:
            changed = work.stored(changed, "changed-invoices")
            current = keep_matching(_current_records(spark, base), changed, "invoice_id")
            target = keep_matching(spark.read.parquet(target_path), changed, "invoice_id")
            merged = merge.merge_records(target, merge.latest_typed_records(current))
            rows = changed.join(merged, "invoice_id", "left") \
                .withColumn("_deleted", F.col("origin").isNull())
            write_version(rows, f"{base}/merged", batch_id)

    stream = stream_table(spark, source_path, max_files_per_trigger)
    run_until_caught_up(stream, f"{base}/checkpoint", "append", process=process)


def read_invoice_upsert(spark: SparkSession, base: str, raw_invoices: DataFrame) -> DataFrame:
    """The stored invoice table: newest version per touched id, base rows for the rest."""
    target_path = f"{base}/target"
    target = spark.read.parquet(target_path) if read_versions(spark, target_path) is not None \
        else reports.dedupe_invoices(raw_invoices).select(*merge.INVOICE_COLUMNS)
    cols = [*merge.INVOICE_COLUMNS, "origin", "_deleted"]
    latest = current_rows(spark, f"{base}/merged", ["invoice_id"], cols)
    kept = target.withColumn("origin", F.lit("kept"))
    if latest is None:
        return kept
    live = latest.where(~F.col("_deleted")).drop("_deleted")
    untouched = kept.join(latest.select("invoice_id"), "invoice_id", "left_anti")
    return live.unionByName(untouched)


# --- current opinion per pair ------------------------------------------------------

def start_latest_match_opinion(spark: SparkSession, source_path: str, base: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Keep the newest opinion of every pair; late, older opinions never replace it.

    The per-pair aggregate is order-independent (a minimum under the
    newest-first ordering), kept in the state store; every micro-batch emits
    the pairs it changed and they are upserted as a new version.
    """
    stream = staging.stage_matches(stream_table(spark, source_path, max_files_per_trigger))
    current = marts.latest_match_opinion(stream)
    run_until_caught_up(current, f"{base}/checkpoint", "update",
                        process=lambda df, bid: write_version(df, f"{base}/pairs", bid))


def read_latest_match_opinion(spark: SparkSession, base: str) -> DataFrame | None:
    return current_rows(spark, f"{base}/pairs", ["invoice_id", "transaction_id"], PAIR_COLUMNS)


# --- daily counts ------------------------------------------------------------------

def start_daily_opinion_counts(spark: SparkSession, source_path: str, base: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Count opinions per day, type and verdict; late rows update their own day.

    There is no watermark on purpose: a row far older than those already seen
    still counts.  The state holds one row per day, so it stays small.
    """
    stream = stream_table(spark, source_path, max_files_per_trigger)
    counts = reports.daily_match_activity(stream)
    run_until_caught_up(counts, f"{base}/checkpoint", "update",
                        process=lambda df, bid: write_version(df, f"{base}/days", bid))


def read_daily_opinion_counts(spark: SparkSession, base: str) -> DataFrame | None:
    cols = ["day", "system_approved", "system_rejected", "user_approved", "user_rejected", "other"]
    return current_rows(spark, f"{base}/days", ["day"], cols)


# --- system match coverage ---------------------------------------------------------

def start_system_match_percentage(spark: SparkSession, source_path: str,
                                  invoices: DataFrame, base: str,
                                  max_files_per_trigger: int | None = None) -> None:
    """Record each known invoice the first time a system opinion on it arrives.

    The stream joins the fixed invoice ids and drops repeats with streaming
    state, so repeated rows, late rows and restarts never count an invoice
    twice; the file sink commits each batch exactly once.
    """
    ids = marts.invoice_ids(invoices)
    stream = stream_table(spark, source_path, max_files_per_trigger)
    system = stream.where((F.col("expert_type") == "system") & F.col("invoice_id").isNotNull()) \
        .select("invoice_id").join(ids, "invoice_id", "left_semi").dropDuplicates(["invoice_id"])
    run_until_caught_up(system, f"{base}/checkpoint", "append", sink_path=f"{base}/ids")


def read_system_match_percentage(spark: SparkSession, base: str, invoices: DataFrame) -> DataFrame:
    """Current percentage: recorded invoices over all distinct invoice ids."""
    seen = spark.read.parquet(f"{base}/ids")
    flags = flag_matching(marts.invoice_ids(invoices), seen, "invoice_id", "has_system_match")
    return flag_percentage(flags, "has_system_match", "invoice_id",
                           "percentage_invoices_with_system_match")
