"""One entry point per report: each takes a session and the folder holding the tables.

The folder holds one Parquet table per source (``invoices``,
``invoice_transaction_matches``, ``ecb_exchange_rates``,
``invoice_api_pages``).  Entry points that need a run date take ``as_of``
(default :data:`DEFAULT_AS_OF`); the result is a lazy DataFrame unless the
job has to write files or tables on the way, as the export, seed, refresh,
merge and streaming jobs do.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.operators.relational import append_batches
from matchbook.plans import (
    backlog,
    calendar,
    checks,
    daily_update,
    duplicates,
    late_invoices,
    marts,
    merge,
    period_counts,
    quarantine,
    rates,
    refresh,
    rejection_risk,
    repair,
    reports,
    reviews,
    staging,
    value_cube,
    versions,
)
from matchbook.session import fresh_dir, stored, work_dir
from matchbook.sources import api, files, pages
from matchbook.sources.tables import read_table, replace_table
from matchbook.streaming import followups
from matchbook.streaming import jobs as streams

# Run date used when none is given: the day after the newest data in the feed.
DEFAULT_AS_OF = dt.date(2026, 10, 1)
# Clock used by the freshness report when none is given: midnight of that day.
DEFAULT_NOW = dt.datetime(2026, 10, 1, 0, 0, 0)


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_invoices(read_table(spark, data_dir, "invoices"))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_matches(read_table(spark, data_dir, "invoice_transaction_matches"))


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_rates(read_table(spark, data_dir, "ecb_exchange_rates"))


def _daily(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return rates.daily_exchange_rates(_rates(spark, data_dir), as_of)


# --- staging -----------------------------------------------------------------

def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged invoices: ten typed columns, nothing filtered."""
    return _invoices(spark, data_dir)


def stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged match opinions with their hash key."""
    return _matches(spark, data_dir)


def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged exchange-rate quotes."""
    return _rates(spark, data_dir)


# --- marts -------------------------------------------------------------------

def system_match_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices with any system opinion."""
    return marts.system_match_percentage(_invoices(spark, data_dir), _matches(spark, data_dir))


def rejected_amount_eur(spark: SparkSession, data_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """EUR value of invoices a user ever rejected a match for."""
    return marts.rejected_amount_eur(_invoices(spark, data_dir), _matches(spark, data_dir),
                                     _daily(spark, data_dir, as_of), as_of)


def top_customer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five company names by reconciled invoices."""
    return marts.top_customer_reconciliation(_invoices(spark, data_dir),
                                             _matches(spark, data_dir))


def company_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled invoices and credit shares for every company name."""
    return marts.company_reconciliation_summary(_invoices(spark, data_dir),
                                                _matches(spark, data_dir))


def invoice_system_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: did the system ever give an opinion on it."""
    return marts.invoice_system_match_flags(_invoices(spark, data_dir), _matches(spark, data_dir))


def rejected_amount_by_month_eur(spark: SparkSession, data_dir: str,
                                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rejected EUR value per invoice month."""
    return marts.rejected_amount_by_month_eur(_invoices(spark, data_dir),
                                              _matches(spark, data_dir),
                                              _daily(spark, data_dir, as_of), as_of)


def rejected_amount_eur_current(spark: SparkSession, data_dir: str,
                                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """EUR value of invoices whose pair is currently rejected by a user."""
    return marts.rejected_amount_eur_current(_invoices(spark, data_dir),
                                             _matches(spark, data_dir),
                                             _daily(spark, data_dir, as_of), as_of)


def latest_match_opinion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current opinion of every invoice-transaction pair."""
    return marts.latest_match_opinion(_matches(spark, data_dir))


def latest_approval_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest approval of every approved invoice."""
    return marts.latest_approval_per_invoice(_matches(spark, data_dir))


# --- rates -------------------------------------------------------------------

def rate_validity_intervals(spark: SparkSession, data_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Validity interval of every kept quote."""
    return rates.rate_validity_intervals(_rates(spark, data_dir), as_of)


def daily_exchange_rates(spark: SparkSession, data_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gap-filled GBP->EUR and USD->EUR rate per day."""
    return _daily(spark, data_dir, as_of)


def invoice_amounts_eur(spark: SparkSession, data_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every invoice row in EUR."""
    return rates.invoice_amounts_eur(_invoices(spark, data_dir), _daily(spark, data_dir, as_of),
                                     as_of)


def carried_rate_days(spark: SparkSession, data_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days on carried rates per currency."""
    return rates.carried_rate_days(_daily(spark, data_dir, as_of), as_of)


def invoices_without_rate(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Non-EUR invoice rows valued 0 for lack of a rate, by reason."""
    return rates.invoices_without_rate(_invoices(spark, data_dir),
                                       _daily(spark, data_dir, as_of), as_of)


def exchange_rate_gaps(spark: SparkSession, data_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Business days without a quote, per currency pair and gap."""
    return rates.exchange_rate_gaps(_rates(spark, data_dir), as_of)


def rate_quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several quotes of a pair on one day."""
    return rates.rate_quote_conflicts(_rates(spark, data_dir))


# --- reports -----------------------------------------------------------------

def _raw_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def quarterly_system_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """System match coverage per invoice quarter."""
    return reports.quarterly_system_match_rate(_invoices(spark, data_dir),
                                               _matches(spark, data_dir))


def monthly_reconciliation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice month: invoices, system-touched, approved, user-rejected."""
    return reports.monthly_reconciliation_kpis(_invoices(spark, data_dir),
                                               _matches(spark, data_dir))


def period_to_date_reconciled(spark: SparkSession, data_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month-, quarter- and year-to-date invoice and reconciled counts."""
    return reports.period_to_date_reconciled(spark, _invoices(spark, data_dir),
                                             _matches(spark, data_dir), as_of)


def unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with no opinion at all, per currency."""
    return reports.unmatched_invoices(_invoices(spark, data_dir), _matches(spark, data_dir))


def overdue_unreconciled_invoices(spark: SparkSession, data_dir: str,
                                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overdue invoices without approval, per company."""
    return reports.overdue_unreconciled_invoices(_invoices(spark, data_dir),
                                                 _matches(spark, data_dir),
                                                 _daily(spark, data_dir, as_of), as_of)


def reconciliation_backlog_age(spark: SparkSession, data_dir: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices per company and age bucket."""
    return reports.reconciliation_backlog_age(_invoices(spark, data_dir),
                                              _matches(spark, data_dir), as_of)


def month_end_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices by status as they stood at the end of each month."""
    return backlog.month_end_backlog(_invoices(spark, data_dir), _matches(spark, data_dir))


def open_invoice_revaluation(spark: SparkSession, data_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open foreign-currency invoices at the run date's rate, with the change in value."""
    return backlog.open_invoice_revaluation(_invoices(spark, data_dir), _matches(spark, data_dir),
                                            _daily(spark, data_dir, as_of), as_of)


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each invoice and the period it was valid in."""
    return versions.invoice_version_history(_raw_invoices(spark, data_dir), _pages(spark, data_dir))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expert, agreement with the system's earlier verdict."""
    return reports.reviewer_agreement(_matches(spark, data_dir))


def multi_invoice_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions matched to several invoices."""
    return reports.multi_invoice_transactions(_matches(spark, data_dir))


def transaction_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of invoices linked through shared transactions."""
    return reports.transaction_invoice_groups(_matches(spark, data_dir))


def daily_match_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinions per day by type and verdict."""
    return reports.daily_match_activity(_matches(spark, data_dir))


def invoice_reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reconciliation status of every invoice."""
    return reports.invoice_reconciliation_status(_invoices(spark, data_dir),
                                                 _matches(spark, data_dir))


def invoice_value_by_status_eur(spark: SparkSession, data_dir: str,
                                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """EUR value per reconciliation status."""
    return reports.invoice_value_by_status_eur(_invoices(spark, data_dir),
                                               _matches(spark, data_dir),
                                               _daily(spark, data_dir, as_of), as_of)


def system_override_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users overturn the system's first opinion."""
    return reports.system_override_rate(_matches(spark, data_dir))


def expert_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review work per human expert."""
    return reports.expert_workload(_matches(spark, data_dir))


def time_to_first_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from invoice creation to first approval."""
    return reports.time_to_first_approval(_invoices(spark, data_dir), _matches(spark, data_dir))


def match_latency_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median hours to the first system and user opinion, per company and month."""
    return reports.match_latency_by_company(_invoices(spark, data_dir), _matches(spark, data_dir))


def reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work sessions of each human expert."""
    return reviews.reviewer_sessions(_matches(spark, data_dir))


def contested_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose verdict flipped at least twice."""
    return reviews.contested_matches(_matches(spark, data_dir))


def predict_match_rejections(spark: SparkSession, data_dir: str,
                             cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """The chance that a user rejects each match that the system approved, from earlier reviews."""
    return rejection_risk.predict_match_rejections(_invoices(spark, data_dir),
                                                   _matches(spark, data_dir), cutoff)


def invoice_value_cube(spark: SparkSession, data_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """EUR value by company, currency, status and month, with all subtotals."""
    return value_cube.invoice_value_cube(_invoices(spark, data_dir), _matches(spark, data_dir),
                                         _daily(spark, data_dir, as_of), as_of)


def distinct_invoices_by_period(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Store a summary of each day's reviewed invoices; estimate months, quarters and years from them."""
    target = out_dir or fresh_dir(spark, "daily-summaries")
    period_counts.store_daily_summaries(read_table(spark, data_dir, "invoice_transaction_matches"), target)
    return period_counts.distinct_invoices_by_period(period_counts.read_daily_summaries(spark, target))


def user_rejected_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices a user ever rejected, with counts and times."""
    return reports.user_rejected_invoices(_invoices(spark, data_dir), _matches(spark, data_dir))


def null_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows missing required fields."""
    return reports.null_required_fields(_raw_invoices(spark, data_dir))


def duplicate_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids delivered more than once."""
    return reports.duplicate_invoice_ids(_raw_invoices(spark, data_dir))


def unexpected_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted category lists."""
    tables = {name: read_table(spark, data_dir, name)
              for name in ("invoices", "invoice_transaction_matches", "ecb_exchange_rates")}
    return reports.unexpected_category_values(tables)


def orphan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinions on unknown invoices."""
    return reports.orphan_matches(_invoices(spark, data_dir),
                                  read_table(spark, data_dir, "invoice_transaction_matches"))


def nonpositive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows with zero or negative totals."""
    return reports.nonpositive_amounts(_raw_invoices(spark, data_dir))


def invalid_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows due on or before their invoice date."""
    return reports.invalid_due_dates(_raw_invoices(spark, data_dir))


def duplicate_match_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (invoice, transaction, time) opinion tuples."""
    return reports.duplicate_match_opinions(_matches(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose name is spelled several ways."""
    return reports.company_name_variants(_raw_invoices(spark, data_dir))


def shared_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by several company ids."""
    return reports.shared_company_names(_raw_invoices(spark, data_dir))


def probable_same_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies under different ids that are probably one."""
    return duplicates.probable_same_companies(_raw_invoices(spark, data_dir))


def probable_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that were probably delivered twice under different ids."""
    return duplicates.probable_duplicate_invoices(_raw_invoices(spark, data_dir))


def dedupe_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivered version of every invoice."""
    return reports.dedupe_invoices(_raw_invoices(spark, data_dir))


def approx_distinct_invoices_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct invoices per company."""
    return reports.approx_distinct_invoices_per_company(_raw_invoices(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per currency."""
    return reports.approx_amount_quantiles(_raw_invoices(spark, data_dir))


def approx_hours_to_approval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hours-to-first-approval quantiles per first approver type."""
    return reports.approx_hours_to_approval_quantiles(time_to_first_approval(spark, data_dir))


# --- API pages, files and seeds ------------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_api_pages")


def unwrap_page_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and record count of every fetched body."""
    return pages.unwrap_page_bodies(_pages(spark, data_dir))


def ingest_invoice_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invoice records of every endpoint's listing; all their keys are also written as CSV."""
    records = pages.kept_records(_pages(spark, data_dir))
    pages.write_records_csv(records, out_dir or fresh_dir(spark, "ingested-invoices"))
    return pages.invoice_rows(records)


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each endpoint's listing stands and where a restart begins."""
    return pages.resume_points(_pages(spark, data_dir))


def page_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of record keys and their column rank."""
    return pages.page_record_keys(_pages(spark, data_dir))


def append_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-endpoint record batches unioned by column name."""
    batches = pages.record_batches(_pages(spark, data_dir))
    union = append_batches(*batches)
    cols = set(union.columns)

    def present(key: str):
        return F.col(key).isNotNull() if key in cols else F.lit(False)

    def text(key: str):
        return F.try_variant_get(F.col(key), "$", "string") if key in cols \
            else F.lit(None).cast("string")

    invoice_id = F.coalesce(text("invoice_id"), text("invoiceId"))
    return union.select("endpoint", invoice_id.alias("invoice_id"),
                        present("lines").alias("has_lines"), present("paid").alias("has_paid"))


def export_invoices_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write invoices as a header CSV folder and return the rows read back with types."""
    raw = _raw_invoices(spark, data_dir)
    target = out_dir or fresh_dir(spark, "invoices-csv")
    files.write_csv(raw, target, overwrite=out_dir is None)
    return files.read_csv(spark, target, staging.RAW_INVOICE_TYPES)


def load_rate_seed(spark: SparkSession, data_dir: str, work: str | None = None,
                   name: str = "ecb_exchange_rates_seed") -> DataFrame:
    """Write the rate quotes as a CSV seed, then load it into a stored table."""
    base = work or fresh_dir(spark, "rate-seed")
    seed = f"{base.rstrip('/')}/csv-{uuid.uuid4().hex}"
    files.write_csv(read_table(spark, data_dir, "ecb_exchange_rates"), seed)
    return files.load_seed(spark, seed, name, f"{base}/table", staging.RAW_RATE_TYPES)


def load_csv_sources(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load invoices and opinions from CSV files without declared types into stored tables.

    The files are first written from the source tables.  The tables ``invoices_from_csv``
    and ``invoice_transaction_matches_from_csv`` are replaced.  Returns the type found for
    each column and how many of its values are filled.
    """
    base = (work or fresh_dir(spark, "csv-sources")).rstrip("/")
    found = []
    for name in ("invoices", "invoice_transaction_matches"):
        folder = f"{base}/csv-{uuid.uuid4().hex}"
        files.write_csv(read_table(spark, data_dir, name), folder)
        loaded = replace_table(files.read_csv(spark, folder, infer_types=True),
                               f"{name}_from_csv", f"{base}/{name}")
        found.append(files.column_report(loaded, name))
    return append_batches(*found)


# --- checks and the refresh job ---------------------------------------------------

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty declared checks on the sources and their staged forms."""
    raw_inv = _raw_invoices(spark, data_dir)
    raw_mat = read_table(spark, data_dir, "invoice_transaction_matches")
    return checks.source_quality_report(raw_inv, raw_mat, {
        "stage_invoices": _invoices(spark, data_dir),
        "stage_matches": _matches(spark, data_dir),
        "stage_rates": _rates(spark, data_dir),
    })


def model_quality_checks(spark: SparkSession, data_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The thirty-five declared checks on the calendar and the daily rates."""
    return checks.model_quality_report(calendar.calendar_dimension(spark, as_of),
                                       _daily(spark, data_dir, as_of))


def source_freshness(spark: SparkSession, data_dir: str,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Age and status of the newest invoice and the newest opinion."""
    return checks.source_freshness(_raw_invoices(spark, data_dir),
                                   read_table(spark, data_dir, "invoice_transaction_matches"),
                                   now)


def _sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Raw invoices, match opinions and exchange rates."""
    return [read_table(spark, data_dir, name)
            for name in ("invoices", "invoice_transaction_matches", "ecb_exchange_rates")]


def refresh_marts(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Stage, check and build the three stored marts; report the status of each."""
    target = out_dir or f"{work_dir(spark).rstrip('/')}/refresh"
    return refresh.refresh_marts(
        spark, *_sources(spark, data_dir), target, as_of).select("mart", "status", "row_count")


def refresh_from_api(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     out_dir: str | None = None, api_url: str | None = None,
                     fetch: api.Fetch | None = None) -> DataFrame:
    """Merge fetched invoice pages into the invoices, check all sources, build the marts.

    With ``api_url`` all pages of that listing are fetched first (by ``fetch``, a plain
    HTTP GET by default); otherwise the stored ``invoice_api_pages`` are used.
    """
    target = out_dir or f"{work_dir(spark).rstrip('/')}/refresh-from-api"
    if api_url:
        base, _, path = api_url.rpartition("/")
        found = api.read_paged_api(spark, base, path, fresh_dir(spark, "fetched-pages"), fetch=fetch)
        fetched = found.select("*", F.col("page").alias("fetch_id"), F.lit(1).alias("run_id"))
    else:
        fetched = _pages(spark, data_dir)
    return refresh.refresh_from_pages(spark, fetched, *_sources(spark, data_dir), target, as_of)


def quarantine_failed_rows(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Store the source rows that pass every check apart from those that fail; list the latter."""
    return quarantine.quarantine_failed_rows(*_sources(spark, data_dir),
                                             out_dir or fresh_dir(spark, "quarantine"))


def refresh_on_repaired_rows(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Repair misspelt categories, set failing rows aside, build the marts and return their rows."""
    return repair.refresh_on_repaired_rows(spark, *_sources(spark, data_dir),
                                           out_dir or fresh_dir(spark, "repaired"), as_of)


def merge_fetched_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           name: str = "invoices_merged") -> DataFrame:
    """Apply fetched API records to the deduplicated invoices and store the result."""
    merged = merge.merge_fetched_invoices(_raw_invoices(spark, data_dir), _pages(spark, data_dir))
    target = out_dir or f"{work_dir(spark).rstrip('/')}/{name}"
    return replace_table(merged, name, target)


def apply_late_invoices(spark: SparkSession, data_dir: str, from_day: dt.date = dt.date(2026, 9, 1),
                        base: str | None = None) -> DataFrame:
    """Store the invoices delivered before ``from_day`` by month, then apply all later ones."""
    base = base or fresh_dir(spark, "invoices-by-month")
    raw = _raw_invoices(spark, data_dir)
    late = F.col("created_at") >= F.lit(from_day)
    late_invoices.apply_invoices(raw.where(~late), base)
    return late_invoices.apply_invoices(raw.where(late), base)


def update_marts_daily(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 9, 1),
                       last_day: dt.date = dt.date(2026, 9, 30), as_of: dt.date = DEFAULT_AS_OF,
                       base: str | None = None) -> DataFrame:
    """Build the marts from the rows before ``first_day``, then apply each day; the marts at each day's end."""
    base = base or fresh_dir(spark, "daily-marts")
    daily = stored(_daily(spark, data_dir, as_of), "daily-rates")
    at, days = F.col("created_at"), (last_day - first_day).days + 1
    day = lambda n: F.lit(first_day + dt.timedelta(n)).cast("timestamp_ntz")
    sources = _invoices(spark, data_dir), _matches(spark, data_dir)
    daily_update.apply_day(*[df.where(at.isNull() | (at < day(0))) for df in sources], daily, as_of, base, 0)
    recent = [stored(df.where((at >= day(0)) & (at < day(days))), "recent") for df in sources]
    for n in range(days):
        today = [df.where((at >= day(n)) & (at < day(n + 1))) for df in recent]
        daily_update.apply_day(*today, daily, as_of, base, n + 1)
    found = daily_update.read_marts(spark, base, 1, days)
    return found.select(F.date_add(F.lit(first_day), F.col("version").cast("int") - 1).alias("day"),
                        "mart", "position", "company_name", "value")


# --- streaming jobs (run until caught up, then return the output table) ----------------

def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_pages(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Ingest page fetches as a stream; the records once every fetch is read."""
    base = base or fresh_dir(spark, "stream-ingest-pages")
    source = _source(data_dir, "invoice_api_pages")
    streams.start_ingest_pages(spark, source, base)
    return streams.read_ingested_pages(spark, base, source)


def stream_invoice_upsert(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Upsert streamed API records into the deduplicated invoice table."""
    base = base or fresh_dir(spark, "stream-invoice-upsert")
    raw = _raw_invoices(spark, data_dir)
    streams.start_invoice_upsert(spark, _source(data_dir, "invoice_api_pages"), raw, base)
    return streams.read_invoice_upsert(spark, base, raw)


def stream_latest_match_opinion(spark: SparkSession, data_dir: str,
                                base: str | None = None) -> DataFrame:
    """Current opinion of every pair, maintained from a stream of opinions."""
    base = base or fresh_dir(spark, "stream-latest-opinion")
    streams.start_latest_match_opinion(spark, _source(data_dir, "invoice_transaction_matches"),
                                       base)
    current = streams.read_latest_match_opinion(spark, base)
    return current if current is not None else marts.latest_match_opinion(
        _matches(spark, data_dir).limit(0))


def stream_daily_opinion_counts(spark: SparkSession, data_dir: str,
                                base: str | None = None) -> DataFrame:
    """Opinions per day, type and verdict, counted from a stream."""
    base = base or fresh_dir(spark, "stream-daily-counts")
    streams.start_daily_opinion_counts(spark, _source(data_dir, "invoice_transaction_matches"),
                                       base)
    current = streams.read_daily_opinion_counts(spark, base)
    return current if current is not None else reports.daily_match_activity(
        _matches(spark, data_dir).limit(0))


def stream_system_match_percentage(spark: SparkSession, data_dir: str,
                                   base: str | None = None) -> DataFrame:
    """System match percentage kept current while opinions stream in."""
    base = base or fresh_dir(spark, "stream-system-match")
    invoices = _invoices(spark, data_dir)
    streams.start_system_match_percentage(
        spark, _source(data_dir, "invoice_transaction_matches"), invoices, base)
    return streams.read_system_match_percentage(spark, base, invoices)


def stream_user_answers(spark: SparkSession, data_dir: str, base: str | None = None,
                        as_of: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """System opinions with the user opinion that answers each within seven days."""
    base = base or fresh_dir(spark, "stream-user-answers")
    followups.start_user_answers(spark, _source(data_dir, "invoice_transaction_matches"), base)
    return followups.read_user_answers(spark, base, as_of)


def stream_missing_opinion_alerts(spark: SparkSession, data_dir: str, base: str | None = None,
                                  as_of: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Alerts for invoices without any opinion 15 days after their creation."""
    base = base or fresh_dir(spark, "stream-missing-opinions")
    followups.start_missing_opinion_alerts(
        spark, _source(data_dir, "invoices"), _source(data_dir, "invoice_transaction_matches"), base)
    return followups.read_missing_opinion_alerts(spark, base, as_of)
