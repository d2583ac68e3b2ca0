"""Upsert invoice records fetched from the API into the deduplicated invoice table.

The target is one row per invoice id (the newest delivered version).  The
source is one record per invoice id from the paged API -- the one from the
latest fetch, then the highest page and position.  A source record replaces
the whole target row of its id or is inserted; ``origin`` tells which.  Both
sides are reduced to one row per id before the join, so the full outer join
is co-partitioned on ``invoice_id`` and no id can multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.operators.relational import latest_per_key
from matchbook.plans.reports import dedupe_invoices
from matchbook.sources.pages import invoice_fields, kept_records

INVOICE_COLUMNS = ["invoice_id", "company_id", "company_name", "counter_party", "currency",
                   "invoice_number", "totalAmount", "created_at", "invoice_date",
                   "invoice_due_date"]

ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}(?::?[0-9]{2})?)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def text_to_double(text: str | Column) -> Column:
    """Numbers and numeric strings as doubles; anything else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("double")


def text_to_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def text_to_utc_timestamp(text: str | Column) -> Column:
    """ISO date-time text as a zoneless timestamp in UTC.

    ``Z`` or an offset such as ``+02:00`` is applied (the result is the same
    instant written in UTC); text without a zone is taken as written;
    unparsable text gives NULL.  No session time zone is involved.
    """
    c = F.col(text) if isinstance(text, str) else text
    zone = F.regexp_extract(c, ZONE_SUFFIX, 1)
    local = F.regexp_replace(c, ZONE_SUFFIX, "").try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).try_cast("int")
    minutes = F.coalesce(F.substring(digits, 4, 2).try_cast("int"), F.lit(0))
    offset = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    return F.when(zone.isin("", "Z", "z"), local).otherwise(local - offset)


def typed_invoice_fields() -> list[Column]:
    """The ten invoice fields of a fetched record, converted from text to the invoice types."""
    typed = {"totalAmount": text_to_double, "created_at": text_to_utc_timestamp,
             "invoice_date": text_to_date, "invoice_due_date": text_to_date}
    return [typed[c](c).alias(c) if c in typed else F.col(c) for c in INVOICE_COLUMNS]


def fetched_invoice_records(pages: DataFrame) -> DataFrame:
    """Per invoice id, its newest fetched record, converted to the invoice types."""
    recs = kept_records(pages).select("fetched_at", "page", "item_no",
                                      *invoice_fields(F.col("members")))
    return latest_typed_records(recs)


def latest_typed_records(recs: DataFrame) -> DataFrame:
    """Newest record per invoice id (latest fetch, then page, then position), typed.

    ``recs`` holds fetched_at, page, item_no and the ten invoice fields as text.
    """
    latest = latest_per_key(
        recs.where(F.col("invoice_id").isNotNull()), ["invoice_id"],
        [("fetched_at", "desc", "last"), ("page", "desc", "last"), ("item_no", "desc", "last")],
        payload=INVOICE_COLUMNS[1:],
    )
    return latest.select(*typed_invoice_fields())


def merge_records(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full outer upsert by invoice id: source rows win; ``origin`` is kept/updated/inserted."""
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in INVOICE_COLUMNS], F.lit(True).alias("in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in INVOICE_COLUMNS], F.lit(True).alias("in_s"))
    joined = t.join(s, F.col("t_invoice_id") == F.col("s_invoice_id"), "full_outer")
    from_source = F.col("in_s").isNotNull()
    cols = [F.when(from_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
            for c in INVOICE_COLUMNS]
    origin = (F.when(F.col("in_t").isNull(), F.lit("inserted"))
              .when(from_source, F.lit("updated")).otherwise(F.lit("kept")))
    return joined.select(*cols, origin.alias("origin"))


def merge_fetched_invoices(raw_invoices: DataFrame, pages: DataFrame) -> DataFrame:
    """The deduplicated invoice table with fetched records applied."""
    return merge_records(dedupe_invoices(raw_invoices).select(*INVOICE_COLUMNS),
                         fetched_invoice_records(pages))
