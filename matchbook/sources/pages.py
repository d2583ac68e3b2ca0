"""Paged invoice API responses: classify bodies, cut listings, extract records.

A fetched page is one row ``(endpoint, page, fetched_at, http_status, body)``.
Bodies are parsed once into Spark's VARIANT type, so a body is either a list of
records, an envelope object holding the list under a known key, a single
record, or nothing.  All work runs on executors; only the set of key names a
file needs as its header ever reaches the driver.

Listing rules:

* only successful fetches (HTTP 200) count, and per (endpoint, page) the one
  that arrived last is used -- a restarted run re-fetches a page, and the
  newer response wins;
* an endpoint's listing runs from page 1 up to, not including, the lowest page
  with no used fetch or with no records, and never past a ``total_pages``
  stated by its bodies.

The lowest missing page is found with an anti-join of the used pages against
their successors, so no window over a whole endpoint is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.operators.relational import latest_per_key
from matchbook.session import work_dir
from matchbook.sources.files import write_csv

# Envelope keys tried in order; the first whose value is a JSON array wins.
ENVELOPE_KEYS = ("invoices", "data", "items", "results")
# Keys that make an object without an envelope count as one record.
RECORD_ID_KEYS = ("invoice_id", "invoiceId", "id", "invoice_number")
# The invoice fields extracted from each record, in output order.
INVOICE_FIELDS = ("invoice_id", "company_id", "company_name", "counter_party", "currency",
                  "invoice_number", "totalAmount", "created_at", "invoice_date",
                  "invoice_due_date")

RECORD_COLUMNS = ["endpoint", "page", "item_no", *INVOICE_FIELDS]


def _as_object(v: Column) -> Column:
    """The variant as a map of its top-level members, NULL if it is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


# A run of JSON text without numbers (strings are skipped as a whole), then a number.
_NUMBER = (r'\G([^"0-9\-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9\-]*+)*+)'
           r'(-?[0-9][0-9.eE+\-]*+)')


def quote_numbers(text: Column) -> Column:
    """JSON text with each number as a string that starts with U+0001.

    The JSON reader then leaves its digits alone; :func:`as_written` undoes the mark.
    """
    return F.regexp_replace(text, _NUMBER, r'$1"\\u0001$2"')


def as_written(value: Column) -> Column:
    """A text taken from marked JSON, with its numbers as they were written."""
    nested = F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")
    return F.regexp_replace(nested, "^\u0001", "")


def record_members(marked: Column) -> Column:
    """A marked record's top-level members as texts; NULL if it is not an object."""
    return F.transform_values(F.from_json(marked, "map<string,string>"), lambda _, v: as_written(v))


def body_shape(body: str | Column, list_keys: Sequence[str] = ENVELOPE_KEYS,
               id_keys: Sequence[str] = RECORD_ID_KEYS) -> dict[str, Column]:
    """Parse a body and describe it: shape, envelope key, marked records and page total.

    ``list_keys`` are the envelope keys tried in order; ``id_keys`` make an
    object without an envelope count as one record.
    """
    v = F.try_parse_json(F.col(body) if isinstance(body, str) else body)
    obj = _as_object(v)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    env_lists = {k: F.try_variant_get(v, f"$.{k}", "array<variant>") for k in list_keys}
    env_key = F.lit(None).cast("string")
    env_records = F.lit(None).cast("array<variant>")
    for k in reversed(list_keys):
        env_key = F.when(env_lists[k].isNotNull(), F.lit(k)).otherwise(env_key)
        env_records = F.when(env_lists[k].isNotNull(), env_lists[k]).otherwise(env_records)
    is_single = F.arrays_overlap(F.map_keys(obj), F.array(*[F.lit(k) for k in id_keys]))
    is_none = v.isNull() | F.is_variant_null(v)
    shape = (
        F.when(is_none, F.lit("none"))
        .when(as_list.isNotNull(), F.lit("list"))
        .when(obj.isNotNull() & env_key.isNotNull(), F.lit("envelope"))
        .when(obj.isNotNull() & F.coalesce(is_single, F.lit(False)), F.lit("single"))
        .otherwise(F.lit("other"))
    )
    n_records = (
        F.when(shape == "list", F.size(as_list))
        .when(shape == "envelope", F.size(env_records))
        .when(shape == "single", F.lit(1))
        .otherwise(F.lit(0))
    )
    # Records come from the JSON reader, with marked numbers; the variant above only
    # decides the shape.
    text = quote_numbers(F.col(body) if isinstance(body, str) else body)
    members = F.from_json(text, "map<string,string>")
    records = (
        F.when(shape == "list", F.from_json(text, "array<string>"))
        .when(shape == "envelope", F.from_json(members[env_key], "array<string>"))
        .when(shape == "single", F.array(text))
        .otherwise(F.array().cast("array<string>"))
    )
    return {
        "shape": shape,
        "envelope_key": F.when(shape == "envelope", env_key),
        "n_records": n_records,
        "records": records,
        "total_pages": F.try_variant_get(v, "$.total_pages", "bigint"),
    }


def unwrap_page_bodies(pages: DataFrame, body_col: str = "body",
                       list_keys: Sequence[str] = ENVELOPE_KEYS,
                       id_keys: Sequence[str] = RECORD_ID_KEYS) -> DataFrame:
    """One row per fetch: body shape, envelope key and number of records carried."""
    s = body_shape(body_col, list_keys, id_keys)
    return pages.select("fetch_id", s["shape"].alias("shape"),
                        s["envelope_key"].alias("envelope_key"),
                        s["n_records"].cast("int").alias("records"))


def used_fetches(pages: DataFrame) -> DataFrame:
    """Per (endpoint, page), the latest successful fetch, with its parsed records.

    The result feeds both the listing bounds and the record extraction, so it
    is checkpointed: each body is parsed once and the lineage back to the
    fetch table is cut.
    """
    work_dir(pages.sparkSession)
    ok = pages.where((F.col("http_status") == 200) & (F.col("page") >= 1))
    latest = latest_per_key(
        ok, ["endpoint", "page"],
        [("fetched_at", "desc", "last"), ("fetch_id", "desc", "last")],
        payload=["fetch_id", "fetched_at", "run_id", "body"],
    )
    s = body_shape("body")
    return latest.select("endpoint", "page", "fetch_id", "fetched_at", "run_id",
                         s["records"].alias("records"), s["n_records"].alias("n"),
                         s["total_pages"].alias("total_pages")).checkpoint()


def listing_bounds(used: DataFrame) -> DataFrame:
    """Per endpoint: ``last_page`` of the listing and the facts used to decide it.

    ``mex`` is the lowest page with no records; ``stated_total`` the least and
    ``stated_totals`` all values of ``total_pages`` that used bodies state.
    """
    stats = used.select("endpoint", "page", "n", "total_pages")
    good = stats.where(F.col("n") > 0).select("endpoint", "page")
    candidates = good.select("endpoint", (F.col("page") + 1).alias("page")).unionByName(
        stats.select("endpoint").distinct().withColumn("page", F.lit(1).cast("long")))
    gaps = candidates.join(good, ["endpoint", "page"], "left_anti")
    mex = gaps.groupBy("endpoint").agg(F.min("page").alias("mex"))
    totals = stats.groupBy("endpoint").agg(
        F.min("total_pages").alias("stated_total"),
        F.collect_set("total_pages").alias("stated_totals"))
    bounds = mex.join(totals, "endpoint", "full_outer")
    last = F.least(F.col("mex") - 1, F.coalesce(F.col("stated_total"), F.col("mex") - 1))
    return bounds.select("endpoint", F.greatest(last, F.lit(0)).cast("long").alias("last_page"),
                         "mex", "stated_total", "stated_totals")


def kept_records(pages: DataFrame) -> DataFrame:
    """Every record of the pages inside each endpoint's listing, one row each.

    Columns: endpoint, page, item_no (0-based position in the page), fetched_at
    of the page's used fetch, ``record`` (the record's JSON text) and ``members``
    (its top-level members as a map of texts; NULL when it is not an object).
    """
    return page_records(inside_listing(used_fetches(pages)))


def inside_listing(used: DataFrame) -> DataFrame:
    """The pages of each endpoint up to the end of its listing."""
    bounds = listing_bounds(used).select("endpoint", "last_page")
    return used.join(bounds, "endpoint", "inner").where(F.col("page") <= F.col("last_page"))


def page_records(used: DataFrame) -> DataFrame:
    """Every record of the given pages, one row each; columns as in :func:`kept_records`."""
    return used.select("endpoint", "page", "fetched_at",
                       F.posexplode("records").alias("item_no", "marked")) \
        .select("endpoint", "page", "fetched_at", F.col("item_no").cast("int").alias("item_no"),
                as_written(F.col("marked")).alias("record"),
                record_members(F.col("marked")).alias("members"))


def record_keys(members: Column) -> Column:
    """Top-level keys of a record, NULL when it is not an object."""
    return F.map_keys(members)


def invoice_fields(members: Column) -> list[Column]:
    """The ten invoice fields as text; ``invoice_id`` falls back to ``invoiceId``.

    Strings are unquoted, numbers keep the form they were written in, nested
    values are compact JSON text, and a missing key or JSON null is NULL.
    """
    cols = []
    for key in INVOICE_FIELDS:
        value = members[key]
        if key == "invoice_id":
            value = F.coalesce(value, members["invoiceId"])
        cols.append(value.alias(key))
    return cols


def invoice_rows(recs: DataFrame) -> DataFrame:
    """One row per record of :func:`kept_records`, its invoice fields as text."""
    return recs.select("endpoint", "page", "item_no", *invoice_fields(F.col("members")))


def ingest_invoice_pages(pages: DataFrame) -> DataFrame:
    """One row per invoice record of each endpoint's listing, fields as text."""
    return invoice_rows(kept_records(pages))


def resume_points(pages: DataFrame) -> DataFrame:
    """Per endpoint: last page safely ingested, where a restart begins, and whether it is done.

    The last page is the highest before the first one without records, also where a body
    states a smaller total: listings grow while they are read.
    """
    used = used_fetches(pages)
    bounds = listing_bounds(used)
    empty_pages = used.where(F.col("n") == 0).select(
        "endpoint", F.col("page").alias("next_page"), F.lit(True).alias("empty_next"))
    failed = pages.groupBy("endpoint").agg(
        F.count_if(F.col("http_status") != 200).alias("failed_fetches"))
    out = failed.join(bounds, "endpoint", "left") \
        .withColumn("last_page", F.coalesce(F.col("mex") - 1, F.lit(0).cast("long"))) \
        .withColumn("next_page", F.col("last_page") + 1) \
        .join(empty_pages, ["endpoint", "next_page"], "left")
    finished = F.coalesce(F.col("empty_next"), F.lit(False)) | F.coalesce(
        F.array_contains("stated_totals", F.col("last_page")), F.lit(False))
    return out.select("endpoint", "last_page", "next_page", finished.alias("finished"),
                      "failed_fetches")


def page_record_keys(pages: DataFrame) -> DataFrame:
    """Distinct top-level keys of kept records, how many records hold each, and their rank.

    The rank is the key's position in byte order, the column order of the
    written file.  The set of keys is the header of one file, so the final
    ranking runs over one small partition.
    """
    keys = kept_records(pages).select(F.explode(record_keys(F.col("members"))).alias("key_name"))
    counted = keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"))
    w = Window.orderBy("key_name")
    return counted.withColumn("rank", F.row_number().over(w).cast("int"))


def records_to_table(records: DataFrame, members_col: str, keys: Sequence[str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """One text column per key (sorted by name); a key a record lacks is NULL."""
    m = F.col(members_col)
    return records.select(*keep, *[m[k].alias(k) for k in sorted(keys)])


def distinct_record_keys(records: DataFrame, members_col: str = "members") -> list[str]:
    """The sorted union of top-level keys over all records (a file header's worth of names)."""
    names = records.select(F.explode(record_keys(F.col(members_col))).alias("k")).distinct()
    return sorted(r.k for r in names.collect())


def records_to_variant_table(records: DataFrame, record_col: str, keys: Sequence[str],
                             keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`records_to_table` but each value is a VARIANT, so a member
    holding JSON null is a variant null and only a missing key is NULL."""
    obj = _as_object(F.try_parse_json(F.col(record_col)))
    return records.select(*keep, *[obj[k].alias(k) for k in sorted(keys)])


def record_batches(pages: DataFrame) -> list[DataFrame]:
    """One batch per endpoint, whose columns are the keys present in that batch."""
    recs = kept_records(pages)
    pairs = recs.select("endpoint", F.explode(record_keys(F.col("members"))).alias("k")).distinct()
    keys: dict[str, list[str]] = {}
    for row in pairs.collect():
        keys.setdefault(row.endpoint, []).append(row.k)
    return [records_to_variant_table(recs.where(F.col("endpoint") == F.lit(ep)), "record", ks,
                                  keep=["endpoint"])
            for ep, ks in sorted(keys.items())]


def write_records_csv(recs: DataFrame, path: str) -> list[str]:
    """Write every record of :func:`kept_records` as one CSV row into the new folder ``path``.

    One column per key seen in any record.
    Columns are sorted by name; a key a record lacks is an empty field, nested
    values are JSON text.  Only the key names are gathered on the driver.
    Returns the column names.
    """
    keys = distinct_record_keys(recs)
    if keys:
        write_csv(records_to_table(recs, "members", keys), path)
    return keys
