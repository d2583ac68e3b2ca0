"""Each stream, fed in random order and restarted halfway, ends equal to its batch twin."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchbook import jobs
from matchbook.streaming import jobs as S
from matchbook.sources.tables import SOURCE_SCHEMAS, read_table
from tests.support import assert_same_rows


def _split_source(spark, data_dir, table, root, parts=6, seed=7):
    """Write the table as two shuffled halves of several files each; return the folder and
    a function that adds the second half."""
    df = read_table(spark, data_dir, table).withColumn("_r", F.rand(seed))
    first = df.where("_r < 0.5").drop("_r").orderBy(F.rand(seed + 1)).repartition(parts)
    second = df.where("_r >= 0.5").drop("_r").orderBy(F.rand(seed + 2)).repartition(parts)
    src = f"{root}/source"
    first.write.parquet(src)
    return src, lambda: second.write.mode("append").parquet(src)


@pytest.fixture(params=["sf0.01", "odd"])
def dataset_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_stream_latest_match_opinion(spark, dataset_dir, scratch_dir):
    src, add_rest = _split_source(spark, dataset_dir, "invoice_transaction_matches", scratch_dir)
    base = f"{scratch_dir}/job"
    S.start_latest_match_opinion(spark, src, base, max_files_per_trigger=2)
    add_rest()
    S.start_latest_match_opinion(spark, src, base, max_files_per_trigger=2)
    got = S.read_latest_match_opinion(spark, base).collect()
    assert_same_rows(got, jobs.latest_match_opinion(spark, dataset_dir).collect())


def test_stream_daily_opinion_counts(spark, dataset_dir, scratch_dir):
    src, add_rest = _split_source(spark, dataset_dir, "invoice_transaction_matches", scratch_dir)
    base = f"{scratch_dir}/job"
    S.start_daily_opinion_counts(spark, src, base, max_files_per_trigger=2)
    add_rest()
    S.start_daily_opinion_counts(spark, src, base, max_files_per_trigger=2)
    got = S.read_daily_opinion_counts(spark, base).collect()
    assert_same_rows(got, jobs.daily_match_activity(spark, dataset_dir).collect())


def test_stream_system_match_percentage(spark, dataset_dir, scratch_dir):
    src, add_rest = _split_source(spark, dataset_dir, "invoice_transaction_matches", scratch_dir)
    base = f"{scratch_dir}/job"
    invoices = jobs.stage_invoices(spark, dataset_dir)
    S.start_system_match_percentage(spark, src, invoices, base, max_files_per_trigger=2)
    add_rest()
    S.start_system_match_percentage(spark, src, invoices, base, max_files_per_trigger=2)
    got = S.read_system_match_percentage(spark, base, invoices).collect()
    assert_same_rows(got, jobs.system_match_percentage(spark, dataset_dir).collect())


def test_stream_ingest_pages(spark, dataset_dir, scratch_dir):
    src, add_rest = _split_source(spark, dataset_dir, "invoice_api_pages", scratch_dir, parts=4)
    base = f"{scratch_dir}/job"
    S.start_ingest_pages(spark, src, base, max_files_per_trigger=1)
    add_rest()
    S.start_ingest_pages(spark, src, base, max_files_per_trigger=1)
    got = S.read_ingested_pages(spark, base, src).collect()
    want = jobs.ingest_invoice_pages(spark, dataset_dir, f"{scratch_dir}/batch-csv").collect()
    assert_same_rows(got, want)


def test_stream_invoice_upsert(spark, dataset_dir, scratch_dir):
    src, add_rest = _split_source(spark, dataset_dir, "invoice_api_pages", scratch_dir, parts=4)
    base = f"{scratch_dir}/job"
    raw = read_table(spark, dataset_dir, "invoices")
    S.start_invoice_upsert(spark, src, raw, base, max_files_per_trigger=1)
    add_rest()
    S.start_invoice_upsert(spark, src, raw, base, max_files_per_trigger=1)
    got = S.read_invoice_upsert(spark, base, raw).collect()
    want = jobs.merge_fetched_invoices(spark, dataset_dir, f"{scratch_dir}/batch",
                                       name="stream_merge_check").collect()
    assert_same_rows(got, want)


def test_stream_upsert_when_first_batch_has_no_records(spark, sf_small, scratch_dir):
    pages = read_table(spark, sf_small, "invoice_api_pages")
    src = f"{scratch_dir}/source"
    pages.where("page >= 3").coalesce(1).write.parquet(src)
    base = f"{scratch_dir}/job"
    raw = read_table(spark, sf_small, "invoices")
    S.start_invoice_upsert(spark, src, raw, base)
    S.start_ingest_pages(spark, src, f"{scratch_dir}/ingest")
    assert S.read_ingested_pages(spark, f"{scratch_dir}/ingest", src).count() == 0
    pages.where("page < 3").coalesce(1).write.mode("append").parquet(src)
    S.start_invoice_upsert(spark, src, raw, base)
    got = S.read_invoice_upsert(spark, base, raw).collect()
    want = jobs.merge_fetched_invoices(spark, sf_small, f"{scratch_dir}/batch",
                                       name="stream_merge_late_start").collect()
    assert_same_rows(got, want)


def test_a_batch_writes_only_its_own_pages(spark, scratch_dir):
    def fetch(fetch_id, page, ids):
        body = "[" + ",".join(f'{{"invoice_id": "{i}"}}' for i in ids) + "]"
        return (fetch_id, "e", 1, page, dt.datetime(2024, 1, fetch_id), 200, body)

    schema = SOURCE_SCHEMAS["invoice_api_pages"]
    src, base = f"{scratch_dir}/source", f"{scratch_dir}/job"
    raw = spark.createDataFrame([], SOURCE_SCHEMAS["invoices"])
    for rows in ([fetch(1, 1, ["a", "b"]), fetch(2, 3, ["c"])], [fetch(3, 1, ["b", "d"])],
                 [fetch(4, 2, ["e"])]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        S.start_invoice_upsert(spark, src, raw, base)
    written = spark.read.parquet(f"{base}/records").groupBy("_version").agg(F.collect_set("page"))
    assert {v: set(p) for v, p in written.collect()} == {0: {1, 3}, 1: {1}, 2: {2}}
    merged = spark.read.parquet(f"{base}/merged").groupBy("_version").agg(F.collect_set("invoice_id"))
    # Page 3 joins the listing once page 2 closes the gap before it.
    assert {v: set(i) for v, i in merged.collect()} == {
        0: {"a", "b"}, 1: {"a", "b", "d"}, 2: {"c", "e"}}
    now = {r.invoice_id for r in S.read_invoice_upsert(spark, base, raw).collect()}
    assert now == {"b", "c", "d", "e"}
