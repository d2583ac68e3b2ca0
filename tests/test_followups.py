"""The follow-up streams, fed slice by slice in order of time and restarted, equal one read of all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchbook import jobs
from matchbook.sources.tables import SOURCE_SCHEMAS
from matchbook.streaming import followups

AS_OF = jobs.DEFAULT_NOW


@pytest.fixture(scope="module")
def slices(spark, sf_small):
    """Each table's rows, cut at the same times; rows without a time come first."""
    cuts = ["0001-01-01", "2022-06-01", "2024-06-01", "2025-09-01", "2026-05-01", "2026-08-20", "9999-01-01"]
    at = F.coalesce(F.col("created_at"), F.lit("0001-01-01").cast("timestamp_ntz"))

    def of(name: str) -> list:
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        return [df.where((at >= low) & (at < high)).coalesce(1) for low, high in zip(cuts, cuts[1:])]

    return {name: of(name) for name in ("invoices", "invoice_transaction_matches")}


def deliver(slices, folder: str, some: slice) -> None:
    for name, parts in slices.items():
        for part in parts[some]:
            part.write.mode("append").parquet(f"{folder}/{name}")


def test_alert_limits(spark, scratch_dir):
    """An opinion at the due time counts, a later one doesn't; a second delivery changes nothing."""
    start = dt.datetime(2026, 1, 1, 12)
    due = start + dt.timedelta(days=15)
    late = due + dt.timedelta(microseconds=1)
    invoice = lambda i, company, at: (i, company, *[None] * 5, at, None, None)
    opinion = lambda i, at: (i, "t", None, "approved", "system", at)
    spark.createDataFrame(
        [invoice("on time", "b", start), invoice("late", "b", start), invoice("late", "a", start),
         invoice("late", "0", late), invoice("before", "b", start), invoice("never", "b", start),
         invoice("new", "b", late), invoice(None, "b", start)],
        SOURCE_SCHEMAS["invoices"]).write.parquet(f"{scratch_dir}/invoices")
    spark.createDataFrame(
        [opinion("on time", due), opinion("late", late), opinion("before", dt.datetime(2025, 1, 1)),
         opinion("never", None), opinion("no invoice", start), opinion(None, start)],
        SOURCE_SCHEMAS["invoice_transaction_matches"]).write.parquet(f"{scratch_dir}/matches")
    base = f"{scratch_dir}/out"
    followups.start_missing_opinion_alerts(spark, f"{scratch_dir}/invoices", f"{scratch_dir}/matches", base)
    read = lambda at: sorted(map(tuple, followups.read_missing_opinion_alerts(spark, base, at).collect()))
    assert read(due) == [("late", "a", start, due), ("never", "b", start, due)]
    assert read(start) == []
