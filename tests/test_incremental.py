"""Stored tables brought up to date from changes equal a rebuild from all rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchbook import jobs
from matchbook.plans import late_invoices, marts, rates, reports, staging
from matchbook.plans.refresh import MARTS
from matchbook.sources.tables import SOURCE_SCHEMAS, read_table
from tests.support import assert_same_rows


def files(base: str) -> dict[str, int]:
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(f"{base}/rows") for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_invoices_rewrite_their_months(spark, data_root, dataset, scratch_dir):
    raw = read_table(spark, f"{data_root}/{dataset}", "invoices")
    late = F.col("created_at") >= F.lit(dt.date(2026, 9, 1))
    late_invoices.apply_invoices(raw.where(~late), scratch_dir)
    before, old = files(scratch_dir), late_invoices.read_invoices(spark, scratch_dir).collect()
    got = late_invoices.apply_invoices(raw.where(late), scratch_dir).collect()

    table = late_invoices.read_invoices(spark, scratch_dir)
    assert_same_rows(table.select(*raw.columns).collect(), reports.dedupe_invoices(raw).collect())
    was, now = ({r.invoice_id: r for r in rows} for rows in (old, table.collect()))
    expected = {}
    for months, one, other in ((1, now, was), (2, was, now)):  # added and changed, then removed
        for i, row in one.items():
            counts = expected.setdefault(row.month_start, [0, 0, 0, 0])
            counts[0] += months == 1
            if i not in other or other[i].month_start != row.month_start:
                counts[months] += 1
            elif months == 1 and other[i] != row:
                counts[3] += 1
    assert {r.month_start: [r.invoices, r.added, r.removed, r.changed] for r in got} == expected
    rewritten = {str(r.month_start) for r in got if r.rewritten}
    assert 0 < len(rewritten) < len(got) and all(r.rewritten == any(r[2:5]) for r in got)

    after = files(scratch_dir)
    assert before.items() <= after.items()
    assert {path.split("month_start=")[1].split("/")[0].replace(late_invoices.NO_MONTH, "None")
            for path in after.keys() - before.keys()} == rewritten
    again = late_invoices.apply_invoices(raw.where(late), scratch_dir).collect()
    assert not any(r.rewritten for r in again) and files(scratch_dir) == after


def test_moved_invoice_empties_its_month(spark, scratch_dir):
    row = lambda day, created: ("a", "c", None, None, "EUR", "F", 1.0, dt.datetime(2026, 1, created), day, None)
    apply = lambda *rows: {r.month_start: tuple(r)[1:] for r in late_invoices.apply_invoices(
        spark.createDataFrame(list(rows), SOURCE_SCHEMAS["invoices"]), scratch_dir).collect()}
    january = dt.date(2026, 1, 1)
    assert apply(row(dt.date(2026, 1, 5), 2)) == {january: (1, 1, 0, 0, True)}
    assert apply(row(None, 3)) == {january: (0, 0, 1, 0, True), None: (1, 1, 0, 0, True)}
    assert apply(row(dt.date(2026, 1, 5), 1)) == {None: (1, 0, 0, 0, False)}
    assert [r.month_start for r in late_invoices.read_invoices(spark, scratch_dir).collect()] == [None]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_marts_equal_a_rebuild(spark, data_root, dataset):
    folder, as_of = f"{data_root}/{dataset}", jobs.DEFAULT_AS_OF
    days = [dt.date(2026, 9, 20), dt.date(2026, 9, 21), dt.date(2026, 9, 22)]
    got = jobs.update_marts_daily(spark, folder, days[0], days[-1]).collect()
    raw, matches = read_table(spark, folder, "invoices"), staging.stage_matches(
        read_table(spark, folder, "invoice_transaction_matches"))
    daily = rates.daily_exchange_rates(staging.stage_rates(read_table(spark, folder, "ecb_exchange_rates")), as_of)
    expected = []
    for day in days:
        known = F.to_date("created_at") <= F.lit(day)
        invoices = staging.stage_invoices(reports.dedupe_invoices(raw.where(known)))
        given = matches.where(F.coalesce(known, F.lit(True)))
        expected.append((day, MARTS[0], 1, None, marts.system_match_percentage(invoices, given).first()[0]))
        expected.append((day, MARTS[1], 1, None, marts.rejected_amount_eur(invoices, given, daily, as_of).first()[0]))
        top = marts.top_customer_reconciliation(invoices, given).collect()
        expected += [(day, MARTS[2], i + 1, r[0], float(r[1])) for i, r in enumerate(top)]
    assert_same_rows(got, expected)


def test_applying_a_day_twice_changes_nothing(spark, odd_dir, scratch_dir):
    run = lambda: jobs.update_marts_daily(spark, odd_dir, dt.date(2026, 9, 1), dt.date(2026, 9, 2), base=scratch_dir)
    first = run().collect()
    assert_same_rows(run().collect(), first)


def test_days_without_rows_repeat_the_day_before(spark, odd_dir):
    days = [dt.date(2027, 5, 1), dt.date(2027, 5, 2)]
    got = jobs.update_marts_daily(spark, odd_dir, *days).collect()
    first, second = ([tuple(r)[1:] for r in got if r.day == day] for day in days)
    assert len(first) == 7 and sorted(first, key=str) == sorted(second, key=str)
