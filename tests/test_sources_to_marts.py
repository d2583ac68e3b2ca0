"""Fetched pages through to the marts, quarantine, versions and CSV loading on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchbook import jobs
from matchbook.operators import quality
from matchbook.operators.listed import split_by_list
from matchbook.operators.relational import latest_per_key
from matchbook.plans import checks, quarantine, refresh, staging, versions
from matchbook.session import Workspace
from matchbook.sources.tables import SOURCE_TABLES, read_table
from tests import hand_case as H

PAGE_SCHEMA = ("fetch_id bigint, endpoint string, run_id bigint, page bigint, "
               "fetched_at timestamp_ntz, http_status int, body string")


def _t(text):
    return dt.datetime.fromisoformat(text)


def _from_folder(folder):
    """A fetch function that reads page N from the file N.json of ``folder``."""
    def fetch(url, page_param, page):
        try:
            with open(f"{folder}/{page}.json", encoding="utf-8") as body:
                return 200, body.read()
        except FileNotFoundError:
            return 200, "[]"
    return fetch


def test_a_fetched_invoice_changes_a_mart(spark, scratch_dir):
    record = {"invoice_id": "I8", "company_id": "C1", "company_name": "Alder", "currency": "EUR",
              "invoice_number": "N-I8", "totalAmount": 50.0, "created_at": "2024-01-08T08:00:00Z",
              "invoice_date": "2024-01-08", "invoice_due_date": "2024-02-08"}
    with open(f"{scratch_dir}/1.json", "w", encoding="utf-8") as body:
        json.dump([record], body)
    for name, table in zip(SOURCE_TABLES, H.frames(spark)):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    report = jobs.refresh_from_api(
        spark, scratch_dir, as_of=H.AS_OF, out_dir=f"{scratch_dir}/out",
        api_url="http://files.invalid/invoices", fetch=_from_folder(scratch_dir)).collect()
    assert {r.status for r in report} == {"built"} and {r.failures for r in report} == {0}
    assert spark.table("system_match_percentage").first()[0] == pytest.approx(400 / 8)


def test_refresh_counts_the_failures_that_block_a_mart(spark, scratch_dir):
    rates = H.rate_rows() + [("R5", "EUR", "GBP", -1.0, "Somebody", dt.date(2024, 2, 1)),
                             ("R6", "EUR", "GBP", -2.0, "Somebody", dt.date(2024, 2, 2))]
    report = refresh.refresh_marts(spark, *H.frames(spark, rates=rates), scratch_dir, H.AS_OF)
    counts = {r.mart: (r.status, r.failed_checks, r.failures) for r in report.collect()}
    assert counts == {"system_match_percentage": ("built", 0, 0),
                      "monetary_amount_active_rejected_matches": ("skipped", 2, 3),
                      "top_5_customer_reconciliation": ("built", 0, 0)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kept_and_failed_rows_are_the_input_and_kept_rows_pass(spark, data_root, scratch_dir, dataset):
    names = ["invoices", "invoice_transaction_matches", "ecb_exchange_rates"]
    raw = {n: read_table(spark, f"{data_root}/{dataset}", n) for n in names}
    out = f"{scratch_dir}/split"
    listed = quarantine.quarantine_failed_rows(*raw.values(), out)
    kept = {n: read_table(spark, f"{out}/kept", n) for n in names}
    failed = {n: spark.read.parquet(f"{out}/failed/{n}.parquet") for n in names}
    assert listed.count() == sum(df.count() for df in failed.values())
    for n in names:
        both = kept[n].unionByName(failed[n].select(*kept[n].columns))
        same = raw[n].select(*kept[n].columns)
        assert both.exceptAll(same).isEmpty() and same.exceptAll(both).isEmpty()
    report = checks.source_quality_report(kept["invoices"], kept["invoice_transaction_matches"], {
        "stage_invoices": staging.stage_invoices(kept["invoices"]),
        "stage_matches": staging.stage_matches(kept["invoice_transaction_matches"]),
        "stage_rates": staging.stage_rates(kept["ecb_exchange_rates"])})
    assert report.where("status = 'fail'").isEmpty()


def test_quarantine_reasons(spark, scratch_dir):
    invoices = H.invoice_rows()
    broken = list(invoices[0])
    broken[4], broken[6] = "CHF", -1.0
    no_id = [None, *invoices[1][1:]]
    rows = [tuple(broken), tuple(no_id), *invoices[1:], invoices[1]]
    listed = quarantine.quarantine_failed_rows(*H.frames(spark, invoices=rows), scratch_dir)
    found = sorted((r.source, r.record_id, r.reasons) for r in listed.collect() if r.source == "invoices"
                   and r.record_id)
    assert found == [
        ("invoices", "I1", "currency:accepted_values,invoice_total_amount:accepted_range"),
        ("invoices", "I2", "invoice_id:unique")]
    assert [r.reasons for r in listed.where("record_id is null").collect()] == ["invoice_id:not_null"]
    orphans = listed.where("source = 'invoice_transaction_matches'").collect()
    assert [r.reasons for r in orphans] == ["invoice_id:relationships"] * 2


def test_only_rows_with_repeated_keys_are_compared(spark, scratch_dir, monkeypatch):
    compared = []

    def count_rows(df, *args, **kwargs):
        compared.append(df.count())
        return latest_per_key(df, *args, **kwargs)

    monkeypatch.setattr(quarantine, "latest_per_key", count_rows)
    row = H.invoice_rows()[0]
    rows = [(f"I{i}", *row[1:]) for i in range(500)]
    quarantine.quarantine_failed_rows(*H.frames(spark, invoices=[*rows, rows[7], rows[7]]), scratch_dir)
    assert compared[0] == 3
    assert read_table(spark, f"{scratch_dir}/kept", "invoices").count() == 500


def test_rows_that_pass_are_stored_only_once(spark, scratch_dir, monkeypatch):
    apart = []

    def count_rows(work, df, purpose):
        apart.append(df.count())
        return keep(work, df, purpose)

    keep = Workspace.stored
    monkeypatch.setattr(Workspace, "stored", count_rows)
    row, match = H.invoice_rows()[0], H.match_rows()[0]
    rows = [(f"I{i}", *row[1:]) for i in range(500)]
    matches = [(f"I{i}", *match[1:]) for i in range(501)]
    quarantine.quarantine_failed_rows(
        *H.frames(spark, invoices=[*rows, rows[7]], matches=matches), scratch_dir)
    assert sum(apart) < 20
    assert read_table(spark, f"{scratch_dir}/kept", "invoice_transaction_matches").count() == 500


def test_only_keys_with_repeated_hashes_are_grouped(spark, monkeypatch):
    grouped = []

    def count_rows(*args):
        maybe, others = split_by_list(*args)
        grouped.append((maybe.count(), others.count()))
        return maybe, others

    monkeypatch.setattr(quality, "split_by_list", count_rows)
    table = spark.range(1000).selectExpr("id % 998 as a", "if(id < 3, null, id) as b")
    report = quality.quality_report({"t": table}, [
        quality.Check("s", "t", "a", "unique"), quality.Check("s", "t", "b", "unique"),
        quality.Check("s", "t", "b,b", "unique_combination", columns=("b", "b"))])
    assert [r.failures for r in report.collect()] == [2, 0, 1]
    assert grouped == [(4 + 3, 996 + 997 + 997)]


def test_invoice_versions(spark):
    row = list(H.invoice_rows()[0])
    sent = [tuple(row), tuple(row)]  # an exact repeat
    row[7] = _t("2024-02-01 08:00:00")  # sent again unchanged
    sent.append(tuple(row))
    row[7], row[6] = _t("2024-03-01 08:00:00"), 90.0  # changed, then overruled at the same instant
    sent.append(tuple(row))
    fetched = {"invoice_id": "I1", "company_id": "C1", "company_name": "Alder", "currency": "EUR",
               "counter_party": "Party", "invoice_number": "N-I1", "totalAmount": "80",
               "invoice_date": "2024-01-01", "invoice_due_date": "2024-01-31"}
    pages = spark.createDataFrame([
        (1, "e", 1, 1, _t("2024-03-01 08:00:00"), 200, json.dumps([fetched]))], PAGE_SCHEMA)
    back = list(H.invoice_rows()[0])
    back[7] = _t("2024-04-01 08:00:00")  # back to the first version's values
    history = versions.invoice_version_history(
        spark.createDataFrame([*sent, tuple(back)], H.INVOICE_SCHEMA), pages)
    found = [(r.version, r.valid_from, r.valid_to, r.totalAmount)
             for r in history.orderBy("version").collect()]
    first, second, third = (_t(f"{d} 08:00:00") for d in ("2024-01-01", "2024-03-01", "2024-04-01"))
    assert found == [(1, first, second, 100.0), (2, second, third, 80.0), (3, third, None, 100.0)]
