"""Upserting fetched records: a made-up case with its result written by hand."""

from __future__ import annotations

import datetime as dt

from matchbook.plans import merge as M

INVOICES = [  # id, company, amount, created; the second row of i1 is newer
    ("i1", "co_1", 5.0, dt.datetime(2024, 1, 1)), ("i1", "co_1", 6.0, dt.datetime(2024, 1, 2)),
    ("i2", "co_2", 7.0, dt.datetime(2024, 1, 1)), (None, "co_3", 8.0, dt.datetime(2024, 1, 1))]
PAGES = [  # page, minute of arrival, body
    (1, 1, '[{"invoice_id": "i2", "totalAmount": 1}, {"invoice_id": "i3", "totalAmount": "2.50", '
           '"created_at": "2024-03-01T10:00:00+02", "invoice_date": "2024-02-30"}]'),
    (2, 2, '[{"invoiceId": "i2", "totalAmount": 9.25, "invoice_date": "2024-02-29"}, {"totalAmount": 3}]')]


def test_newest_record_wins(spark):
    invoices = spark.createDataFrame(
        [(i, c, "Name", None, "EUR", "F-1", a, t, None, None) for i, c, a, t in INVOICES],
        "invoice_id string, company_id string, company_name string, counter_party string, "
        "currency string, invoice_number string, totalAmount double, created_at timestamp_ntz, "
        "invoice_date date, invoice_due_date date")
    pages = spark.createDataFrame(
        [(p, "e", 1, p, dt.datetime(2024, 4, 1, 0, m), 200, body) for p, m, body in PAGES],
        "fetch_id long, endpoint string, run_id long, page long, fetched_at timestamp_ntz, "
        "http_status int, body string")
    rows = M.merge_fetched_invoices(invoices, pages).collect()
    got = {r.invoice_id: (r.company_id, r.totalAmount, r.created_at, r.invoice_date, r.origin)
           for r in rows}
    assert len(rows) == 3 and got == {
        "i1": ("co_1", 6.0, dt.datetime(2024, 1, 2), None, "kept"),
        "i2": (None, 9.25, None, dt.date(2024, 2, 29), "updated"),
        "i3": (None, 2.5, dt.datetime(2024, 3, 1, 8), None, "inserted")}


def test_zone_conversion(spark):
    # Timestamps made up for the test.
    rows = [("2024-03-01T10:00:00Z",), ("2024-03-01T10:00:00+02:00",),
            ("2024-03-01T10:00:00+02",), ("2024-03-01T10:00:00-0130",), ("2024-03-01T10:00:00",), ("not a time",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(M.text_to_utc_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 8),
                   dt.datetime(2024, 3, 1, 8),
                   dt.datetime(2024, 3, 1, 11, 30), dt.datetime(2024, 3, 1, 10), None, None]
