"""A hand-sized reconciliation case with known answers (rows made up for the tests).

Run date 2024-03-15.  Expected: system match 4 of 7 invoices; rejected value
1120.00 EUR; top customers (Alder, 3, 66.67, 33.33) and (NULL, 1, 0.0, 100.0).
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2024, 3, 15)

INVOICE_SCHEMA = ("invoice_id string, company_id string, company_name string, "
                  "counter_party string, currency string, invoice_number string, "
                  "totalAmount double, created_at timestamp_ntz, invoice_date date, "
                  "invoice_due_date date")
MATCH_SCHEMA = ("invoice_id string, transaction_id string, expert_email string, "
                "expert_opinion string, expert_type string, created_at timestamp_ntz")
RATE_SCHEMA = ("id string, to_currency string, from_currency string, exchange_rate double, "
               "provider string, valid_from date")


def _d(s):
    return dt.date.fromisoformat(s)


def _t(s):
    return dt.datetime.fromisoformat(s)


def invoice_rows():
    base = [("I1", "C1", "Alder", "EUR", 100.0, "2024-01-01"),
            ("I2", "C1", "Alder", "USD", 200.0, "2024-01-04"),
            ("I3", "C2", "Birch", "USD", 300.0, "2024-01-05"),
            ("I4", "C2", "Birch", "GBP", 400.0, "2024-01-02"),
            ("I5", "C3", None, "GBP", 500.0, "2024-02-01"),
            ("I6", "C4", "Cedar", "EUR", 600.0, "2024-01-06"),
            ("I7", "C5", "Alder", "EUR", 700.0, "2024-01-07")]
    return [(i, c, n, "Party", cur, f"N-{i}", amt, _t(d + " 08:00:00"), _d(d),
             _d(d) + dt.timedelta(days=30)) for i, c, n, cur, amt, d in base]


def match_rows():
    base = [("I1", "T1", "system", "approved", "2024-03-01 09:00:00"),
            ("I1", "T1", "user", "rejected", "2024-03-01 10:00:00"),
            ("I2", "T2", "user", "rejected", "2024-03-02 09:00:00"),
            ("I2", "T2", "user", "approved", "2024-03-02 10:00:00"),
            ("I3", "T3", "user", "rejected", "2024-03-03 09:00:00"),
            ("I3", "T4", "user", "rejected", "2024-03-03 10:00:00"),
            ("I4", "T5", "system", "rejected", "2024-03-04 09:00:00"),
            ("I4", "T5", "user", "rejected", "2024-03-04 10:00:00"),
            ("I5", "T6", "system", "approved", "2024-03-05 09:00:00"),
            ("I5", "T7", "user", "approved", "2024-03-05 10:00:00"),
            ("I5", "T8", "user", "rejected", "2024-03-05 11:00:00"),
            ("I7", "T9", "system", "approved", "2024-03-06 09:00:00")]
    return [(i, t, None if typ == "system" else "reviewer@example.com", op, typ, _t(ts))
            for i, t, typ, op, ts in base]


def rate_rows():
    return [("R1", "EUR", "USD", 0.90, "European Central Bank", _d("2024-01-02")),
            ("R2", "EUR", "USD", 0.80, "European Central Bank", _d("2024-01-05")),
            ("R3", "EUR", "GBP", 1.20, "European Central Bank", _d("2024-01-03")),
            ("R4", "USD", "EUR", 1.10, "European Central Bank", _d("2024-01-02"))]


def frames(spark, invoices=None, matches=None, rates=None):
    return (spark.createDataFrame(invoices or invoice_rows(), INVOICE_SCHEMA),
            spark.createDataFrame(matches or match_rows(), MATCH_SCHEMA),
            spark.createDataFrame(rates or rate_rows(), RATE_SCHEMA))
