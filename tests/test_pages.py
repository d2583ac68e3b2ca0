"""API page ingestion: expected shapes, records and restart points written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from matchbook import jobs
from matchbook.sources import pages as P

A, B, C, D = (f"https://api.example.test/{x}" for x in "abcd")
# Fetches made up for the tests: endpoint, page, minute of arrival, status, body.
FETCHES = [
    (A, 1, 1, 200, '[{"invoice_id": "a1", "totalAmount": 12345678.9, "note": "5 of 7"}]'),
    (A, 2, 2, 503, "upstream timeout"),
    (A, 2, 3, 200, '[{"invoice_id": "old"}]'),
    (A, 2, 4, 200, '[{"invoiceId": "a2", "totalAmount": 100.10}, {"invoice_id": "a3", "paid": true}]'),
    (A, 3, 5, 200, "[]"),
    (A, 4, 6, 200, '[{"invoice_id": "after the end"}]'),
    (B, 1, 1, 200, '{"total_pages": 2, "data": [{"invoice_id": 7, "totalAmount": 1234567890123456.78}]}'),
    (B, 2, 2, 200, '{"total_pages": 3, "data": [{"invoice_id": "b2", "totalAmount": "7.50"}]}'),
    (B, 3, 3, 200, '{"total_pages": 3, "data": [{"invoice_id": "b3"}]}'),
    (C, 1, 1, 200, '{"invoice_id": "c1", "totalAmount": -1e-05, "lines": [{"price": 50.10, "x": "1"}]}'),
    (D, 1, 1, 503, None),
]


@pytest.fixture()
def feed(spark, scratch_dir) -> str:
    rows = [(i, e, 1, p, dt.datetime(2024, 1, 1, 0, minute), status, body)
            for i, (e, p, minute, status, body) in enumerate(FETCHES)]
    spark.createDataFrame(rows, "fetch_id long, endpoint string, run_id long, page long, "
                                "fetched_at timestamp_ntz, http_status int, body string") \
        .write.parquet(f"{scratch_dir}/invoice_api_pages.parquet")
    return scratch_dir


def test_unwrap_hand_made_bodies(spark):
    # Bodies made up for the test, one per shape rule.
    bodies = [
        ("null", "none", None, 0),
        (None, "none", None, 0),
        ("upstream timeout", "none", None, 0),
        ('[{"id":1},{"id":2}]', "list", None, 2),
        ('{"total_pages":3,"data":[{"id":1}]}', "envelope", "data", 1),
        ('{"invoices":[],"data":[{"id":1}]}', "envelope", "invoices", 0),
        ('{"invoices":"[1]","items":[{"id":1},{"id":2}]}', "envelope", "items", 2),
        ('{"id":9,"results":[{"id":1},{"id":2}]}', "envelope", "results", 2),
        ('{"invoiceId":null}', "single", None, 1),
        ('{"message":"none"}', "other", None, 0),
        ('"[1]"', "other", None, 0),
        ("7", "other", None, 0),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, *_rest) in enumerate(bodies)],
                               "fetch_id long, body string")
    got = {r.fetch_id: (r.shape, r.envelope_key, r.records)
           for r in P.unwrap_page_bodies(df).collect()}
    assert got == {i: tuple(rest) for i, (_b, *rest) in enumerate(bodies)}


def test_keys_and_batches(spark, feed):
    keys = {r.key_name: (r.records, r.rank) for r in jobs.page_record_keys(spark, feed).collect()}
    assert keys == {"invoiceId": (1, 1), "invoice_id": (5, 2), "lines": (1, 3), "note": (1, 4),
                    "paid": (1, 5), "totalAmount": (5, 6)}
    batches = [tuple(r) for r in jobs.append_record_batches(spark, feed).collect()]
    assert sorted(batches) == [
        (A, "a1", False, False), (A, "a2", False, False), (A, "a3", False, True),
        (B, "7", False, False), (B, "b2", False, False), (C, "c1", True, False)]


def test_resume_points(spark, feed):
    got = {r.endpoint: (r.last_page, r.next_page, r.finished, r.failed_fetches)
           for r in jobs.resume_points(spark, feed).collect()}
    # B states two pages first and three later: the third is used all the same.
    assert got == {A: (2, 3, True, 1), B: (3, 4, True, 0), C: (1, 2, False, 0), D: (0, 1, False, 1)}
