"""Generic operators on small made-up frames, including NULLs and ties."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from matchbook.functions.columns import (
    NULL_KEY_PART,
    epoch_micros,
    rounded_percent,
    surrogate_key,
)
from matchbook.operators.relational import (
    append_batches,
    count_by_category,
    flag_matching,
    keep_matching,
    latest_per_key,
    limit_rows,
    money_total,
    top_k,
)
from matchbook.operators.temporal import expand_intervals, validity_intervals


def test_latest_per_key_orders_nulls_and_ties(spark):
    rows = [("a", 1, dt.datetime(2024, 1, 1), "x"), ("a", 2, None, "y"),
            ("a", 3, dt.datetime(2024, 1, 2), "z"), ("a", 4, dt.datetime(2024, 1, 2), "b"),
            (None, 5, dt.datetime(2024, 1, 1), "n"), (None, 6, dt.datetime(2024, 1, 3), "m")]
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp_ntz, tag string")
    out = latest_per_key(df, ["k"], [("ts", "desc", "last"), ("tag", "asc", "last")],
                         extra={"n": F.count(F.lit(1))})
    got = {r.k: (r.id, r.n) for r in out.collect()}
    assert got == {"a": (4, 4), None: (6, 2)}
    oldest = latest_per_key(df, ["k"], [("ts", "asc", "first")], payload=["id"])
    assert {r.k: r.id for r in oldest.collect()} == {"a": 2, None: 5}


def test_surrogate_key_matches_md5_text(spark):
    df = spark.createDataFrame([("i", None, dt.datetime(2024, 1, 2, 3, 4, 5, 120000))],
                               "a string, b string, c timestamp_ntz")
    got = df.select(surrogate_key("a", "b", "c")).first()[0]
    text = f"i-{NULL_KEY_PART}-2024-01-02 03:04:05.12"
    assert got == hashlib.md5(text.encode()).hexdigest()


def test_rounded_percent_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (201, 200 * 100), (1, 3), (2, 3), (0, 0), (-1, 8)],
                               "p long, t long")
    got = [r[0] for r in df.select(rounded_percent("p", "t")).collect()]
    assert got == [12.5, 1.01, 33.33, 66.67, None, -12.5]


def test_epoch_micros_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)],
                               "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = [r[0] for r in df.select(epoch_micros("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1774751400000000, -500000]


def test_flags_semi_join_counts_and_money(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    hits = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert {r.id: r.f for r in flag_matching(ids, hits, "id", "f").collect()} == \
        {"a": 1, "b": 0, "c": 0}
    assert keep_matching(ids, hits, "id").count() == 1
    cats = spark.createDataFrame([("x", "s", "1"), ("x", "u", "2"), ("x", None, "3"),
                                  (None, "s", None)], "g string, t string, id string")
    got = {r.g: (r.s, r.u, r.total) for r in
           count_by_category(cats, ["g"], "t", {"s": "s", "u": "u"}, "id").collect()}
    assert got == {"x": (1, 1, 3), None: (1, 0, 0)}
    money = spark.createDataFrame([("0.105",), ("0.1",), (None,)], "a string") \
        .select(F.col("a").cast("decimal(30,14)").alias("a"))
    assert money_total(money, "a", "t").first()[0] == 0.21
    assert money_total(money.where("false"), "a", "t").first()[0] is None


def test_top_k_limit_and_union(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 1)], "n string, v int")
    assert [r.n for r in top_k(df, "v", 3, ["n"]).collect()] == ["a", "b", None]
    assert [r.n for r in limit_rows(df, 2, ["n"]).collect()] == ["a", "b"]
    left = spark.createDataFrame([(1, "x")], "id int, a string")
    right = spark.createDataFrame([(1, True), (1, True)], "id int, b boolean")
    union = append_batches(left, right)
    assert sorted(union.columns) == ["a", "b", "id"] and union.count() == 3


def test_intervals_and_expansion_edges(spark):
    d = dt.date
    rows = [("k", "r1", d(2024, 1, 2), 1.0), ("k", "r2", d(2024, 1, 5), 2.0),
            ("k", "r3", d(2024, 1, 5), 3.0), ("k", "r4", None, 4.0), ("k", "r5", d(2024, 1, 9), None)]
    df = spark.createDataFrame(rows, "k string, id string, valid_from date, rate double")
    iv = validity_intervals(df, ["k"], "valid_from", d(2030, 1, 1), tiebreak=["id"])
    got = {r.id: r.valid_to for r in iv.collect()}
    # r2 and r3 share a day: r2 gets an empty interval; r5 (no rate) still ends r3;
    # r4 has no date, sorts last and runs to the open end, as does r5 before it.
    assert got == {"r1": d(2024, 1, 5), "r2": d(2024, 1, 5), "r3": d(2024, 1, 9),
                   "r4": d(2030, 1, 1), "r5": d(2030, 1, 1)}
    kept = iv.where(F.col("rate").isNotNull())
    days = expand_intervals(kept, "valid_from", "valid_to", d(2024, 1, 1), d(2024, 1, 12))
    by_day = {r.calendar_date: r.id for r in days.collect()}
    assert sorted(by_day) == [d(2024, 1, i) for i in range(2, 9)]
    assert by_day[d(2024, 1, 4)] == "r1" and by_day[d(2024, 1, 5)] == "r3"


def test_small_helpers(spark):
    from matchbook.operators.relational import distinct_keys, drop_missing
    from matchbook.sources.pages import quote_numbers, record_members, records_to_table
    from matchbook.sources.tables import publish_view

    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    assert distinct_keys(df, ["k"]).count() == 2
    assert drop_missing(df, ["v"]).count() == 2
    publish_view(df, "stg_helpers")
    assert spark.table("stg_helpers").count() == 3
    # Records made up for the test.
    recs = spark.createDataFrame([('{"b": 1.50, "a": "x"}',), ('{"c": null}',), ("[1]",)],
                                 "r string").select(
                                     record_members(quote_numbers(F.col("r"))).alias("m"))
    table = records_to_table(recs, "m", ["c", "b", "a"])
    assert table.columns == ["a", "b", "c"]
    assert [tuple(r) for r in table.collect()] == [("x", "1.50", None), (None, None, None),
                                                   (None, None, None)]


def test_ordinal_in_period(spark):
    from matchbook.functions.dates import ordinal_in_period

    df = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(ordinal_in_period("d", "quarter"),
                                       ordinal_in_period("d", "year"),
                                       ordinal_in_period("d", "month")).collect()]
    assert got == [(91, 91, 31), (1, 1, 1)]


def test_unwrap_with_other_keys(spark):
    from matchbook.sources.pages import unwrap_page_bodies

    # Bodies made up for the test.
    df = spark.createDataFrame([(1, '{"rows": [1, 2]}'), (2, '{"ref": "x"}'), (3, '{"id": 1}')],
                               "fetch_id long, body string")
    got = {r.fetch_id: (r.shape, r.records) for r in
           unwrap_page_bodies(df, list_keys=["rows"], id_keys=["ref"]).collect()}
    assert got == {1: ("envelope", 2), 2: ("single", 1), 3: ("other", 0)}


def test_attach_columns_inner(spark):
    from matchbook.operators.relational import attach_columns

    facts = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "A", 0), ("b", "B", 0)], "k string, name string, x int")
    got = sorted(tuple(r) for r in attach_columns(facts, dim, "k", ["name"]).collect())
    assert got == [("a", 1, "A"), ("b", 2, "B")]
