"""Similar texts, probable duplicates, sessions, flips and daily summaries on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from matchbook import jobs
from matchbook.operators.sessions import count_sessions
from matchbook.plans import period_counts
from matchbook.plans.reviews import contested_matches
from matchbook.sources.tables import SOURCE_SCHEMAS


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = i, i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def alike(a: str, b: str, percent: int = 15) -> bool:
    return edit_distance(a, b) * 100 <= max(len(a), len(b)) * percent


def test_same_companies_equal_all_pairs(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        rows = spark.read.parquet(f"{folder}/invoices.parquet").select("company_id", "company_name") \
            .dropna().distinct().collect()
        names: dict[str, set] = {}
        for r in rows:
            if form := " ".join(unicodedata.normalize("NFKC", r.company_name).split()).lower():
                names.setdefault(r.company_id, set()).add(form)
        expected = set()
        for a in names:
            for b in names:
                near = [(edit_distance(x, y), x, y) for x in names[a] for y in names[b] if a < b
                        and abs(len(x) - len(y)) * 100 <= 15 * max(len(x), len(y)) and alike(x, y)]
                if near:
                    distance, x, y = min(near)
                    expected.add((a, b, x, y, distance))
        assert {tuple(r) for r in jobs.probable_same_companies(spark, folder).collect()} == expected


def test_sessions_across_midnight(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)
    rows = [("a", at(m), f"i{m % 40}") for m in (0, 30, 60, 60, 90, 121, 1500)] + [("b", at(5), None), ("b", None, "x")]
    df = spark.createDataFrame(rows, "who string, at timestamp_ntz, item string")
    got = sorted(tuple(r) for r in count_sessions(df, ["who"], "at", "item", 1800).collect())
    assert got == [("a", at(0), at(90), 5, 4), ("a", at(121), at(121), 1, 1), ("a", at(1500), at(1500), 1, 1),
                   ("b", at(5), at(5), 1, 0)]


def test_flips_across_months(spark):
    times = [dt.datetime(2026, m, d) for m, d in ((1, 1), (1, 9), (3, 2), (3, 3), (3, 4), (7, 1), (7, 2))]
    verdicts = ["approved", "rejected", "rejected", "rejected", "approved", "rejected", "rejected"]
    rows = [("i", "t", "x@example.com", v, "user", t) for t, v in zip(times, verdicts)]
    rows += [("i", "t", None, "rejected", "system", times[4]), ("i", "u", None, "approved", "system", times[0])]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["invoice_transaction_matches"])
    assert [tuple(r) for r in contested_matches(df).collect()] == [
        ("i", "t", 3, "approved", "rejected", times[1], times[5])]


def test_period_estimates_and_one_day_updated(spark, sf_small, scratch_dir):
    matches = spark.read.parquet(f"{sf_small}/invoice_transaction_matches.parquet")
    got = {(r.period, r.period_start): r for r in jobs.distinct_invoices_by_period(spark, sf_small).collect()}
    rows = matches.select("invoice_id", "created_at").dropna()
    for period in period_counts.PERIODS:
        exact = rows.groupBy(F.trunc("created_at", period).alias("start")).agg(
            F.count("*").alias("n"), F.count_distinct("invoice_id").alias("ids")).collect()
        for r in exact:
            found = got.pop((period, r.start))
            assert found.opinions == r.n and found.invoices_estimate <= r.n
            assert int(r.ids * 0.95) <= found.invoices_estimate <= int(r.ids * 1.05) + 1
    assert not got

    store = lambda df, version: period_counts.store_daily_summaries(df, scratch_dir, version)
    read = lambda: {r.day: (r.opinions, bytes(r.sketch)) for r in
                    period_counts.read_daily_summaries(spark, scratch_dir).collect()}
    store(matches, 0)
    before, day = read(), dt.date(2026, 9, 1)
    store(matches.where(F.to_date("created_at") == F.lit(day)).limit(3), 1)
    after = read()
    assert after.pop(day)[0] == 3 and before.pop(day)[0] > 3 and after == before


def test_more_input_makes_more_tasks_not_larger_ones(spark, scratch_dir):
    one = spark.createDataFrame([("i", "t", "approved", dt.datetime(2026, 1, 1))],
                                "invoice_id string, transaction_id string, expert_opinion string, created_at timestamp_ntz")
    one.repartition(1).write.parquet(scratch_dir, mode="append")
    few = spark.read.parquet(scratch_dir)
    many = few
    for _ in range(4):
        many = many.unionByName(many)
    plan = lambda df: contested_matches(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan(few).count("], 8") == 2 and plan(many).count("], 128") == 2
