"""Repaired categories through to the marts, and chances of rejection, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from matchbook import jobs
from matchbook.plans import rejection_risk, repair, staging
from tests import hand_case as H

CUTOFF = dt.datetime(2026, 1, 1)


def test_repaired_rows_give_the_marts_of_the_clean_case(spark, scratch_dir):
    invoices = [r[:4] + (f" {r[4].lower()}\t",) + r[5:] for r in H.invoice_rows()]
    matches = [r[:3] + (r[3].title(), f" {r[4].upper()}") + r[5:] for r in H.match_rows()]
    rates = [r[:4] + ("european central BANK ",) + r[5:] for r in H.rate_rows()]
    beyond_repair = ("I8", "C1", "Alder", "Party", "E U R", "N-I8", 9.0, *invoices[0][7:])
    frames = H.frames(spark, [*invoices, beyond_repair], matches, rates)
    got = repair.refresh_on_repaired_rows(spark, *frames, f"{scratch_dir}/out", H.AS_OF).collect()
    assert {(r.mart, r.position, r.company_name): r.value for r in got} == {
        ("system_match_percentage", 1, None): pytest.approx(400 / 7),
        ("monetary_amount_active_rejected_matches", 1, None): 1120.0,
        ("top_5_customer_reconciliation", 1, "Alder"): 3.0,
        ("top_5_customer_reconciliation", 2, None): 1.0}
    failed = spark.read.parquet(f"{scratch_dir}/out/rows/failed/invoices.parquet").collect()
    assert [(r.record_id, r.currency, r.reasons) for r in failed] == [
        ("I8", "E U R", "currency:accepted_values")]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repaired_samples_build_all_marts(spark, data_root, dataset):
    rows = jobs.refresh_on_repaired_rows(spark, f"{data_root}/{dataset}").collect()
    assert {r.mart for r in rows} == set(repair.MART_VALUES)
    top = [r for r in rows if r.mart == "top_5_customer_reconciliation"]
    assert sorted(r.position for r in top) == list(range(1, len(top) + 1))


def plain_outcomes(matches):
    """The first user opinion after each pair's first opinion, if that is the system's approval."""
    pairs = {}
    for r in matches:
        if None not in (r[0], r[1], r[5]):
            pairs.setdefault((r[0], r[1]), []).append(r)
    text = lambda v: (v is None, v or "")
    found = {}
    for pair, rows in pairs.items():
        first = min(rows, key=lambda r: (r[5], text(r[4]), text(r[3])))
        if (first[4], first[3]) == ("system", "approved"):
            later = [(r[5], r[3]) for r in rows if r[5] > first[5] and r[4] == "user"
                     and r[3] in ("approved", "rejected")]
            found[pair] = (first[5], *reversed(min(later, default=(None, None))))
    return found


def test_outcomes_equal_a_plain_search(spark):
    rng = random.Random(4)
    day = lambda: rng.choice([None] + [dt.datetime(2025, 12, 30 + d) for d in (0, 1)]
                             + [dt.datetime(2026, 1, d) for d in (1, 2)])
    rows = [(rng.choice([None, *map(str, range(150))]), rng.choice(["T1", "T2", None]), None,
             rng.choice(["approved", "rejected", "Rejected", None]),
             rng.choice(["system", "system", "user", None]), day()) for _ in range(1500)]
    want = plain_outcomes(rows)
    got = rejection_risk.reviewed_approvals(
        staging.stage_matches(spark.createDataFrame(rows, H.MATCH_SCHEMA))).collect()
    assert len(want) > 20 and len({w[1] for w in want.values()}) == 3
    assert {(r.invoice_id, r.transaction_id): (r.system_at, r.outcome, r.answered_at)
            for r in got} == want


def made_up_reviews(after):
    """Company R: 500 rejected before the cutoff; company A: 1500 approved; each with open cases."""
    invoices, matches = [], []
    def add(company, party, opinion, answered):
        i = f"I{len(invoices)}"
        invoices.append((i, company, company, party, "EUR", i, 1.0, dt.datetime(2025, 1, 1),
                         dt.date(2025, 1, 1), dt.date(2025, 2, 1)))
        matches.append((i, "T", None, "approved", "system", dt.datetime(2025, 6, 1)))
        if opinion:
            matches.append((i, "T", "x@example.com", opinion, "user", answered))
    for n in range(2000):
        add("R" if n % 4 == 0 else "A", f"P{n % 3}", "rejected" if n % 4 == 0 else "approved",
            dt.datetime(2025, 7, 1))
    for company in ("R", "A", "new", None):
        add(company, None, after, CUTOFF)
        add(company, "P1", None, None)
    return invoices, matches


def test_chances_follow_the_company_and_ignore_later_answers(spark):
    scores = []
    for after in ("approved", "rejected"):
        invoices, matches = made_up_reviews(after)
        inv, mat, _ = H.frames(spark, invoices, matches)
        rows = rejection_risk.predict_match_rejections(
            staging.stage_invoices(inv), staging.stage_matches(mat), CUTOFF).collect()
        assert sorted(r.outcome or "" for r in rows) == [""] * 4 + [after] * 4
        scores.append({r.invoice_id: r.rejection_chance for r in rows})
    assert scores[0] == scores[1]
    company = {r[0]: r[1] for r in invoices}
    overall = 501 / 2002
    for invoice, chance in scores[0].items():
        if company[invoice] == "R":
            assert chance > 0.8
        elif company[invoice] == "A":
            assert chance < 0.05
        else:
            assert chance == pytest.approx(overall)


def test_nothing_learned_gives_even_chances(spark):
    inv, mat, _ = H.frames(spark)
    rows = rejection_risk.predict_match_rejections(
        staging.stage_invoices(inv), staging.stage_matches(mat), dt.datetime(2000, 1, 1)).collect()
    assert {r.invoice_id for r in rows} == {"I1", "I5", "I7"}
    assert {r.rejection_chance for r in rows} == {0.5}


def test_log_loss_on_later_reviews(spark, sf_small):
    """Scores are at most 2% worse than the overall share, even where nothing can be learned."""
    rows = [r for r in jobs.predict_match_rejections(spark, sf_small).collect() if r.outcome]
    cases = plain_outcomes([tuple(r) for r in spark.read.parquet(
        f"{sf_small}/invoice_transaction_matches.parquet").select(
        "invoice_id", "transaction_id", "expert_email", "expert_opinion", "expert_type",
        "created_at").collect()]).values()
    learned = [o == "rejected" for _, o, at in cases if at and at < CUTOFF]
    share = sum(learned) / len(learned)
    loss = lambda p, outcome: -math.log(p if outcome == "rejected" else 1 - p)
    assert len(rows) > 100
    assert sum(loss(r.rejection_chance, r.outcome) for r in rows) \
        <= 1.02 * sum(loss(share, r.outcome) for r in rows)
