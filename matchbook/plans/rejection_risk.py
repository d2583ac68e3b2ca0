"""How likely a user is to reject a match that the system approved, learned from past reviews.

The chance is a share of rejections in past reviews, smoothed level by level: that of all
reviews, drawn towards that of the invoice's company, then towards that of the company's
counter party.  A group moves the chance by as much as its reviews outweigh ``weight``
assumed reviews of the level above, so small groups say little and large ones nearly all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions.columns import ntz_literal
from matchbook.operators.relational import drop_missing, latest_per_key
from matchbook.plans.marts import INVOICE_VERSION_ORDER
from matchbook.plans.reports import is_approved, is_rejected, is_system, is_user

PAIR = ["invoice_id", "transaction_id"]


def reviewed_approvals(matches: DataFrame) -> DataFrame:
    """Pairs whose first opinion is the system's approval, with the first user opinion after it.

    Columns: invoice_id, transaction_id, system_at, outcome and answered_at; the last two are
    null while no user has answered.  An approval counts before a rejection of the same instant.
    """
    rows = drop_missing(matches, [*PAIR, "created_at"])
    order = [("created_at", "asc", "last"), ("expert_type", "asc", "last"),
             ("expert_opinion", "asc", "last")]
    first = latest_per_key(rows, PAIR, order, ["created_at", "expert_type", "expert_opinion"])
    approved = first.where(is_system() & is_approved()).select(
        *PAIR, F.col("created_at").alias("system_at"))
    answers = rows.where(is_user() & (is_approved() | is_rejected())).join(approved, PAIR) \
        .where(F.col("created_at") > F.col("system_at")) \
        .groupBy(*PAIR).agg(F.min(F.struct("created_at", "expert_opinion")).alias("answer"))
    return approved.join(answers, PAIR, "left").select(
        *PAIR, "system_at", F.col("answer.expert_opinion").alias("outcome"),
        F.col("answer.created_at").alias("answered_at"))


def _smoothed(above: Column | float, weight: float) -> Column:
    above = F.lit(above) if isinstance(above, float) else above
    return (F.col("rejected") + above * weight) / (F.col("n") + weight)


def predict_match_rejections(invoices: DataFrame, matches: DataFrame, cutoff: dt.datetime,
                             weight: float = 100.0) -> DataFrame:
    """The chance of a rejection for each system approval not answered before ``cutoff``.

    Only answers given before ``cutoff`` are learned from.  Returns (invoice_id,
    transaction_id, system_at, outcome, rejection_chance).  A case whose invoice, company or
    counter party is unknown gets the chance of the level above; with nothing learned it is 0.5.
    """
    parties = latest_per_key(invoices.where(F.col("invoice_id").isNotNull()), ["invoice_id"],
                             INVOICE_VERSION_ORDER, ["company_id", "counter_party"])
    cases = reviewed_approvals(matches).join(parties, "invoice_id", "left")
    known = F.coalesce(F.col("answered_at") < ntz_literal(cutoff), F.lit(False))

    learned = cases.where(known).groupBy("company_id", "counter_party").agg(
        F.count("*").alias("n"), F.count_if(F.col("outcome") == "rejected").alias("rejected"))
    n, rejected = learned.agg(F.coalesce(F.sum("n"), F.lit(0)),
                              F.coalesce(F.sum("rejected"), F.lit(0))).first()
    overall = (rejected + 1) / (n + 2)

    by_company = drop_missing(learned, ["company_id"]).groupBy("company_id") \
        .agg(F.sum("n").alias("n"), F.sum("rejected").alias("rejected")) \
        .select("company_id", _smoothed(overall, weight).alias("company_chance"))
    by_party = drop_missing(learned, ["company_id", "counter_party"]).join(by_company, "company_id") \
        .select("company_id", "counter_party",
                _smoothed(F.col("company_chance"), weight).alias("party_chance"))
    scored = cases.where(~known).join(by_company, "company_id", "left") \
        .join(by_party, ["company_id", "counter_party"], "left")
    return scored.select(
        *PAIR, "system_at", "outcome",
        F.coalesce("party_chance", "company_chance", F.lit(overall)).alias("rejection_chance"))
