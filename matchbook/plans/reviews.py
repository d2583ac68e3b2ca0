"""How reviews go: the sessions of each reviewer, and matches whose opinion flips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.operators.relational import drop_missing, shuffle_width
from matchbook.operators.sessions import count_sessions
from matchbook.plans.reports import expert_name, is_approved


def reviewer_sessions(matches: DataFrame, longest_pause: int = 1800) -> DataFrame:
    """Each human expert's work sessions: first and last opinion, opinions, invoices.

    A pause of more than ``longest_pause`` seconds starts a new session.
    """
    given = matches.where(F.col("expert_email").isNotNull()).withColumn("expert", expert_name())
    return count_sessions(given, ["expert"], "created_at", "invoice_id", longest_pause) \
        .withColumnsRenamed({"events": "opinions", "items": "invoices"})


def contested_matches(matches: DataFrame, least_changes: int = 2) -> DataFrame:
    """Invoice-transaction pairs whose verdict changed at least ``least_changes`` times.

    Verdicts are put in order within each month first.  A month's first and last verdict and
    its changes are all that the comparison across months needs, so a pair with very many
    opinions isn't sorted in one place.  More input makes more tasks, not larger ones.  At one instant, an approval counts before a rejection.
    """
    pair = ["invoice_id", "transaction_id"]
    month = [*pair, "month"]
    given = drop_missing(matches, [*pair, "created_at"]) \
        .where(F.col("expert_opinion").isin("approved", "rejected")) \
        .select(*pair, F.trunc("created_at", "month").alias("month"), F.col("created_at").alias("at"),
                is_approved().alias("approved"))
    # One shuffle serves the grouping by instant, the window and the grouping by month.
    width = shuffle_width(given)
    instants = given.repartition(width, *month).groupBy(*month, "at").agg(F.bool_or("approved").alias("approved"))
    before = F.lag("approved").over(Window.partitionBy(*month).orderBy("at"))
    changed = F.when(before != F.col("approved"), F.col("at"))
    months = instants.withColumn("changed", changed).groupBy(*month).agg(
        F.min("at").alias("start"), F.min_by("approved", "at").alias("first"),
        F.max_by("approved", "at").alias("last"), F.count("changed").alias("changes"),
        F.min("changed").alias("first_change"), F.max("changed").alias("last_change"))
    earlier = F.lag("last").over(Window.partitionBy(*pair).orderBy("month"))
    joined = months.repartition(width, *pair).withColumn("turned", F.when(earlier != F.col("first"), F.col("start")))
    verdict = lambda c: F.when(c, "approved").otherwise("rejected")
    return joined.groupBy(*pair).agg(
        (F.sum("changes") + F.count("turned")).alias("changes"),
        verdict(F.min_by("first", "month")).alias("first_opinion"),
        verdict(F.max_by("last", "month")).alias("last_opinion"),
        F.min(F.coalesce("turned", "first_change")).alias("first_change_at"),
        F.max(F.coalesce("last_change", "turned")).alias("last_change_at"),
    ).where(F.col("changes") >= least_changes)
