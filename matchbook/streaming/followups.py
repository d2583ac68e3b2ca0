"""Streams that wait for an opinion: answers to the system, and invoices nobody looked at.

Rows arrive in the order of ``created_at``, but may be three days late.  The watermark
follows the newest row at that distance, and whatever can't change any more is forgotten.
Results that time alone decides are settled when a table is read for a given instant, so
they don't have to wait for newer rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchbook.functions.columns import epoch_micros, from_epoch_micros, ntz_literal
from matchbook.operators.relational import drop_missing
from matchbook.session import Workspace
from matchbook.streaming.sinks import (
    VERSION, read_versions, run_until_caught_up, stream_table, write_version)

LATE_DAYS = 3
LATEST_ROW = f"{LATE_DAYS} days"
PAIR = ["invoice_id", "transaction_id"]
ANSWER_DAYS = 7
ALERT_DAYS = 15
DAY_MICROS = 86_400_000_000


def _event_time(created_at: str) -> Column:
    """A zoneless time as the instant that watermarks need."""
    return F.timestamp_micros(epoch_micros(created_at))


# --- answers to system opinions ------------------------------------------------

def start_user_answers(spark: SparkSession, source_path: str, base: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store system opinions and, by a join of two streams, the user opinions that follow them.

    A user opinion answers the system's opinions on the same pair that are up to seven days
    older.  Both sides of the join are dropped from the state once the watermark shows that
    no partner can come.  Returns the query of the join.
    """
    def opinions(kind: str, prefix: str) -> DataFrame:
        rows = drop_missing(stream_table(spark, source_path, max_files_per_trigger), [*PAIR, "created_at"])
        return rows.where(F.col("expert_type") == kind).select(
            *[F.col(c).alias(f"{prefix}_{c}") for c in PAIR], F.col("created_at").alias(f"{prefix}_at"),
            F.col("expert_opinion").alias(f"{prefix}_opinion"),
            _event_time("created_at").alias(f"{prefix}_time"))

    asked = opinions("system", "system")
    run_until_caught_up(asked.drop("system_time"), f"{base}/checkpoint-system", "append",
                        sink_path=f"{base}/system")
    answers = opinions("user", "user").withWatermark("user_time", LATEST_ROW)
    same_pair = [F.col(f"system_{c}") == F.col(f"user_{c}") for c in PAIR]
    in_time = (F.col("user_time") > F.col("system_time")) & (
        F.col("user_time") <= F.col("system_time") + F.expr(f"INTERVAL {24 * ANSWER_DAYS} HOURS"))
    pairs = asked.drop("system_opinion").withWatermark("system_time", LATEST_ROW) \
        .join(answers, [*same_pair, in_time])
    return run_until_caught_up(
        pairs.select(*[F.col(f"user_{c}").alias(c) for c in PAIR], "system_at", "user_at", "user_opinion"),
        f"{base}/checkpoint-answers", "append", sink_path=f"{base}/answers")


def read_user_answers(spark: SparkSession, base: str, as_of: dt.datetime) -> DataFrame:
    """Each system opinion with its first answer, or with nulls if its seven days ended by ``as_of``.

    Of several opinions at one instant, the first in order of text counts.
    """
    verdict = lambda c: F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("opinion"))
    asked = spark.read.parquet(f"{base}/system").groupBy(
        *[F.col(f"system_{c}").alias(c) for c in PAIR], "system_at").agg(
        F.min(verdict("system_opinion")).alias("asked"))
    first = spark.read.parquet(f"{base}/answers").groupBy(*PAIR, "system_at").agg(
        F.min(F.struct("user_at", verdict("user_opinion").alias("given"))).alias("first"))
    closed = F.col("system_at") + F.expr(f"INTERVAL {ANSWER_DAYS} DAYS") <= ntz_literal(as_of)
    return asked.join(first, [*PAIR, "system_at"], "left").where(F.col("first").isNotNull() | closed).select(
        *PAIR, "system_at", F.col("asked.opinion").alias("system_opinion"),
        F.col("first.user_at").alias("answered_at"), F.col("first.given.opinion").alias("user_opinion"))


# --- invoices without an opinion -----------------------------------------------

#: An invoice's first row and first opinion; ``created`` is null for opinions without an invoice.
STANDING = {"invoice_id": "string", "created": "long", "company_id": "string", "opinion": "long"}
CLOCK = ["invoices_to", "opinions_to"]


def _due() -> Column:
    return F.col("created") + ALERT_DAYS * DAY_MICROS


def _follow(batch: DataFrame, batch_id: int, base: str) -> None:
    """Add a batch to the open invoices, and move those that nothing can change any more to the settled.

    Each batch replaces the open invoices as a whole and is complete with its clock, the time of
    the newest row of either stream so far.
    """
    spark = batch.sparkSession

    def before(name: str) -> DataFrame | None:
        versions = read_versions(spark, f"{base}/{name}")
        return None if versions is None else versions.where(F.col(VERSION) == batch_id - 1).drop(VERSION)

    news = batch.select("*", F.col("created").alias(CLOCK[0]), F.col("opinion").alias(CLOCK[1]))
    was_open, last_clock = before("open"), before("clock")
    rows = news if was_open is None else news.unionByName(was_open, allowMissingColumns=True)
    first = F.min(F.when(F.col("created").isNotNull(), F.struct("created", "company_id")))
    with Workspace(spark) as work:
        standing = work.stored(rows.groupBy("invoice_id").agg(
            first.alias("first"), F.min("opinion").alias("opinion"), *[F.max(c).alias(c) for c in CLOCK]
        ).select("invoice_id", "first.created", "first.company_id", "opinion", *CLOCK), "standing")
        times = standing.select(*CLOCK)
        clock = (times if last_clock is None else times.unionByName(last_clock)).agg(
            *[F.max(c).alias(c) for c in CLOCK]).first()
        newest = None if None in clock else min(clock) - LATE_DAYS * DAY_MICROS
        settled = F.coalesce(_due() < F.lit(newest).cast("long"), F.lit(False))
        standing = standing.drop(*CLOCK)
        write_version(standing.where(settled), f"{base}/settled", batch_id)
        write_version(standing.where(~settled), f"{base}/open", batch_id)
        write_version(spark.range(1, numPartitions=1).select(
            *[F.lit(clock[c]).cast("long").alias(c) for c in CLOCK]), f"{base}/clock", batch_id)


def start_missing_opinion_alerts(spark: SparkSession, invoices_path: str, matches_path: str, base: str,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow each invoice from its creation until its alert is due.

    Settled invoices leave the open ones, which every batch reads.  Opinions on ids without an
    invoice are kept there as one number each, since the invoice may still come.
    """
    def events(path: str, created: Column, company: Column, opinion: Column) -> DataFrame:
        rows = drop_missing(stream_table(spark, path, max_files_per_trigger), ["invoice_id", "created_at"])
        return rows.select("invoice_id", created.alias("created"), company.alias("company_id"),
                           opinion.alias("opinion"))

    at, none = epoch_micros("created_at"), F.lit(None)
    both = events(invoices_path, at, F.col("company_id"), none.cast("long")).unionByName(
        events(matches_path, none.cast("long"), none.cast("string"), at))
    with Workspace(spark) as outdated:
        written = []

        def process(batch: DataFrame, batch_id: int) -> None:
            _follow(batch, batch_id, base)
            written.append(f"{base}/open/{VERSION}={batch_id}")
            outdated.paths = written[:-2]  # a batch that is repeated starts from the one before

        return run_until_caught_up(both, f"{base}/checkpoint", "append", process=process)


def read_missing_opinion_alerts(spark: SparkSession, base: str, as_of: dt.datetime) -> DataFrame:
    """One alert per invoice without an opinion 15 days after its creation, due by ``as_of``.

    An invoice that was sent again after its state had ended is reported anew, with a later
    creation; its first creation counts.
    """
    clock = read_versions(spark, f"{base}/clock")
    last = -1 if clock is None else clock.agg(F.max(VERSION)).first()[0]
    reported = spark.range(0, numPartitions=1).select(
        *[F.lit(None).cast(kind).alias(name) for name, kind in STANDING.items()])
    for name, wanted in (("open", F.col(VERSION) == last), ("settled", F.col(VERSION) <= last)):
        versions = read_versions(spark, f"{base}/{name}")
        if versions is not None:
            reported = reported.unionByName(versions.where(wanted).drop(VERSION))
    waits = F.col("opinion").isNull() | (F.col("opinion") > _due())
    # Of the reports on one creation, one that no longer waits comes first.
    first = reported.where(F.col("created").isNotNull()).groupBy("invoice_id").agg(
        F.min(F.struct("created", waits.alias("waits"), "company_id")).alias("s"))
    alert = from_epoch_micros(F.col("s.created") + ALERT_DAYS * DAY_MICROS)
    return first.where("s.waits").select(
        "invoice_id", "s.company_id", from_epoch_micros("s.created").alias("created_at"),
        alert.alias("alert_at")).where(F.col("alert_at") <= ntz_literal(as_of))
