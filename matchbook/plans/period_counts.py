"""Different invoices reviewed in any period, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's invoice ids.  Sketches can be merged, and an
id that occurs in several still counts once, so a period is answered from its days'
summaries alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.plans.reports import DISTINCT_LOG_BUCKETS
from matchbook.streaming.sinks import current_rows, write_version

PERIODS = ("month", "quarter", "year")


def store_daily_summaries(matches: DataFrame, path: str, version: int = 0) -> None:
    """Summarise the opinions of each day in ``matches`` and store the days as ``version``.

    A day is summarised from all of its rows.  To bring a day up to date, pass its rows again
    with a higher version; other days stay as they are.
    """
    rows = matches.select("invoice_id", F.to_date("created_at").alias("day")).dropna()
    write_version(rows.groupBy("day").agg(
        F.count("*").alias("opinions"),
        F.hll_sketch_agg("invoice_id", DISTINCT_LOG_BUCKETS).alias("sketch")), path, version)


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each day: ``day``, ``opinions``, ``sketch``."""
    found = current_rows(spark, path, ["day"], ["day", "opinions", "sketch"])
    return found if found is not None else spark.createDataFrame([], "day date, opinions long, sketch binary")


def merged_counts() -> list[Column]:
    """Aggregates over daily summaries: exact opinions, and the estimate of different invoices."""
    opinions = F.sum("opinions")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return [opinions.alias("opinions"), F.least(estimate, opinions).alias("invoices_estimate")]


def distinct_invoices_by_period(summaries: DataFrame) -> DataFrame:
    """Opinions and estimated different invoices of every month, quarter and year."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS]))
    return summaries.select(periods.alias("in"), "opinions", "sketch") \
        .groupBy("in.period", "in.period_start").agg(*merged_counts())
