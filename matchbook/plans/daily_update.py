"""The three reconciliation marts kept up to date from each day's new rows.

Two tables are stored in versions, one per day.  ``facts`` has what counts about an invoice:
its newest row, and whether it has a system opinion, an approval or a user's rejection.
``sums`` has what the day added to each company name's totals: the new contributions of the
changed invoices less their old ones.  Every mart follows from these sums.  A day reads the
facts of its own invoices only as earlier days left them, so applying it again writes the
same versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchbook.functions.columns import exact_percent, round_money
from matchbook.operators.relational import keep_matching, latest_per_key, order_key
from matchbook.plans.marts import INVOICE_VERSION_ORDER
from matchbook.plans.rates import amount_eur_decimal, with_daily_rate
from matchbook.plans.refresh import MARTS
from matchbook.plans.reports import CURRENT_ROW, is_approved, is_rejected, is_system, is_user
from matchbook.session import Workspace
from matchbook.streaming.sinks import VERSION, read_versions, write_version

FLAGS = {"system": is_system, "approved": is_approved, "rejected": lambda: is_user() & is_rejected()}
SUMS = ("invoices", "system", "approved", "rejected", "rejected_eur")


def _merge(facts: DataFrame) -> DataFrame:
    """One row per invoice from partial facts about it."""
    return facts.groupBy("invoice_id").agg(
        F.min("row").alias("row"), *[F.bool_or(flag).alias(flag) for flag in FLAGS])


def _facts(invoices: DataFrame, matches: DataFrame) -> DataFrame:
    """What staged invoice rows and opinions say about each invoice."""
    row = F.struct(*order_key(invoices, INVOICE_VERSION_ORDER), *CURRENT_ROW).alias("row")
    given = matches.select("invoice_id", *[F.coalesce(test(), F.lit(False)).alias(flag)
                                           for flag, test in FLAGS.items()])
    both = invoices.select("invoice_id", row).unionByName(given, allowMissingColumns=True)
    return _merge(both.where(F.col("invoice_id").isNotNull()))


def _contributions(facts: DataFrame, daily: DataFrame, as_of: dt.date, sign: int) -> DataFrame:
    """What each invoice adds to its company name's sums."""
    rows = facts.where(F.col("row").isNotNull()).select("row.*", *FLAGS)
    has = lambda flag: F.coalesce(F.col(flag), F.lit(False)).cast("long") * sign
    eur = F.when(F.col("rejected"), amount_eur_decimal() * sign)
    return with_daily_rate(rows, daily, as_of).select(
        "company_name", F.lit(sign).cast("long").alias("invoices"), *[has(flag).alias(flag) for flag in FLAGS],
        eur.alias("rejected_eur"))


def apply_day(invoices: DataFrame, matches: DataFrame, daily: DataFrame, as_of: dt.date,
              base: str, version: int) -> None:
    """Update the stored marts with the staged rows of one day.

    ``version`` numbers the days; the first call, with all earlier rows, stores the marts anew.
    """
    spark = invoices.sparkSession
    stored = read_versions(spark, f"{base}/facts")
    with Workspace(spark) as work:
        new = _facts(invoices, matches)
        old = None
        if stored is not None:
            new = work.stored(new, "day")
            earlier = keep_matching(stored.where(F.col(VERSION) < version), new.select("invoice_id"), "invoice_id")
            old = work.stored(latest_per_key(earlier, ["invoice_id"], [(VERSION, "desc", "last")]).drop(VERSION),
                              "before")
            new = _merge(new.unionByName(old))
        write_version(new, f"{base}/facts", version)
        # A day without rows leaves no folder, so its version is picked from the whole table.
        schema = StructType([*new.schema.fields, StructField(VERSION, LongType())])
        written = spark.read.schema(schema).parquet(f"{base}/facts").where(F.col(VERSION) == version)
        changes = _contributions(written, daily, as_of, 1)
        if old is not None:
            changes = changes.unionByName(_contributions(old, daily, as_of, -1))
        write_version(changes.groupBy("company_name").agg(*[F.sum(c).alias(c) for c in SUMS]),
                      f"{base}/sums", version)


def read_marts(spark: SparkSession, base: str, first: int, last: int) -> DataFrame:
    """The marts as they stood after each day from version ``first`` to ``last``.

    Columns: ``version``, ``mart``, ``position``, ``company_name``, ``value``.
    """
    days = F.explode(F.sequence(F.greatest(F.col(VERSION), F.lit(first)), F.lit(last).cast("long")))
    sums = spark.read.parquet(f"{base}/sums").where(F.col(VERSION) <= last) \
        .select(days.alias("version"), "company_name", *SUMS) \
        .groupBy("version", "company_name").agg(*[F.sum(c).alias(c) for c in SUMS])
    total = sums.groupBy("version").agg(*[F.sum(c).alias(c) for c in SUMS])
    matched, rejected, top = MARTS
    single = lambda mart, value: F.struct(F.lit(mart).alias("mart"), value.alias("value"))
    singles = total.select("version", F.explode(F.array(
        single(matched, exact_percent("system", "invoices")),
        single(rejected, F.when(F.col("rejected") > 0, round_money("rejected_eur"))))).alias("m"))
    order = Window.partitionBy("version").orderBy(F.desc("approved"), F.col("company_name").asc_nulls_last())
    companies = sums.where("approved > 0").withColumn("position", F.row_number().over(order)).where("position <= 5")
    return singles.select("version", "m.mart", F.lit(1).alias("position"),
                          F.lit(None).cast("string").alias("company_name"), "m.value").unionByName(
        companies.select("version", F.lit(top).alias("mart"), "position", "company_name",
                         F.col("approved").cast("double").alias("value")))
