"""An invoice table stored by month of the invoice date, updated by rewriting single months.

Layout below a base folder: ``rows/_version=<n>/month_start=<month>/`` holds the invoices
of a month as batch ``n`` left them, and ``months/_version=<n>/`` lists, for each month, the
version that counts.  The list is written last, so a batch that fails halfway changes
nothing.  Files of earlier versions are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.operators.relational import drop_matching, keep_matching
from matchbook.plans.reports import dedupe_invoices
from matchbook.session import Workspace
from matchbook.sources.tables import SOURCE_SCHEMAS
from matchbook.streaming.sinks import VERSION, read_versions, write_version

COUNTS = ("added", "removed", "changed")
#: What Spark calls the folder of a null partition value.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

#: Per month, the version that holds its rows and their number.
Months = dict[dt.date | None, tuple[int, int]]


def _months(spark: SparkSession, base: str) -> tuple[int, Months]:
    """The newest version and the months it lists."""
    lists = read_versions(spark, f"{base}/months")
    if lists is None:
        return 0, {}
    newest = lists.agg(F.max(VERSION)).first()[0]
    rows = lists.where(F.col(VERSION) == newest).collect()  # one for each month
    return newest, {r.month_start: (r.stored, r.invoices) for r in rows}


def _read(spark: SparkSession, base: str, months: Months) -> DataFrame:
    """The invoices of some months, from their folders alone."""
    schema = f"{SOURCE_SCHEMAS['invoices']}, {VERSION} long, month_start date"
    folders = [f"{base}/rows/{VERSION}={version}/month_start={month or NO_MONTH}"
               for month, (version, count) in months.items() if count]
    found = spark.read.schema(schema).option("basePath", f"{base}/rows").parquet(*folders) \
        if folders else spark.createDataFrame([], schema)
    return found.drop(VERSION)


def read_invoices(spark: SparkSession, base: str) -> DataFrame:
    """The stored invoices with the first day of their month, ``month_start``."""
    return _read(spark, base, _months(spark, base)[1])


def apply_invoices(rows: DataFrame, base: str) -> DataFrame:
    """Bring the table at ``base`` up to date with delivered ``rows``, and tell what changed.

    Afterwards the table holds the newest version of every invoice ever applied.  Only months
    with a difference are written; applying rows again writes nothing, and the first call
    creates the table.  Returns, for each month held before or after, ``invoices``, how many
    were ``added``, ``removed`` and ``changed``, and whether the month was ``rewritten``.
    """
    spark = rows.sparkSession
    version, months = _months(spark, base)
    columns = rows.columns
    rows = rows.where(F.col("invoice_id").isNotNull())
    ids = rows.select("invoice_id").distinct()
    with Workspace(spark) as work:
        old = work.stored(keep_matching(_read(spark, base, months), ids, "invoice_id").select(*columns), "old-invoices")
        new = work.stored(dedupe_invoices(old.unionByName(rows)).withColumn(
            "month_start", F.trunc("invoice_date", "month")), "new-invoices")
        whole = F.struct(*columns)
        moves = new.select("invoice_id", "month_start", whole.alias("new")).join(
            old.select("invoice_id", F.trunc("invoice_date", "month").alias("old_month"), whole.alias("old")),
            "invoice_id", "left")
        known, stays = F.col("old").isNotNull(), F.col("old_month").eqNullSafe(F.col("month_start"))
        event = lambda month, kind: F.struct(F.col(month).alias("month_start"), F.lit(kind).alias("kind"))
        events = F.when(~known, F.array(event("month_start", "added"))) \
            .when(~stays, F.array(event("month_start", "added"), event("old_month", "removed"))) \
            .when(F.col("old") != F.col("new"), F.array(event("month_start", "changed")))
        counted = moves.select(F.explode(events).alias("e")).groupBy("e.month_start").agg(
            *[F.count_if(F.col("e.kind") == kind).alias(kind) for kind in COUNTS])
        changes = {r.month_start: [r[kind] for kind in COUNTS] for r in counted.collect()}  # one for each month
        if changes:
            version += 1
            for month in changes:
                months.setdefault(month, (0, 0))
            kept = _read(spark, base, {m: months[m] for m in changes})
            inside = F.col("month_start").isin([m for m in changes if m])
            inside = F.coalesce(inside, F.lit(None in changes))
            written = drop_matching(kept, ids, "invoice_id").unionByName(new.where(inside))
            written.withColumn(VERSION, F.lit(version).cast("long")).repartition("month_start").write \
                .mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy(VERSION, "month_start").parquet(f"{base}/rows")
            months |= {m: (version, months[m][1] + added - removed) for m, (added, removed, _) in changes.items()}
            write_version(spark.createDataFrame(
                [(m, *v) for m, v in months.items()], "month_start date, stored long, invoices long"),
                f"{base}/months", version)
    return spark.createDataFrame(
        [(m, count, *changes.get(m, (0, 0, 0)), m in changes)
         for m, (_, count) in months.items() if count or m in changes],
        "month_start date, invoices long, added long, removed long, changed long, rewritten boolean")
