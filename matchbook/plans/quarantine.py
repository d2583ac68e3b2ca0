"""Set aside source rows that fail the declared checks, so that the marts can be built.

Rows are judged one by one, then each key keeps one of its passing rows.  Few
keys repeat, so only rows whose key may do so are stored apart and shuffled, and all
others go straight from the source, which is read several times, to their place.
A stored row has a fixed file and position, so exact repeats can be told apart, and
a key held by very many rows is reduced by an aggregation and never gathered in one
task.  Likewise, only opinions that may lack an invoice are shuffled.

Folder layout: ``kept/<source>.parquet`` holds the passing rows in the form of the
source tables, ready to be refreshed from; ``failed/<source>.parquet`` the others,
with all their columns and a ``reasons`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.operators.listed import split_by_list
from matchbook.operators.quality import KEY_BUCKETS, failed_row_checks
from matchbook.operators.relational import OrderTerm, drop_matching, flag_matching, latest_per_key
from matchbook.plans import staging
from matchbook.plans.checks import source_checks
from matchbook.plans.marts import INVOICE_VERSION_ORDER, PAIR_ORDER
from matchbook.session import Workspace

PLACE = ["_file", "_row"]


def _row_reasons(table: str) -> F.Column:
    """The declared checks of a staged table that a row fails on its own."""
    return failed_row_checks([c for c in source_checks() if c.table == table])


def _split(work: Workspace, checked: DataFrame, key: str, order: list[OrderTerm],
           names: dict[str, str], source: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the kept and the failing rows of one source and return both as read back.

    ``checked`` holds the staged rows with an array of ``reasons``; ``names`` maps the
    staged columns to those of the source.
    """
    spark = checked.sparkSession
    columns = [c for c in names if c != key]
    hashed = checked.where(F.size("reasons") == 0).withColumn("_hash", F.xxhash64(key))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    several, single = split_by_list(hashed, "_hash", repeated, KEY_BUCKETS)
    several = work.stored(several.drop("_hash", "reasons"), f"repeated-{source}").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    best = work.stored(latest_per_key(several, [key], order, payload=[*columns, *PLACE]),
                       f"kept-{source}")
    kept_path, failed_path = (f"{out_dir}/{part}/{source}.parquet" for part in ("kept", "failed"))
    kept = single.select(*names).unionByName(best.select(*names))
    kept.select(*[F.col(c).alias(raw) for c, raw in names.items()]) \
        .write.parquet(kept_path, compression="zstd")
    repeats = drop_matching(several, best.select(*PLACE), PLACE).drop(*PLACE) \
        .withColumn("reasons", F.array(F.lit(f"{key}:unique")))
    failing = checked.where(F.size("reasons") > 0).unionByName(repeats)
    failing.select(
        F.col(key).alias("record_id"), *[F.col(c).alias(raw) for c, raw in names.items()],
        F.array_join(F.array_sort("reasons"), ",").alias("reasons")).write.parquet(failed_path)
    return spark.read.parquet(kept_path), spark.read.parquet(failed_path)


def quarantine_failed_rows(raw_invoices: DataFrame, raw_matches: DataFrame, raw_rates: DataFrame,
                           out_dir: str) -> DataFrame:
    """Split the three sources under the new folder ``out_dir``; list the failing rows.

    Returns (source, record_id, reasons), one row per failing row, repeats included.
    Nulls pass every check but ``not_null``.  Opinions must belong to an invoice that
    is kept.
    """
    out_dir = out_dir.rstrip("/")
    with Workspace(raw_invoices.sparkSession) as work:
        invoices = staging.stage_invoices(raw_invoices)
        kept_invoices, bad_invoices = _split(
            work, invoices.withColumn("reasons", _row_reasons("stage_invoices")), "invoice_id",
            INVOICE_VERSION_ORDER, {dst: src for src, dst, _ in staging.INVOICE_COLUMNS},
            "invoices", out_dir)

        matches = staging.stage_matches(raw_matches)
        unknown = work.stored(drop_matching(matches.select("invoice_id").dropna().distinct(),
                                            kept_invoices, "invoice_id"), "unknown-invoices")
        doubtful, sound = split_by_list(matches, "invoice_id", unknown, KEY_BUCKETS)
        flagged = work.stored(flag_matching(doubtful, unknown, "invoice_id", "unknown"), "doubtful")
        matches = flagged.unionByName(sound.withColumn("unknown", F.lit(0)))
        orphan = F.when(F.col("unknown") == 1, F.lit("invoice_id:relationships"))
        reasons = F.array_compact(F.concat(_row_reasons("stage_matches"), F.array(orphan)))
        _, bad_matches = _split(
            work, matches.withColumn("reasons", reasons).drop("unknown"), "pk", PAIR_ORDER,
            {name: name for name, _ in staging.MATCH_COLUMNS}, "invoice_transaction_matches",
            out_dir)

        rates = staging.stage_rates(raw_rates)
        _, bad_rates = _split(
            work, rates.withColumn("reasons", _row_reasons("stage_rates")), "exchange_rate_id",
            [("valid_from", "desc", "last")], {dst: src for src, dst, _ in staging.RATE_COLUMNS},
            "ecb_exchange_rates", out_dir)

    failed = {"invoices": bad_invoices, "invoice_transaction_matches": bad_matches,
              "ecb_exchange_rates": bad_rates}
    parts = [df.select(F.lit(source).alias("source"), "record_id", "reasons")
             for source, df in failed.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
