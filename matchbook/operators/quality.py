"""Data-quality checks: each returns the offending rows; a report counts them.

A check fails when it finds any offending row.  NULL handling follows the
usual declared-test rules: ``not_null`` counts NULLs, every other check lets
NULL pass, except ``unique_combination`` where NULLs compare equal.

:func:`quality_report` evaluates many declared checks at once, with one grouping
for all of them.  Few keys repeat, so checks for repeats first compare hashes, and
only keys whose hash repeats are compared in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.functions.columns import epoch_micros, ntz_literal
from matchbook.operators.listed import split_by_list

ROW_KINDS = ("not_null", "accepted_range", "expression_is_true")
# Checks that a single row can fail.
SINGLE_ROW_KINDS = (*ROW_KINDS, "accepted_values")
REPEAT_KINDS = ("unique", "unique_combination")
#: Enough for a million repeated keys; some 4 MB are broadcast at most.
KEY_BUCKETS = 1 << 24


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value of ``col`` that occurs more than once."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact comparison)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)) \
        .groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field_name`` of ``parent``."""
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def range_predicate(col: str, min_value, inclusive: bool) -> Column:
    c = F.col(col)
    return c >= F.lit(min_value) if inclusive else c > F.lit(min_value)


def check_range(df: DataFrame, col: str, min_value, inclusive: bool = False) -> DataFrame:
    """Rows whose non-null ``col`` is below ``min_value`` (or equal, unless inclusive)."""
    return df.where(~range_predicate(col, min_value, inclusive))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false (NULL passes)."""
    return df.where(~predicate)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per tuple of ``cols`` that occurs more than once; NULLs compare equal."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_freshness(df: DataFrame, loaded_at: str, now: dt.datetime,
                    warn_after: dt.timedelta, error_after: dt.timedelta,
                    source: str) -> DataFrame:
    """One row: newest ``loaded_at``, its age in whole seconds and pass / warn / error.

    A table with no non-null ``loaded_at`` is reported as an error.
    """
    newest = df.agg(F.max(loaded_at).alias("newest"))
    age_us = epoch_micros(ntz_literal(now)) - epoch_micros("newest")
    age_seconds = (age_us - F.pmod(age_us, F.lit(1_000_000))) / F.lit(1_000_000)
    age_seconds = age_seconds.cast("long")
    status = (F.when(F.col("newest").isNull(), F.lit("error"))
              .when(F.col("age_seconds") <= F.lit(int(warn_after.total_seconds())), F.lit("pass"))
              .when(F.col("age_seconds") <= F.lit(int(error_after.total_seconds())), F.lit("warn"))
              .otherwise(F.lit("error")))
    return newest.select(F.lit(source).alias("source"), "newest",
                         age_seconds.alias("age_seconds")).withColumn("status", status)


@dataclass(frozen=True)
class Check:
    """One declared check on one column (or column list) of a named table."""

    layer: str
    table: str
    column: str
    kind: str
    values: tuple = ()
    min_value: object = None
    inclusive: bool = False
    predicate: Callable[[], Column] | None = None
    parent: str | None = None
    parent_field: str | None = None
    columns: tuple[str, ...] = field(default_factory=tuple)


def _row_condition(check: Check) -> Column:
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "accepted_range":
        return ~range_predicate(check.column, check.min_value, check.inclusive)
    if check.kind == "expression_is_true":
        return ~check.predicate()
    if check.kind == "accepted_values":
        return ~F.col(check.column).isin(*check.values)
    raise ValueError(check.kind)


def failed_row_checks(checks: Sequence[Check]) -> Column:
    """``column:check`` of each check that a row fails on its own; other kinds are left out."""
    return F.array_compact(F.array(*[
        F.when(_row_condition(c), F.lit(f"{c.column}:{c.kind}"))
        for c in checks if c.kind in SINGLE_ROW_KINDS]))


def _labels(spark, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """The identity columns of the given checks, keyed by their position."""
    rows = [(i, c.layer, c.table, c.column, c.kind) for i, c in checks]
    return spark.createDataFrame(
        rows, "i int, layer string, table_name string, column_name string, check_name string")


def _entry(i: int, keep: Column | None, *cols: str, parent: bool = False) -> Column:
    """What a row adds to check ``i``, if ``keep`` holds: its values of ``cols`` as the key."""
    # Values are compared as text, which is exact for strings, whole numbers and times.
    key = F.array(*[F.col(c).cast("string") for c in cols]) if cols else \
        F.lit(None).cast("array<string>")
    found = F.struct(F.lit(i).alias("i"), key.alias("key"), F.lit(parent).alias("parent"))
    return found if keep is None else F.when(keep, found)


def _exploded(df: DataFrame, entries: Sequence[Column]) -> DataFrame | None:
    """One row (i, key, parent) for each entry of each row; None without entries."""
    if not entries:
        return None
    return df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()) \
        .select("e.i", "e.key", "e.parent")


def _findings(table: str, df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame | None:
    """What the rows of one table add to all checks but those for repeats: (i, key, parent).

    A row-level check gets an entry for each failing row and an accepted-values check for each
    unexpected value.  A relationship gets the values of the child and, marked as ``parent``,
    those of its parent table.  None if no check needs ``df``.
    """
    entries = []
    for i, c in checks:
        if c.table == table:
            if c.kind in ROW_KINDS:
                entries.append(_entry(i, _row_condition(c)))
            elif c.kind == "accepted_values":
                entries.append(_entry(i, _row_condition(c), c.column))
            elif c.kind == "relationships":
                entries.append(_entry(i, F.col(c.column).isNotNull(), c.column))
            elif c.kind not in REPEAT_KINDS:
                raise ValueError(c.kind)
        if c.kind == "relationships" and c.parent == table:
            entries.append(_entry(i, F.col(c.parent_field).isNotNull(), c.parent_field, parent=True))
    return _exploded(df, entries)


def _keys(table: str, df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame | None:
    """The keys of one table that may not repeat, for each row and check: (i, key, parent)."""
    return _exploded(df, [
        _entry(i, F.col(c.column).isNotNull(), c.column) if c.kind == "unique"
        else _entry(i, None, *c.columns)
        for i, c in checks if c.table == table and c.kind in REPEAT_KINDS])


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (keyed by table name): one row per check.

    Columns: layer, table_name, column_name, check_name, failures, status
    (``fail`` when failures > 0, else ``pass``).  All checks share one
    grouping by check and key, which is reduced before the shuffle.  Of keys that may not
    repeat, it gets those whose hash does; the hashes are compared when this is called.
    """
    numbered = list(enumerate(checks))
    spark = next(iter(tables.values())).sparkSession
    parts = [found for name, df in tables.items()
             if (found := _findings(name, df, numbered)) is not None]
    keys = [found for name, df in tables.items()
            if (found := _keys(name, df, numbered)) is not None]
    if keys:
        hashed = reduce(DataFrame.unionByName, keys).withColumn("_hash", F.xxhash64("i", "key"))
        repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
        parts.append(split_by_list(hashed, "_hash", repeated, KEY_BUCKETS)[0].drop("_hash"))
    keys = reduce(DataFrame.unionByName, parts).groupBy("i", "key").agg(
        F.count_if(~F.col("parent")).alias("n"), F.bool_or("parent").alias("known"))

    def of_kind(*kinds: str) -> Column:
        return F.col("i").isin([i for i, c in numbered if c.kind in kinds])

    counted = (F.when(of_kind("unique", "unique_combination"), (F.col("n") > 1).cast("long"))
               .when(of_kind("accepted_values"), F.lit(1))
               .when(F.col("known"), F.lit(0))
               .otherwise(F.col("n")))
    found = keys.groupBy("i").agg(F.sum(counted).alias("failures"))
    report = F.broadcast(_labels(spark, numbered)).join(found, "i", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    return report.orderBy("i").select(
        "layer", "table_name", "column_name", "check_name", failures.alias("failures"),
        F.when(failures > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"))
