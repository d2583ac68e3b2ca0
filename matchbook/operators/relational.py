"""Relational building blocks: newest row per key, flags, semi-joins, top-k.

Each operator is written so that Spark can pre-aggregate on the map side
before a shuffle: a key that holds a large share of all rows (one marketplace
company, one collective statement invoice) then costs one row per map task in
the exchange instead of all of its rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchbook.functions.columns import epoch_micros

# An ordering term: (column name, "asc" | "desc", "first" | "last" for nulls).
OrderTerm = tuple[str, str, str]

_DESC_NUMERIC = (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)


def order_key(df: DataFrame, order: Sequence[OrderTerm]) -> list[Column]:
    """Encode an ORDER BY list as struct fields whose ascending order is the wanted one.

    The minimum of ``struct(*order_key(df, order), ...)`` over a group is the
    group's first row under ``order``.
    """
    parts: list[Column] = []
    fields = {f.name: f for f in df.schema.fields}
    for i, (name, direction, nulls) in enumerate(order):
        c = F.col(name)
        dtype = fields[name].dataType
        if direction == "desc":
            if isinstance(dtype, T.TimestampNTZType):
                value = -epoch_micros(c)
            elif isinstance(dtype, T.TimestampType):
                value = -F.unix_micros(c)
            elif isinstance(dtype, T.DateType):
                value = -F.unix_date(c)
            elif isinstance(dtype, T.NumericType):
                value = -c
            else:
                raise TypeError(f"descending order on {dtype} is not supported for {name}")
        else:
            value = c
        if fields[name].nullable:
            null_flag = c.isNull() if nulls == "last" else c.isNotNull()
            parts.append(null_flag.alias(f"n{i}"))
        parts.append(value.alias(f"v{i}"))
    return parts


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm],
                   payload: Sequence[str] | None = None,
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order`` (like ``row_number() = 1``).

    NULL keys form their own group.  The winner is found with one ``min`` over
    a struct of the ordering terms followed by the payload, which Spark
    computes partially before the shuffle, so a hot key never gathers all of
    its rows in one task.  Rows that tie on every ordering term are resolved by
    the payload values, so the result is deterministic.  ``extra`` adds other
    aggregates over the whole group (for example a row count).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(F.struct(*order_key(df, order)).alias("o"),
                          F.struct(*[F.col(c) for c in payload]).alias("p")))
    aggs = [best.alias("_best")] + [c.alias(n) for n, c in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_best.p.{c}").alias(c) for c in payload],
                      *(extra or {}).keys())


def shuffle_width(df: DataFrame, per_split: int = 8) -> int:
    """Partitions for a shuffle of all rows of ``df`` whose size doesn't grow with the input.

    It is a multiple of the splits that ``df`` is read in, which have a fixed size at most, and
    no less than the session's own number.
    """
    session = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(session, per_split * df.rdd.getNumPartitions())


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT cols``."""
    return df.select(*cols).distinct()


def keep_matching(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (a semi-join: no row is repeated)."""
    return df.join(other, on=on, how="left_semi")


def drop_matching(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (anti-join)."""
    return df.join(other, on=on, how="left_anti")


def flag_matching(df: DataFrame, other: DataFrame, on: str, flag: str) -> DataFrame:
    """Add an int column ``flag``: 1 where the key of ``df`` occurs in ``other``, else 0."""
    hits = other.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(1))
    return df.join(hits, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(0)))


def attach_columns(df: DataFrame, dim: DataFrame, on: str | Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """Inner equi-join that adds ``cols`` of ``dim``; rows with no partner drop out."""
    on_list = [on] if isinstance(on, str) else list(on)
    return df.join(dim.select(*on_list, *cols), on=on_list, how="inner")


def count_by_category(df: DataFrame, keys: Sequence[str], category: str,
                      values: Mapping[str, str], id_col: str, total: str = "total") -> DataFrame:
    """Per group: one count per category value (exact text) and ``count(id_col)``."""
    aggs = [F.count_if(F.col(category) == F.lit(v)).alias(name) for name, v in values.items()]
    return df.groupBy(*keys).agg(*aggs, F.count(id_col).alias(total))


def flag_percentage(df: DataFrame, flag: str, id_col: str, name: str) -> DataFrame:
    """One row: ``sum(flag) * 100 / count(id_col)`` unrounded; NULL on empty input."""
    return df.agg(
        F.try_divide(F.sum(flag).cast("double") * F.lit(100.0),
                     F.count(id_col).cast("double")).alias(name)
    )


def money_total(df: DataFrame, amount: str | Column, name: str, scale: int = 2) -> DataFrame:
    """One row: the exact decimal sum of ``amount`` rounded once, as a double."""
    amount_col = F.col(amount) if isinstance(amount, str) else amount
    return df.agg(F.round(F.sum(amount_col), scale).cast("double").alias(name))


def top_k(df: DataFrame, by: str, k: int = 5, tiebreak: Iterable[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties by ``tiebreak`` ascending, nulls last.

    Spark plans this as a per-partition top-k followed by one merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(F.col(by).desc(), *[F.col(c).asc_nulls_last() for c in tiebreak]).limit(k)


def limit_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """A preview of ``n`` rows, sorted first when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a batch is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def membership_flags(key: str, sides: Mapping[str, DataFrame]) -> DataFrame:
    """One row per non-null ``key`` found in any side, with a boolean per side.

    ``sides`` maps a flag name to a DataFrame holding ``key``.  Each side is
    projected to (key, flags), the projections are unioned, and one grouped
    OR combines them: a single shuffle on the key, pre-aggregated on the map
    side, instead of a distinct per side followed by a join.
    """
    names = list(sides)
    parts = []
    for name, df in sides.items():
        parts.append(df.where(F.col(key).isNotNull()).select(
            key, *[F.lit(n == name).alias(n) for n in names]))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy(key).agg(*[F.bool_or(n).alias(n) for n in names])
