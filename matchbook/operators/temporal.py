"""Effective-dated operators: validity intervals, day expansion and as-of lookups.

Spark has no range-join strategy; a join on ``valid_from <= day < valid_to``
would be planned as a nested-loop join costing days x intervals.  Instead each
interval is expanded into its days with ``explode(sequence(...))`` and the
lookup becomes an equi-join on (key, day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have and still be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its proven row bound is small enough.

    ``row_bound`` must be an upper bound derived from parameters (for example
    days of a calendar times currency pairs), not from the data.  Above
    ``max_rows`` the table is left to a shuffled join.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def validity_intervals(df: DataFrame, keys: Sequence[str], valid_from: str,
                       open_end: dt.date, tiebreak: Sequence[str] = (),
                       valid_to: str = "valid_to") -> DataFrame:
    """Give each version the half-open interval ``[valid_from, valid_to)``.

    Versions are ordered per key by ``valid_from`` ascending (NULL last), then
    by ``tiebreak``.  ``valid_to`` is the next version's ``valid_from``, or
    ``open_end`` for the last version or when the next one has no date.  Two
    versions of one day give the earlier one an empty interval.

    The window is partitioned by the series key, so it suits lookup series
    with few keys and bounded length (exchange-rate quotes).
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col(valid_from).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]
    )
    return df.withColumn(valid_to, F.coalesce(F.lead(valid_from).over(w), F.lit(open_end)))


def expand_intervals(intervals: DataFrame, start: str, end: str, lower: dt.date,
                     upper: dt.date, day: str = "calendar_date") -> DataFrame:
    """One row per day ``d`` with ``start <= d < end`` and ``lower <= d < upper``.

    Empty intervals and intervals with a NULL bound give no rows.  The days are
    clamped to ``[lower, upper)`` before they are generated, so an open-ended
    interval never produces days past the calendar.
    """
    lo = F.greatest(F.col(start), F.lit(lower))
    hi = F.least(F.col(end), F.lit(upper))
    kept = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (lo < hi))
    days = F.sequence(lo, F.date_sub(hi, 1), F.expr("interval 1 day"))
    cols = [c for c in intervals.columns]
    return kept.select(F.explode(days).alias(day), *cols)


def asof_lookup(facts: DataFrame, daily: DataFrame, fact_keys: Sequence[Column | str],
                daily_keys: Sequence[str], fact_day: str, daily_day: str,
                cols: Sequence[str], row_bound: int) -> DataFrame:
    """Backward as-of lookup through a daily table: each fact gets the row of its day.

    ``daily`` holds one row per key and day (see :func:`expand_intervals`), so
    an equi-join on key and day returns the newest version valid on the fact's
    date, or NULLs.  ``row_bound`` is the proven size bound of ``daily`` used
    to decide on a broadcast.
    """
    lookup = daily.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(daily_keys)],
                          F.col(daily_day).alias("_day"), *cols)
    cond = None
    for i, k in enumerate(fact_keys):
        fk = F.col(k) if isinstance(k, str) else k
        term = fk == F.col(f"_k{i}")
        cond = term if cond is None else cond & term
    cond = cond & (F.col(fact_day) == F.col("_day"))
    joined = facts.join(bounded_broadcast(lookup, row_bound), cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(daily_keys))], "_day")
