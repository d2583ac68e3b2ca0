"""Sessions: runs of events in which no pause is longer than a limit.

A key may hold a large share of all events, so its events are never sorted in one place.
They are first joined to runs within each day.  A day has few runs, because of the pauses
between them, and only these are then joined across days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.functions.columns import epoch_micros


def _pause_before(start: str, end: str, window: Window, seconds: int) -> Column:
    """True for the first row and after a pause of more than ``seconds``."""
    pause = epoch_micros(start) - epoch_micros(F.lag(end).over(window))
    return F.coalesce(pause > seconds * 1_000_000, F.lit(True))


def count_sessions(events: DataFrame, keys: Sequence[str], time_col: str, item_col: str,
                   longest_pause: int) -> DataFrame:
    """One row per session of each key: ``session_start``, ``session_end``, ``events``, ``items``.

    A session goes on while the next event comes at most ``longest_pause`` seconds later.
    ``items`` counts its different non-null values of ``item_col``.  Events without a time
    are left out.
    """
    run = [*keys, "day", "run"]
    timed = events.where(F.col(time_col).isNotNull()).select(
        *keys, F.to_date(time_col).alias("day"), F.col(time_col).alias("at"), F.col(item_col).alias("item"))
    in_day = Window.partitionBy(*keys, "day").orderBy("at")
    starts = timed.withColumn("starts", _pause_before("at", "at", in_day, longest_pause).cast("int"))
    parts = starts.withColumn("run", F.sum("starts").over(in_day)).groupBy(*run, "item").agg(
        F.count("*").alias("events"), F.min("at").alias("first"), F.max("at").alias("last"))
    runs = parts.groupBy(*run).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    of_key = Window.partitionBy(*keys).orderBy("first")
    opened = runs.withColumn("opened", F.when(
        _pause_before("first", "last", of_key, longest_pause), F.col("first")))
    sessions = opened.select(*run, F.last("opened", ignorenulls=True).over(of_key).alias("session_start"))
    return parts.join(sessions, run).groupBy(*keys, "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.count_distinct("item").alias("items"))
