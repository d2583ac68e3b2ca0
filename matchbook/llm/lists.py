"""Applying a list of ids to a large table of texts without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.operators.listed import BUCKETS, split_by_list

__all__ = ["BUCKETS", "drop_listed", "free_name", "split_by_list"]


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_listed(table: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """``table`` without the rows whose id is in the only column of ``ids``; null ids stay."""
    maybe, others = split_by_list(table, id_col, ids)
    ids = ids.select(F.col(ids.columns[0]).alias("_listed_id"))
    return others.unionByName(
        maybe.join(ids.hint("merge"), maybe[id_col] == ids["_listed_id"], "left_anti"))
