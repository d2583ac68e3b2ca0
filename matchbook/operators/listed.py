"""Splitting a large table by a list of ids without shuffling the table.

Where a list names few of the table's rows, only those rows should travel.  The list is
first reduced to three bits for each of its ids.  There is a fixed number of bits, so
they can be broadcast whatever the list's size, and a row that lacks one of its three is certainly
not on the list and stays where it is.  Three bits of one word keep the rows that share them by
chance few until the list has about a twentieth as many ids as there are bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.session import stored

#: What is broadcast is a row of two numbers for every 64 buckets: under 1 MB.
BUCKETS = 1 << 20


def split_by_list(table: DataFrame, id_col: str, ids: DataFrame,
                  buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """``(maybe, others)``: rows whose id may be in the only column of ``ids``, and the rest."""
    word = lambda c: F.pmod(F.xxhash64(c), F.lit(buckets // 64))

    def bits(c: Column) -> Column:
        one = lambda shift: F.call_function(
            "shiftleft", F.lit(1).cast("long"),
            F.shiftright(F.xxhash64(c), shift).bitwiseAND(F.lit(63)).cast("int"))
        return one(40).bitwiseOR(one(46)).bitwiseOR(one(52))

    listed_id = F.col(ids.columns[0])
    filled = F.broadcast(stored(
        ids.select(word(listed_id).alias("_word"), bits(listed_id).alias("_bit")).groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits")), "buckets"))
    listed = (word(table[id_col]) == filled["_word"]) \
        & (filled["_bits"].bitwiseAND(bits(table[id_col])) == bits(table[id_col]))
    return table.join(filled, listed, "left_semi"), table.join(filled, listed, "left_anti")
