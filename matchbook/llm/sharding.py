"""Shards of near-equal size by sampled splitters.

A sample of keys, drawn with a chance in proportion to a document's size, gives
the quantile boundaries of the key ranges.  Ranges that turn out overfull, for
example because copies of one text hold a third of all bytes or rows, are subdivided
by a hash of the row.  The exact sizes of all ranges then give each one its place
in the whole, and running sums inside a range give each document its own, so
shards differ by about one document.  The key is a hash of the text: copies stand
together and share a shard unless a boundary falls among them.

Only ids, sizes and hashes are shuffled, and everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchbook.session import stored

#: Rows of a range, as far as the number of shards allows; a range is sorted by one task.
RANGE_ROWS = 1_000_000
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 100
#: Steps into which the subdividing hash is cut.
STEPS = 1 << 20


def range_of(key: Column, splitters: list[int]) -> Column:
    """The number of splitters at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<long>")
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def divide(rows: DataFrame, ranges: int, count: int, total: int) -> DataFrame:
    """``rows`` with the ``range`` of their key and its ``part``.

    ``count`` and ``total`` are the rows and the sum of their sizes.  No part is expected
    to hold more than about twice its even share of either, whatever the keys.
    """
    chance = F.pmod(F.xxhash64("step", "key", "id"), F.lit(STEPS)) / STEPS
    sample = rows.where(chance < F.col("size") * (ranges * SAMPLES_PER_RANGE / total))
    quantiles = sample.agg(F.percentile_approx(
        "key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    ranged = rows.withColumn("range", range_of(F.col("key"), sorted(set(quantiles or []))))

    # A table with a row for each range has a bounded size and may be broadcast.
    share = F.greatest(F.sum("size") / F.lit(total), F.count("*") / F.lit(count)) * ranges
    parts = ranged.groupBy("range").agg(share.alias("share")) \
        .select("range", F.when(F.col("share") > 2, F.ceil("share")).otherwise(1).alias("parts"))
    return ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.floor(F.col("step") * F.col("parts") / STEPS)).drop("parts")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one, so null and empty texts count
    one.  Shards run from 0 and have near-equal sums of sizes; slots run from 0 in each
    shard without gaps.  With fewer documents than shards, some shards are empty.
    Repeated rows and rows without an id are placed like others; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
        # The row's number tells repeated rows apart; it is stored, so it stays the same.
        F.pmod(F.xxhash64(F.col(id_col), text, F.monotonically_increasing_id()), F.lit(STEPS))
        .alias("step")), "sizes")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), "size", "text_crc32",
                           F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = max(shards * RANGES_PER_SHARD, -(-count // RANGE_ROWS))
    cut = divide(rows, ranges, count, total)
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("range", "part").agg(F.sum("size").alias("bytes")) \
        .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range", "part").orderBy("key", "id")
    start = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = stored(cut.withColumn("start", start).join(F.broadcast(offsets), ["range", "part"])
                    .select("id", "size", "text_crc32", "range", "part", "key",
                            F.floor((F.col("start") + F.col("offset")) * shards / F.lit(total))
                            .cast("int").alias("shard")), "placed")

    earlier = Window.partitionBy("shard").orderBy("range", "part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.groupBy("shard", "range", "part").count().select(
        "shard", "range", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("shard", "range", "part").orderBy("key", "id")) - 1
    return placed.withColumn("own", own).join(F.broadcast(slots), ["shard", "range", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("first") + F.col("own")).cast("long").alias("slot"))
