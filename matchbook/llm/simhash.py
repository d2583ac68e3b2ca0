"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits, each set if it is set in over half of the
document's shingle hashes.  Two fingerprints are linked if they differ in at
most two bits, and linked documents form a group.

A fingerprint has two segments of 32 bits, and a table lists the fingerprints of each
segment's value.  Of two fingerprints within two bits, one segment differs in one bit at
most, so each fingerprint looks up its segments' values and those one bit away, and the
complete distance to the matches is verified.

Near copies of one document crowd a few entries.  Fingerprints that meet such an entry are
also split by the other segment: each is listed under all whole values within one bit.  Two
that are linked share the value halfway between them, at most 65 share any, and neighbours
under a value are linked instead of all pairs.

All joins of fingerprints are sort-merge joins.  An exploded table is planned from its size
before that, so Spark would otherwise broadcast lookups, which are 17 times as many, through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts
from matchbook.llm.lists import drop_listed, free_name, split_by_list
from matchbook.operators.graph import connected_components
from matchbook.session import Workspace, stored

HASH_SEED = 42
SEGMENT_BITS = 32
#: Bits in which linked fingerprints may differ; the tables are built for this distance.
MOST_BITS = 2
#: Fingerprints of an entry from which it counts as crowded.
CROWD = 64
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; zero if it has no words.

    Words are split at ASCII white space after A-Z are lower-cased.  A text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``(id, fp)`` per row of ``docs``, the fingerprint as a signed 64-bit number."""
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in texts(batch.column("text"))],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    kind = keys.schema["id"].dataType.simpleString()
    return keys.mapInArrow(run, f"id {kind}, fp long")


def segment_matches(fps: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs ``(a, b)`` of distinct values of ``fp`` with a segment within one bit.

    ``b`` is null where ``a`` meets an entry of more than ``crowd`` fingerprints.
    """
    low = F.col("fp").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fp", SEGMENT_BITS) + F.lit(1 << SEGMENT_BITS)
    entries = fps.select("fp").distinct().select("fp", F.explode(F.array(low, high)).alias("entry"))
    sizes = entries.groupBy("entry").agg(F.count("*").alias("n"))
    table = entries.join(sizes.where(F.col("n") <= crowd).hint("merge"), "entry").select("entry", F.col("fp").alias("b")) \
        .unionByName(sizes.where(F.col("n") > crowd).select("entry", F.lit(None).cast("long").alias("b")))
    # Of two values one bit apart, only the one with that bit set looks up the other.
    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(SEGMENT_BITS)])
    lookups = entries.select("fp", "entry", F.explode(bits).alias("bit")) \
        .where(F.col("entry").bitwiseAND(F.col("bit")) == F.col("bit")) \
        .select(F.col("fp").alias("a"), (F.col("entry") - F.col("bit")).alias("entry"))
    return lookups.join(table.hint("merge"), "entry").where(F.col("b").isNull() | (F.col("a") != F.col("b"))) \
        .select("a", "b")


def halfway_links(fps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between neighbours under each whole value within one bit of both."""
    signed = [0, *[1 << bit for bit in range(63)], -1 << 63]
    entries = fps.select("fp", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("flip")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("entry"))
    before = F.lag("fp").over(Window.partitionBy("entry").orderBy("fp"))
    return entries.select(before.alias("a"), F.col("fp").alias("b")).where(F.col("a").isNotNull())


def near_links(fps: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fp`` within two bits of each other."""
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = stored(segment_matches(fps, crowd).where(F.col("b").isNull() | (distance <= MOST_BITS))
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                          F.col("b").isNull().alias("crowded")).distinct(), "near")
    crowded = near.where("crowded").select(F.col("a").alias("fp"))
    return near.where("not crowded").select("a", "b").unionByName(halfway_links(crowded)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the least id in the row's group, its own if it is alone.
    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without an id keep a row and get the group's least id, null if it has none.
    Other columns of ``docs`` are ignored.
    """
    fps = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    near = connected_components(near_links(fps), "a", "b")
    first = fps.groupBy("fp").agg(F.min("id").alias("first"))
    with Workspace(docs.sparkSession) as work:
        grouped = work.stored(first.join(near.hint("merge"), first["fp"] == near["node"], "left").select(
            "fp", "first", F.coalesce("component", "fp").alias("root")), "groups")
        least = work.stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "least")
        named = stored(grouped.join(least.hint("merge"), "root").select("fp", "component_id"), "named")
    return fps.join(named.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group: that of its least id.

    Of several rows with that id one stays.  Rows without an id are kept, as
    nothing tells them apart.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words)
                    .groupBy(id_col).agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
                    .where(F.col(id_col).isNotNull()), "groups")
    kept = drop_listed(docs, id_col, groups.where(F.col(id_col) != F.col("first")).select(id_col))
    repeated = groups.where((F.col(id_col) == F.col("first")) & (F.col("n") > 1)).select(id_col)
    if repeated.isEmpty():
        return kept
    maybe, others = split_by_list(kept, id_col, repeated)
    copy = free_name(docs, "_copy")
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col)))
    copies = maybe.withColumn(copy, place).where((F.col(copy) == 1) | F.col(id_col).isNull())
    return others.unionByName(copies.drop(copy))
