"""Removal of passages that repeat earlier text, by winnowing over line hashes.

Each line has a hash.  A window is the shortest run of whole lines, from or up to a
line, with more than a given number of words; the position of the least line hash in it is its fingerprint,
so wherever a passage of that length repeats, its windows select the same lines.
Fingerprints of equal windows are joined with the first place that has them.  From
there each match is extended line by line in both directions, and the later run is
deleted.  Earlier means a smaller document id, then an earlier line.

A window met in very many documents is joined with one place only, never pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts
from matchbook.llm.lists import free_name, split_by_list
from matchbook.session import Workspace, stored


def line_windows(hashes: np.ndarray, words: np.ndarray, more_than: int) -> list[tuple[int, int]]:
    """``(hash of the window, position of its least line hash)`` for every window.

    Windows grow forwards from each line and backwards from each line, so both ends of a
    passage lie in one, also where it was met in several places of different extent.
    """
    sums = np.concatenate(([0], np.cumsum(words)))
    ends = np.searchsorted(sums, sums[:-1] + more_than, "right").tolist()
    starts = (np.searchsorted(sums, sums[1:] - more_than, "left") - 1).tolist()
    spans = {(a, b) for a, b in enumerate(ends) if b < len(sums)}
    spans |= {(a, b) for b, a in enumerate(starts, 1) if a >= 0}
    found = []
    for start, end in sorted(spans):
        window = hashes[start:end]
        least = start + (int(window.argmin()) if end > start + 1 else 0)
        found.append((xxhash.xxh64_intdigest(window.tobytes(), least - start) - (1 << 63), least))
    return found


def extend(own: np.ndarray, other: np.ndarray, anchors: list[tuple[int, int]],
           same: bool) -> list[tuple[int, int]]:
    """Runs ``(start, end)`` of ``own`` that equal ``other`` around the anchors, ends exclusive.

    If both are the ``same`` text, only places after their anchor's counterpart count.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    for at, source in sorted(anchors):
        shift = at - source
        if same and shift <= 0:
            continue
        done = runs.setdefault(shift, [])
        if done and at < done[-1][1]:
            continue
        start, end = at, at
        while start > max(0, shift) and own[start - 1] == other[start - 1 - shift]:
            start -= 1
        while end < len(own) and end - shift < len(other) and own[end] == other[end - shift]:
            end += 1
        if end > start:
            done.append((start, end))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(run for own_runs in runs.values() for run in own_runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, more_than: int) -> DataFrame:
    """``(id, mark, runs)``: the lines to delete from each document that repeats earlier text.

    ``mark`` is a hash of the text; rows that agree in id and text are one document.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                       F.col(text_col).alias("text"))
    kind = keys.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, windows = [], []
            for text in texts(batch.column("text")):
                lines = text.split("\n")
                own = np.array([xxhash.xxh64_intdigest(x.encode()) for x in lines], np.uint64)
                hashes.append(own.view(np.int64))
                sizes = np.array([len(x.split()) for x in lines])
                windows.append([{"window": w, "at": at} for w, at in line_windows(own, sizes, more_than)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(windows, pa.list_(pa.struct([("window", pa.int64()), ("at", pa.int32())])))],
                ["id", "mark", "lines", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                own, other = (batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                              for c in ("own", "other"))
                anchors = [(a["at"], a["source"]) for a in batch.column("anchors")[i].as_py()]
                found.append([{"start": a, "end": b} for a, b in
                              extend(own, other, anchors, batch.column("same")[i].as_py())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(
                    found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["id", "mark", "runs"])

    with Workspace(docs.sparkSession) as work:
        read_docs = work.stored(keys.mapInArrow(
            read, f"id {kind}, mark long, lines array<long>, windows array<struct<window: long, at: int>>"),
            "lines")
        prints = read_docs.select("id", "mark", F.inline("windows"))
        place = F.struct("id", "mark", "at")
        first = work.stored(prints.groupBy("window").agg(
            F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
            .select("window", "first"), "first")
        later = prints.join(first, "window").where(place != F.col("first")).select(
            "id", "mark", F.col("first.id").alias("from_id"), F.col("first.mark").alias("from_mark"),
            F.struct("at", F.col("first.at").alias("source")).alias("anchor"))
        # One row for each document and source; their anchors number no more than the document's lines.
        matches = work.stored(later.groupBy("id", "mark", "from_id", "from_mark")
                         .agg(F.collect_set("anchor").alias("anchors")), "matches")
        lines = work.stored(read_docs.select("id", "mark", "lines").dropDuplicates(["id", "mark"]), "texts")
        own = lines.select(F.col("id").alias("own_id"), F.col("mark").alias("own_mark"),
                           F.col("lines").alias("own"))
        other = lines.select(F.col("id").alias("other_id"), F.col("mark").alias("other_mark"),
                             F.col("lines").alias("other"))
        both = matches \
            .join(own, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("mark") == F.col("own_mark"))) \
            .join(other, F.col("from_id").eqNullSafe(F.col("other_id"))
                  & (F.col("from_mark") == F.col("other_mark"))) \
            .select("id", "mark", "own", "other", "anchors",
                    (F.col("id").eqNullSafe(F.col("from_id")) & (F.col("mark") == F.col("from_mark")))
                    .alias("same"))

        return stored(both.mapInArrow(
            run, f"id {kind}, mark long, runs array<struct<start: int, end: int>>")
            .groupBy("id", "mark").agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
            .where(F.size("runs") > 0), "runs")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           more_than: int = 50, removed_col: str = "n_removed") -> DataFrame:
    """``docs`` with later repeats of passages of over ``more_than`` words cut from the text.

    Passages are runs of whole lines.  ``removed_col`` is added with the number of deleted
    lines.  A text of which nothing is left becomes empty; null texts stay null.  All rows
    and other columns stay.  Rows that agree in id and text are one document and keep the
    same lines.
    """
    run_id, run_mark, own_runs = (free_name(docs, n) for n in ("_run_id", "_run_mark", "_runs"))
    runs = repeated_runs(docs, id_col, text_col, more_than).toDF(run_id, run_mark, own_runs)
    maybe, others = split_by_list(docs, id_col, runs.select(run_id))
    joined = maybe.join(runs, maybe[id_col].eqNullSafe(F.col(run_id))
                        & (F.xxhash64(maybe[text_col]) == F.col(run_mark)), "left")
    lines = F.split(maybe[text_col], "\n")
    left = F.filter(lines, lambda _, at: ~F.exists(
        own_runs, lambda r: (at >= r["start"]) & (at < r["end"])))
    text = F.when(F.col(own_runs).isNull(), maybe[text_col]).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col(own_runs).isNull(), 0).otherwise(F.size(lines) - F.size(left))
    cut = joined.select(*[text.alias(c) if c == text_col else maybe[c] for c in docs.columns],
                        removed.cast("long").alias(removed_col))
    return cut.unionByName(others.withColumn(removed_col, F.lit(0).cast("long")))
