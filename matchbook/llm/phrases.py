"""Benchmark decontamination with a positional inverted index of the corpus.

The index is stored in segments.  A segment covers a run of documents and holds,
for each term, the positions at which it occurs; it is a row of a table in shared
storage, so it is built once and searched by as many executors as there are.

A search takes windows of consecutive test words.  In each segment it drops the
windows that have a term the segment lacks, starts from the postings of each
window's rarest term, and intersects them with those of the next rarest, shifted
by their offsets, until all terms agree: an exact phrase match.  The same
intersection with a tolerance gives proximity matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import flat_text, slices
from matchbook.llm.lists import drop_listed
from matchbook.session import Workspace, stored

#: Text of the test items that is searched for at once; what tasks hold of the items is of this order.
BLOCK_BYTES = 8 << 20
SEGMENT_BYTES = 2 << 20
#: Windows, and places where a window may be, that are looked at together.
WINDOWS, PLACES = 1 << 15, 1 << 18
#: Letters and digits in lower case and all bytes of other characters; zero separates words.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                    else 0 for b in range(256)], np.uint8)
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text."""
    data, edges = flat_text(column)
    letters = LETTERS[data]
    inside = letters > 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[(edges > 0) & (edges < len(data))]  # words end where a text ends
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    sizes = np.flatnonzero(ends) + 1 - first
    counts = np.diff(np.searchsorted(first, edges))
    if not len(first):
        return np.zeros(0, np.uint64), counts
    at = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(at, sizes)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), _FACTOR))
        found = np.add.reduceat(_RANDOM[letters[inside]] * powers[place], at)
        found = (found ^ (found >> np.uint64(32))) * _FACTOR
    return found ^ (found >> np.uint64(29)), counts


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The index of ``docs``, one row per segment; store it before searching.

    ``ids`` and ``sizes`` list the documents and their numbers of words; ``terms``,
    ``counts`` and ``positions`` hold the sorted terms, how often each occurs and where.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SEGMENT_BYTES):
            words, sizes = terms(batch.column("text"))
            order = np.argsort(words, kind="stable")
            found, counts = np.unique(words[order], return_counts=True)
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([sizes.tolist()], pa.list_(pa.int64())),
                 pa.array([found.tobytes()]), pa.array([counts.astype("<u4").tobytes()]),
                 pa.array([order.astype("<u4").tobytes()])],
                ["segment", "ids", "sizes", "terms", "counts", "positions"])

    kind = keys.schema["id"].dataType.simpleString()
    return keys.mapInArrow(
        run, f"segment string, ids array<{kind}>, sizes array<long>, terms binary, counts binary, "
             "positions binary")


class Windows:
    """The different windows of some test items: runs of ``size`` words, or a shorter item as a whole.

    Window ``i`` is in the items ``owners[owned[i]:owned[i + 1]]``.
    """

    def __init__(self, items: list[str], item_texts: list[str | None], size: int):
        self.words, counts = terms(pa.array(item_texts, pa.string()))
        firsts = np.cumsum(counts) - counts
        per_item = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
        item = np.repeat(np.arange(len(items)), per_item)
        start = np.repeat(firsts - (np.cumsum(per_item) - per_item), per_item) + np.arange(per_item.sum())
        sizes = np.minimum(counts, size)[item]
        content = sizes.astype(np.uint64)
        for i in range(size):
            word = self.words[np.minimum(start + i, len(self.words) - 1)] if len(start) else content
            content = np.where(i < sizes, (content ^ word) * _FACTOR, content)
        _, first, which = np.unique(content, return_index=True, return_inverse=True)
        self.start, self.size, self.width = start[first], sizes[first], size
        self.items, self.owners = items, item[np.argsort(which, kind="stable")]
        self.owned = np.concatenate(([0], np.cumsum(np.bincount(which, minlength=len(first)))))


class Segment:
    """Postings of one row of the index."""

    def __init__(self, found: bytes, counts: bytes, positions: bytes, sizes: np.ndarray):
        self.terms = np.frombuffer(found, np.uint64)
        self.counts = np.frombuffer(counts, "<u4").astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, "<u4")
        self.ends = np.cumsum(sizes)

    def search(self, windows: Windows, slack: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays of ``window`` and ``position`` of the matches, in parts of bounded size.

        Without ``slack`` the words stand exactly in the window's order and the position is
        that of its first word.  With it, every word occurs at most ``slack`` words from the
        rarest one, whose position is given.
        """
        if not len(self.terms) or not len(windows.start):
            return
        at = np.minimum(np.searchsorted(self.terms, windows.words), len(self.terms) - 1)
        missing = np.concatenate(([0], np.cumsum(self.terms[at] != windows.words)))
        present = np.flatnonzero(missing[windows.start + windows.size] == missing[windows.start])
        key = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) | self.positions
        column = np.arange(windows.width)
        for some in range(0, len(present), WINDOWS):
            window = present[some:some + WINDOWS]
            inside = column < windows.size[window][:, None]
            term = at[np.minimum(windows.start[window][:, None] + column, len(at) - 1)]
            rarity = np.argsort(np.where(inside, self.counts[term], np.iinfo(np.int64).max), axis=1,
                                kind="stable")
            rarest = np.take_along_axis(term, rarity[:, :1], axis=1)[:, 0]
            ends = np.cumsum(self.counts[rarest])
            shift = self.starts[rarest] - (ends - self.counts[rarest])
            for low in range(0, int(ends[-1]), PLACES):
                entry = np.arange(low, min(low + PLACES, int(ends[-1])))
                row = np.searchsorted(ends, entry, "right")
                place = self.positions[shift[row] + entry].astype(np.int64)
                row, place = self._agree(key, term, inside, rarity, row, place, slack)
                yield window[row], place

    def _agree(self, key: np.ndarray, term: np.ndarray, inside: np.ndarray, rarity: np.ndarray,
               row: np.ndarray, place: np.ndarray, slack: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Keep the places of each row's rarest term at which all its other terms agree."""
        if slack is None:
            place = place - rarity[row, 0]
        doc = np.searchsorted(self.ends, np.maximum(place, 0), "right")
        low_end, high_end = np.concatenate(([0], self.ends[:-1]))[doc], self.ends[doc]
        fits = place >= low_end
        if slack is None:
            fits &= place + inside.sum(axis=1)[row] <= high_end
        for step in range(1, inside.shape[1]):
            keep = np.flatnonzero(fits)
            row, place, low_end, high_end = row[keep], place[keep], low_end[keep], high_end[keep]
            offset = rarity[row, step]
            low, high = (place + offset,) * 2 if slack is None else (
                np.maximum(place - slack, low_end), np.minimum(place + slack, high_end - 1))
            wanted = term[row, offset] << 32
            near = np.minimum(np.searchsorted(key, wanted | low), len(key) - 1)
            fits = ~inside[row, offset] | ((key[near] >= (wanted | low)) & (key[near] <= (wanted | high)))
        return row[fits], place[fits]


def find_items(index: DataFrame, items: DataFrame, item_col: str = "item_id",
               text_col: str = "text", window_words: int = 13,
               near_words: int | None = 26) -> DataFrame:
    """Search the index for all windows of all items; one row per indexed document.

    Returns ``id``, ``n_words``, ``hits`` (places of the words inside any match), ``items``
    (ids, as strings, of items with an exact match) and ``near_items`` (of items with a
    window whose words all lie within ``near_words`` of its rarest word; none without it).
    The items are taken in blocks of bounded size, one after the other, so their number is
    not limited.
    """
    spark = index.sparkSession
    items = items.select(F.col(item_col).cast("string").alias("item"),
                         F.col(text_col).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"segment string, place int, id {kind}, n_words long, hits array<int>, " \
             "items array<string>, near_items array<string>"
    merge = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    with Workspace(spark) as work:
        found = []
        for block in range(blocks):
            rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
            shared = spark.sparkContext.broadcast(
                Windows([r.item for r in rows], [r.text for r in rows], window_words))

            def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for i in range(batch.num_rows):
                        row = batch.slice(i, 1).to_pylist()[0]
                        yield _matches(row, shared.value, near_words, batch.schema.field("ids"))

            found.append(work.stored(index.mapInArrow(run, schema), "block"))
            shared.destroy()
        return stored(reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            merge("hits"), merge("items"), merge("near_items")).drop("segment", "place"), "matches")


def _matches(row: dict, windows: Windows, near_words: int | None, ids: pa.Field) -> pa.RecordBatch:
    """The documents of one segment with what was found in each."""
    sizes = np.array(row["sizes"], np.int64)
    segment = Segment(row["terms"], row["counts"], row["positions"], sizes)
    docs, total, many = len(sizes), int(sizes.sum()), len(windows.start)
    change = np.zeros(total + 1, np.int64)

    def in_docs(window: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The different pairs of document and window, as one number each."""
        return np.unique(np.searchsorted(segment.ends, place, "right") * many + window)

    def names(found: list[np.ndarray]) -> pa.Array:
        """The items of each document's windows."""
        doc, window = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *found])), max(1, many))
        owned = windows.owned[window + 1] - windows.owned[window]
        entry = np.repeat(windows.owned[window] - (np.cumsum(owned) - owned), owned) + np.arange(owned.sum())
        pairs = np.unique(np.repeat(doc, owned) * max(1, len(windows.items)) + windows.owners[entry])
        doc, item = np.divmod(pairs, max(1, len(windows.items)))
        edges = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(edges), pa.array([windows.items[i] for i in item], pa.string()))

    exact, near = [], []
    for window, place in segment.search(windows):
        np.add.at(change, place, 1)
        np.add.at(change, place + windows.size[window], -1)
        exact.append(in_docs(window, place))
    if near_words is not None:
        near = [in_docs(*part) for part in segment.search(windows, near_words)]
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    edges = np.searchsorted(hit, np.concatenate(([0], segment.ends))).astype(np.int32)
    inside = hit - np.repeat(segment.ends - sizes, np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [pa.array([row["segment"]] * docs, pa.string()), pa.array(np.arange(docs, dtype=np.int32)),
         pa.array(row["ids"], ids.type.value_type), pa.array(sizes),
         pa.ListArray.from_arrays(pa.array(edges), pa.array(inside.astype(np.int32))),
         names(exact), names(near)],
        ["segment", "place", "id", "n_words", "hits", "items", "near_items"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = 13, least_percent: int = 5,
                  near_words: int | None = 26) -> DataFrame:
    """What each document shares with the test items, one row per row of ``docs``.

    A document is ``contaminated`` if at least ``least_percent`` of its words lie in a
    window of an item.  Null texts have no words; items without an id or words have no
    windows.  Without ``near_words``, only exact matches are searched for.  Other columns
    are ignored.
    """
    with Workspace(docs.sparkSession) as work:
        index = work.stored(build_index(docs, id_col, text_col), "index")
        found = find_items(index, items, item_col, item_text_col, window_words, near_words)
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "near_items",
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; rows without an id stay."""
    bad = contamination(docs, items, id_col, text_col, near_words=None).where("contaminated").select(id_col)
    return drop_listed(docs, id_col, bad)
