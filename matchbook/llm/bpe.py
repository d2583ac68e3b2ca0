"""Byte-pair encoding and decoding with a vocabulary of word ends.

The vocabulary is a tokenizer file of BPE merges over byte symbols in which the
last symbol of a word carries an end mark.  Frequent words of the corpus are
compiled with their token ids into a minimal acyclic transducer, which tasks
memory-map; all other words are merged exactly, many at a time.  Ids and decoded
text equal those of the tokenizers library for the same file.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts
from matchbook.llm.lexicon import build_automaton, look_up
from matchbook.session import Workspace

END = "</w>"
#: White space of the Unicode standard; Python's own also has four control characters.
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROL_SPACE = regex.compile(r"[\x1c-\x1f]")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: Longer words are merged one by one with a queue.
WIDTHS = (6, 10, 14, 20, 40)
WIDTH = WIDTHS[-1]
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000
SLICE_BYTES = 1 << 20
#: Levels of frequency for each doubling.
LEVELS = 32
NEVER = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def split_words(text: str) -> list[str]:
    """White-space-separated parts of the text in composed form and lower case."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    text = text.replace("Σ", "σ").lower()  # letter by letter, without a word-final form
    if CONTROL_SPACE.search(text):
        return [w for w in SPACE.split(text) if w]
    return text.split()


def pieces(word: str) -> list[str]:
    """The runs of letters, single digits and runs of other characters that are encoded alone."""
    return [word] if word.isalpha() else PIECES.findall(word)


class Vocabulary:
    """Token ids, merges and strings of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int32)
        self.last = np.array([ids[s + END] for s in symbols], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max(*ids.values(), *self.special.values())
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[i]] for m in merges], np.int64) for i in (0, 1))
        keys = left * self.size + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        strings = [b""] * self.size
        for token, number in (ids | self.special).items():
            strings[number] = token.encode() + b" "
        self.string_sizes = np.array([len(s) for s in strings], np.int64)
        self.string_starts = np.cumsum(self.string_sizes) - self.string_sizes
        self.strings = np.frombuffer(b"".join(strings), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``NEVER``; negative ids have none."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = (self.keys[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.order[at], NEVER).astype(np.int32)

    def merge_many(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many short words: ids in rows, padded with -1, and the number of ids of each.

        In every step each word gets its merge of lowest rank, the leftmost of equals.
        """
        count, width = letters.shape
        column = np.arange(width)
        ids = np.where(column < sizes[:, None] - 1, self.inner[letters], self.last[letters])
        ids[column >= sizes[:, None]] = -1
        ids = np.concatenate([ids, np.full((count, 1), -1, np.int32)], axis=1)
        out, left = np.full((count, width), -1, np.int32), sizes.copy()
        rows, ranks = np.arange(count), self.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1)
            mine = np.arange(len(rows))
            rank = ranks[mine, best]
            going = rank != NEVER
            if not going.all():
                out[rows[~going]] = ids[~going, :-1]
                rows, ids, ranks, best, rank = (x[going] for x in (rows, ids, ranks, best, rank))
                mine = mine[:len(rows)]
                if not len(rows):
                    break
            keep = column + (column > best[:, None])  # closes the gap after the merged pair
            ids = np.concatenate([np.take_along_axis(ids, keep, axis=1), ids[:, -1:]], axis=1)
            ids[mine, best] = self.made[rank]
            ranks = np.take_along_axis(np.concatenate([ranks, ranks[:, -1:]], axis=1), keep, axis=1)
            ranks[mine, best] = self.ranks(ids[mine, best], ids[mine, best + 1])
            before = np.maximum(best - 1, 0)
            ranks[mine, before] = np.where(
                best > 0, self.ranks(ids[mine, before], ids[mine, before + 1]), ranks[mine, before])
            left[rows] -= 1
        return out, left

    def merge_one(self, word: bytes) -> np.ndarray:
        """Encode one word of any length, with a queue of merges."""
        raw = np.frombuffer(word, np.uint8)
        ids = self.inner[raw]
        ids[-1] = self.last[raw[-1]]
        ranks = self.ranks(ids[:-1], ids[1:])
        queue = [(int(ranks[i]), int(i), int(ids[i]), int(ids[i + 1]))
                 for i in np.flatnonzero(ranks != NEVER)]
        heapq.heapify(queue)
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs: dict[tuple[int, int], int] = {}

        def offer(at: int, to: int) -> None:
            pair = ids[at], ids[to]
            if pair not in pairs:
                pairs[pair] = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
            if pairs[pair] != NEVER:
                heapq.heappush(queue, (pairs[pair], at, *pair))

        while queue:
            rank, at, a, b = heapq.heappop(queue)
            to = after[at]
            if ids[at] != a or to >= len(ids) or ids[to] != b:
                continue
            ids[at], ids[to] = int(self.made[rank]), -1
            after[at] = after[to]
            if after[at] < len(ids):
                before[after[at]] = at
                offer(at, after[at])
            if before[at] >= 0:
                offer(before[at], at)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        counts = np.zeros(len(words), np.int64)
        merged = []
        for low, high in zip((0, *WIDTHS), WIDTHS):  # rows of like width waste little
            some = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(some):
                wide, counts[some] = self.merge_many(
                    *letter_rows([words[i] for i in some], sizes[some]))
                merged.append((some, wide[wide >= 0]))
        rest = {int(i): self.merge_one(words[i]) for i in np.flatnonzero(sizes > WIDTH)}
        for i, ids in rest.items():
            counts[i] = len(ids)
        ids = np.empty(counts.sum(), np.int32)
        starts = np.cumsum(counts) - counts
        for some, flat in merged:
            ids[runs(starts[some], counts[some])] = flat
        for i, own in rest.items():
            ids[starts[i]:starts[i] + len(own)] = own
        return ids, counts

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids that ends at ``ends``: its tokens, space-joined."""
        sizes = self.string_sizes[ids]
        data = gather(self.strings, self.string_starts[ids], sizes).tobytes()
        stops = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], ends))].tolist()
        return [data[a:max(a, b - 1)] for a, b in zip(stops, stops[1:])]


def letter_rows(words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes as rows of equal width, and their sizes."""
    width = max(1, int(sizes.max(initial=1)))
    rows = np.array(words, dtype=f"S{width}") if words else np.zeros(0, "S1")
    return rows.view(np.uint8).reshape(len(words), width), sizes


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that begin at ``starts``, one after the other."""
    return pool[runs(starts, sizes)]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, then the same for the next."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class _Numbered(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


class Encoder:
    """Encodes texts inside a task and remembers the ids of the words it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict | None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        if lexicon:
            self.table = np.load(SparkFiles.get(lexicon["file"]), mmap_mode="r")
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbered()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        for token, number in self.vocabulary.special.items():
            self.numbers[token, "special"]
            self._add(np.array([number], np.int32), np.ones(1, np.int64))

    def _add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, words: list[str]) -> None:
        """Find the ids of new words: first in the lexicon, then by merging."""
        parts = [pieces(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [p.encode("utf-8") for own in parts for p in own]
        counts = np.zeros(len(flat), np.int64)
        starts = np.zeros(len(flat), np.int64)
        pool = np.zeros(0, np.int32)
        if self.lexicon:
            short = [i for i, p in enumerate(flat) if len(p) <= WIDTH]
            sizes = np.array([len(flat[i]) for i in short], np.int64)
            place = look_up(self.table, self.lexicon["symbols"],
                            *letter_rows([flat[i] for i in short], sizes))
            known = np.array(short, np.int64)[place >= 0]
            place = place[place >= 0]
            counts[known] = self.lexicon["counts"][place]
            starts[known] = self.lexicon["starts"][place]
            pool = self.lexicon["ids"]
        rest = np.flatnonzero(counts == 0)
        merged, own = self.vocabulary.encode_pieces([flat[i] for i in rest])
        counts[rest], starts[rest] = own, len(pool) + np.cumsum(own) - own
        ids = gather(np.concatenate([pool, merged]), starts, counts)
        self._add(ids, np.bincount(owner, counts, len(words)).astype(np.int64))

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the end of each text's ids."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known, found, words = len(self.numbers), [], []
        for text in batch:
            at, own = 0, 0
            for m in self.special.finditer(text):  # these stand for themselves wherever they are
                own += len(part := split_words(text[at:m.start()])) + 1
                found += [*map(self.numbers.__getitem__, part), self.numbers[m[0], "special"]]
                at = m.end()
            part = split_words(text[at:] if at else text)
            found += map(self.numbers.__getitem__, part)
            words.append(own + len(part))
        if len(self.numbers) > known:
            new = list(self.numbers)[known:]
            self._learn(new)
        found = np.array(found, np.int64)
        counts = self.counts[found]
        ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum(words)] if words else np.zeros(0, int)
        return gather(self.ids, self.starts[found], counts), ends


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The pieces that occur most often in all texts: ``size`` or somewhat fewer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            found: Counter = Counter()
            for word, n in seen.items():
                for piece in pieces(word):
                    found[piece] += n
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                ["word", "n"])

        for batch in slices(batches, "text", SLICE_BYTES):
            for text in texts(batch.column("text")):
                seen.update(split_words(text))
            if len(seen) > REMEMBERED:
                yield rows()
                seen.clear()
        yield rows()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    with Workspace(docs.sparkSession) as work:
        counts = work.stored(found.groupBy("word").agg(F.sum("n").alias("n"))
                             .where(F.octet_length("word") <= WIDTH)
                             .withColumn("level", F.floor(F.log2("n") * LEVELS)), "words")
        # The number of words at each level of frequency tells where to stop, so no more
        # than ``size`` words leave the executors.
        total, least = 0, None
        for r in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
            total += r["count"]
            if total > size:
                break
            least = r.level
        return [r.word for r in counts.where(F.col("level") >= least).collect()] \
            if least is not None else []


def compile_lexicon(docs: DataFrame, text_col: str, vocabulary: Vocabulary, size: int) -> dict:
    """Compile the corpus's frequent words with their ids and send the automaton to all executors.

    ``size`` bounds what passes through Spark's driver and what tasks map.
    """
    words = sorted(w.encode("utf-8") for w in frequent_words(docs, text_col, size)
                   if "\0" not in w)
    table, symbols = build_automaton(words)
    ids, counts = vocabulary.encode_pieces(words)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, table)
    docs.sparkSession.sparkContext.addFile(path)
    return {"file": name, "symbols": symbols, "ids": ids, "counts": counts,
            "starts": np.cumsum(counts) - counts}


def encode_and_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                      text_col: str = "text", lexicon_words: int = 20_000,
                      with_ids: bool = True) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns per row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in UTF-8) and,
    unless ``with_ids`` is off, ``ids`` itself.  A null text counts as empty and has no
    tokens.  Strings of special tokens in a text become those tokens.  Repeated rows
    and rows without an id keep a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(vocabulary_path)
    lexicon = compile_lexicon(docs, text_col, vocabulary, lexicon_words)
    shared = spark.sparkContext.broadcast((vocabulary, lexicon))  # sized by both parameters
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = shared.value
        encoder = Encoder(vocabulary, lexicon)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encoder.encode(texts(batch.column("text")))
            edges = np.concatenate(([0], ends))
            data = ids.astype("<u4").tobytes()
            digest = lambda part: hashlib.sha256(part).hexdigest()
            columns = [
                batch.column("id"), pa.array(np.diff(edges)),
                pa.array([digest(data[4 * a:4 * b]) for a, b in zip(edges, edges[1:])], pa.string()),
                pa.array([digest(t) for t in vocabulary.decode(ids, ends)], pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = keys.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return keys.mapInArrow(run, schema + ", ids array<int>" * with_ids) \
        .withColumnRenamed("id", id_col)
