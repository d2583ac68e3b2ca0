"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
those of its letters, each rotated by its place, by multiplication; a text's
vector bundles its trigrams' vectors by addition.  A language's prototype bundles
the texts labelled with it.  A text gets the language whose prototype has the
largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Trigram vectors a task remembers before it starts afresh.
REMEMBERED = 40_000
LETTER_BITS = 21
#: Everything between words of letters.
OTHERS = regex.compile(r"\P{L}+")
LETTER = regex.compile(r"\p{L}")


class Profiles:
    """Vectors of trigrams and texts."""

    def __init__(self) -> None:
        self.letters: dict[int, np.ndarray] = {}
        self.forget()

    def forget(self) -> None:
        self.codes = np.zeros(0, np.int64)
        self.rows = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)
        self.used = 0

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.Generator(np.random.PCG64(code)).integers(
                0, 2, DIMENSIONS).astype(np.int8) * 2 - 1
        return self.letters[code]

    def _learn(self, codes: np.ndarray) -> None:
        if self.used + len(codes) > len(self.vectors):
            grown = np.zeros((2 * (self.used + len(codes)), DIMENSIONS), np.int8)
            grown[:self.used] = self.vectors[:self.used]
            self.vectors = grown
        rows = np.arange(self.used, self.used + len(codes))
        mask = (1 << LETTER_BITS) - 1
        for row, code in zip(rows, codes.tolist()):
            self.vectors[row] = (np.roll(self.letter(code >> 2 * LETTER_BITS), 2)
                                 * np.roll(self.letter(code >> LETTER_BITS & mask), 1)
                                 * self.letter(code & mask))
        self.used += len(codes)
        merged = np.concatenate([self.codes, codes])
        order = np.argsort(merged)
        self.codes, self.rows = merged[order], np.concatenate([self.rows, rows])[order]

    def text(self, text: str) -> np.ndarray | None:
        """The text's vector of length one, or None if it has no letter."""
        words = " " + OTHERS.sub(" ", text.lower()).strip() + " "
        if len(words) < 3:
            return None
        code = np.frombuffer(words.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        grams, counts = np.unique((code[:-2] << 2 * LETTER_BITS) | (code[1:-1] << LETTER_BITS)
                                  | code[2:], return_counts=True)
        if self.used > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.codes, grams)
        new = at == len(self.codes)
        new[~new] = self.codes[at[~new]] != grams[~new]
        if new.any():
            self._learn(grams[new])
            at = np.searchsorted(self.codes, grams)
        bundle = counts.astype(np.float32) @ self.vectors[self.rows[at]].astype(np.float32)
        return bundle / max(np.linalg.norm(bundle), 1e-9)


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     texts_per_language: int = 4000) -> dict[str, np.ndarray]:
    """Each language's prototype, from about ``texts_per_language`` of its texts at most.

    The texts are chosen by a hash of their content, so the same table gives the same
    prototypes.  Rows without a text or a language teach nothing.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(), {}
        for batch in slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
                if (vector := profiles.text(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)), pa.array(total)],
                ["lang", "place", "value"])

    total = chosen.mapInArrow(run, "lang string, place long, value double") \
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for r in total.collect():
        found.setdefault(r.lang, np.zeros(DIMENSIONS))[r.place] = r.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def _judge(profiles: Profiles, names: list[str], prototypes: np.ndarray, text: str) -> tuple[str, float]:
    vector = profiles.text(text) if names else None
    if vector is None:
        return UNDETERMINED, 0.0
    cosines = prototypes @ vector
    best = int(cosines.argmax())
    return names[best], float(np.clip(cosines[best], 0, 1))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``, one row per row of ``docs``.

    ``lang_pred`` is one of the prototypes' languages, or ``und`` with score 0 if the text
    is null or has no letter; ``score`` is the cosine, at least 0.  Ties go to the first
    language in order of name.  Other columns are ignored.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names, matrix = _matrix(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for batch in slices(batches, "text"):
            found = [_judge(profiles, names, matrix, t) for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    kind = keys.schema["id"].dataType.simpleString()
    return keys.mapInArrow(run, f"id {kind}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
                    lang_col: str = "lang", languages: Collection[str] | None = None,
                    least_score: float = 0.0) -> DataFrame:
    """``docs`` without texts of other than the wanted ``languages`` (by default any).

    A text's language is the predicted one, with at least ``least_score``; it fills a null in
    the column ``lang_col``, if there is one.  Texts without a letter have no language and go.
    Without prototypes nothing can be told about the others, so all of them stay.
    """
    names, matrix = _matrix(prototypes)
    place = docs.columns.index(lang_col) if lang_col in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for batch in slices(batches, text_col):
            own = texts(batch.column(text_col))
            if not names:
                yield batch.filter(pa.array([bool(LETTER.search(t)) for t in own], pa.bool_()))
                continue
            found = [_judge(profiles, names, matrix, t) for t in own]
            if place is not None:
                told = pa.array([None if lang == UNDETERMINED else lang for lang, _ in found], pa.string())
                columns = batch.columns
                columns[place] = pc.coalesce(columns[place], told.cast(columns[place].type))
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch.filter(pa.array(
                [lang != UNDETERMINED and score >= least_score and (languages is None or lang in languages)
                 for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _matrix(prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    names = sorted(prototypes)
    return names, np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)


def is_held_out(id_col: Column) -> Column:
    """Marks a third of all ids, by their checksum, for measuring accuracy."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 3 == 1, F.lit(False))
