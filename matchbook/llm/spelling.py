"""Groups of spelling variants: rare words that are one letter away from a frequent one.

One edit changes one place of a word.  Of two disjoint chunks of the word it therefore
leaves one whole; in the other it leaves one of two smaller chunks whole, and so on, until
the edit lies in a piece of a few letters.  Everything outside that piece is a signature
that both words share.  The shorter word contributes the signatures of its own chunks, the
longer one the grams that stand where these chunks would be, shifted by one behind the
piece if it has a letter more.  A join finds words with a common signature, and their edit
distance is verified.  A signature leaves few letters open, so few words share one
whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2, log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts
from matchbook.session import Workspace, stored

LETTERS = "[a-zÀ-ÿ]+"
#: Different words a task counts before it passes their counts on.
COUNTED = 300_000
#: Letters that a signature leaves open, and the most signatures a very long word has.
PIECE, MOST_PIECES = 3, 16


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``(word, n)`` of all texts: maximal runs of letters, with A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen = re.compile(pattern), Counter()
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in slices(batches, "text"):
            for text in texts(batch.column("text")):
                seen.update(letters.findall(text.encode().lower().decode()))  # bytes: A to Z only
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(word: Column, size: Column, extra: int) -> Column:
    """What stands before and behind each piece of a word of ``size`` letters.

    With ``extra``, the piece of ``word`` is one letter longer and the rest is shifted.
    """
    halvings = F.ceil(F.greatest(F.log2(size / PIECE), F.lit(0.0)))
    pieces = F.least(F.pow(F.lit(2), halvings), F.lit(MOST_PIECES)).cast("int")
    edge = lambda i: F.floor(i * size / pieces).cast("int")
    return F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.xxhash64(
        size, i, F.substring(word, F.lit(1), edge(i)),
        F.substring(word, edge(i + 1) + 1 + extra, size)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of ``words`` at an edit distance of exactly one.

    ``words`` has different values of ``word`` and their counts ``n``.  Each pair is given
    both ways.
    """
    size = F.char_length("word")
    chunks = words.select(F.explode(_signatures(F.col("word"), size, 0)).alias("signature"),
                          F.col("word").alias("short"), F.col("n").alias("short_n"))
    grams = words.select(F.explode(F.concat(
        _signatures(F.col("word"), size, 0), _signatures(F.col("word"), size - 1, 1))).alias("signature"),
        F.col("word").alias("long"), F.col("n").alias("long_n"))
    # Of two words of equal length each has the other's signature, so one order is enough.
    ordered = (F.char_length("short") < F.char_length("long")) | (F.col("short") < F.col("long"))
    pairs = chunks.join(grams, "signature").where(ordered & (F.levenshtein("short", "long", 1) == 1))
    both = F.explode(F.array(
        F.struct(F.col("short").alias("word"), F.col("long").alias("near"), F.col("long_n").alias("near_n")),
        F.struct(F.col("long").alias("word"), F.col("short").alias("near"), F.col("short_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def group_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7,
                   least_count: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts with the more frequent spelling that each probably stands for.

    One row per word of at least ``least_letters`` letters and ``least_count`` occurrences:
    ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.  ``n_near`` counts the words
    one edit away.  ``form`` is the most frequent of them (ties: the first in code-point
    order) if it occurs at least ``times`` as often, which must be more than once, else null.
    ``root`` is reached by following forms to the last; a word without form is its own.
    Null and empty texts have no words; repeated rows count again; other columns are ignored.
    """
    with Workspace(docs.sparkSession) as work:
        words = work.stored(count_words(docs, text_col).where(
            (F.col("n") >= least_count) & (F.char_length("word") >= least_letters)), "words")
        best = near_words(words).groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best"))
        rows = words.join(best, "word", "left").withColumn("form_n", -F.col("best.order"))
        taken = F.col("form_n") >= times * F.col("n")
        rows = work.stored(rows.select(
            "word", F.when(taken, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("form_n")).alias("form_n")), "forms")

        # Counts grow with every link, which bounds the links of a chain; each step doubles their reach.
        most = words.agg(F.max("n")).first()[0] or 1
        roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
        for _ in range(ceil(log2(max(1.0, log10(most) / log10(times)) + 1))):
            roots = work.stored(roots, "roots")
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        return stored(rows.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "variants")
