"""Fingerprints: equal for equal texts, alike after edits, different for other texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from matchbook.llm import fingerprints
from matchbook.llm.fingerprints import DIGITS, HASHES, LEVELS, fingerprint, learn_lexicon, likeness


def test_edits_keep_most_hashes(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(30000)]
    texts = {i: rng.choices(words, k=rng.choice((30, 200, 2000))) for i in range(300)}
    rows = [(i, " ".join(t), " ".join(t[:-len(t) // 10] + rng.choices(words, k=len(t) // 10)),
             " ".join(texts[(i + 1) % 300])) for i, t in texts.items()]
    df = spark.createDataFrame(rows, "id int, text string, edited string, other string")
    lexicon = learn_lexicon(df)
    own, edited, other = (fingerprint(F.col(c), lexicon) for c in ("text", "edited", "other"))
    got = df.select(own.alias("own"), likeness(own, edited).alias("edited"), likeness(own, other).alias("other"),
                    fingerprint(F.concat(F.lit("- "), F.upper("text")), lexicon).alias("upper")).collect()
    assert all(len(r.own) == len(LEVELS) * HASHES * DIGITS and r.own == r.upper for r in got)
    assert all(0 <= r.other <= 1 and 0 < r.edited <= 1 for r in got)
    mean = lambda c: sum(r[c] for r in got) / len(got)
    assert mean("edited") > 0.7 and mean("other") < 0.2
    assert sum(r.edited > r.other for r in got) > 290


def test_hashes_by_hand(spark):
    """Each hash covers the sorted distinct terms of one part of the lexicon, and no others."""
    df = spark.createDataFrame([("common " + w,) for w in "red green blue red".split()] + [("common",)] * 8, "text string")
    lexicon = learn_lexicon(df, least_idf=1.0)
    found = df.select("text", fingerprints.terms(F.col("text")).alias("terms"),
                      fingerprint(F.col("text"), lexicon).alias("fp")).distinct().collect()
    common = next(r.terms[0] for r in found if r.text == "common")
    for r in found:
        kept = [t for t in r.terms if t != common] or r.terms  # "common" is outside the band
        filled = {i for i in range(0, len(r.fp), DIGITS) if r.fp[i:i + DIGITS] != "0" * DIGITS}
        part = lambda t, level: (t >> 12 * level + 4) % LEVELS[level]
        assert filled == {(level * HASHES + part(t, level)) * DIGITS for level in range(len(LEVELS))
                          for t in kept if part(t, level) < HASHES}


def test_texts_without_terms(spark):
    df = spark.createDataFrame([(None,), ("",), ("%% --",), ("one",)], "text string")
    for docs in (df, df.where(F.lit(False))):
        own = fingerprint(F.col("text"), learn_lexicon(docs))
        got = df.select("text", own.alias("fp"), likeness(own, own).alias("same"),
                        likeness(own, F.lit("0" * len(LEVELS) * HASHES * DIGITS)).alias("none")).collect()
        assert all(r.same == 1 for r in got)
        assert [set(r.fp) == {"0"} for r in got] == [True, True, True, False]
        assert [r.none for r in got] == [1, 1, 1, 0]
