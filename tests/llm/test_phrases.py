"""Phrase and proximity search against plain loops over words."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from matchbook.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items, near=26):
    own, hit, found, close = words(doc), set(), set(), set()
    for name, text in items:
        w = words(text)
        size = min(13, len(w))
        if name is None or not w:
            continue
        for i in range(len(w) - size + 1):
            window = w[i:i + size]
            for at in range(len(own) - size + 1):
                if own[at:at + size] == window:
                    hit |= set(range(at, at + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def made_up_rows():
    """Invented items, and documents that quote them whole, in part or shuffled."""
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "été", "a1", "Zebra", "über", "x", "lamp", "river"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 13, 14, 40])))) for i in range(12)]
    items += [(12, "!!"), (13, None), (None, "the of"), (3, "unique spelling"), (14, "Solo")]
    docs = []
    for i in range(80):
        body = [word() for _ in range(rng.randrange(0, 60))]
        quote = (rng.choice(items)[1] or "").split()
        at = rng.randrange(len(body) + 1)
        docs.append((i, ", ".join(body[:at] + quote[rng.randrange(2):] + body[at:])))
    return docs + [(90, None), (91, ""), (92, "SOLO"), (93, "solo\x7fsolo"), (93, "unique spelling"),
                   (None, "solo"), (94, "lamp " * 40000 + "solo")], items


def test_matches_equal_a_plain_search(spark, monkeypatch):
    docs, items = made_up_rows()
    df = spark.createDataFrame([(i, t, "a", 1) for i, t in docs],
                               "doc_id long, text string, items string, place int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(i), *plain(t, items)) for i, t in docs if i != 94)
    for block_bytes in (phrases.BLOCK_BYTES, 300):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
        got = phrases.contamination(df, tests).collect()
        assert len(got) == len(docs)
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got
                      if r.doc_id != 94) == want
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)
        assert all(set(r["items"]) <= set(r.near_items) for r in got)
        assert next((r.n_words, r.n_hit, r["items"], r.contaminated) for r in got if r.doc_id == 94) \
            == (40001, 1, ["14"], False)
    kept = phrases.drop_contaminated(df, tests)
    assert kept.columns == df.columns and kept.where("doc_id = 94 or doc_id is null").count() == 2


def test_proximity_ignores_order(spark):
    df = spark.createDataFrame([(1, "red x green x blue"), (2, "red " + "x " * 40 + "green blue"),
                                (3, "red green")], "doc_id long, text string")
    tests = spark.createDataFrame([("colours", "Blue, green, red")], "item_id string, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in phrases.contamination(df, tests).collect()}
    assert got == {1: ([], ["colours"]), 2: ([], []), 3: ([], [])}


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    assert phrases.contamination(df.limit(0), tests).collect() == []
    assert [r.n_hit for r in phrases.contamination(df, tests.limit(0)).collect()] == [0]


def test_repeated_words_take_bounded_memory():
    """Two million equal words, against an item of a hundred of them."""
    text, many = "lamp " * 2_000_000, 2_000_000
    word, _ = phrases.terms(pa.array([text]))
    row = {"segment": "s", "ids": [1], "sizes": [many], "terms": word[:1].tobytes(),
           "counts": np.array([many], "<u4").tobytes(), "positions": np.arange(many, dtype="<u4").tobytes()}
    windows = phrases.Windows(["a", "b"], ["lamp " * 100, "lamp " * 13], 13)
    assert len(windows.start) == 1
    tracemalloc.start()
    got = phrases._matches(row, windows, None, pa.field("ids", pa.list_(pa.int64()))).to_pylist()[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got["items"] == ["a", "b"] and len(got["hits"]) == many and peak < 500e6
