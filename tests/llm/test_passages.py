"""Repeated passages against a plain search for equal runs of lines."""

from __future__ import annotations

import random

from matchbook.llm.passages import drop_repeated_passages


def plain(docs, more_than=50):
    """Lines of each document that no run equal to earlier text covers."""
    lines = {i: (t or "").split("\n") for i, t in docs}
    order = [(i, p) for i in sorted(lines) for p in range(len(lines[i]))]
    left = {}
    for i in lines:
        gone = set()
        for j, q in order:
            for p in range(len(lines[i])):
                if (j, q) >= (i, p):
                    continue
                n = 0
                while p + n < len(lines[i]) and q + n < len(lines[j]) \
                        and lines[i][p + n] == lines[j][q + n]:
                    n += 1
                if sum(len(x.split()) for x in lines[i][p:p + n]) > more_than:
                    gone |= set(range(p, p + n))
        left[i] = "\n".join(x for p, x in enumerate(lines[i]) if p not in gone)
    return left


def made_up_docs():
    """Invented lines of one to 60 words; documents share runs of them."""
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice("ab cd ef gh é".split()) for _ in range(rng.choice([1, 5, 20, 60])))
    shared = [[line() for _ in range(rng.randrange(1, 6))] for _ in range(8)]
    docs = []
    for i in range(40):
        parts = [[line() for _ in range(rng.randrange(3))], rng.choice(shared),
                 [line() for _ in range(rng.randrange(3))], rng.choice(shared)]
        docs.append((i, "\n".join(x for part in parts for x in part)))
    return docs


def test_equals_plain_search(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "m", [1]) for i, t in docs],
                               "doc_id long, text string, mark string, runs array<int>")
    got = drop_repeated_passages(df)
    assert got.columns == [*df.columns, "n_removed"]
    want = plain(docs)
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == want and len(rows) == len(docs)
    assert sum(r.n_removed for r in rows) > 50
    assert all((r.n_removed > 0) == (want[r.doc_id] != dict(docs)[r.doc_id]) for r in rows)


def test_odd_rows(spark):
    long, short = "word " * 51, "word " * 50
    rows = [(1, long), (2, long), (2, long), (3, short), (4, short), (5, None), (6, ""), (7, "\n\n"),
            (None, long), (8, "\n".join([long] * 3000)), (9, "x\n" + long + "\ny")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in drop_repeated_passages(df).collect()
                 if r.text is not None)
    assert got == [(0, long, 0), (1, "", 1), (2, "", 1), (2, "", 1), (3, short, 0), (4, short, 0),
                   (6, "", 0), (7, "\n\n", 0), (8, "", 3000), (9, "x\ny", 1)]
    assert drop_repeated_passages(df.limit(0)).collect() == []
