"""Spelling variants: equal to a comparison of all pairs of words; odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from matchbook.llm.spelling import group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(texts: list[str | None], least_letters: int) -> set[tuple]:
    """The expected rows, by comparing every word with every other."""
    lower = lambda t: "".join(c.lower() if c <= "Z" else c for c in t or "")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= 2}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 10 * n[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(150)]
    words += ["reconciliation" * 3, "reconciliation" * 3 + "s", "reconcilation" + "reconciliation" * 2]
    texts = [" ".join(rng.choices(words[:k], k=60)) for k in (3, 20, 153) for _ in range(25)]
    texts += ["kettle " * 2000 + "ketle " * 200 + "ketl " * 2 + "KETTLE Éclairs éclairs Éclairs éclairs", None, "", "12 %"]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    for least in (4, 7):
        got = group_variants(df, least_letters=least).collect()
        assert {tuple(r) for r in got} == all_pairs(texts, least) and len(got) == len(set(got))
    chain = {r.word: r.root for r in group_variants(df, least_letters=4).collect()}
    assert chain["ketl"] == chain["ketle"] == "kettle"


def test_no_rows(spark):
    df = spark.createDataFrame([("one word",)], "text string")
    assert group_variants(df.where(F.lit(False))).collect() == []
    assert group_variants(df).collect() == []
