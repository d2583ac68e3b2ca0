"""Near-duplicate groups against fingerprints compared pair by pair."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from matchbook.llm.simhash import drop_near_duplicates, near_duplicates, near_links, segment_matches

SCHEMA = "doc_id long, text string, fp string, entry int"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def made_up_rows():
    """Invented texts: copies, texts with one word changed, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    base = [" ".join(word() for _ in range(400)) for _ in range(4)]
    rows = [(i, base[i % 4]) for i in range(12)]
    for i in range(12, 40):
        words = base[i % 4].split()
        words[rng.randrange(400)] = "changed"
        rows.append((i, "\n".join(words)))
    return rows + [(50, None), (51, ""), (52, " \t"), (53, "One"), (54, "one"), (55, "a b"),
                   (56, "x " * 70000), (57, "\xa0 \x1c")]


def test_groups_equal_pairwise_comparison(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    want = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(want)
    got = near_duplicates(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (want[i], groups[i]) for i in want}
    assert {groups[i] for i in range(12)} == {0, 1, 2, 3}
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("crowd", [0, 5, 1000])
def test_links_connect_all_values_within_two_bits(spark, crowd):
    rng = random.Random(8)
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):
            values.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}))
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_links(df, crowd).collect()]
    assert all((a ^ b).bit_count() in (1, 2) for a, b in links)
    group = {v: v for v in values}
    for _ in values:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups({v: v for v in values})


def test_matches_share_a_segment_within_one_bit_and_crowds_are_marked(spark):
    low = 5 << 20
    values = {low, low | 1 << 40, low | 0xFF << 50, low | 1 << 3, 9 << 33}
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    rows = segment_matches(df, 100).collect()
    got = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in rows}
    halves = lambda v: (v >> 32, v & 0xFFFFFFFF)
    assert got == {frozenset((a, b)) for a in values for b in values if a != b and any(
        (x ^ y).bit_count() <= 1 for x, y in zip(halves(a), halves(b)))}
    assert any((max(p) ^ min(p)).bit_count() > 2 for p in got)  # for the distance to reject
    crowded = {r.a % (1 << 64) for r in segment_matches(df, 2).collect() if r.b is None}
    assert crowded == {low, low | 1 << 40, low | 0xFF << 50, low | 1 << 3}


def test_lookups_are_not_sent_through_the_driver(spark):
    """Each fingerprint has dozens of lookups, so a table that looks small may not be."""
    links = near_links(spark.range(2000).select(F.xxhash64("id").alias("fp")).distinct())
    matches = segment_matches(spark.range(2000).select(F.xxhash64("id").alias("fp")))
    for found in (links, matches):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_missing_ids_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame(
        [(7, "same text here", "", 0), (7, "same text here", "", 0), (None, "same text here", "", 0),
         (None, "other words entirely", None, None)], SCHEMA)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(df).collect()) == [
        (-1, -1), (-1, 7), (7, 7), (7, 7)]
    assert sorted(r.doc_id or -1 for r in drop_near_duplicates(df).collect()) == [-1, -1, 7]
    assert near_duplicates(df.limit(0)).collect() == []
    assert drop_near_duplicates(df.limit(0)).collect() == []
