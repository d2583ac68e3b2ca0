"""Property tests of the newest-row and interval operators against Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchbook.operators.relational import latest_per_key
from matchbook.operators.temporal import expand_intervals

KEYS = st.sampled_from(["a", "b", None])
TIMES = st.sampled_from([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1),
                         dt.datetime(2024, 3, 31, 2, 30), dt.datetime(1969, 12, 31, 23, 59)])
TAGS = st.sampled_from([None, "", "A", "a", "b", "Ä"])
ROWS = st.lists(st.tuples(KEYS, TIMES, TAGS, st.integers(-3, 3)), min_size=1, max_size=12)


def _python_first(rows):
    """Greatest time (NULL oldest), then tag ascending with NULL last, then the rest ascending."""
    def key(r):
        _k, ts, tag, n = r
        micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) if ts else 0
        return (ts is None, -micros,
                tag is None, (tag or "").encode("utf-8"), n)
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return {k: sorted(v, key=key)[0] for k, v in out.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_latest_per_key_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, tag string, n int")
    got = {r.k: tuple(r) for r in latest_per_key(
        df, ["k"], [("ts", "desc", "last"), ("tag", "asc", "last"), ("n", "asc", "last")]
    ).select("k", "ts", "tag", "n").collect()}
    assert got == _python_first(rows)


DAYS = st.integers(0, 20)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), DAYS), st.one_of(st.none(), DAYS)), min_size=1,
                max_size=8), DAYS, DAYS)
def test_expand_intervals_matches_range_join(spark, spans, lo, hi):
    base = dt.date(2024, 1, 1)
    rows = [(i, None if a is None else base + dt.timedelta(a),
             None if b is None else base + dt.timedelta(b)) for i, (a, b) in enumerate(spans)]
    df = spark.createDataFrame(rows, "i int, s date, e date")
    lower, upper = base + dt.timedelta(lo), base + dt.timedelta(hi)
    got = sorted((r.i, r.calendar_date) for r in
                 expand_intervals(df, "s", "e", lower, upper).collect())
    want = sorted((i, base + dt.timedelta(d)) for i, s, e in rows if s and e
                  for d in range(40)
                  if s <= base + dt.timedelta(d) < e and lower <= base + dt.timedelta(d) < upper)
    assert got == want
