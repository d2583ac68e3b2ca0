"""Personal data: plain patterns give the same base spans; checksums and context decide."""

from __future__ import annotations

import random
import re

from matchbook.llm.personal import BASE_KINDS, find_personal_data, find_spans, passes_luhn

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    digits = lambda t: "".join(c for c in t if c in "0123456789")
    valid = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 14 <= len(digits(t)) <= 19 and passes_luhn(digits(t)),
        "phone": lambda t: 10 <= len(digits(t)) <= 15}
    return sorted((m.start(), BASE_KINDS.index(k), m.end()) for k, p in PLAIN.items()
                  for m in re.finditer(p, text) if valid[k](m[0]))


def base(text):
    return [(s.start, BASE_KINDS.index(s.kind), s.end) for s in find_spans(text)
            if s.kind in BASE_KINDS]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(1)  # random texts made of the characters that matter
    for letters in ("a1.@- ", "12.3", "0 -4", "+1( )-.5", "a@b.c+1é"):
        for _ in range(4000):
            text = "".join(rng.choices(letters, k=rng.randrange(40)))
            assert base(text) == plain_spans(text), text


def test_checksums_and_context():
    # Made-up numbers in the published example formats.
    kinds = lambda t: [(s.kind, s.score) for s in find_spans(t)]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert kinds("pay 4111 1111 1111 1111") == [("card", 0.7)]
    assert kinds("my card 4111 1111 1111 1111") == [("card", 0.9)]
    assert kinds("test 4111111111111111") == [("card", 0.5)]
    assert kinds("4111 1111 1111 1112") == []
    assert ("iban", 1.0) in kinds("IBAN GB82 WEST 1234 5698 7654 32")
    assert kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("SSN 219-09-9999") == [("social", 0.6)]
    assert kinds("part 219-09-9999") == []


def test_account_numbers_before_words_in_capitals():
    # Account numbers in the published example formats.
    belgian, spanish = "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"
    found = lambda t: [t[s.start:s.end] for s in find_spans(t) if s.kind == "iban"]
    for after in ("", ".", " EUR", " BIC", " CALL NOW", " Euro"):
        assert found(belgian + after) == [belgian] and found(spanish + after) == [spanish]
    assert found(f"{belgian} {spanish} EUR") == [belgian, spanish]
    assert found("BE69 5390 0754 7034 EUR") == []


def test_odd_rows(spark):
    rows = [(1, "é👍 a@b.c", 0), (2, None, 0), (3, "", 0), (3, "", 0), (None, "a@b.c", 0),
            (4, "1" * 300000 + " a" * 100000 + "@", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans])
                 for r in find_personal_data(df).collect())
    assert got == [(0, [("email", 0, 5)]), (1, [("email", 3, 8)]), (2, []), (3, []), (3, []), (4, [])]
    assert find_personal_data(df.limit(0)).collect() == []
