"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

Regular expressions propose spans.  Validators drop those that can't be right: card
numbers must pass the Luhn check, account numbers the remainder of 97, addresses and
phone numbers their ranges.  Words near a span raise or lower its score; kinds that
look like ordinary numbers are only reported if their context speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts


class Span(NamedTuple):
    """A found piece of personal data; ``start`` and ``end`` count code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check digits of international account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _valid_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _valid_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _valid_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _valid_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod97(account)


def _valid_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """How one kind of span is proposed, confirmed and weighed."""

    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern
    #: Spans that score less are dropped.
    least: float = 0.0


def _near(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})", re.IGNORECASE)


#: Patterns hold their runs (``++``), so a long run of digits is read once.
KINDS = {
    "email": Kind(re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), lambda t: True, 0.9,
                  _near("e-?mail|contact|write|correo|courriel")),
    "ip": Kind(re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _valid_ip, 0.6,
               _near("ip|address|host|server|adresse")),
    "card": Kind(re.compile(r"[0-9](?:[ -]?[0-9])++"), _valid_card, 0.7,
                 _near("card|visa|master|credit|karte|carte|tarjeta")),
    "phone": Kind(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _valid_phone, 0.7,
                  _near("phone|tel|call|mobile|fax|llam")),
    "iban": Kind(re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
                 _valid_account, 0.8, _near("iban|account|bank|konto|compte|cuenta")),
    "social": Kind(re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _valid_social, 0.4,
                   _near("ssn|social|security"), 0.5),
}
#: Characters of an international account number by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
#: Words that mark numbers as examples or identifiers of things.
DOUBT = _near("example|sample|test|dummy|version|isbn|order|serial")
CONTEXT_STEP = 0.2
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, at sign and dotted domain, found from the at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := KINDS["email"].pattern.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers, without words in capitals that follow them."""
    pattern, at = KINDS["iban"].pattern, 0
    while found := pattern.search(text, at):
        start, end = found.span()
        places = [i for i in range(start, end) if text[i] != " "]
        length = ACCOUNT_LENGTHS.get(text[start:start + 2], len(places))
        if length < len(places) and text[cut := places[length - 1] + 1] == " " and _valid_account(text[start:cut]):
            end = cut
        if _valid_account(text[start:end]):
            yield start, end
            at = end
        else:
            at = start + 1


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then in the order of ``KINDS``."""
    found = []
    for order, (name, kind) in enumerate(KINDS.items()):
        places = _emails(text) if name == "email" else _accounts(text) if name == "iban" \
            else (m.span() for m in kind.pattern.finditer(text))
        for start, end in places:
            if not kind.valid(text[start:end]):
                continue
            around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = kind.score + CONTEXT_STEP * bool(kind.context.search(around)) \
                - CONTEXT_STEP * bool(DOUBT.search(around))
            if score >= kind.least:
                found.append((start, order, Span(name, start, end, round(min(score, 1.0), 2))))
    return [span for _, _, span in sorted(found)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row of ``docs``: an array of kind, start, end and score.

    Null and empty texts have no spans.  Repeated rows and rows without an id keep a row
    each; other columns are ignored.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                      ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [[s._asdict() for s in find_spans(t)] for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, pa.list_(span))], ["id", "spans"])

    kind = keys.schema["id"].dataType.simpleString()
    return keys.mapInArrow(
        run, f"id {kind}, spans array<struct<kind: string, start: long, end: long, score: double>>") \
        .withColumnRenamed("id", id_col)
