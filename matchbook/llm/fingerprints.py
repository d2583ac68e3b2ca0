"""Document fingerprints that survive edits: I-Match with several random lexicons.

Terms that occur in very many documents say little about one of them, and the rarest are
often mistakes, so only terms within a band of inverse document frequency are kept.  The
lexicon of these terms is divided at random in several ways.  For each part, a document's
distinct terms in it are sorted and hashed together.  An edit changes the hashes of the
parts its terms belong to and leaves the others alone.

Small parts suit long documents and large ones short documents, so the lexicon is divided
at several levels.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of the lexicon at each level, of which the first ``HASHES`` are hashed.
LEVELS = (16, 64, 256, 1024)
HASHES = 16
#: Hexadecimal digits of a hash; zeros stand for a part without terms.
DIGITS = 4
#: A level says little about two documents if they have terms in fewer parts.
LEAST_PARTS = 4
#: Places of the lexicon, which bounds its size: one term fits in each.
SLOTS = 1 << 17


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def terms(text: Column) -> Column:
    """Hashes of a text's distinct words and numbers, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def learn_lexicon(docs: DataFrame, text_col: str = "text", least_idf: float = 2.3,
                  most_idf: float = 6.9) -> Column:
    """The terms whose inverse document frequency, ``ln(documents / with the term)``, is in the band.

    Frequencies cover all documents.  Of the terms with one place in the lexicon, that
    with the least hash is taken, so the lexicon takes ``SLOTS`` numbers at most.
    """
    found = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    kept = found.where(idf.between(least_idf, most_idf)).groupBy(_slot(F.col("term")).alias("slot")) \
        .agg(F.min("term").alias("term"))
    places = ["0"] * SLOTS
    for row in kept.collect():
        places[row.slot] = str(row.term)
    return F.split(F.lit(",".join(places)), ",").cast("array<long>")


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS)).cast("int")


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The text's hashes for all parts of all levels, as one string of hexadecimal digits.

    Equal texts have equal fingerprints.  A text without a term of the lexicon keeps all
    its terms; a null text or one without terms has only zeros.
    """
    known = lambda found: F.filter(found, lambda t: F.get(lexicon, _slot(t)) == t)
    kept = _with(terms(text), lambda found: _with(
        known(found), lambda some: F.array_sort(F.when(F.size(some) > 0, some).otherwise(found))))
    return _with(kept, lambda found: F.concat(*[_level(found, i, parts) for i, parts in enumerate(LEVELS)]))


def _level(found: Column, level: int, parts: int) -> Column:
    part = lambda t: F.pmod(F.shiftright(t, 12 * level + 4), F.lit(parts))
    digits = lambda some: F.when(F.size(some) == 0, "0" * DIGITS).otherwise(F.lpad(
        F.lower(F.hex(F.pmod(F.xxhash64(some), F.lit(16**DIGITS - 1)) + 1)), DIGITS, "0"))
    return _with(F.filter(found, lambda t: part(t) < HASHES), lambda some: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES - 1)),
        lambda i: digits(F.filter(some, lambda t: part(t) == i))), ""))


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints agree, from 0 to 1; equal ones have 1.

    At each level it is the share of equal hashes among the parts in which either document
    has terms, which estimates the share of common terms if the parts are small.  The level
    with the largest share counts.
    """
    def level(number: int) -> Column:
        at = lambda fp, i: F.substring(fp, (i + number * HASHES) * DIGITS + 1, F.lit(DIGITS))
        filled = F.filter(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: F.greatest(
            at(left, i), at(right, i)) > "0" * DIGITS)
        return _with(filled, lambda some: F.size(F.filter(some, lambda i: at(left, i) == at(right, i)))
                     / F.greatest(F.size(some), F.lit(LEAST_PARTS)))

    return F.when(left == right, 1.0).otherwise(F.greatest(*map(level, range(len(LEVELS)))))
