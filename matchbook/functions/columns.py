"""Column expressions shared by the staging, mart and report plans.

All helpers return Spark Columns built from built-in functions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key, so that keys of rows with
# NULL parts stay stable and distinct from an empty string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Money is summed as a decimal so that totals do not depend on the order in
# which partitions are added.  Amounts keep 14 decimals and 16 integer digits;
# rates keep 8 decimals.  A product then keeps 17 decimals.
MONEY_TYPE = "decimal(30,14)"
RATE_TYPE = "decimal(12,8)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by ``-``.

    A NULL part is written as :data:`NULL_KEY_PART`.  Column order matters.
    Timestamps print as ``yyyy-MM-dd HH:mm:ss[.fraction]`` with trailing zeros
    of the fraction removed, dates as ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def year_quarter_label(d: str | Column) -> Column:
    """``2024-q1``: the year, ``-q`` and the quarter of a date (lower-case q)."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-q"), F.quarter(d).cast("string"))


def exact_percent(part: str | Column, total: str | Column) -> Column:
    """``part * 100 / total`` as a double, unrounded; NULL when total is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def rounded_percent(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` rounded to 2 decimals, half away from zero.

    Works on whole counts with integer arithmetic, so a ratio such as 1.005 %
    rounds up exactly as written instead of by its nearest double.  NULL when
    ``total`` is 0 or NULL.
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    num = F.abs(p) * F.lit(20000) + F.abs(t)
    den = F.abs(t) * F.lit(2)
    hundredths = (num - F.pmod(num, den)) / den
    sign = F.when((p < 0) != (t < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(t != 0, sign * hundredths / F.lit(100.0))


def money(amount: str | Column) -> Column:
    """An amount as a wide decimal for exact sums."""
    return _col(amount).cast(MONEY_TYPE)


def rate_decimal(rate: str | Column) -> Column:
    return _col(rate).cast(RATE_TYPE)


def round_money(total: str | Column, scale: int = 2) -> Column:
    """Round a decimal total half away from zero and return it as a double."""
    return F.round(_col(total), scale).cast("double")


def convert_currency(amount: str | Column, currency: str | Column, rate: str | Column,
                     base: str = "EUR", missing: float = 0.0) -> Column:
    """Amount in ``base`` currency as an exact decimal.

    An amount already in ``base`` (exact text) is kept; otherwise it is
    multiplied by ``rate``; with no rate it counts as ``missing`` (0 by
    default), which covers unknown currencies, missing dates and days with no
    quote.  A NULL amount stays NULL wherever it would be used.
    """
    amount_dec = money(amount)
    return (
        F.when(_col(currency) == F.lit(base), amount_dec)
        .when(_col(rate).isNotNull(), amount_dec * rate_decimal(rate))
        .otherwise(F.lit(missing).cast(MONEY_TYPE))
    )


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp's wall-clock value.

    Built from the date and the time-of-day parts, so it does not depend on the
    session time zone; converting through a zoned timestamp would shift or
    reorder wall-clock times that fall into a daylight-saving gap.
    """
    c = _col(ts)
    day_us = F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
    clock_us = (F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60) * F.lit(1_000_000)
    sec_us = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return day_us + clock_us + sec_us


def from_epoch_micros(micros: str | Column) -> Column:
    """The zoneless timestamp whose :func:`epoch_micros` is ``micros``."""
    seconds = _col(micros).cast("decimal(24,6)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a Python datetime, independent of time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
