"""Calendar helpers: a day spine and the parts and flags of a date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def shift_years_value(d: dt.date, years: int) -> dt.date:
    """Python twin of :func:`shift_years` for parameters (29 February -> 28th)."""
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` (included) to ``end`` (excluded).

    Built from ``spark.range`` so each task generates its own slice of days;
    nothing is collected or parallelised from the driver.
    """
    start_d, end_d = _as_date(start), _as_date(end)
    days = max((end_d - start_d).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(name)
    )


def shift_years(d: str | Column, years: int) -> Column:
    """Date ``years`` years later (negative: earlier); 29 February becomes the 28th."""
    return F.add_months(_col(d), 12 * years)


def date_parts(d: str | Column) -> dict[str, Column]:
    """Year, day of year, quarter, month and day of month as bigint columns."""
    d = _col(d)
    return {
        "year_actual": F.year(d).cast("long"),
        "day_of_year": F.dayofyear(d).cast("long"),
        "quarter_actual": F.quarter(d).cast("long"),
        "month_actual": F.month(d).cast("long"),
        "day_of_month": F.dayofmonth(d).cast("long"),
    }


def period_starts(d: str | Column) -> dict[str, Column]:
    """First day of the year, quarter, month and ISO week (Monday), as dates."""
    d = _col(d)
    return {
        "first_day_of_year": F.trunc(d, "year"),
        "first_day_of_quarter": F.trunc(d, "quarter"),
        "first_day_of_month": F.trunc(d, "month"),
        "first_day_of_week": F.trunc(d, "week"),
    }


def period_ends(d: str | Column) -> dict[str, Column]:
    """Last day of the month and of the ISO week (Sunday)."""
    d = _col(d)
    return {
        "last_day_of_month": F.last_day(d),
        "last_day_of_week": F.date_add(F.trunc(d, "week"), 6),
    }


def date_names(d: str | Column) -> dict[str, Column]:
    """Abbreviated English month and weekday names: ``Jan``, ``Mon``."""
    d = _col(d)
    return {"month_name": F.date_format(d, "MMM"), "day_name": F.date_format(d, "EEE")}


def iso_weekday(d: str | Column) -> Column:
    """ISO day of week: Monday is 1, Sunday is 7."""
    return (F.weekday(_col(d)) + 1).cast("long")


def ordinal_in_period(d: str | Column, period: str) -> Column:
    """1-based position of the day within its period (``week``, ``month``, ``quarter``, ``year``).

    A date difference from the period's first day, so it needs no window and
    no shuffle, and gives the same answer on any subset of days.
    """
    d = _col(d)
    return (F.datediff(d, F.trunc(d, period)) + 1).cast("long")


def day_of_quarter(d: str | Column) -> Column:
    """1-based position of the day within its quarter."""
    return ordinal_in_period(d, "quarter")


YEARS_BACK_SUFFIX = {0: "current_year", 1: "last_year", 2: "last_2_year"}


def period_to_date_flags(d: str | Column, as_of: str | dt.date,
                         years_back: tuple[int, ...] = (0, 1, 2)) -> dict[str, Column]:
    """Month-, quarter- and year-to-date flags against ``as_of`` shifted back n years.

    A day is year-to-date when it falls on or before the anchor in the anchor's
    year; quarter- and month-to-date also need the anchor's quarter or month.
    Flags are never NULL.
    """
    d = _col(d)
    out: dict[str, Column] = {}
    for n in years_back:
        anchor = F.lit(shift_years_value(_as_date(as_of), -n))
        suffix = YEARS_BACK_SUFFIX.get(n, f"last_{n}_year")
        if n:
            out[f"today_{suffix}"] = anchor
        upto = (d <= anchor) & (F.year(d) == F.year(anchor))
        out[f"in_mtd_{suffix}"] = F.coalesce(upto & (F.month(d) == F.month(anchor)), F.lit(False))
        out[f"in_qtd_{suffix}"] = F.coalesce(upto & (F.quarter(d) == F.quarter(anchor)), F.lit(False))
        out[f"in_ytd_{suffix}"] = F.coalesce(upto, F.lit(False))
    return out
