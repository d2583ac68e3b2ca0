"""The calendar dimension: one row per day with its parts and to-date flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.functions.columns import year_quarter_label
from matchbook.functions.dates import (
    date_names,
    date_parts,
    date_spine,
    day_of_quarter,
    iso_weekday,
    period_ends,
    period_starts,
    period_to_date_flags,
    shift_years_value,
)

CALENDAR_START = dt.date(1900, 1, 1)
YEARS_AHEAD = 5

CALENDAR_COLUMNS = [
    "calendar_date", "year_actual", "day_of_year", "first_day_of_year",
    "quarter_actual", "year_quarter", "day_of_quarter", "first_day_of_quarter",
    "month_name", "month_actual", "day_of_month", "first_day_of_month", "last_day_of_month",
    "first_day_of_week", "day_of_week", "last_day_of_week", "day_name",
    "in_mtd_current_year", "in_qtd_current_year", "in_ytd_current_year",
    "today_last_year", "in_mtd_last_year", "in_qtd_last_year", "in_ytd_last_year",
    "today_last_2_year", "in_mtd_last_2_year", "in_qtd_last_2_year", "in_ytd_last_2_year",
]


def calendar_end(as_of: dt.date, years_ahead: int = YEARS_AHEAD) -> dt.date:
    """First day after the calendar: ``as_of`` shifted ``years_ahead`` years."""
    return shift_years_value(as_of, years_ahead)


def calendar_days(as_of: dt.date, start: dt.date = CALENDAR_START,
                  years_ahead: int = YEARS_AHEAD) -> int:
    """Number of rows of the calendar, a bound used to size lookups."""
    return max((calendar_end(as_of, years_ahead) - start).days, 0)


def calendar_dimension(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START,
                       years_ahead: int = YEARS_AHEAD) -> DataFrame:
    """Days from ``start`` up to ``as_of`` + ``years_ahead`` years (excluded), 28 columns.

    Every column is a per-row expression of the day, so the table is built
    without a shuffle; the day of the quarter is a date difference rather than
    a window.
    """
    spine = date_spine(spark, start, calendar_end(as_of, years_ahead))
    d = F.col("calendar_date")
    cols = {"calendar_date": d}
    cols.update(date_parts(d))
    cols.update(period_starts(d))
    cols.update(period_ends(d))
    cols.update(date_names(d))
    cols["year_quarter"] = year_quarter_label(d)
    cols["day_of_quarter"] = day_of_quarter(d)
    cols["day_of_week"] = iso_weekday(d)
    cols.update(period_to_date_flags(d, as_of))
    return spine.select(*[cols[name].alias(name) for name in CALENDAR_COLUMNS])
