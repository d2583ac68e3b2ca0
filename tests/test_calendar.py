"""The calendar dimension against Python's datetime, day by day."""

from __future__ import annotations

import datetime as dt

import pytest

from matchbook.plans.calendar import CALENDAR_COLUMNS, calendar_dimension


def _shift(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def expected_row(d: dt.date, as_of: dt.date) -> tuple:
    q = (d.month - 1) // 3 + 1
    q_start = dt.date(d.year, 3 * (q - 1) + 1, 1)
    next_month = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    week_start = d - dt.timedelta(days=d.weekday())
    flags = []
    for n in (0, 1, 2):
        a = _shift(as_of, -n)
        upto = d <= a and d.year == a.year
        aq = (a.month - 1) // 3 + 1
        if n:
            flags.append(a)
        flags += [upto and d.month == a.month, upto and q == aq, upto]
    return (d, d.year, d.timetuple().tm_yday, dt.date(d.year, 1, 1), q, f"{d.year}-q{q}",
            (d - q_start).days + 1, q_start, d.strftime("%b"), d.month, d.day, d.replace(day=1),
            next_month - dt.timedelta(days=1), week_start, d.isoweekday(),
            week_start + dt.timedelta(days=6), d.strftime("%a"), *flags)


@pytest.mark.parametrize("as_of", [dt.date(2026, 10, 1), dt.date(2024, 2, 29)])
def test_calendar_matches_python(spark, as_of):
    cal = calendar_dimension(spark, as_of)
    assert cal.columns == CALENDAR_COLUMNS
    rows = cal.orderBy("calendar_date").collect()
    end = _shift(as_of, 5)
    assert rows[0].calendar_date == dt.date(1900, 1, 1)
    assert rows[-1].calendar_date == end - dt.timedelta(days=1)
    assert len(rows) == (end - dt.date(1900, 1, 1)).days
    for r in rows:
        assert tuple(r) == expected_row(r.calendar_date, as_of)


def test_calendar_types(spark):
    types = dict(calendar_dimension(spark, dt.date(2024, 3, 15)).dtypes)
    assert types["year_actual"] == "bigint" and types["day_of_week"] == "bigint"
    assert types["first_day_of_week"] == "date" and types["today_last_year"] == "date"
    assert types["in_ytd_last_2_year"] == "boolean" and types["month_name"] == "string"


def test_hand_case_calendar_size(spark):
    cal = calendar_dimension(spark, dt.date(2024, 3, 15))
    assert cal.count() == 47190
    assert cal.agg({"calendar_date": "max"}).first()[0] == dt.date(2029, 3, 14)
