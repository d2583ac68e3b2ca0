"""Column-level helpers: keys, rounding, money conversion and calendar parts."""

from matchbook.functions.columns import (
    NULL_KEY_PART,
    convert_currency,
    epoch_micros,
    exact_percent,
    money,
    ntz_literal,
    rate_decimal,
    round_money,
    rounded_percent,
    surrogate_key,
    year_quarter_label,
)
from matchbook.functions.dates import (
    date_names,
    date_parts,
    date_spine,
    iso_weekday,
    ordinal_in_period,
    period_ends,
    period_starts,
    period_to_date_flags,
    shift_years,
)

__all__ = [
    "NULL_KEY_PART",
    "convert_currency",
    "date_names",
    "date_parts",
    "date_spine",
    "epoch_micros",
    "exact_percent",
    "iso_weekday",
    "money",
    "ntz_literal",
    "ordinal_in_period",
    "period_ends",
    "period_starts",
    "period_to_date_flags",
    "rate_decimal",
    "round_money",
    "rounded_percent",
    "shift_years",
    "surrogate_key",
    "year_quarter_label",
]
