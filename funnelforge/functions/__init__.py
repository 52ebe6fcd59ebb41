"""Reusable column expressions (parsing, rounding, hashing, UTC calendar)."""

from funnelforge.functions.exprs import (
    count_true,
    count_true_or_zero,
    days_between,
    parse_date,
    parse_flag,
    pct,
    pct_even,
    rnd,
    rnd_even,
    salted_hash,
    seconds_between,
    trimmed_or_null,
    utc_day,
    utc_hour_start,
)

__all__ = [
    "count_true",
    "count_true_or_zero",
    "days_between",
    "parse_date",
    "parse_flag",
    "pct",
    "pct_even",
    "rnd",
    "rnd_even",
    "salted_hash",
    "seconds_between",
    "trimmed_or_null",
    "utc_day",
    "utc_hour_start",
]
