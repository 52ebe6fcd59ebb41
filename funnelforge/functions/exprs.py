"""Column expressions shared by every operator.

All helpers return plain ``pyspark.sql.Column`` objects built from Spark's
own functions, so they stay inside whole-stage code generation and never
call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a funnel or experiment flag, compared lower-cased.
TRUE_SPELLINGS = ("true", "t", "1", "yes")
FALSE_SPELLINGS = ("false", "f", "0", "no")

# A step date is a real day written YYYY-MM-DD or YYYY/MM/DD.
DATE_TEXT_PATTERN = r"^\d{4}([-/])\d{2}\1\d{2}$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the scaled double.

    ``round(x, d)`` on a double rounds its shortest decimal text, which
    differs from rounding the scaled binary value on boundary cases such as
    100 * 23 / 4000.  Scaling first and rounding to an integer gives the
    conventional result.
    """
    scale = float(10**digits)
    return F.round(col_of(c) * F.lit(scale), 0) / F.lit(scale)


def rnd_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the scaled double (banker's rounding)."""
    scale = float(10**digits)
    return F.bround(col_of(c) * F.lit(scale), 0) / F.lit(scale)


def pct(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """100 * numerator / denominator, rounded; NULL on a zero or NULL denominator."""
    return rnd(F.try_divide(F.lit(100.0) * col_of(numerator), col_of(denominator)), digits)


def pct_even(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """As :func:`pct`, but rounding half to even."""
    return rnd_even(F.try_divide(F.lit(100.0) * col_of(numerator), col_of(denominator)), digits)


def parse_flag(c: str | Column) -> Column:
    """Text flag to boolean: known spellings in any case; anything else is NULL."""
    low = F.lower(col_of(c))
    return (
        F.when(low.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(low.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def is_valid_flag_text(c: str | Column) -> Column:
    return F.lower(col_of(c)).isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS)


def parse_date(c: str | Column) -> Column:
    """Text date to DATE: YYYY-MM-DD or YYYY/MM/DD naming a real day, else NULL."""
    text = col_of(c)
    return F.when(
        text.rlike(DATE_TEXT_PATTERN), F.translate(text, "/", "-").try_cast("date")
    ).otherwise(F.lit(None).cast("date"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(col_of(later), col_of(earlier)).cast("bigint")


def count_true(c: str | Column) -> Column:
    """Number of true values; NULL when every value is NULL (SQL SUM semantics)."""
    return F.sum(col_of(c).cast("int")).cast("bigint")


def count_true_or_zero(c: str | Column) -> Column:
    """Number of true values; 0 when every value is NULL."""
    return F.count_if(col_of(c)).cast("bigint")


def salted_hash(salt: str, key: str | Column) -> Column:
    """First 8 hex digits of md5(salt + ':' + key) as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col_of(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour, independent of the session time zone."""
    hours = F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact seconds (fractional) from ``earlier`` to ``later``."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def trimmed_or_null(c: str | Column) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    t = F.trim(col_of(c), F.lit(" \t\n\x0b\x0c\r\u00a0"))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)
