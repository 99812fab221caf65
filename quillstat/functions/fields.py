"""Column expressions for delimited fields, numbers, times and report rows."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# '\z' is the absolute end of input. '$' would also match before a final
# line terminator, so "123\r" would pass as digits.
DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

MS_PER_HOUR = 3_600_000
# Largest epoch milliseconds a Spark timestamp (microseconds in a BIGINT) can hold.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775
# The last millisecond of the year 9999.
MAX_CALENDAR_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(_col(line), re.escape(sep), -1)


def field_at(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, NULL when the array is shorter."""
    return F.get(_col(fields), i)


def is_digits(c: Column | str) -> Column:
    """True for one or more ASCII digits only: no sign, space or point."""
    return _col(c).rlike(DIGITS_PATTERN)


def parse_unsigned_bigint(c: Column | str) -> Column:
    """ASCII digits that fit BIGINT, else NULL."""
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def parse_signed_bigint(c: Column | str) -> Column:
    """ASCII digits with an optional leading sign that fit BIGINT, else NULL.

    The pattern check comes first because a plain cast would also accept
    surrounding spaces.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS_PATTERN), c.try_cast("bigint"))


def parse_finite_double(c: Column | str) -> Column:
    """A decimal number as DOUBLE; NULL when absent, unparsable, NaN or infinite."""
    # A plain cast also reads type suffixes (12.5d) and hexadecimal floats.
    v = F.when(_col(c).rlike(DECIMAL_PATTERN), _col(c).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def year_prefix(date: Column | str) -> Column:
    """The text before the first '-', or all of it when there is none."""
    return F.substring_index(_col(date), "-", 1)


def utc_hour(epoch_ms: Column | str) -> Column:
    """Hour of day 0-23 of epoch milliseconds, independent of the session time zone.

    The remainder within the day is taken in exact integer arithmetic
    before dividing, so large values do not lose precision.
    """
    ms_of_day = F.pmod(_col(epoch_ms), F.lit(MS_PER_HOUR * 24))
    return F.floor(ms_of_day / F.lit(MS_PER_HOUR)).cast("int")


def _whole_units(epoch_ms: Column, unit_ms: int) -> Column:
    """floor(epoch_ms / unit_ms) in exact arithmetic, NULL beyond the timestamp range."""
    exact = (epoch_ms - F.pmod(epoch_ms, F.lit(unit_ms))) / F.lit(unit_ms)
    return F.when(epoch_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), exact.cast("bigint"))


def hour_window_start(epoch_ms: Column | str) -> Column:
    """Start of the one-hour UTC window holding the instant, as TIMESTAMP_NTZ."""
    hours = _whole_units(_col(epoch_ms), MS_PER_HOUR)
    return F.timestamp_add("HOUR", hours, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_day(epoch_ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    days = _whole_units(_col(epoch_ms), MS_PER_HOUR * 24)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def growth_pct(first: Column | str, last: Column | str) -> Column:
    """Percentage change truncated toward zero; 0 when the base is 0.

    The order of operations is fixed: (last - first) * 100 / first in
    doubles, then truncation. Rewriting it as (last / first - 1) * 100
    changes results (10 -> 12 gives 20 here but 19 there).
    """
    first, last = _col(first), _col(last)
    return (F.when(first == 0, F.lit(0).cast("bigint"))
            .otherwise(((last - first) * 100 / first).try_cast("bigint")))


def format_row(cols: list[Column | str], sep: str = ",") -> Column:
    """Join values as text without quoting; NULL becomes the empty string."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
