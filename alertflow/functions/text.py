"""Small text and time expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Epoch milliseconds of the first instant of year 1 and the last of year 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)

# A character that is not white space in the Unicode sense used by Python's
# str.strip(): Java's (?U)\s plus the four information separators U+001C-U+001F.
_NON_BLANK = r"(?U)[^\s\x{1c}-\x{1f}]"


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text (spaces, tabs, no-break space)."""
    return c.isNull() | ~c.rlike(_NON_BLANK)


def strip_one_cr(c: Column) -> Column:
    """Remove a single trailing carriage return, as a ``\\n``-split reader leaves it."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def calendar_ms(ms: Column) -> Column:
    """The clock if it lies in the years 1 to 9999, else NULL: other clocks are valid numbers without a date."""
    return F.when(ms.between(*CALENDAR_MS), ms)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond clock, independent of the session time zone; NULL beyond year 9999."""
    return F.date_from_unix_date(F.floor(calendar_ms(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP."""
    return F.unix_millis(ts)


def utc_date_of_ts(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return utc_date_of_ms(F.unix_millis(ts))


def clock_gap(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in milliseconds, held at the end of the 64-bit range if it lies beyond it."""
    gap = later.cast("decimal(20,0)") - earlier.cast("decimal(20,0)")
    return F.when(gap.isNotNull(), F.greatest(F.least(gap, F.lit(2**63 - 1)), F.lit(-(2**63)))).cast("bigint")


def ms_to_timestamp(ms: Column) -> Column:
    """The instant of an epoch-millisecond clock; NULL beyond year 9999."""
    return F.timestamp_millis(calendar_ms(ms))
