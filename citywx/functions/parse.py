"""Parsing of raw text into typed columns, without throwing on bad input.

Spark runs with ANSI semantics, where a plain cast of bad text raises.  Every
helper here first checks the text's shape with a regular expression and then
uses ``try_`` functions, so a malformed value yields null and the caller can
route the row to a rejects table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted as numbers.  \z is the very end: a closing newline is not accepted.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# month/day/four-digit year hour:minute:second AM|PM, leading zeros optional.
TIMESTAMP_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} (AM|PM)\z"


def is_integer_text(c: Column, allow_spaces: bool = False) -> Column:
    """True when the text is an optional sign followed by digits."""
    return (F.trim(c) if allow_spaces else c).rlike(INTEGER_TEXT)


def is_decimal_text(c: Column, allow_spaces: bool = False) -> Column:
    """True when the text is a plain decimal number (no exponent, no words)."""
    return (F.trim(c) if allow_spaces else c).rlike(DECIMAL_TEXT)


def to_int(c: Column, allow_spaces: bool = False) -> Column:
    """Integer text to int; null for any other text or an out-of-range value."""
    text = F.trim(c) if allow_spaces else c
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def to_double(c: Column, allow_spaces: bool = False) -> Column:
    """Decimal text to double; null for any other text."""
    text = F.trim(c) if allow_spaces else c
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_truncated_long(c: Column) -> Column:
    """Decimal text read as a number and truncated toward zero ('7.0' gives 7)."""
    whole = F.substring_index(c, ".", 1)
    return F.when(c.rlike(DECIMAL_TEXT), F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("long")))


# The text's wall-clock time read as UTC: the zone is appended to the text,
# so the parse does not depend on the session's zone.
_UTC_SUFFIX = " +0000"
_UTC_PATTERN = "M/d/yyyy h:m:s a Z"


def to_wall_clock(c: Column) -> Column:
    """'MM/dd/yyyy hh:mm:ss AM' text to the instant of that wall-clock time in UTC.

    Reading the wall clock as UTC means no daylight-saving gap moves it
    (02:30 AM stays hour 2), whatever the session's zone.  Take its calendar
    day and hour with ``utc_date`` and ``utc_hour``.  Text of another shape,
    or naming no real date or time, gives null.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT),
                  F.try_to_timestamp(F.concat(c, F.lit(_UTC_SUFFIX)), F.lit(_UTC_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour (0-23) of an instant in UTC, independent of the session's zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def fixed_width(line: Column, start: int, end: int) -> Column:
    """0-based, end-exclusive slice of a fixed-width line."""
    return F.substring(line, start + 1, end - start)


def flag_at(line: Column, index: int) -> Column:
    """1 when the character at the 0-based index is '1', else 0."""
    return F.when(F.substring(line, index + 1, 1) == "1", F.lit(1)).otherwise(F.lit(0))


def yyyymmdd_to_date(text: Column) -> Column:
    """Eight digits YYYYMMDD to a date; null unless it names a real calendar day."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
