"""Text rendering of numbers for reports and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c: Column) -> Column:
    """A double as text with exactly two decimals.

    Rounds the exact binary value half to even, so 3.125 gives '3.12'; null
    stays null.  ``format_number`` with a pattern does this on the JVM; the
    printf-style ``format_string`` does not round the same way.
    """
    return F.call_function("format_number", c, F.lit("0.00"))


def percent_text(c: Column) -> Column:
    """A share as two-decimal text followed by '%'."""
    return F.concat(two_decimals(c), F.lit("%"))


def plain_integer_text(c: Column) -> Column:
    """An integer column as text without sign for positives or padding."""
    return c.cast("long").cast("string")


def shortest_double_text(c: Column) -> Column:
    """A double as the shortest decimal text that reads back to it ('35.0', '101.5').

    Spark writes doubles outside [1e-3, 1e7) with an exponent; there the
    decimal point is moved within the text, so no digit is lost.
    """
    s = c.cast("string")
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", "")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    whole = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), "0")
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."),
                     F.rpad(F.substring(whole, exponent + 2, F.length(whole)),
                            F.greatest(F.length(whole) - exponent - 1, F.lit(1)), "0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.regexp_replace(digits, "0+$", ""))
    return F.when(s.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(s)


def display_key(name: Column, year: Column) -> Column:
    """'NAME-YEAR' label of a community-year row, for display only.

    Views keep name and year as separate key columns; a null part gives a
    null label.
    """
    return F.concat(name, F.lit("-"), year.cast("string"))
