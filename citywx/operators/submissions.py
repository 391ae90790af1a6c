"""Submitted report forms: typing, validation and encoding as topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citywx.functions.parse import is_decimal_text, is_integer_text
from citywx.functions.text import plain_integer_text, shortest_double_text
from citywx.schemas import FLAGS, SUBMISSION_FIRST_YEAR, SUBMISSION_LAST_YEAR

REQUIRED_TEXT = ("month", "day", "year", "hour", "crime_type", "community", "temperature")
INTEGER_FIELDS = ("month", "day", "year", "hour")


def _range_failure(month: Column, day: Column, year: Column, hour: Column,
                   years: tuple[int, int]) -> Column:
    def outside(c, lo, hi):
        return c.isNull() | (c < lo) | (c > hi)
    return (outside(month, 0, 12) | outside(day, 0, 31)
            | outside(year, years[0], years[1]) | outside(hour, 0, 23))


def _has_comma(c: Column) -> Column:
    return c.contains(",")


def validate_posts(posts: DataFrame,
                   years: tuple[int, int] = (SUBMISSION_FIRST_YEAR, SUBMISSION_LAST_YEAR)) -> DataFrame:
    """Type the text fields of each posted form and judge it.

    Adds accepted (boolean), reject_reason and the typed fields month, day,
    year, hour (int), primary_type, community, temperature (double) and the
    six flags (int, an absent flag is 0).  The first failing check names the
    reason: 'blank', 'bad_number', 'range', 'comma'.  Month 0, day 0 and
    31 February pass the range check, as the form always allowed.
    """
    blank = F.lit(False)
    for c in REQUIRED_TEXT:
        blank = blank | F.col(c).isNull() | (F.col(c) == "")
    bad_number = ~is_decimal_text(F.col("temperature"), allow_spaces=True)
    for c in INTEGER_FIELDS:
        bad_number = bad_number | ~is_integer_text(F.col(c), allow_spaces=True)
    for f in FLAGS:
        bad_number = bad_number | (F.col(f).isNotNull() & ~is_integer_text(F.col(f), allow_spaces=True))

    typed = posts.select(
        "*",
        *[F.trim(F.col(c)).try_cast("long").alias(f"_{c}") for c in INTEGER_FIELDS],
        F.trim(F.col("temperature")).try_cast("double").alias("_temperature"),
        *[F.coalesce(F.trim(F.col(f)).try_cast("long"), F.lit(0)).alias(f"_{f}") for f in FLAGS],
        blank.alias("_blank"),
        bad_number.alias("_bad_number"),
    )
    range_fail = _range_failure(F.col("_month"), F.col("_day"), F.col("_year"), F.col("_hour"), years)
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_bad_number"), "bad_number")
        .when(range_fail, "range")
        .when(_has_comma(F.col("crime_type")) | _has_comma(F.col("community")), "comma")
    )
    keep = [c for c in posts.columns if c not in REQUIRED_TEXT + FLAGS]
    return typed.select(
        *keep,
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        *[F.col(f"_{c}").try_cast("int").alias(c) for c in INTEGER_FIELDS],
        F.col("crime_type").alias("primary_type"),
        "community",
        F.col("_temperature").alias("temperature"),
        *[F.col(f"_{f}").alias(f) for f in FLAGS],
    )


def validate_typed_submissions(subs: DataFrame,
                               years: tuple[int, int] = (SUBMISSION_FIRST_YEAR, SUBMISSION_LAST_YEAR)) -> DataFrame:
    """Judge submissions whose fields are already typed.

    'blank' when a required field is null, then 'range', then 'comma'.
    """
    required = ("month", "day", "year", "hour", "primary_type", "community", "temperature")
    blank = F.lit(False)
    for c in required:
        blank = blank | F.col(c).isNull()
    reason = (
        F.when(blank, "blank")
        .when(_range_failure(F.col("month"), F.col("day"), F.col("year"), F.col("hour"), years), "range")
        .when(_has_comma(F.col("primary_type")) | _has_comma(F.col("community")), "comma")
    )
    return subs.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def with_submission_clear(subs: DataFrame) -> DataFrame:
    """clear = 0 if any flag equals 1, else 1 (a flag of 2 leaves it clear)."""
    any_one = F.lit(False)
    for f in FLAGS:
        any_one = any_one | (F.coalesce(F.col(f), F.lit(0)) == 1)
    return subs.withColumn("clear", F.when(any_one, 0).otherwise(1))


def encode_reports(reports: DataFrame) -> DataFrame:
    """Add ``value``: the 14 report fields comma-joined, unquoted.

    Integers are written plainly, temperature as the shortest decimal that
    reads back to the same double, flags with null as 0.
    """
    parts = (
        [plain_integer_text(F.col(c)) for c in INTEGER_FIELDS]
        + [F.col("primary_type"), F.col("community"), shortest_double_text(F.col("temperature"))]
        + [plain_integer_text(F.coalesce(F.col(f), F.lit(0))) for f in FLAGS]
        + [plain_integer_text(F.col("clear"))]
    )
    return reports.withColumn("value", F.concat_ws(",", *parts))


def report_messages_of_posts(validated: DataFrame) -> DataFrame:
    """Accepted posts as (post_id, value) messages for the report topic."""
    accepted = validated.filter(F.col("accepted"))
    return encode_reports(with_submission_clear(accepted)).select("post_id", "value")
