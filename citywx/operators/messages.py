"""Decoding of report messages taken from the topic.

A message is identified by (partition, offset); a redelivered message has
the same identity and is counted once.  Decoding is pure column work:
strip trailing commas, split, check the field count and the shape of each
number, then cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citywx.functions.parse import DECIMAL_TEXT, INTEGER_TEXT
from citywx.schemas import FLAGS, REPORT_FIELDS

INTEGER_POSITIONS = (0, 1, 2, 3, 7, 8, 9, 10, 11, 12, 13)
TEMPERATURE_POSITION = 6
TYPE_POSITION = 4
FIELD_COUNT = len(REPORT_FIELDS)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the typed report fields and ``reason`` (null when accepted).

    Reasons, first that applies: 'field_count' (not 14 fields once trailing
    commas are removed), 'empty_type' (type exactly 'empty'), 'bad_number'.
    """
    fields = F.split(F.regexp_replace(F.col("value"), r",+\z", ""), ",", -1)
    df = messages.withColumn("_f", fields)
    f = F.col("_f")
    ints = {i: F.when(_field(f, i).rlike(INTEGER_TEXT), _field(f, i).try_cast("int")) for i in INTEGER_POSITIONS}
    temp = F.when(_field(f, TEMPERATURE_POSITION).rlike(DECIMAL_TEXT),
                  _field(f, TEMPERATURE_POSITION).try_cast("double"))
    typed = {REPORT_FIELDS[i]: c for i, c in ints.items()}
    typed["temperature"] = temp
    typed["primary_type"] = _field(f, TYPE_POSITION)
    typed["community"] = _field(f, 5)
    df = df.select("*", *[c.alias(name) for name, c in typed.items()])
    numbers_ok = F.lit(True)
    for i in INTEGER_POSITIONS:
        numbers_ok = numbers_ok & F.col(REPORT_FIELDS[i]).isNotNull()
    numbers_ok = numbers_ok & F.col("temperature").isNotNull()
    reason = (
        F.when(F.size(f) != FIELD_COUNT, "field_count")
        .when(F.col("primary_type") == "empty", "empty_type")
        .when(~numbers_ok, "bad_number")
    )
    return df.withColumn("reason", reason).drop("_f")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    A redelivery is an identical copy of the message row, so a distinct
    over the message columns keeps one per identity; unlike keeping the
    first value per key, it runs as a hash aggregate combined in each task.
    """
    cols = [c for c in ("partition", "offset", "value", "timestamp") if c in messages.columns]
    return messages.select(*cols).distinct()


REPORT_COLUMNS = ("month", "day", "year", "hour", "primary_type", "community", "temperature", *FLAGS, "clear")


def decode_reports(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Accepted messages as typed reports keyed by partition and offset."""
    src = distinct_messages(messages) if deduplicate else messages
    classified = classify_messages(src)
    return classified.filter(F.col("reason").isNull()).select("partition", "offset", *REPORT_COLUMNS)


def message_rejects(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Messages that cannot be decoded: partition, offset, value and reason."""
    src = distinct_messages(messages) if deduplicate else messages
    classified = classify_messages(src)
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
