"""Readers of the raw files as delivered: incident CSV, weather files,
station list and community list, plus the CSV writer used to produce an
incident extract in the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.schemas import INCIDENT_RECORD_SCHEMA

# A value that never occurs in the extract, so that empty CSV fields read as
# empty text (as in the source system) instead of null.
_NO_NULL_MARKER = "\u0000<null>\u0000"

# Weather files are named station-number-year; a station list may lie beside them.
WEATHER_FILE_GLOB = "[0-9]*-[0-9]*-[0-9]*"


def read_incident_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the incident CSV by position under a fixed all-text schema.

    Excel dialect: one header row, doubled quotes inside quoted fields.
    Fields may hold commas and newlines, which needs ``multi_line``; that
    makes each file one split, so deliver the extract as many files.
    Columns are named by position after the extract's layout; extra
    trailing columns are ignored and missing ones read as null.
    """
    return (
        spark.read.schema(INCIDENT_RECORD_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", _NO_NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def write_incident_csv(df: DataFrame, path: str) -> None:
    """Write rows in the extract's layout as Excel-dialect CSV with a header.

    Surrounding spaces are kept (the writer would trim them by default):
    'THEFT ' and 'THEFT' are different incident types.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def read_weather_files(spark: SparkSession, path: str, name_pattern: str = WEATHER_FILE_GLOB) -> DataFrame:
    """Read daily weather files (plain or .gz) as (file_name, line_no, line).

    Line 0 is the file's header; blank lines count as lines.  A file holds
    one station's year, so it is read whole, which keeps its lines numbered.
    ``name_pattern`` keeps other files of the folder out of the scan.
    """
    text = spark.read.text(path, wholetext=True, pathGlobFilter=name_pattern)
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.posexplode(lines).alias("line_no", "line"))


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the station list as lines, each cut at its first tab."""
    return spark.read.text(path).select(F.substring_index("value", "\t", 1).alias("line"))


def read_communities(spark: SparkSession, path: str) -> DataFrame:
    """Read the community CSV: a header, then name first and code second."""
    return (
        spark.read.schema("community string, code int")
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
