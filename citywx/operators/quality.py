"""Data-quality findings: rows that the joins lose or multiply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.operators.ingest import INCIDENT_POSITIONS, WEATHER_FILE_NAME
from citywx.functions.parse import to_truncated_long


def duplicate_station_codes(stations: DataFrame) -> DataFrame:
    """Codes on more than one kept station line, with the number of lines
    and of distinct long names among them."""
    return (
        stations.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("long_name").alias("names"))
        .filter(F.col("listings") > 1)
    )


def unlisted_weather_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation stations with no station line of the same code."""
    listed = stations.select(F.col("code").alias("station")).dropna().distinct()
    return (
        observations.join(listed, "station", "left_anti")
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("observations"),
             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def duplicate_weather_files(lines: DataFrame) -> DataFrame:
    """Station-years delivered in more than one file (e.g. plain and .gz).

    Counts lines per file first, so each station-year reduces to a handful
    of rows before the distinct-file test.
    """
    named = lines.filter(F.col("file_name").rlike(WEATHER_FILE_NAME)).select(
        F.regexp_extract("file_name", WEATHER_FILE_NAME, 1).try_cast("int").alias("station"),
        F.regexp_extract("file_name", WEATHER_FILE_NAME, 3).try_cast("int").alias("file_year"),
        "file_name", "line_no",
    )
    per_file = named.groupBy("station", "file_year", "file_name").agg(
        F.sum(F.when(F.col("line_no") > 0, 1).otherwise(0)).alias("lines"))
    return (
        per_file.groupBy("station", "file_year")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").cast("long").alias("lines"))
        .filter(F.col("files") > 1)
    )


def unmatched_incident_communities(incidents: DataFrame, communities: DataFrame) -> DataFrame:
    """Community codes of ingested incidents that no community row lists."""
    codes = communities.select(F.col("code").alias("community_code")).dropna().distinct()
    return (
        incidents.join(codes, "community_code", "left_anti")
        .groupBy("community_code")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def incident_days_without_weather(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Dates with ingested incidents but no daily city weather."""
    days = daily.select("date")
    return (
        incidents.join(days, "date", "left_anti")
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def city_station_coverage(pairs: DataFrame) -> DataFrame:
    """Per year: distinct city stations and days feeding the daily weather,
    and the number of observation-station pairs kept."""
    return pairs.groupBy(F.year("date").alias("year")).agg(
        F.countDistinct("station").alias("city_stations"),
        F.countDistinct("date").alias("weather_days"),
        F.count(F.lit(1)).alias("pairs"),
    )


def repeated_incident_records(raw: DataFrame) -> DataFrame:
    """Incident ids on more than one raw row: rows, distinct updated_on
    texts, and how many rows are exact copies of another.

    Rows are first collapsed to (id, row content) with a count, so an id's
    copies meet as one pre-aggregated row each.
    """
    names = raw.columns
    id_text = F.col(f"`{names[INCIDENT_POSITIONS['id']]}`")
    updated = F.col(f"`{names[18]}`")
    # Exact row identity as two independent hashes over every column, each
    # value paired with its null marker so that nulls compare equal and a
    # null never hashes like a shifted neighbour.  Rows are only compared
    # within one id, where a 96-bit collision is not a practical concern.
    cells = [F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in names]
    keyed = raw.select(
        to_truncated_long(id_text).alias("id"),
        updated.alias("updated_on"),
        F.xxhash64(*cells).alias("_h1"),
        F.hash(*cells).alias("_h2"),
    ).filter(F.col("id").isNotNull())
    per_row = keyed.groupBy("id", "_h1", "_h2", "updated_on").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("id")
        .agg(F.sum("n").cast("long").alias("rows"),
             F.countDistinct("updated_on").alias("versions"),
             F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
        .select("id", "rows", "versions", (F.col("rows") - F.col("distinct_rows")).alias("identical"))
    )
