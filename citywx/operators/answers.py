"""Report requests answered in full: each report as numbered lines of text cells.

Line 0 is the header.  Weather reports exist once per form type, so they are
laid out once and joined to the requests; community reports are looked up by
community and year.  Every request is answered, equal ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citywx.functions.categories import form_type_label
from citywx.functions.text import percent_text, two_decimals
from citywx.operators.reports import REPORT_YEARS, classify_requests
from citywx.schemas import CATEGORY_COUNT_COLUMNS, CITY, FORM_TYPE_LABELS, FORM_TYPES

WEATHER_HEADER = ("", "Average Temperature", "Percent Clear Days", "Percent Rainy Days", "Percent Snowy Days",
                  "Percent Fog")
WEATHER_SHARES = ("clear", "rain", "snow", "fog")


def _texts(*values: str) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _weather_cells(label: Column, mean_temperature: str, days: str) -> Column:
    shares = [percent_text(F.try_divide(F.col(f), F.col(days)) * 100) for f in WEATHER_SHARES]
    return F.array(label, two_decimals(F.col(mean_temperature)), *shares)


def weather_lines(type_view: DataFrame, baseline: DataFrame, city: str = CITY) -> DataFrame:
    """The weather report of every form type: crime_type, line, cells.

    A type without incidents, or a city without weather, has no line of its own.
    """
    spark = type_view.sparkSession
    types = spark.range(1).select(F.explode(_texts(*FORM_TYPES)).alias("crime_type"))
    label = F.concat(form_type_label(F.col("primary_type")), F.lit(" Weather"))
    of_type = type_view.select(F.col("primary_type").alias("crime_type"),
                               _weather_cells(label, "mean_temp", "count").alias("type_cells"))
    of_city = baseline.filter(F.col("city") == city).select(
        F.lit(city).alias("city"),
        _weather_cells(F.lit(f"{city} Average"), "mean_temperature", "count").alias("city_cells"))
    lines = F.filter(F.array(_texts(*WEATHER_HEADER), F.col("type_cells"), F.col("city_cells")),
                     lambda cells: cells.isNotNull())
    return (
        types.join(of_type, "crime_type", "left")
        .withColumn("city", F.lit(city)).join(of_city, "city", "left")
        .select("crime_type", F.posexplode(lines).alias("line", "cells"))
    )


def answer_lines(requests: DataFrame, community_view: DataFrame, type_view: DataFrame, baseline: DataFrame,
                 years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Every valid request's report: request_id, line, cells."""
    classified = classify_requests(requests).select("request_id", "kind", "community", "crime_type")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("string") for c in CATEGORY_COUNT_COLUMNS}
    one_count = F.coalesce(*[F.when(F.col("crime_type") == t, counts[c])
                             for t, c in zip(FORM_TYPES, CATEGORY_COUNT_COLUMNS)])
    year, whole = F.col("year").cast("string"), F.col("kind") == "community"
    of_community = (
        classified.filter(F.col("kind").isin("community", "community_type"))
        .withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(years[1] - years[0] + 1))))
        # The header line has no year and so finds no counts.
        .withColumn("year", F.when(F.col("line") > 0, F.col("line") + (years[0] - 1)))
        .join(community_view.select("community", "year", *CATEGORY_COUNT_COLUMNS), ["community", "year"], "left")
        .select("request_id", "line",
                F.when((F.col("line") == 0) & whole, _texts("Year", *[label for _, label in FORM_TYPE_LABELS]))
                .when(F.col("line") == 0, F.array(F.lit("Year"), form_type_label(F.col("crime_type"))))
                .when(whole, F.array(year, *counts.values()))
                .otherwise(F.array(year, one_count)).alias("cells"))
    )
    of_weather = (
        classified.filter(F.col("kind") == "type_weather").select("request_id", "crime_type")
        .join(weather_lines(type_view, baseline), "crime_type")
        .select("request_id", "line", "cells")
    )
    return of_community.unionByName(of_weather)


def request_errors(requests: DataFrame) -> DataFrame:
    """The requests that ask for no report, with a message for the sender."""
    message = F.format_string("invalid report request: community=%s, type=%s",
                              F.coalesce("community", F.lit("not given")), F.coalesce("crime_type", F.lit("not given")))
    return classify_requests(requests).filter(F.col("kind") == "error").select("request_id", message.alias("error"))
