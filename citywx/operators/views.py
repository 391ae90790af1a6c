"""Aggregate views: per community and year, per incident type, per type and
year, and the city's weather baseline.

All aggregates are algebraic (count, sum, avg, max), so Spark combines them
partially before the shuffle: a hot community or type sends one partial row
per task, not its incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.functions.categories import category_count_aggregates
from citywx.schemas import CITY, FLAGS

WEATHER_SUMS = FLAGS + ("clear",)


def community_year(categories: DataFrame) -> DataFrame:
    """crime_count and the eight category counts per community and year."""
    return (
        categories.groupBy("community", F.year("date").alias("year"))
        .agg(*category_count_aggregates())
    )


def community_year_counts(categories: DataFrame) -> DataFrame:
    """Plain incident count per community and year."""
    return categories.groupBy("community", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("count"))


def type_weather(weather_rows: DataFrame) -> DataFrame:
    """Per raw type: count, incident-weighted mean temperature, flag sums."""
    return weather_rows.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("mean_temperature").alias("mean_temp"),
        *[F.sum(f).cast("long").alias(f) for f in WEATHER_SUMS],
    )


def type_year(weather_rows: DataFrame) -> DataFrame:
    """Incident count per raw type and year, over incidents with city weather."""
    return weather_rows.groupBy("primary_type", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("count")
    )


def type_year_totals(weather_rows: DataFrame) -> DataFrame:
    """One pass at (type, year) grain carrying what both type views need."""
    return weather_rows.groupBy("primary_type", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("mean_temperature").alias("temp_sum"),
        F.count("mean_temperature").alias("temp_n"),
        *[F.sum(f).cast("long").alias(f) for f in WEATHER_SUMS],
    )


def type_days(incidents: DataFrame) -> DataFrame:
    """Incidents per raw type and day: all that the type views need to know of them."""
    return incidents.groupBy("primary_type", "date").agg(F.count(F.lit(1)).alias("incidents"))


def type_year_totals_of_days(days: DataFrame, daily: DataFrame) -> DataFrame:
    """type_year_totals from ``type_days`` and the daily weather; days without weather vanish."""
    n = F.col("incidents")
    return days.join(daily, "date").groupBy("primary_type", F.year("date").alias("year")).agg(
        F.sum(n).alias("count"),
        F.sum(n * F.col("mean_temperature")).alias("temp_sum"),
        F.sum(F.when(F.col("mean_temperature").isNotNull(), n)).alias("temp_n"),
        *[F.sum(n * F.col(f)).cast("long").alias(f) for f in WEATHER_SUMS],
    )


def type_weather_from_totals(totals: DataFrame) -> DataFrame:
    """type_weather rolled up from type_year_totals."""
    return totals.groupBy("primary_type").agg(
        F.sum("count").cast("long").alias("count"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("mean_temp"),
        *[F.sum(f).cast("long").alias(f) for f in WEATHER_SUMS],
    )


def type_year_from_totals(totals: DataFrame) -> DataFrame:
    """type_year taken from type_year_totals."""
    return totals.select("primary_type", "year", "count")


def city_baseline(daily: DataFrame, city: str = CITY) -> DataFrame:
    """One row over all weather days: means of the daily means, the day
    count and the number of days with each condition.  No days, no row.
    """
    return daily.groupBy(F.lit(city).alias("city")).agg(
        F.avg("mean_temperature").alias("mean_temperature"),
        F.avg("mean_visibility").alias("mean_visibility"),
        F.avg("mean_wind_speed").alias("mean_wind_speed"),
        F.count(F.lit(1)).alias("count"),
        *[F.sum(f).cast("long").alias(f) for f in WEATHER_SUMS],
    )
