"""Joins that enrich observations and incidents, and the daily city weather.

Dimensions (stations, communities, one row per day of weather) are joined
plainly: Spark broadcasts those below its threshold, and otherwise splits
skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citywx.functions.categories import category_indicators
from citywx.schemas import CITY_STATION_TEXT, FLAGS


def city_stations(stations: DataFrame, text: str = CITY_STATION_TEXT) -> DataFrame:
    """Station rows whose long name contains ``text`` (case-sensitive)."""
    return stations.filter(F.col("long_name").contains(text))


def city_observation_pairs(observations: DataFrame, stations: DataFrame,
                           text: str = CITY_STATION_TEXT) -> DataFrame:
    """Observations paired with every city station row of the same code.

    A code listed twice pairs twice; an unlisted station vanishes.
    """
    st = city_stations(stations, text).select("code", "long_name")
    return observations.join(st, observations["station"] == st["code"], "inner")


def with_clear_flag(df: DataFrame) -> DataFrame:
    """clear = 1 when all six flags are 0, per row."""
    all_zero = F.lit(True)
    for f in FLAGS:
        all_zero = all_zero & (F.col(f) == 0)
    return df.withColumn("clear", all_zero.cast("int"))


def exact_mean(name: str) -> Column:
    """The mean of measures written with few decimals: summed as decimals, so
    it depends neither on the order of the rows nor on binary rounding."""
    return (F.sum(F.col(name).cast("decimal(18,6)")).cast("double") / F.count(name)).alias(name)


def daily_weather(pairs: DataFrame, *more: Column) -> DataFrame:
    """One row per day: plain means of the three measures over the kept
    pairs and the maximum of each flag and of the per-pair clear flag.

    A day can therefore be clear and rainy at once (one station clear,
    another rainy); clear is never derived from the daily flags.  ``more``
    aggregates of the pairs follow.
    """
    return (
        with_clear_flag(pairs)
        .groupBy("date")
        .agg(
            exact_mean("mean_temperature"),
            exact_mean("mean_visibility"),
            exact_mean("mean_wind_speed"),
            *[F.max(f).cast("int").alias(f) for f in FLAGS + ("clear",)],
            *more,
        )
    )


def build_daily_weather(observations: DataFrame, stations: DataFrame,
                        text: str = CITY_STATION_TEXT) -> DataFrame:
    """Observations and station list to the daily city weather."""
    return daily_weather(city_observation_pairs(observations, stations, text))


def incident_categories(incidents: DataFrame, communities: DataFrame) -> DataFrame:
    """Incidents joined to community names, with eight category indicators.

    Inner join on community_code = code: unknown codes vanish and a code
    listed under two names yields two rows.
    """
    cm = communities.select("community", "code")
    joined = incidents.join(cm, incidents["community_code"] == cm["code"], "inner")
    return joined.select("id", "date", "hour", "community", *category_indicators(F.col("primary_type")))


def incident_weather(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Every incident with the day's city weather; days without weather vanish."""
    dw = daily.select("date", "mean_temperature", *FLAGS, "clear")
    return incidents.select("id", "date", "hour", "primary_type").join(dw, "date", "inner").select(
        "id", "date", "hour", "primary_type", "mean_temperature", *FLAGS, "clear"
    )


def incident_last_known_weather(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Every incident with the city weather of its day or of the last earlier day that has any.

    Weather is carried forward over the calendar, one row a day, so incidents join by their date and
    are never sorted.  Incidents before the first day with weather have null in its columns.
    """
    weather = ["mean_temperature", *FLAGS, "clear"]
    days = incidents.select("date").distinct().join(daily.select("date", F.struct(F.col("date").alias("weather_date"), *weather).alias("own")), "date", "full")
    # One row for each day of the calendar, however many incidents there are.
    known = days.select("date", F.last("own", ignorenulls=True).over(Window.orderBy("date")).alias("known"))
    return incidents.join(known, "date", "left").select(
        "id", "date", "primary_type", "known.weather_date", F.datediff("date", "known.weather_date").alias("days_old"),
        *[f"known.{c}" for c in weather])
