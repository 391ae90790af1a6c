"""Trend and comparison analyses over the views and the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citywx.schemas import CATEGORIES, FLAGS


def year_over_year(view: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Per key and year: the count, the previous year's (0 if absent), the
    change and the change in percent (null when the previous is 0).

    A key without a name has no previous year.  The view holds one row per
    key and year, so a window holds as many rows as there are years, and the
    rows behind the view are read once.
    """
    history = Window.partitionBy(*keys).orderBy("year")
    follows = F.lag("year").over(history) == F.col("year") - 1
    for key in keys:
        follows = follows & F.col(key).isNotNull()
    counts = view.select(*keys, "year", count_col, F.when(follows, F.lag(count_col).over(history)).alias("previous"))
    previous = F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    return counts.select(
        *keys, "year", F.col(count_col).cast("long").alias(count_col),
        previous.alias("previous"),
        (F.col(count_col) - previous).cast("long").alias("change"),
        F.when(previous != 0, (F.col(count_col) - previous) / previous * 100).cast("double").alias("pct_change"),
    )


def top_communities_by_year(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` communities with the most incidents per year; ties by name."""
    w = Window.partitionBy("year").orderBy(F.col("crime_count").desc(), F.col("community").asc())
    return (
        view.select("year", "community", "crime_count")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("year", F.col("rank").cast("int"), "community", F.col("crime_count").cast("long"))
    )


def top_blocks(incidents_with_block: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` blocks with most incidents; ties by block text.

    Counting is a partial aggregate per block; only the top rows of each
    task reach the final ordering.
    """
    counts = (
        incidents_with_block.filter(F.col("block").isNotNull())
        .groupBy("block").agg(F.count(F.lit(1)).alias("incidents"))
    )
    top = counts.orderBy(F.col("incidents").desc(), F.col("block").asc()).limit(n)
    w = Window.orderBy(F.col("incidents").desc(), F.col("block").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "block", "incidents")


def daily_incident_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per date, pre-aggregated before any join to the days."""
    return incidents.groupBy("date").agg(F.count(F.lit(1)).alias("incidents"))


def daily_incident_weather(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per weather day: its incident count (0 if none) and weather."""
    counts = daily_incident_counts(incidents)
    return (
        daily.select("date", "mean_temperature", "mean_visibility", "mean_wind_speed", *FLAGS, "clear")
        .join(counts, "date", "left")
        .withColumn("incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("long"))
    )


def incidents_by_temperature_band(daily_series: DataFrame, width: int = 10) -> DataFrame:
    """Days, incidents and incidents per day by band of daily mean temperature."""
    band = (F.floor(F.col("mean_temperature") / width) * width).cast("int")
    return daily_series.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("incidents").cast("long").alias("incidents"),
    ).withColumn("incidents_per_day", F.col("incidents") / F.col("days"))


def incidents_by_hour_and_type(incidents: DataFrame) -> DataFrame:
    """Incidents per raw type and hour of day."""
    return incidents.groupBy("primary_type", "hour").agg(F.count(F.lit(1)).alias("incidents"))


def monthly_community_counts(categories: DataFrame) -> DataFrame:
    """Incidents per community, year and month."""
    return categories.groupBy(
        "community", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("crime_count"))


CONDITIONS = FLAGS + ("clear",)


def weather_condition_rates(daily_series: DataFrame) -> DataFrame:
    """Per condition: days and incidents with and without it, the daily
    rates and their ratio.  One pass over the days computes all seven."""
    aggs = []
    for c in CONDITIONS:
        on = F.col(c) == 1
        aggs += [
            F.sum(F.when(on, 1).otherwise(0)).alias(f"{c}__dw"),
            F.sum(F.when(on, F.col("incidents")).otherwise(0)).alias(f"{c}__iw"),
            F.sum(F.when(on, 0).otherwise(1)).alias(f"{c}__dn"),
            F.sum(F.when(on, 0).otherwise(F.col("incidents"))).alias(f"{c}__in"),
        ]
    wide = daily_series.agg(*aggs).na.fill(0)  # no day at all counts as none
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("condition"),
                 F.col(f"{c}__dw").cast("long").alias("days_with"),
                 F.col(f"{c}__iw").cast("long").alias("incidents_with"),
                 F.col(f"{c}__dn").cast("long").alias("days_without"),
                 F.col(f"{c}__in").cast("long").alias("incidents_without"))
        for c in CONDITIONS
    ])).alias("s")).select("s.*")
    per_with = F.when(F.col("days_with") > 0, F.col("incidents_with") / F.col("days_with"))
    per_without = F.when(F.col("days_without") > 0, F.col("incidents_without") / F.col("days_without"))
    out = stacked.select(
        "condition", "days_with", "incidents_with", per_with.alias("per_day_with"),
        "days_without", "incidents_without", per_without.alias("per_day_without"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("per_day_without").isNotNull() & (F.col("per_day_without") != 0)
               & F.col("per_day_with").isNotNull(), F.col("per_day_with") / F.col("per_day_without")),
    )


def type_weather_comparison(type_view: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per type: weather shares of its incidents, and its rain share over
    the city's share of rainy days."""
    # The baseline view has at most one row: read its rainy-day share once.
    base = baseline.select(F.when(F.col("rain") > 0, F.col("rain") / F.col("count") * 100)).first()
    base_rain = base[0] if base is not None else None
    joined = type_view.select(
        "primary_type", F.col("count").alias("incidents"), "mean_temp",
        *[(F.col(f) / F.col("count") * 100).alias(f"pct_{f}") for f in ("clear", "rain", "snow", "fog")],
    ).withColumn("_base_rain", F.lit(base_rain).cast("double"))
    return joined.select(
        "primary_type", "incidents", "mean_temp", "pct_clear", "pct_rain", "pct_snow", "pct_fog",
        (F.col("pct_rain") / F.col("_base_rain")).alias("rain_ratio"),
    )


def community_weather_sensitivity(categories: DataFrame, daily: DataFrame) -> DataFrame:
    """Per community: incidents per day on rainy, snowy and dry days (neither
    rain nor snow), and the rainy and snowy rates over the dry rate.

    Day counts come from the daily weather (one row per day, read once as
    three numbers); incidents of days without weather are not counted.
    """
    dry = (F.col("rain") == 0) & (F.col("snow") == 0)
    days = daily.agg(
        F.sum("rain").cast("long").alias("rain_days"),
        F.sum("snow").cast("long").alias("snow_days"),
        F.sum(dry.cast("int")).cast("long").alias("dry_days"),
    ).first()
    rain_days, snow_days, dry_days = (days[0] or 0, days[1] or 0, days[2] or 0) if days else (0, 0, 0)
    dw = daily.select("date", "rain", "snow")
    counts = categories.select("community", "date").join(dw, "date", "inner").groupBy("community").agg(
        F.sum("rain").cast("long").alias("incidents_rain"),
        F.sum("snow").cast("long").alias("incidents_snow"),
        F.sum(dry.cast("int")).cast("long").alias("incidents_dry"),
    )

    def per_day(incidents: str, n: int):
        return F.col(incidents) / F.lit(n) if n > 0 else F.lit(None).cast("double")

    out = counts.select(
        "community",
        F.lit(rain_days).cast("long").alias("rain_days"), "incidents_rain",
        per_day("incidents_rain", rain_days).alias("per_day_rain"),
        F.lit(snow_days).cast("long").alias("snow_days"), "incidents_snow",
        per_day("incidents_snow", snow_days).alias("per_day_snow"),
        F.lit(dry_days).cast("long").alias("dry_days"), "incidents_dry",
        per_day("incidents_dry", dry_days).alias("per_day_dry"),
    )
    def over_dry(rate: str):
        return F.when(F.col("per_day_dry") != 0, F.col(rate) / F.col("per_day_dry"))

    return out.withColumn("rain_ratio", over_dry("per_day_rain")).withColumn("snow_ratio", over_dry("per_day_snow"))


def incident_subtotals(categories: DataFrame) -> DataFrame:
    """Incident counts by community, category and period with all subtotals.

    Null means all: in month a whole year, in year and month all time.  Incidents are counted once, at
    the finest level; the eleven others add up these counts.  Without incidents there are no rows.
    """
    category = F.coalesce(*[F.when(F.col(c) == 1, c) for c in CATEGORIES])
    cells = categories.groupBy(
        "community", category.alias("category"), F.year("date").alias("year"), F.month("date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"))
    levels = [[*community, *kind, *period] for community in (["community"], []) for kind in (["category"], [])
              for period in (["year", "month"], ["year"], [])]
    keys = ["community", "category", "year", "month"]
    return cells.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(F.sum("n").alias("crime_count")).select(*keys, "crime_count")
