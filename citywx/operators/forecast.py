"""Expected incidents per community and month of a year, from the years before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The weight of a year is this share of that of the year after it.
YEAR_WEIGHT = 0.5
#: Incidents without a season that are added to the city's monthly counts, so that few incidents make no season.
EVEN_INCIDENTS = 1200


def forecast_incidents(monthly: DataFrame, year: int) -> DataFrame:
    """The ``monthly`` counts (community, year, month, crime_count) carried on into ``year``.

    A community's share of the city comes from all earlier years, later ones
    weighing more; the city is expected to have as many incidents as in the year
    before, spread over the months as in all earlier years.  One community has
    too few incidents for a season of its own.  ``incidents`` is what the year
    really brought, and never enters a forecast.
    """
    past = F.col("year") < year
    weighted = F.sum(F.when(past, F.col("crime_count") * F.pow(F.lit(YEAR_WEIGHT), F.lit(year - 1) - F.col("year"))))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")

    communities = monthly.groupBy("community").agg(
        weighted.alias("weight"),
        F.map_from_entries(F.collect_list(F.when(F.col("year") == year, F.struct("month", "crime_count")))).alias("real"),
    ).filter(F.col("weight").isNotNull())
    city = monthly.filter(past).groupBy("month").agg(
        F.sum("crime_count").alias("count"), weighted.alias("weight"),
        F.sum(F.when(F.col("year") == year - 1, F.col("crime_count")).otherwise(0)).alias("last"))
    season = city.agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("counts"), F.sum("count").alias("all"),
        (F.sum("last") / F.sum("weight")).alias("per_weight"),
    ).select("*", months)
    share = (F.coalesce(F.try_element_at("counts", F.col("month")), F.lit(0)) + EVEN_INCIDENTS / 12) / (F.col("all") + EVEN_INCIDENTS)
    expected = season.select("month", (share * F.col("per_weight")).alias("expected"))
    return communities.select("*", months).join(expected, "month").select(
        "community", "month", (F.col("weight") * F.col("expected")).alias("forecast"),
        F.coalesce(F.try_element_at("real", F.col("month")), F.lit(0)).cast("long").alias("incidents"))
