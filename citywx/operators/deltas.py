"""Increments from decoded reports and their merge with the batch views.

Batch views never contain reports and increments never contain batch
incidents, so readers see base + increment without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.functions.categories import category_count_aggregates, category_indicators
from citywx.schemas import CATEGORY_COUNT_COLUMNS, FLAGS

COMMUNITY_YEAR_COUNTS = ("crime_count",) + CATEGORY_COUNT_COLUMNS
TYPE_WEATHER_COUNTS = ("count",) + FLAGS + ("clear",)


def community_year_deltas(reports: DataFrame) -> DataFrame:
    """Per community and stated year (as sent): report count and the count
    of each category (exact type match; anything else is other)."""
    return (
        reports.select("community", "year", *category_indicators(F.col("primary_type")))
        .groupBy("community", "year")
        .agg(*category_count_aggregates())
    )


def type_weather_deltas(reports: DataFrame) -> DataFrame:
    """Per reported type: report count and sums of the self-reported flags
    and clear (a flag of 2 adds 2).  Reported temperature is not used."""
    return reports.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("count"),
        *[F.sum(f).cast("long").alias(f) for f in FLAGS + ("clear",)],
    )


def merge_counts(base: DataFrame, increments: DataFrame, keys: list[str],
                 counts: tuple[str, ...], carried: tuple[str, ...] = ()) -> DataFrame:
    """Base view plus increments per key; a missing side counts 0.

    ``carried`` columns come from the base only (null for keys that appear
    only in the increments).  Both inputs are views (one row per key), so
    the union is small; partial aggregation keeps it so.
    """
    b = base.select(*keys, *counts, *carried)
    i = increments.select(*keys, *counts)
    merged = b.unionByName(i, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.max(c).alias(c) for c in carried],
    )
    return merged


def current_community_year(base: DataFrame, increments: DataFrame) -> DataFrame:
    """Counts readers see per community and year: batch view + increments."""
    return merge_counts(base, increments, ["community", "year"], COMMUNITY_YEAR_COUNTS)


def current_type_weather(base: DataFrame, increments: DataFrame) -> DataFrame:
    """Type-weather values readers see; mean_temp stays the batch value."""
    merged = merge_counts(base, increments, ["primary_type"], TYPE_WEATHER_COUNTS, carried=("mean_temp",))
    return merged.select("primary_type", "count", "mean_temp", *FLAGS, "clear")
