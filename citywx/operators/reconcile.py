"""Reports from the topic that the official incident extract also holds.

Readers see batch counts plus reported ones, so an incident that was both
reported and officially recorded counts twice.  Nothing identifies the pair;
a report and an incident agree when community, calendar date and category do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citywx.schemas import CATEGORIES, NAMED_TYPES

MATCH_KEYS = ["community", "date", "category"]


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three numbers; null where there is none, such as 31 February."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.between(1, 9999) & month.between(1, 12) & day.between(1, 31), F.try_to_date(text, "yyyy-MM-dd"))


def _category_of_type(primary_type: Column) -> Column:
    named = F.create_map(*[F.lit(x) for pair in zip(NAMED_TYPES, CATEGORIES) for x in pair])
    return F.coalesce(F.try_element_at(named, primary_type), F.lit(CATEGORIES[-1]))


def _category_of_indicators() -> Column:
    return F.coalesce(*[F.when(F.col(c) == 1, F.lit(c)) for c in CATEGORIES])


def covered_reports(reports: DataFrame, incident_categories: DataFrame) -> DataFrame:
    """Per community and stated year: reports, and how many of them official incidents cover.

    Where n reports and m different incident ids agree, min(n, m) reports
    are covered.  Both sides are counted before they meet, so neither a busy
    community nor repeated rows multiply in the join.
    """
    reported = reports.select(
        "community", "year", real_date(F.col("year"), F.col("month"), F.col("day")).alias("date"),
        _category_of_type(F.col("primary_type")).alias("category"),
    ).groupBy("year", *MATCH_KEYS).agg(F.count(F.lit(1)).alias("reports"))
    recorded = (
        incident_categories.select("id", "community", "date", _category_of_indicators().alias("category"))
        .distinct()
        .groupBy(*MATCH_KEYS).agg(F.count(F.lit(1)).alias("incidents"))
    )
    return (
        reported.join(recorded, MATCH_KEYS, "left")
        .groupBy("community", "year")
        .agg(F.sum("reports").alias("reports"),
             F.sum(F.least("reports", F.coalesce("incidents", F.lit(0)))).alias("covered"))
    )


def corrected_counts(covered: DataFrame, current_view: DataFrame) -> DataFrame:
    """The counts readers see, less the reports counted twice."""
    return covered.join(current_view.select("community", "year", "crime_count"), ["community", "year"]).select(
        "community", "year", "reports", "covered",
        (F.col("reports") - F.col("covered")).alias("uncovered"),
        (F.col("crime_count") - F.col("covered")).alias("corrected_count"),
    )
