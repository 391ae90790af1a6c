"""How far the weather that people state in their reports agrees with the observed weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.operators.reconcile import real_date
from citywx.operators.trends import CONDITIONS


def reported_weather_accuracy(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Per weather condition, the reports that state it, those whose day had it, and how often the two agree.

    Reports count if they name a real date that has city weather.  A condition
    is stated if its flag is exactly 1.  There is a row for every condition;
    without reports its agreement is null.
    """
    stated = reports.select(
        real_date(F.col("year"), F.col("month"), F.col("day")).alias("date"), *[(F.col(c) == 1).alias(f"{c}_said") for c in CONDITIONS])
    # Equal statements about a day are counted before they meet the weather, so a busy day does not pile up in the join.
    counted = stated.groupBy(*stated.columns).agg(F.count(F.lit(1)).alias("reports"))
    compared = counted.join(daily.select("date", *CONDITIONS), "date")

    def reports_where(condition: str, said: bool, seen: bool):
        matches = (F.col(f"{condition}_said") == said) & ((F.col(condition) == 1) == seen)
        return F.coalesce(F.sum(F.when(matches, F.col("reports"))), F.lit(0))

    kinds = {"in_both": (True, True), "only_reported": (True, False), "only_observed": (False, True), "neither": (False, False)}
    totals = compared.agg(*[
        F.struct(F.lit(c).alias("condition"), *[reports_where(c, *kind).alias(name) for name, kind in kinds.items()]).alias(c)
        for c in CONDITIONS])
    agreement = F.try_divide(F.col("in_both") + F.col("neither"), sum((F.col(k) for k in kinds), F.lit(0)))
    return totals.select(F.inline(F.array(*CONDITIONS))).withColumn("agreement", agreement)
