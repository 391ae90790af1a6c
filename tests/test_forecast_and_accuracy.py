"""Forecasts of incidents, and reported against observed weather, by hand-worked results."""

from __future__ import annotations

import pytest
from rowcompare import rows_of
from citywx.operators import forecast, report_accuracy
from citywx.plans import catalog
from citywx.schemas import FLAGS

MONTHLY = "community string, year int, month int, crime_count long"


def test_forecast_year_and_row_order_have_no_influence(spark):
    past = [(c, y, m, 10 * k + m) for k, c in enumerate(("A", "B", None)) for y in (2013, 2014, 2015) for m in range(1, 13)]
    later = [("A", 2016, 3, 999), ("NEW", 2016, 1, 50), ("A", 2017, 1, 5)]
    plain = forecast.forecast_incidents(spark.createDataFrame(past, MONTHLY), 2016)
    found = forecast.forecast_incidents(spark.createDataFrame((past + later)[::-1], MONTHLY), 2016)
    assert rows_of(plain.drop("incidents"), 12) == rows_of(found.drop("incidents"), 12)
    assert found.count() == 36 and {r["incidents"] for r in found.filter("community = 'A' AND month = 3").collect()} == {999}
    # The city is expected to have as many incidents as in the year before.
    assert sum(r["forecast"] for r in found.collect()) == pytest.approx(sum(r[3] for r in past if r[1] == 2015))


def test_no_history_gives_no_forecast(spark):
    assert forecast.forecast_incidents(spark.createDataFrame([("A", 2016, 1, 5)], MONTHLY), 2016).collect() == []
    assert forecast.forecast_incidents(spark.createDataFrame([], MONTHLY), 2016).collect() == []


def test_forecast_is_no_worse_than_an_even_twelfth(spark, data_root):
    monthly = catalog.monthly_community_counts(spark, f"{data_root}/sf0.1").cache()
    counts = {(r["community"], r["year"], r["month"]): r["crime_count"] for r in monthly.collect()}
    for year in range(2004, 2017):
        rows = forecast.forecast_incidents(monthly, year).collect()
        even = {c: sum(counts.get((c, year - 1, m), 0) for m in range(1, 13)) / 12 for c in {r["community"] for r in rows}}
        error = sum((r["forecast"] - r["incidents"]) ** 2 for r in rows)
        assert error <= 1.05 * sum((even[r["community"]] - r["incidents"]) ** 2 for r in rows), year
    monthly.unpersist()


def test_reported_weather_against_the_day(spark):
    flags = ", ".join(f"{f} int" for f in (*FLAGS, "clear"))
    day = spark.createDataFrame([("2015-03-08", 0, 1, 0, 0, 0, 0, 0)], f"d string, {flags}").selectExpr("date(d) date", *FLAGS, "clear")
    # Made-up reports: right about rain, a 2 for rain, fog instead, and two on days that do not exist or have no weather.
    reports = spark.createDataFrame([(2015, 3, 8, 0, 1, 0, 0, 0, 0, 0), (2015, 3, 8, 0, 2, 0, 0, 0, 0, 0), (2015, 3, 8, 1, 0, 0, 0, 0, 0, 0),
                                     (2015, 2, 31, 1, 1, 1, 1, 1, 1, 1), (2015, 3, 9, 1, 1, 1, 1, 1, 1, 1)], f"year int, month int, day int, {flags}")
    found = {r["condition"]: tuple(r)[1:] for r in report_accuracy.reported_weather_accuracy(reports, day).collect()}
    assert found == {c: (0, 0, 0, 3, 1.0) for c in (*FLAGS, "clear")} | {"rain": (1, 0, 2, 0, 1 / 3), "fog": (0, 1, 0, 2, 2 / 3)}
    empty = report_accuracy.reported_weather_accuracy(reports.limit(0), day).collect()
    assert len(empty) == 7 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, None)}
