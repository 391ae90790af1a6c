"""Reports that official incidents cover, worked out by hand."""

from __future__ import annotations

import datetime

from citywx.operators.reconcile import corrected_counts, covered_reports
from citywx.schemas import CATEGORIES

DAY = datetime.date(2015, 3, 8)


def _incident(id_, community, date, category):
    return (id_, community, date, *[int(c == category) for c in CATEGORIES])


def test_each_incident_covers_one_report(spark):
    reports = spark.createDataFrame(
        [("LOOP", 2015, 3, 8, "THEFT")] * 3
        + [("LOOP", 2015, 3, 8, "theft"), ("LOOP", 2015, 2, 31, "THEFT"), ("LOOP", 2015, 0, 0, "THEFT"),
           ("Loop", 2015, 3, 8, "THEFT"), ("LOOP", 123456, 3, 8, "THEFT")],
        "community string, year int, month int, day int, primary_type string")
    incidents = spark.createDataFrame(
        [_incident(1, "LOOP", DAY, "theft"), _incident(1, "LOOP", DAY, "theft"), _incident(2, "LOOP", DAY, "theft"),
         _incident(3, "LOOP", DAY, "other"), _incident(4, "LOOP", DAY, "other"), _incident(5, "UPTOWN", DAY, "theft")],
        "id long, community string, date date, " + ", ".join(f"{c} int" for c in CATEGORIES))
    current = spark.createDataFrame([("LOOP", 2015, 20), ("Loop", 2015, 1), ("LOOP", 123456, 1), ("UPTOWN", 2015, 1)],
                                    "community string, year int, crime_count long")
    rows = corrected_counts(covered_reports(reports, incidents), current).collect()
    assert {tuple(r) for r in rows} == {
        ("LOOP", 2015, 6, 3, 3, 17), ("Loop", 2015, 1, 0, 1, 1), ("LOOP", 123456, 1, 0, 1, 1)}
