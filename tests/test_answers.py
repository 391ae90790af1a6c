"""Report requests answered as lines of text, from small views made up here."""

from __future__ import annotations

from citywx.operators.answers import answer_lines, request_errors
from citywx.schemas import CATEGORY_COUNT_COLUMNS, FLAGS

WEATHER = ", ".join(f"{f} long" for f in (*FLAGS, "clear"))


def _answers(spark, requests, days=((40.0, 4),)):
    counts = ", ".join(f"{c} long" for c in CATEGORY_COUNT_COLUMNS)
    community = spark.createDataFrame([("LOOP", 2015, 1, 2, 3, 4, 5, 6, 7, 8)], f"community string, year int, {counts}")
    types = spark.createDataFrame([("THEFT", 8, 51.5, 1, 2, 0, 0, 0, 0, 4)],
                                  f"primary_type string, count long, mean_temp double, {WEATHER}")
    baseline = spark.createDataFrame([("Chicago", t, n, 1, 1, 1, 0, 0, 0, 2) for t, n in days],
                                     f"city string, mean_temperature double, count long, {WEATHER}")
    rows = answer_lines(requests, community, types, baseline, (2014, 2015)).collect()
    return {(r["request_id"], r["line"]): r["cells"] for r in rows}


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, community string, crime_type string")


def test_every_kind_of_report(spark):
    requests = _requests(spark, [(1, "LOOP", "all"), (2, "LOOP", "THEFT"), (3, None, "THEFT"), (4, "empty", "OTHER"),
                                 (5, None, None), (6, "LOOP", "ARSON"), (7, "NOWHERE", None)])
    lines = _answers(spark, requests)
    assert lines[1, 0][:3] == ["Year", "Homicides", "Robberies"] and len(lines[1, 0]) == 9
    assert lines[1, 1] == ["2014"] + ["0"] * 8
    assert lines[1, 2] == ["2015", "1", "2", "3", "4", "5", "6", "7", "8"]
    assert [lines[2, i] for i in range(3)] == [["Year", "Thefts"], ["2014", "0"], ["2015", "6"]]
    assert lines[3, 1] == ["Thefts Weather", "51.50", "50.00%", "25.00%", "0.00%", "12.50%"]
    assert lines[3, 2] == ["Chicago Average", "40.00", "50.00%", "25.00%", "25.00%", "25.00%"]
    assert lines[4, 1] == lines[3, 2] and (4, 2) not in lines  # no incidents of that type
    assert lines[7, 2] == ["2015"] + ["0"] * 8
    assert {i for i, _ in lines} == {1, 2, 3, 4, 7}
    assert {r["request_id"] for r in request_errors(requests).collect()} == {5, 6}


def test_equal_requests_and_no_weather(spark):
    lines = _answers(spark, _requests(spark, [(1, None, "OTHER"), (2, None, "THEFT"), (3, None, "THEFT")]), days=())
    assert set(lines) == {(1, 0), (2, 0), (2, 1), (3, 0), (3, 1)}
