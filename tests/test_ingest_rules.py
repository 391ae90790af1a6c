"""Row-level rules of the incident, weather and station ingest, on odd rows
made up for the tests."""

from __future__ import annotations

import datetime as dt

from citywx.operators import ingest
from citywx.schemas import INCIDENT_RECORD_SCHEMA
from fixture_files import weather_line


def _incident(spark, rows):
    """Rows of (id, occurred_at, type, area, lat, lon) in the 22-column layout."""
    full = []
    for id_, occurred, ptype, area, lat, lon in rows:
        cells = [None] * 22
        cells[0], cells[2], cells[5], cells[6] = id_, occurred, ptype, "X"
        cells[13], cells[19], cells[20] = area, lat, lon
        full.append(tuple(cells))
    return spark.createDataFrame(full, INCIDENT_RECORD_SCHEMA)


def test_incident_reasons_in_order(spark):
    raw = _incident(spark, [
        ("7.0", "3/8/2015 2:30:00 AM", "THEFT", "25", "41.9", "-87.6"),      # kept, unpadded time
        ("8", "03/08/2015 12:00:00 PM", "THEFT ", "25", "41.9", "-87.6"),   # kept, noon
        ("abc", "03/08/2015 02:30:00 AM", "THEFT", "25", "41.9", "-87.6"),  # bad_id
        ("9", "02/30/2015 02:30:00 AM", "THEFT", "25", "41.9", "-87.6"),    # bad_timestamp: no such day
        ("10", "2015-03-08T02:30:00", "THEFT", "25", "41.9", "-87.6"),      # bad_timestamp: ISO form
        ("11", "03/08/15 02:30:00 AM", "THEFT", "25", "41.9", "-87.6"),     # bad_timestamp: 2-digit year
        ("12", "", "THEFT", "25", "41.9", "-87.6"),                         # bad_timestamp: empty
        ("13", "03/08/2015 02:30:00 AM", "THEFT", "N/A", "41.9", "-87.6"),  # bad_number
        ("14", "03/08/2015 02:30:00 AM", "THEFT", "25", "", "-87.6"),       # incomplete
        ("abc", "bad", "THEFT", None, "41.9", "-87.6"),                     # incomplete wins
        ("-15.9", "03/08/2015 02:30:00 AM", "THEFT", "25", "41.9", "x"),    # bad_number
    ])
    classified = ingest.classify_incidents(ingest.incident_fields(raw))
    got = [(r["raw_id"], r["reason"]) for r in classified.collect()]
    assert got == [
        ("7.0", None), ("8", None), ("abc", "bad_id"), ("9", "bad_timestamp"), ("10", "bad_timestamp"),
        ("11", "bad_timestamp"), ("12", "bad_timestamp"), ("13", "bad_number"), ("14", "incomplete"),
        ("abc", "incomplete"), ("-15.9", "bad_number"),
    ]
    kept = {r["id"]: r for r in ingest.kept_incidents(classified).collect()}
    assert kept[7]["hour"] == 2 and kept[7]["date"] == dt.date(2015, 3, 8)
    assert kept[8]["hour"] == 12 and kept[8]["primary_type"] == "THEFT "


def test_weather_reasons(spark):
    good = weather_line("725300", "20150308", "30.0", "10.0", "5.0", "010000")
    rows = [
        ("725300-14819-2015.op", 0, "header line"),
        ("725300-14819-2015.op", 1, good),
        ("725300-14819-2015.op", 2, good[:100]),
        ("725300-14819-2015.op", 3, good[:24] + "  **.*" + good[30:]),
        ("725300-14819-2015.op", 4, good[:14] + "20150230" + good[22:]),
        ("725300-14819-2015.op", 5, weather_line("725300", "20150309", "9999.9", "10.0", "5.0", "000000")),
        ("stations.txt", 1, good),
        ("725300-14819-2014.op.gz", 1, good),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    kept = ingest.ingest_weather(lines).collect()
    assert [(r["station"], r["rain"], r["fog"], r["file_year"]) for r in kept] == [(725300, 1, 0, 2015), (725300, 1, 0, 2014)]
    rejects = [(r["line_no"], r["reason"]) for r in ingest.weather_rejects(lines).collect()]
    assert rejects == [(2, "short_line"), (3, "bad_value"), (4, "bad_value"), (5, "missing_measure")]


def test_station_lines(spark):
    lines = spark.createDataFrame([
        ("725300 ORD    CHICAGO/O HARE ARPT  US IL",),
        ("744655 KARR   CHICAGO/AURORA",),
        ("999999        CHICAGO/NO CALL",),
        ("12345X AB     SHORT",),
        ("725300 ORX    Chicago Ridge Arpt",),
        ("short",),
    ], "line string")
    got = [tuple(r) for r in ingest.parse_station_lines(lines).collect()]
    assert got == [
        (725300, "ORD", "CHICAGO/O HARE ARPT"),
        (None, "AB ", "SHORT"),
        (725300, "ORX", "Chicago Ridge Arpt"),
    ]


def test_coordinates_truncate_only_on_request(spark):
    raw = _incident(spark, [("1", "03/08/2015 02:30:00 AM", "THEFT", "25", "41.98", "-87.65")])
    full = ingest.kept_incidents(ingest.classify_incidents(ingest.incident_fields(raw))).first()
    whole = ingest.kept_incidents(
        ingest.classify_incidents(ingest.incident_fields(raw), truncate_coordinates=True)).first()
    assert (full["latitude"], full["longitude"]) == (41.98, -87.65)
    assert (whole["latitude"], whole["longitude"]) == (41.0, -87.0)


def test_display_key(spark):
    from pyspark.sql import functions as F
    from citywx.functions.text import display_key
    df = spark.createDataFrame([("LOOP", 2015), (None, 2016), ("UPTOWN", None)], "c string, y int")
    assert [r[0] for r in df.select(display_key(F.col("c"), F.col("y"))).collect()] == ["LOOP-2015", None, None]


def test_wall_clock_does_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F
    from citywx.functions.parse import to_wall_clock, utc_date, utc_hour
    from citywx.streaming.report_stream import utc_hour_start
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/08/2015 02:30:00 AM",), ("12/31/2016 12:59:59 PM",), ("1/1/2016 12:00:00 AM",),
                                    ("02/29/2015 01:00:00 AM",), ("01/01/2016 13:00:00 PM",), ("01/01/2016 01:00:60 AM",)],
                                   "t string")
        got = [(r[0], r[1]) for r in df.select(utc_hour(to_wall_clock(F.col("t"))),
                                               utc_date(to_wall_clock(F.col("t")))).collect()]
        assert [h for h, _ in got] == [2, 12, 0, None, None, None]
        assert got[0][1] == dt.date(2015, 3, 8)
        secs = df.select(F.unix_seconds(to_wall_clock(F.col("t")))).first()[0]
        assert secs == 1425781800
        hours = spark.createDataFrame([(1425781800 + 1234,)], "s long").select(
            F.unix_seconds(utc_hour_start(F.timestamp_seconds("s")))).first()[0]
        assert hours == 1425780000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
