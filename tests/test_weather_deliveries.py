"""Weather files delivered again, corrected or shortened."""

from __future__ import annotations

import fixture_files
import pytest
from rowcompare import rows_of
from citywx.operators import enrich, ingest, views
from citywx.plans import refresh, weather_deliveries
from citywx.sources import store

def weather_line(station, day, temperature, flags):
    return fixture_files.weather_line(f"{station:06}", day, str(temperature), "10.0", "5.0", flags)


STATIONS = "code int, name string, long_name string"


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(["HEADER", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_corrected_files_leave_no_trace(spark, tmp_path):
    root = str(tmp_path)
    stations = spark.createDataFrame([(1, "AAA", "CHICAGO A"), (1, "AAB", "CHICAGO B"), (2, "BBB", "CHICAGO C"), (3, "CCC", "ELGIN")], STATIONS)
    first = {"000001-1-2010.op": [weather_line(1, "20100101", 30.0, "110000"), weather_line(1, "20100102", 40.0, "000001")],
             "000002-1-2010.op": [weather_line(2, "20100101", 50.0, "000000")], "000003-1-2010.op": [weather_line(3, "20100105", 1.0, "111111")]}
    corrected = {"000001-1-2010.op": [weather_line(1, "20100101", 32.0, "010000"), weather_line(1, "20100103", 10.0, "000000")]}
    doubled = {"000002-1-2010.op.gz": first["000002-1-2010.op"]}
    gone = {"000001-1-2010.op": []}
    incident_days = spark.createDataFrame([("THEFT", "2010-01-01", 3), ("THEFT", "2010-01-03", 1), ("ARSON", "2010-01-02", 2)],
                                          "primary_type string, date string, incidents long").selectExpr("primary_type", "date(date) date", "incidents")
    stored = {}
    for delivery in (first, corrected, corrected, doubled, gone):
        stored |= delivery
        version = weather_deliveries.apply_delivery(spark, root, _lines(spark, delivery), stations)
        expected = enrich.build_daily_weather(ingest.ingest_weather(_lines(spark, stored)), stations)
        daily = store.read_view_version(spark, root, weather_deliveries.DAILY_VIEW, version)
        assert rows_of(daily.drop("pairs")) == rows_of(expected)
        if delivery not in (first, doubled):
            continue
        weather_deliveries.publish_weather_views(spark, root, incident_days, refresh.VIEW_KEYS)
        incidents = incident_days.selectExpr("1L id", "date", "1 hour", "primary_type", "explode(sequence(1L, incidents)) i")
        weather = enrich.incident_weather(incidents, expected)
        for name, view in {"type_weather": views.type_weather(weather), "type_year": views.type_year(weather), "city_baseline": views.city_baseline(expected)}.items():
            assert rows_of(store.read_view(spark, root, name)) == rows_of(view), name


def test_only_changed_days_are_computed_again(spark):
    observations = "station int, date string, mean_temperature double, mean_visibility double, mean_wind_speed double, fog int, rain int, snow int, hail int, thunder int, tornado int"
    row = lambda day, temperature: (1, day, temperature, 5.0, 5.0, 0, 0, 0, 0, 0, 0)
    before = spark.createDataFrame([row("a", 1.0), row("b", 1.0), row("c", 1.0), row("d", 1.0)], observations)
    after = spark.createDataFrame([row("a", 1.0), row("b", 2.0), row("d", 1.0), row("d", 1.0)], observations)
    assert rows_of(weather_deliveries.changed_days(before, after)) == [("b",), ("c",), ("d",)]


def test_a_failed_delivery_is_applied_again(spark, tmp_path, monkeypatch):
    root, stations = str(tmp_path), spark.createDataFrame([(1, "AAA", "CHICAGO A")], STATIONS)
    deliver = lambda t: weather_deliveries.apply_delivery(spark, root, _lines(spark, {"000001-1-2010.op": [weather_line(1, "20100101", t, "000000")]}), stations)
    deliver(1.0)
    with monkeypatch.context() as patched:
        def fail(*_):
            raise OSError("made up for the test")
        patched.setattr(store, "announce_version", fail)
        with pytest.raises(OSError, match="made up"):
            deliver(2.0)
    read = lambda: store.read_view(spark, root, weather_deliveries.DAILY_VIEW).first()["mean_temperature"]
    assert read() == 1.0
    deliver(2.0)
    assert read() == 2.0
