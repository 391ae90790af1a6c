"""The nearest reporting station of each incident, on hand-placed stations."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from citywx.operators.station_weather import EARTH_RADIUS_KM, nearest_station_weather, station_positions

DAY, LATER = datetime.date(2015, 3, 8), datetime.date(2015, 3, 9)
INCIDENT = "id long, date date, primary_type string, latitude double, longitude double"
OBSERVED = "station int, date date, mean_temperature double, rain int, snow int"
PLACED = "station int, station_lat double, station_lon double"


def _nearest(spark, incidents, observed, placed):
    return nearest_station_weather(spark.createDataFrame(incidents, INCIDENT), spark.createDataFrame(observed, OBSERVED),
                                   spark.createDataFrame(placed, PLACED)).collect()


def test_nearest_of_the_stations_that_reported_that_day(spark):
    incidents = [(1, DAY, "THEFT", 41.0, -87.0), (1, DAY, "THEFT", 41.0, -87.0), (2, LATER, None, 41.0, -87.0),
                 (3, datetime.date(2015, 3, 10), "THEFT", 41.0, -87.0)]
    observed = [(10, DAY, 30.0, 0, 1), (10, DAY, 33.0, 1, 0), (20, DAY, 50.0, 0, 0), (20, LATER, 51.0, 0, 0),
                (99, DAY, 1.0, 0, 0)]
    placed = [(10, 45.0, -87.0), (10, 41.0, -87.0), (20, 42.0, -87.0)]
    rows = sorted(_nearest(spark, incidents, observed, placed), key=lambda r: r["id"])
    assert [(r["id"], r["station"], r["mean_temperature"], r["rain"], r["snow"]) for r in rows] == [
        (1, 10, 31.5, 1, 1), (1, 10, 31.5, 1, 1), (2, 20, 51.0, 0, 0)]
    assert rows[0]["distance_km"] == 0
    assert abs(rows[2]["distance_km"] - EARTH_RADIUS_KM * 3.141592653589793 / 180) < 1e-6


def test_equal_distances_go_to_the_smaller_code(spark):
    observed = [(8, DAY, 2.0, 0, 0), (7, DAY, 1.0, 0, 0)]
    placed = [(8, 41.5, -87.0), (7, 41.5, -87.0)]
    assert [r["station"] for r in _nearest(spark, [(1, DAY, "THEFT", 41.0, -87.0)], observed, placed)] == [7]


def test_no_nearer_station_is_missed(spark):
    draw = random.Random(5)
    placed = [(s, draw.uniform(41, 41.4), draw.uniform(-88, -87.6)) for s in range(40)]
    incidents = [(i, DAY, "THEFT", draw.uniform(41, 41.4), draw.uniform(-88, -87.6)) for i in range(300)]
    everything = spark.createDataFrame(incidents, INCIDENT).crossJoin(spark.createDataFrame(placed, PLACED))
    # On so small an area the chord through the earth orders points like the distance on its surface.
    def at(lat, lon):
        lat, lon = F.radians(lat), F.radians(lon)
        return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    chord = sum((a - b) * (a - b) for a, b in zip(at("latitude", "longitude"), at("station_lat", "station_lon")))
    expected = {r[0]: r[1] for r in everything.groupBy("id").agg(F.min_by("station", chord)).collect()}
    found = _nearest(spark, incidents, [(s, DAY, 1.0, 0, 0) for s in range(40)], placed)
    assert {r["id"]: r["station"] for r in found} == expected


def test_positions_are_read_from_the_station_list(spark):
    def line(code, lat, lon):
        return f"{code:<6} ORD    CHICAGO/O HARE ARPT".ljust(48) + f"{lat:<8}{lon:<8}"
    lines = [line("725300", "+41.995", "-087.934"), line("725300", "+41.995", "-087.934"), line("725301", "", "-087.9"),
             line("LAT", "+41.9", "-087.9"), "725302 ORD    SHORT", None]
    rows = station_positions(spark.createDataFrame([(text,) for text in lines], "line string")).collect()
    assert [tuple(r) for r in rows] == [(725300, 41.995, -87.934)]
