"""Incidents with the weather of the nearest station that reported that day.

Comparing every incident with every station of its day would grow with the
square of the data.  Incidents are therefore gathered into small map cells:
once per cell and day, the stations that can be nearest to any point of the
cell are found, and each incident is compared with those few only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citywx.functions.parse import fixed_width, to_double
from citywx.operators.enrich import exact_mean
from citywx.operators.ingest import parse_station_lines

EARTH_RADIUS_KM = 6371.0
# Side of a map cell in degrees, a few kilometres.
CELL_DEGREES = 0.05
# No point of a cell is further from its centre than half a side north plus half a side east.
CELL_RADIUS_KM = EARTH_RADIUS_KM * math.radians(CELL_DEGREES) * 1.001


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    h = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def station_positions(lines: DataFrame) -> DataFrame:
    """Listed stations as (station, station_lat, station_lon), each position once.

    Lines without a station code or two decimal numbers for the position are left out.
    """
    line = F.col("line")
    positioned = lines.select(
        "line",
        to_double(fixed_width(line, 48, 55), allow_spaces=True).alias("station_lat"),
        to_double(fixed_width(line, 56, 64), allow_spaces=True).alias("station_lon"),
    )
    return (
        parse_station_lines(positioned, keep=("station_lat", "station_lon"))
        .select(F.col("code").alias("station"), "station_lat", "station_lon")
        .dropna()
        .distinct()
    )


def station_days(observations: DataFrame) -> DataFrame:
    """One row per station and date: plain mean temperature, rain and snow if any observation has them."""
    return observations.groupBy("station", "date").agg(
        exact_mean("mean_temperature"), F.max("rain").alias("rain"), F.max("snow").alias("snow"))


def _cell(degrees: str) -> Column:
    return F.floor(F.col(degrees) / CELL_DEGREES)


def _centre(cell: str) -> Column:
    return (F.col(cell) + 0.5) * CELL_DEGREES


def nearest_station_weather(incidents: DataFrame, observations: DataFrame, positions: DataFrame) -> DataFrame:
    """Each incident with the nearest station observed on its date, and that station's weather.

    Repeated incidents stay repeated.  Equal distances go to the smaller
    station code; incidents on days without any observation are absent.
    """
    located = incidents.select(
        "id", "date", "primary_type", "latitude", "longitude",
        _cell("latitude").alias("cell_lat"), _cell("longitude").alias("cell_lon"))
    reporting = station_days(observations).join(positions, "station")
    cell_day = ["date", "cell_lat", "cell_lon"]

    # If s is nearest to a point p of the cell, then s is at most two cell
    # radii further from the centre than the station nearest to the centre.
    to_centre = distance_km(_centre("cell_lat"), _centre("cell_lon"), F.col("station_lat"), F.col("station_lon"))
    candidates = (
        located.select(*cell_day).distinct()
        .join(reporting, "date")
        .withColumn("to_centre", to_centre)
        .withColumn("closest", F.min("to_centre").over(Window.partitionBy(*cell_day)))
        .filter(F.col("to_centre") <= F.col("closest") + 2 * CELL_RADIUS_KM)
        .groupBy(*cell_day)
        .agg(F.collect_list(F.struct("station", "station_lat", "station_lon", "mean_temperature", "rain", "snow"))
             .alias("stations"))
    )
    measured = F.transform("stations", lambda s: F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), s["station_lat"], s["station_lon"]).alias("distance_km"),
        s["station"].alias("station"), s["mean_temperature"].alias("mean_temperature"),
        s["rain"].alias("rain"), s["snow"].alias("snow")))
    return (
        located.join(candidates, cell_day)
        .select("id", "date", "primary_type", F.array_min(measured).alias("nearest"))
        .select("id", "date", "primary_type", "nearest.station", "nearest.distance_km",
                "nearest.mean_temperature", "nearest.rain", "nearest.snow")
    )
