"""Incidents that follow another of the same type close by in place and time.

Comparing every incident with every other would grow with the square of the
data.  Incidents of one type, place and hour are gathered into one row first,
and rows meet only within a cell of space and time, so the work grows with the
places and hours near an incident and not with the incidents that happened there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.operators.station_weather import EARTH_RADIUS_KM, distance_km

AXES = ("x", "y", "z")


def incident_places(incidents: DataFrame) -> DataFrame:
    """The ids of the incidents of each type, place, date and hour.

    Each id occurs once in ``incidents``.  Rows without a type, position, date or hour are left out.
    """
    place = ["primary_type", "latitude", "longitude", "date", "hour"]
    return incidents.dropna(subset=place).groupBy(*place).agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _positioned(places: DataFrame) -> DataFrame:
    """Places with their point in space (km from the centre of the earth), day and hour as numbers."""
    lat, lon, day = F.radians("latitude"), F.radians("longitude"), F.unix_date("date")
    return places.withColumns({
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM, "day": day, "time": day * 24 + F.col("hour")})


def near_repeats(places: DataFrame, days: int = 14, km: float = 0.4) -> DataFrame:
    """Each incident that another of its type precedes by at most ``days`` calendar days within ``km``.

    ``places`` comes from ``incident_places``; store it first, as it is read
    twice.  Of several preceding incidents the latest counts; within one hour
    the smaller id comes first.
    """
    # Straight lines are shorter than the way over the ground, so near points differ by at most km on each axis.
    reach = km + 1e-6
    side, period = 4 * reach, days + 1
    points = _positioned(places)
    later = points.select(
        "primary_type", "date", "day", "time", "ids", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        *[F.floor(F.col(a) / side).alias(f"cell_{a}") for a in AXES], F.floor(F.col("day") / period).alias("period"))
    earlier = points.select(
        "primary_type", "latitude", "longitude", F.col("day").alias("b_day"), F.col("time").alias("b_time"), F.col("ids").alias("b_ids"), *AXES)
    for a in AXES:
        cells = F.sequence(F.floor((F.col(a) - reach) / side), F.floor((F.col(a) + reach) / side))
        earlier = earlier.withColumn(f"cell_{a}", F.explode(cells)).drop(a)
    earlier = earlier.withColumn("period", F.explode(F.sequence(F.floor(F.col("b_day") / period), F.floor((F.col("b_day") + days) / period))))

    near = (
        later.join(earlier, ["primary_type", *[f"cell_{a}" for a in AXES], "period"])
        .filter((F.col("b_time") <= F.col("time")) & (F.col("day") - F.col("b_day") <= days))
        .withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
        .filter(F.col("distance_km") <= km)
    )
    days_since = (F.col("day") - F.col("b_day")).alias("days_since")
    before = F.struct("b_time", F.element_at("b_ids", -1).alias("previous_id"), days_since, "distance_km")
    within_hour = F.transform("b_ids", lambda i: F.struct(F.col("b_time"), i.alias("previous_id"), days_since, F.col("distance_km")))
    candidates = near.groupBy(F.get("ids", F.lit(0)).alias("place"), "primary_type", "date").agg(
        F.first("ids").alias("ids"),
        F.max(F.when(F.col("b_time") < F.col("time"), before)).alias("before"),
        F.flatten(F.collect_list(F.when(F.col("b_time") == F.col("time"), within_hour))).alias("within_hour"))
    previous = F.coalesce(F.array_max(F.filter("within_hour", lambda p: p["previous_id"] < F.col("id"))), F.col("before"))
    return (
        candidates.withColumn("id", F.explode("ids"))
        .select("id", "date", "primary_type", previous.alias("p")).filter(F.col("p").isNotNull())
        .select("id", "date", "primary_type", "p.previous_id", "p.days_since", "p.distance_km")
    )
