"""Near repeats against a comparison of all incidents with all, and by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

from citywx.operators import near_repeats

SCHEMA = "id long, date date, hour int, primary_type string, latitude double, longitude double"


def _km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x[4:])) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _plain(rows, days, km):
    found = {}
    for a in rows:
        before = [b for b in rows if b[3] == a[3] and (b[1], b[2], b[0]) < (a[1], a[2], a[0]) and (a[1] - b[1]).days <= days and _km(a, b) <= km]
        if before:
            b = max(before, key=lambda r: (r[1], r[2], r[0]))
            found[a[0]] = (b[0], (a[1] - b[1]).days, round(_km(a, b), 6))
    return found


def _found(spark, rows, days, km):
    places = near_repeats.incident_places(spark.createDataFrame(rows, SCHEMA))
    got = near_repeats.near_repeats(places, days, km).collect()
    assert len({r["id"] for r in got}) == len(got)
    return {r["id"]: (r["previous_id"], r["days_since"], round(r["distance_km"], 6)) for r in got}


def test_equals_comparing_all_with_all(spark):
    pick = random.Random(4)
    # Made-up incidents, close together in a city, across the date line and around a pole; many share place and hour.
    corners = [(41.9, -87.6), (0.0, 180.0), (0.0, -180.0), (90.0, 10.0), (89.999, -170.0)]
    rows = []
    for i in range(500):
        lat, lon = pick.choice(corners)
        rows.append((i, dt.date(2015, 12, 20) + dt.timedelta(pick.randrange(40)), pick.randrange(3), pick.choice("AB"),
                     lat - pick.randrange(4) * 0.002, lon + pick.randrange(4) * 0.002))
    for days, km in ((14, 0.4), (0, 0.4), (5, 0.0)):
        expected = _plain(rows, days, km)
        assert expected and _found(spark, rows, days, km) == expected


def test_incidents_without_a_place_or_type_repeat_nothing(spark):
    day = dt.date(2015, 1, 1)
    rows = [(1, day, 1, None, 1.0, 1.0), (2, day, 1, None, 1.0, 1.0), (3, day, 1, "A", None, 1.0), (4, day, 1, "A", 1.0, 1.0), (5, day, 1, "A", 1.0, 1.0)]
    assert _found(spark, rows, 14, 0.4) == {5: (4, 0, 0.0)}
    assert _found(spark, [], 14, 0.4) == {}
