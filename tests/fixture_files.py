"""The small hand-made city used by the golden tests, written as raw files.

All rows are invented for the tests.
"""

from __future__ import annotations

import gzip
import os

STATION_LINES = [
    "USAF   WBAN  STATION NAME        CTRY ST  CALL  LAT     LON      ELEV(M)",
    "725300 ORD    CHICAGO/O HARE ARPT",
    "725340 MDW    CHICAGO/MIDWAY",
    "725430 RFD    ROCKFORD",
    "744655 KARR   CHICAGO/AURORA",
    "999999        CHICAGO/NO CALL",
]

COMMUNITIES_CSV = "community,code\nUPTOWN,3\nLOOP,32\nHYDE PARK,41\n"

# station, yyyymmdd, temperature, visibility, wind, flags
OBSERVATIONS = [
    ("725300", "20150308", "30.0", "10.0", "5.0", "000000"),
    ("725340", "20150308", "34.0", "8.0", "7.0", "010000"),
    ("725300", "20150704", "80.0", "9.0", "4.0", "010010"),
    ("725340", "20150704", "9999.9", "9.0", "4.0", "000001"),
    ("725300", "20160101", "20.0", "2.0", "12.0", "101000"),
    ("725340", "20160101", "22.0", "999.9", "10.0", "000100"),
    ("725300", "20160102", "25.0", "10.0", "999.9", "000000"),
    ("725340", "20160103", "40.0", "10.0", "2.0", "000000"),
    ("725430", "20150308", "10.0", "1.0", "1.0", "111111"),
    ("744655", "20150308", "10.0", "1.0", "1.0", "111111"),
]

WEATHER_HEADER = ("STN--- WBAN   YEARMODA    TEMP       DEWP      SLP        STP       VISIB      WDSP"
                  "     MXSPD   GUST    MAX     MIN   PRCP   SNDP   FRSHTT")

# id, occurred_at, primary_type, description, community_area, latitude, longitude
INCIDENTS = [
    ("1", "03/08/2015 02:30:00 AM", "THEFT", 'BAG, "SMALL"', "32", "41.88", "-87.63"),
    ("2", "03/08/2015 12:05:00 AM", "THEFT", "RETAIL", "32", "41.88", "-87.63"),
    ("3", "07/04/2015 12:05:00 PM", "BATTERY", "SIMPLE", "41", "41.79", "-87.59"),
    ("4", "07/04/2015 11:59:00 PM", "MOTOR VEHICLE THEFT", "CAR", "32", "41.88", "-87.63"),
    ("5", "01/01/2016 01:00:00 AM", "THEFT", "RETAIL", "0", "41.88", "-87.63"),
    ("6", "01/02/2016 09:00:00 AM", "HOMICIDE", "UNSPECIFIED", "32", "41.88", "-87.63"),
    ("7", "01/01/2016 09:00:00 AM", "ROBBERY", "ARMED", "3", "", "-87.65"),
    ("8", "01/01/2016 09:00:00 AM", "ASSAULT", "SIMPLE", "", "41.96", "-87.65"),
]

MESSAGES = [
    "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1",
    "1,1,2016,12,OTHER,UPTOWN,20.0,0,0,1,0,0,0,0",
    "1,1,2016,12,empty,UPTOWN,20.0,0,0,0,0,0,0,1",
    "1,1,2016,12,THEFT,LOOP,20.0,0,0,0,0,0,0",
    "x,1,2016,12,THEFT,LOOP,20.0,0,0,0,0,0,0,1",
]


def weather_line(station, ymd, temp, vis, wind, flags) -> str:
    cells = [" "] * 138
    def put(start, end, text, right=True):
        width = end - start
        text = text.rjust(width) if right else text.ljust(width)
        cells[start:end] = list(text)
    put(0, 6, station, right=False)
    put(7, 12, "14819", right=False)
    put(14, 22, ymd, right=False)
    put(24, 30, temp)
    put(68, 73, vis)
    put(78, 83, wind)
    put(132, 138, flags, right=False)
    return "".join(cells)


def csv_field(v: str) -> str:
    return '"' + v.replace('"', '""') + '"'


def incident_csv_row(rec) -> str:
    id_, occurred, ptype, desc, area, lat, lon = rec
    cells = [""] * 22
    cells[0], cells[2], cells[5], cells[6] = id_, occurred, ptype, desc
    cells[13], cells[19], cells[20] = area, lat, lon
    cells[18] = "01/01/2017 12:00:00 PM"
    return ",".join(csv_field(c) if c else "" for c in cells)


def write_fixture(folder: str) -> dict[str, str]:
    """Write the raw files below ``folder``; returns their paths."""
    paths = {
        "stations": os.path.join(folder, "station_codes.txt"),
        "communities": os.path.join(folder, "communities.csv"),
        "weather": os.path.join(folder, "weather"),
        "incidents": os.path.join(folder, "incidents"),
    }
    os.makedirs(paths["weather"])
    os.makedirs(paths["incidents"])
    with open(paths["stations"], "w") as f:
        f.write("\n".join(STATION_LINES) + "\n")
    with open(paths["communities"], "w") as f:
        f.write(COMMUNITIES_CSV)
    by_file: dict[str, list[str]] = {}
    for obs in OBSERVATIONS:
        name = f"{obs[0]}-14819-{obs[1][:4]}.op"
        by_file.setdefault(name, []).append(weather_line(*obs))
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        body = "\n".join([WEATHER_HEADER] + lines) + "\n"
        if i == 0:
            with gzip.open(os.path.join(paths["weather"], name + ".gz"), "wt") as f:
                f.write(body)
        else:
            with open(os.path.join(paths["weather"], name), "w") as f:
                f.write(body)
    header = ",".join(f"c{i}" for i in range(22))
    with open(os.path.join(paths["incidents"], "part-0.csv"), "w") as f:
        f.write(header + "\n" + "\n".join(incident_csv_row(r) for r in INCIDENTS) + "\n")
    return paths
