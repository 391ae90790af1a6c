"""Inputs carried all the way to what readers see: delivered files and submitted forms."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from citywx.plans import catalog, refresh
from citywx.sources import files
from citywx.sources.topic import publish_reports
from fixture_files import write_fixture


def test_views_refreshed_from_delivered_files(spark, tmp_path):
    paths = write_fixture(str(tmp_path))
    with open(f"{paths['weather']}/station_list.txt", "w") as beside:  # not weather
        beside.write("725300 ORD    CHICAGO/O HARE ARPT\n")
    with open(f"{paths['weather']}/725300-14819-2014.op", "w") as short:
        short.write("header\n\nshort\n")
    rows = refresh.refresh_from_files(spark, paths["incidents"], paths["weather"], paths["stations"],
                                      paths["communities"], str(tmp_path / "root")).collect()
    found = {r["result"]: (r["rows"], r["total"]) for r in rows}
    assert found["community_year"] == found["community_year_counts"] == (3, 5)
    assert found["incident_record_rejects"] == (2, 2)
    assert found["weather_line_rejects"] == (5, 5)  # three with a missing measure, an empty line and a short one
    assert found["city_baseline"][0] == 1


def test_weather_lines_keep_their_numbers(spark, tmp_path):
    (tmp_path / "1-2-2015.op").write_text("header\n\n  a  \r\nb")
    (tmp_path / "stations.txt").write_text("header\nx\n")
    rows = files.read_weather_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [("1-2-2015.op", i, t) for i, t in enumerate(["header", "", "  a  ", "b"])]


def test_folder_topic_keeps_line_breaks_and_numbers_messages(spark, tmp_path):
    values = [f"a\n{i}" for i in range(50)]
    publish_reports(spark.createDataFrame([(v,) for v in values], "value string").repartition(3), "parquet",
                    {"path": str(tmp_path / "topic")})
    rows = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert sorted(r["value"] for r in rows) == sorted(values)
    sizes = Counter(r["partition"] for r in rows)
    assert {(r["partition"], r["offset"]) for r in rows} == {(p, o) for p, n in sizes.items() for o in range(n)}


def test_submitted_forms_reach_the_counts(spark, sf0001, tmp_path):
    """The forms are made up: one twice, one of type 'empty', one with a line break, one rejected."""
    data = tmp_path / "data"
    for table in ("incident_records", "community_names"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(str(data / f"{table}.parquet"))
    fields = ["month", "day", "year", "hour", "crime_type", "community", "temperature"]
    posts = [("3", "8", "2015", "1", "THEFT", "NORTH POINT GATE", "30"), ("3", "8", "2015", "1", "THEFT", "NORTH POINT GATE", "30"),
             ("3", "8", "2015", "1", "empty", "NORTH POINT GATE", "30"), ("3", "8", "2015", "1", "THEFT", "A\nB", "30"),
             ("13", "8", "2015", "1", "THEFT", "NORTH POINT GATE", "30")]
    schema = "post_id long, posted_at timestamp, " + ", ".join(f"{f} string" for f in fields)
    frame = spark.createDataFrame([(i, datetime.datetime(2016, 1, 1), *p) for i, p in enumerate(posts)], schema)
    frame = frame.withColumns({f: F.lit(None).cast("string") for f in ("fog", "rain", "snow", "hail", "thunder", "tornado")})
    frame.write.parquet(str(data / "form_posts.parquet"))
    batch = catalog.publish_community_year(spark, str(data)).filter("community = 'NORTH POINT GATE' AND year = 2015")
    known = sum(r["crime_count"] for r in batch.collect())
    rows = {tuple(r) for r in catalog.form_posts_to_views(spark, str(data)).collect()}
    assert rows == {("NORTH POINT GATE", 2015, known, 2, known + 2), ("A\nB", 2015, 0, 1, 1)}
