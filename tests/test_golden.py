"""The hand-made city through the real file readers to every view and report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcompare import rows_of
from fixture_files import MESSAGES, write_fixture
from citywx.operators import deltas, enrich, ingest, messages, reports, views
from citywx.sources import files


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    paths = write_fixture(str(tmp_path_factory.mktemp("golden")))
    raw = files.read_incident_csv(spark, paths["incidents"])
    incidents = ingest.ingest_incidents(raw)
    lines = files.read_weather_files(spark, paths["weather"])
    observations = ingest.ingest_weather(lines)
    stations = ingest.parse_station_lines(files.read_station_lines(spark, paths["stations"]))
    communities = ingest.community_dimension(files.read_communities(spark, paths["communities"]))
    daily = enrich.build_daily_weather(observations, stations)
    categories = enrich.incident_categories(incidents, communities)
    weather_rows = enrich.incident_weather(incidents, daily)
    msgs = spark.createDataFrame(
        [(0, i, v) for i, v in enumerate(MESSAGES)], "partition int, offset bigint, value string")
    return {
        "incidents": incidents, "observations": observations, "stations": stations, "daily": daily,
        "categories": categories, "weather_rows": weather_rows, "raw": raw, "messages": msgs,
    }


def test_incident_ingest_reads_positions_and_wall_clock(city):
    got = {r["id"]: r for r in city["incidents"].collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1]["hour"] == 2 and got[1]["date"] == dt.date(2015, 3, 8)
    assert got[1]["description"] == 'BAG, "SMALL"'
    assert got[2]["hour"] == 0 and got[3]["hour"] == 12
    assert got[1]["city"] == "Chicago" and got[1]["state"] == "IL"
    assert got[1]["latitude"] == 41.88


def test_incident_rejects_name_incomplete_rows(city):
    classified = ingest.classify_incidents(ingest.incident_fields(city["raw"]))
    assert rows_of(ingest.incident_rejects(classified)) == [("7", "incomplete"), ("8", "incomplete")]


def test_daily_weather(city):
    expected = [
        (dt.date(2015, 3, 8), 32.0, 9.0, 6.0, 0, 1, 0, 0, 0, 0, 1),
        (dt.date(2015, 7, 4), 80.0, 9.0, 4.0, 0, 1, 0, 0, 1, 0, 0),
        (dt.date(2016, 1, 1), 20.0, 2.0, 12.0, 1, 0, 1, 0, 0, 0, 0),
        (dt.date(2016, 1, 3), 40.0, 10.0, 2.0, 0, 0, 0, 0, 0, 0, 1),
    ]
    assert rows_of(city["daily"]) == expected


def test_community_year(city):
    assert rows_of(views.community_year(city["categories"])) == [
        ("HYDE PARK", 2015, 1, 0, 0, 1, 0, 0, 0, 0, 0),
        ("LOOP", 2015, 3, 0, 0, 0, 0, 0, 2, 0, 1),
        ("LOOP", 2016, 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows_of(views.community_year_counts(city["categories"])) == [
        ("HYDE PARK", 2015, 1), ("LOOP", 2015, 3), ("LOOP", 2016, 1)]


def test_type_views(city):
    assert rows_of(views.type_weather(city["weather_rows"])) == [
        ("BATTERY", 1, 80.0, 0, 1, 0, 0, 1, 0, 0),
        ("MOTOR VEHICLE THEFT", 1, 80.0, 0, 1, 0, 0, 1, 0, 0),
        ("THEFT", 3, 28.0, 1, 2, 1, 0, 0, 0, 2),
    ]
    assert rows_of(views.type_year(city["weather_rows"])) == [
        ("BATTERY", 2015, 1), ("MOTOR VEHICLE THEFT", 2015, 1), ("THEFT", 2015, 2), ("THEFT", 2016, 1)]
    totals = views.type_year_totals(city["weather_rows"])
    assert rows_of(views.type_weather_from_totals(totals)) == rows_of(views.type_weather(city["weather_rows"]))


def test_city_baseline(city):
    assert rows_of(views.city_baseline(city["daily"])) == [
        ("Chicago", 43.0, 7.5, 6.0, 4, 1, 2, 1, 0, 1, 0, 2)]


def test_type_weather_report(city):
    tv = views.type_weather(city["weather_rows"])
    got = [tuple(r) for r in reports.type_weather_report(tv, views.city_baseline(city["daily"]), "THEFT").collect()]
    assert got == [
        (1, "Thefts Weather", "28.00", "66.67%", "66.67%", "33.33%", "33.33%"),
        (2, "Chicago Average", "43.00", "50.00%", "50.00%", "25.00%", "25.00%"),
    ]


def test_community_reports(city):
    cy = views.community_year(city["categories"])
    r1 = reports.community_report(cy, "LOOP").collect()
    assert [r["year"] for r in r1] == list(range(2006, 2017))
    assert r1[9]["num_thefts"] == 2 and r1[9]["num_other"] == 1 and sum(r1[0][1:]) == 0
    r2 = [tuple(r) for r in reports.community_type_report(cy, "LOOP", "THEFT").collect()]
    assert r2 == [(y, 2 if y == 2015 else 0) for y in range(2006, 2017)]
    with pytest.raises(ValueError):
        reports.community_type_report(cy, "LOOP", "ARSON")


def test_messages_change_the_current_views(city):
    decoded = messages.decode_reports(city["messages"])
    assert decoded.count() == 2
    cy = deltas.current_community_year(views.community_year(city["categories"]),
                                       deltas.community_year_deltas(decoded))
    got = {(r["community"], r["year"]): r for r in cy.collect()}
    assert got[("LOOP", 2015)]["crime_count"] == 4 and got[("LOOP", 2015)]["num_thefts"] == 3
    assert got[("UPTOWN", 2016)]["crime_count"] == 1 and got[("UPTOWN", 2016)]["num_other"] == 1
    tw = deltas.current_type_weather(views.type_weather(city["weather_rows"]), deltas.type_weather_deltas(decoded))
    t = {r["primary_type"]: r for r in tw.collect()}
    assert t["THEFT"]["count"] == 4 and t["THEFT"]["clear"] == 3 and t["THEFT"]["mean_temp"] == 28.0
    assert t["OTHER"]["count"] == 1 and t["OTHER"]["snow"] == 1 and t["OTHER"]["mean_temp"] is None


def test_message_rejects_reasons(city):
    rej = rows_of(messages.message_rejects(city["messages"]).select("offset", "reason"))
    assert rej == [(2, "empty_type"), (3, "field_count"), (4, "bad_number")]


def test_report_dispatch(city):
    cy = views.community_year(city["categories"])
    vw = {"community_year": cy, "type_weather": views.type_weather(city["weather_rows"]),
          "city_baseline": views.city_baseline(city["daily"])}
    assert reports.report(vw, community="LOOP").count() == 11
    assert reports.report(vw, community="LOOP", form_type="all").count() == 11
    assert reports.report(vw, community="LOOP", form_type="THEFT").count() == 11
    assert reports.report(vw, form_type="THEFT").count() == 2
    assert reports.report(vw, community="empty", form_type="ROBBERY").count() == 1
    for bad in [dict(), dict(form_type="all"), dict(form_type="ARSON"), dict(form_type="theft")]:
        with pytest.raises(ValueError):
            reports.report(vw, **bad)


def test_weather_file_reader_drops_headers_and_reads_gz(city, spark):
    obs = city["observations"]
    # Ten lines, three dropped by a missing-measure sentinel.
    assert obs.count() == 7
    assert obs.filter(F.col("file_year") == 2015).count() == 5
    assert obs.filter(F.col("station") == 725430).count() == 1


def test_unknown_community_gives_zero_rows_and_null_mean_stays_null(city, spark):
    cy = views.community_year(city["categories"])
    rows = reports.community_report(cy, "NOWHERE").collect()
    assert len(rows) == 11 and all(sum(r[1:]) == 0 for r in rows)
    # A type known only from reports has no batch mean temperature.
    tv = spark.createDataFrame([("OTHER", 1, None, 0, 0, 1, 0, 0, 0, 0)],
                               "primary_type string, count bigint, mean_temp double, fog bigint, rain bigint, "
                               "snow bigint, hail bigint, thunder bigint, tornado bigint, clear bigint")
    got = reports.type_weather_report(tv, views.city_baseline(city["daily"]), "OTHER").collect()
    assert got[0]["label"] == "Other Weather" and got[0]["mean_temp"] is None and got[0]["pct_snow"] == "100.00%"
