"""Form validation boundaries, message encoding and decoding, on rows made up for the tests."""

from __future__ import annotations

from citywx.operators import messages, submissions

POST_COLUMNS = ("post_id bigint, month string, day string, year string, hour string, crime_type string, "
                "community string, temperature string, fog string, rain string, snow string, hail string, "
                "thunder string, tornado string")


def _post(pid, **over):
    base = dict(month="3", day="8", year="2015", hour="14", crime_type="THEFT", community="LOOP",
                temperature="35.0", fog=None, rain=None, snow=None, hail=None, thunder=None, tornado=None)
    base.update(over)
    return (pid, base["month"], base["day"], base["year"], base["hour"], base["crime_type"], base["community"],
            base["temperature"], base["fog"], base["rain"], base["snow"], base["hail"], base["thunder"],
            base["tornado"])


CASES = [
    (dict(), None),
    (dict(month="0"), None), (dict(month="12"), None), (dict(month="-1"), "range"), (dict(month="13"), "range"),
    (dict(month=""), "blank"), (dict(month=None), "blank"),
    (dict(day="0"), None), (dict(day="31", month="2"), None), (dict(day="32"), "range"), (dict(day="-1"), "range"),
    (dict(year="2001"), None), (dict(year="2016"), None), (dict(year="2000"), "range"), (dict(year="2017"), "range"),
    (dict(hour="0"), None), (dict(hour="23"), None), (dict(hour="24"), "range"), (dict(hour="-1"), "range"),
    (dict(year="20l6"), "bad_number"), (dict(temperature="warm"), "bad_number"), (dict(rain="yes"), "bad_number"),
    (dict(rain="2"), None), (dict(crime_type="empty"), None), (dict(crime_type="theft"), None),
    (dict(community="LOOP, EAST"), "comma"), (dict(community="  LOOP"), None), (dict(month=" 5 "), None),
    (dict(month="13", community="A,B"), "range"), (dict(community=""), "blank"),
]


def test_validation_boundaries(spark):
    posts = spark.createDataFrame([_post(i, **over) for i, (over, _) in enumerate(CASES)], POST_COLUMNS)
    got = {r["post_id"]: r["reject_reason"] for r in submissions.validate_posts(posts).collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_encoded_messages_decode_to_the_same_fields(spark):
    posts = spark.createDataFrame([
        _post(1),
        _post(2, temperature="-3", rain="2", snow="1"),
        _post(3, temperature="101.50", month="+05", fog="0"),
        _post(4, temperature="0.0001"),
        _post(5, month="13"),
    ], POST_COLUMNS)
    validated = submissions.validate_posts(posts)
    msgs = submissions.report_messages_of_posts(validated)
    values = {r["post_id"]: r["value"] for r in msgs.collect()}
    assert values[1] == "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1"
    assert values[2] == "3,8,2015,14,THEFT,LOOP,-3.0,0,2,1,0,0,0,0"
    assert values[3] == "5,8,2015,14,THEFT,LOOP,101.5,0,0,0,0,0,0,1"
    assert values[4] == "3,8,2015,14,THEFT,LOOP,0.0001,0,0,0,0,0,0,1"
    assert 5 not in values
    as_topic = msgs.selectExpr("0 AS partition", "post_id AS offset", "value")
    decoded = {r["offset"]: r for r in messages.decode_reports(as_topic).collect()}
    typed = {r["post_id"]: r for r in submissions.with_submission_clear(validated.filter("accepted")).collect()}
    for pid, row in typed.items():
        for f in ("month", "day", "year", "hour", "primary_type", "community", "temperature",
                  "fog", "rain", "snow", "hail", "thunder", "tornado", "clear"):
            assert decoded[pid][f] == row[f], (pid, f)


def test_message_decoding_rules(spark):
    values = [
        "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1",       # accepted
        "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1,,,",    # trailing commas stripped: accepted
        "3,8,2019,14,theft,LOOP,35,0,0,0,0,0,2,1",         # no range check, lower case kept
        "3,8,2015,14,THEFT,LOOP, EAST,35.0,0,0,0,0,0,0,1",  # 15 fields
        "3,8,2015,14,empty,LOOP,35.0,0,0,0,0,0,0,1",       # empty type
        "3,8,2015,14,THEFT,LOOP,warm,0,0,0,0,0,0,1",       # bad temperature
        "3,8,2015, 14,THEFT,LOOP,35.0,0,0,0,0,0,0,1",      # space in an integer
        "",                                                 # one empty field
    ]
    rows = [(0, i, v) for i, v in enumerate(values)] + [(0, 0, values[0])]  # a redelivery
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    accepted = sorted(r["offset"] for r in messages.decode_reports(df).collect())
    assert accepted == [0, 1, 2]
    rejects = sorted((r["offset"], r["reason"]) for r in messages.message_rejects(df).collect())
    assert rejects == [(3, "field_count"), (4, "empty_type"), (5, "bad_number"), (6, "bad_number"),
                       (7, "field_count")]
