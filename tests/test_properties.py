"""Property tests: generated values survive encoding and decoding exactly."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citywx.operators import messages, submissions
from citywx.schemas import INCIDENT_SCHEMA
from citywx.sources import archive

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=",\x00"), max_size=12)
finite = st.floats(allow_nan=False, allow_infinity=False, width=64)

post = st.tuples(
    st.integers(0, 12), st.integers(0, 31), st.integers(2001, 2016), st.integers(0, 23),
    text.filter(lambda s: s not in ("", "empty")), text.filter(lambda s: s != ""),
    st.floats(min_value=-200, max_value=200, allow_nan=False).map(lambda x: round(x, 3)),
    st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=6, max_size=6),
)


@SETTINGS
@given(st.lists(post, min_size=1, max_size=20))
def test_messages_of_posts_decode_to_the_posted_fields(spark, posts):
    # Generated form posts: made-up values, sent as text like a browser would.
    rows = [(i, str(m), str(d), str(y), str(h), t, c, repr(temp), *[None if f is None else str(f) for f in flags])
            for i, (m, d, y, h, t, c, temp, flags) in enumerate(posts)]
    df = spark.createDataFrame(rows, "post_id bigint, month string, day string, year string, hour string, "
                                     "crime_type string, community string, temperature string, fog string, "
                                     "rain string, snow string, hail string, thunder string, tornado string")
    msgs = submissions.report_messages_of_posts(submissions.validate_posts(df))
    decoded = {r["offset"]: r for r in messages.decode_reports(
        msgs.selectExpr("0 AS partition", "post_id AS offset", "value")).collect()}
    assert len(decoded) == len(posts)
    for i, (m, d, y, h, t, c, temp, flags) in enumerate(posts):
        r = decoded[i]
        assert (r["month"], r["day"], r["year"], r["hour"], r["primary_type"], r["community"]) == (m, d, y, h, t, c)
        assert r["temperature"] == float(repr(temp))
        assert [r[f] for f in ("fog", "rain", "snow", "hail", "thunder", "tornado")] == [f or 0 for f in flags]
        assert r["clear"] == (0 if 1 in flags else 1)


incident = st.tuples(
    st.integers(-2**63, 2**63 - 1), st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)), st.integers(0, 23),
    text, st.one_of(st.none(), text), text, text, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), finite), st.one_of(st.none(), finite),
)


@SETTINGS
@given(st.lists(incident, min_size=1, max_size=20))
def test_incident_archive_round_trip(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    path = str(tmp_path_factory.mktemp("archive") / "a")
    archive.export_incidents(df, path)
    back = archive.import_incidents(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
