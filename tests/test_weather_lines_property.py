"""Generated weather lines parsed by the ingest agree with a plain slicer."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citywx.operators import ingest
from fixture_files import weather_line

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

measure = st.one_of(
    st.floats(min_value=-99.9, max_value=999.8, allow_nan=False).map(lambda x: f"{x:.1f}"),
    st.sampled_from(["9999.9", "999.9", "**.*", ""]),
)
line = st.tuples(
    st.integers(100000, 999999).map(str),
    st.dates(dt.date(2001, 1, 1), dt.date(2016, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    measure, measure, measure,
    st.text(alphabet="0129", min_size=6, max_size=6),
)


def _expected(file_name, text):
    """What the ingest must keep from one line, computed by plain slicing."""
    def number(s):
        s = s.strip()
        try:
            return float(s) if s and all(ch.isdigit() or ch in "+-." for ch in s) else None
        except ValueError:
            return None
    if len(text) < 138:
        return None
    station, day = int(text[0:6]), dt.datetime.strptime(text[14:22], "%Y%m%d").date()
    temp, vis, wind = number(text[24:30]), number(text[68:73]), number(text[78:83])
    if None in (temp, vis, wind) or temp == 9999.9 or vis == 999.9 or wind == 999.9:
        return None
    flags = tuple(1 if text[132 + i] == "1" else 0 for i in range(6))
    return (station, day, temp, vis, wind) + flags + (int(file_name.split("-")[2][:4]),)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_weather_parse_matches_plain_slicing(spark, lines):
    # Generated weather lines: made-up stations and measures.
    rows = []
    for i, (station, ymd, t, v, w, flags) in enumerate(lines):
        text = weather_line(station, ymd, t[:6], v[:5], w[:5], flags)
        rows.append((f"{station}-99999-{ymd[:4]}.op", i + 1, text))
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in ingest.ingest_weather(df).collect())
    expected = sorted(e for e in (_expected(f, t) for f, _, t in rows) if e is not None)
    assert got == expected
