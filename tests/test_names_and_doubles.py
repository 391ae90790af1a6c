"""Suggested communities, double submissions, carried weather and subtotals, on small tables made up for the tests."""

from __future__ import annotations

import datetime
import random
import shutil

import pytest

from rowcompare import rows_of
from citywx.operators import enrich, suggest, trends
from citywx.operators.double_posts import double_submissions
from citywx.schemas import CATEGORIES, FLAGS, RAW_TABLE_SCHEMAS
from citywx.sources import store
from citywx.streaming import form_watch

START = datetime.datetime(2016, 5, 1, 12, tzinfo=datetime.timezone.utc)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("listed", [["LOOP", "Loop ", "UPTOWN", "NEAR ÉST SIDE", "O'HARE", "NORTH POINT GATE", None], []])
def test_nearest_names(spark, listed):
    rng = random.Random(2)
    names = ["loop", " LOOP", "LOPO", "UP TOWN", "ÉÉÉ", "?", "   ", "XYZW", "NORTH POINT, GATE", "near ést side", "LOOP"]
    names += ["".join(rng.choices("LOPUTWN ", k=rng.randint(1, 9))) for _ in range(60)]
    plain = lambda s: "".join(c.upper() if "a" <= c <= "z" else c for c in s.strip(" "))
    known = sorted((x for x in listed if x), key=str.encode)
    expected = {n: min(((edits(plain(n), plain(x)), known.index(x)) for x in known), default=(None, None)) for n in names if n not in known}
    found = suggest.suggest_communities(spark.createDataFrame([(n, 1) for n in set(names)], "community string, posts int"),
                                        spark.createDataFrame([(x, 1) for x in listed], "community string, code int"))
    assert {r["community"]: (r["distance"], known.index(r["suggestion"]) if r["suggestion"] else None) for r in found.collect()} == expected


def _posts(spark, rows):
    """Posts given as (id, seconds after the start, type, community)."""
    fields = ["1", "2", "2016", "3"]
    return spark.createDataFrame([(i, START + datetime.timedelta(seconds=s), *fields, kind, place, "40", None, None, "1", None, None, None)
                                  for i, s, kind, place in rows], RAW_TABLE_SCHEMAS["form_posts"])


POSTS = [(1, 0, "THEFT", "LOOP"), (2, 10, "THEFT", "LOOP"), (3, 19.5, "THEFT", "LOOP"), (4, 29.500001, "THEFT", "LOOP"),
         (5, 3, "theft", "LOOP"), (6, 5, "THEFT", None), (8, 5, "THEFT", None), (7, 5, "THEFT", None), (9, 5, "THEFT", ""), (10, 500, "THEFT", "LOOP")]


def test_doubles_come_at_most_the_gap_apart(spark):
    at = lambda s: START + datetime.timedelta(seconds=s)
    groups = [(r[0], r[1], r[2].astimezone(START.tzinfo), r[3].astimezone(START.tzinfo)) for r in double_submissions(_posts(spark, POSTS)).collect()]
    assert sorted(groups) == [(1, 3, at(0), at(19.5)), (6, 3, at(5), at(5))]


def test_the_order_of_arrival_does_not_matter(spark, tmp_path):
    """Posts that arrive late join groups found before, also across a restart."""
    source = tmp_path / "in"
    source.mkdir()
    for part in ([POSTS[2], POSTS[9], POSTS[6]], [POSTS[0], *POSTS[3:6]], [POSTS[1], POSTS[7], POSTS[8]]):
        out = tmp_path / f"part{part[0][0]}"
        _posts(spark, part).coalesce(1).write.parquet(str(out))
        shutil.copy(next(out.glob("part-*.parquet")), source / f"{part[0][0]}.parquet")
        stream = spark.readStream.schema(RAW_TABLE_SCHEMAS["form_posts"]).parquet(str(source))
        form_watch.watch_forms(stream, str(tmp_path / "root"), str(tmp_path / "checkpoint"))
    assert rows_of(store.read_view(spark, str(tmp_path / "root"), form_watch.VIEW)) == rows_of(double_submissions(_posts(spark, POSTS)))


def test_last_known_weather(spark):
    day = lambda d: datetime.date(2010, 1, d)
    daily = spark.createDataFrame([(day(3), 30.0, *[0] * 7), (day(4), None, *[1] * 7), (day(8), 50.0, *[0] * 7)],
                                  "date date, mean_temperature double, " + ", ".join(f"{f} int" for f in (*FLAGS, "clear")))
    incidents = spark.createDataFrame([(i, day(d), "THEFT", 5) for i, d in enumerate((1, 3, 4, 7, 7, 8, 20))], "id long, date date, primary_type string, hour int")
    for rows in (incidents, incidents.limit(0)):
        found = enrich.incident_last_known_weather(rows, daily).orderBy("id").select("weather_date", "days_old", "mean_temperature").collect()
        assert [tuple(r) for r in found] == [(None, None, None), (day(3), 0, 30.0), (day(4), 0, None), (day(4), 3, None), (day(4), 3, None),
                                             (day(8), 0, 50.0), (day(8), 12, 50.0)][: rows.count()]


def test_each_subtotal_equals_its_own_count(spark):
    rng = random.Random(4)
    rows = [(datetime.date(rng.choice((2001, 2002)), rng.randint(1, 3), 5), rng.choice(("LOOP", "UPTOWN")), rng.randrange(len(CATEGORIES))) for _ in range(90)]
    table = spark.createDataFrame([(d, c, *[int(i == k) for i in range(len(CATEGORIES))]) for d, c, k in rows],
                                  "date date, community string, " + ", ".join(f"{c} int" for c in CATEGORIES))
    expected = {}
    for date, community, kind in rows:
        for c in (community, None):
            for k in (CATEGORIES[kind], None):
                for period in ((date.year, date.month), (date.year, None), (None, None)):
                    expected[c, k, *period] = expected.get((c, k, *period), 0) + 1
    found = trends.incident_subtotals(table).collect()
    assert {tuple(r)[:4]: r["crime_count"] for r in found} == expected and len(found) == len(expected)
    assert trends.incident_subtotals(table.limit(0)).count() == 0
