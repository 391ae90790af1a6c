"""Values that must come out exactly: daily means, numbers from text, delimited text."""

from __future__ import annotations

from pyspark.sql import functions as F

from citywx.functions import parse, text
from citywx.operators import approx, enrich, submissions, trends
from citywx.schemas import FLAGS
from citywx.sources import store
from citywx.sources.delimited import read_delimited, write_delimited


def test_daily_mean_is_exact_in_any_order(spark):
    flags = [f"0 {f}" for f in FLAGS]
    for temperatures in ((37.8, 31.4, 20.8), (20.8, 37.8, 31.4)):
        rows = spark.createDataFrame([(t,) for t in temperatures], "mean_temperature double").selectExpr(
            "date'2014-12-29' date", "mean_temperature", "1.0D mean_visibility", "cast(null as double) mean_wind_speed", *flags)
        day = enrich.daily_weather(rows).first()
        assert (day["mean_temperature"], day["mean_wind_speed"]) == (30.0, None)


def test_numbers_from_text(spark):
    rows = spark.createDataFrame([("3",), ("3\n",), ("9007199254740993",), ("7.9",), ("-7.9",), (None,)], "t string")
    got = rows.select(parse.to_int(F.col("t")), parse.to_double(F.col("t")), parse.to_truncated_long(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(3, 3.0, 3), (None, None, None), (None, 9007199254740992.0, 9007199254740993),
                                       (None, 7.9, 7), (None, -7.9, -7), (None, None, None)]


def test_delimited_text_comes_back_unchanged(spark, tmp_path):
    rows = spark.createDataFrame([("THEFT ", 1), (' a "b", c\nd', 2)], "t string, n int")
    write_delimited(rows, str(tmp_path / "t"))
    back = read_delimited(spark, str(tmp_path / "t"), rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_unfinished_version_is_not_served(spark, tmp_path):
    root = str(tmp_path)
    store.publish_view(spark.range(5), root, "v", ["id"])
    spark.range(2).write.parquet(f"{store.view_path(root, 'v')}/version={store.new_version()}")
    assert store.read_view(spark, root, "v").count() == 5


def test_doubles_as_plain_text_read_back(spark):
    expected = {35.0: "35.0", -0.5: "-0.5", 1e20: "100000000000000000000.0", 12345678.901: "12345678.901", 1e7: "10000000.0",
                -1.5e-5: "-0.000015", 0.00001234567890123456: "0.00001234567890123456", 1e-4: "0.0001", None: None}
    rows = spark.createDataFrame([(x,) for x in expected], "x double")
    got = {r[0]: r[1] for r in rows.select("x", text.shortest_double_text(F.col("x"))).collect()}
    assert got == expected
    assert all(float(t) == x for x, t in got.items() if t)


def test_large_flag_is_sent_as_given(spark):
    # A made-up form post.
    post = {"post_id": 1, "month": "3", "day": "8", "year": "2015", "hour": "14", "crime_type": "THEFT", "community": "LOOP",
            "temperature": "100000000000000000000", **dict.fromkeys(FLAGS, "0"), FLAGS[0]: "99999999999"}
    value = submissions.report_messages_of_posts(submissions.validate_posts(spark.createDataFrame([post]))).first()["value"]
    assert value.split(",")[6:8] == ["100000000000000000000.0", "99999999999"] and len(value.split(",")) == 14


def test_small_sets_are_counted_exactly(spark):
    rows = spark.range(400 * 15).selectExpr("cast(id % 400 as string) primary_type", "if(id < 400, '', cast(id as string)) block")
    got = approx.approx_distinct_blocks_per_type(rows)
    assert [tuple(r) for r in got.select("incidents", "distinct_blocks").distinct().collect()] == [(15, 15)]


def test_year_over_year_skips_gaps_and_unnamed_keys(spark):
    view = spark.createDataFrame([("A", 2010, 4), ("A", 2011, 6), ("A", 2013, 3), (None, 2010, 1), (None, 2011, 2)],
                                 "k string, year int, n long")
    got = {(r["k"], r["year"]): (r["previous"], r["change"], r["pct_change"])
           for r in trends.year_over_year(view, ["k"], "n").collect()}
    assert got == {("A", 2010): (0, 4, None), ("A", 2011): (4, 2, 50.0), ("A", 2013): (0, 3, None),
                   (None, 2010): (0, 1, None), (None, 2011): (0, 2, None)}


def test_numbers_are_truncated_whatever_their_decimals(spark):
    cases = {"7.99999999999": 7, "-7.9": -7, "7.": 7, "+.5": 0, "-.5": 0, "0012": 12, "9223372036854775807.9": 2**63 - 1, "9223372036854775808": None, "x": None}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse.to_truncated_long(F.col("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in found} == cases
