"""Reports lost to a comma in the community name come back once, and only they."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowcompare import rows_of
from citywx.streaming import recovery, report_stream

UTC = datetime.timezone.utc


def _message(name, kind="THEFT", last="0"):
    return f"3,4,2015,5,{kind},{name},50.5,1,0,0,0,0,0,{last}"


# Made-up messages, and the listed community that each is recovered for.
CASES = {
    _message("LOOP, IL"): "Loop",
    _message(" loop ,x,y") + ",,": "Loop",
    _message("Lake, North"): "LAKE, NORTH",
    _message("Lake, South"): "LAKE",
    _message("Nowhere, IL"): None,
    _message("LOOP, IL", kind="empty"): None,
    _message("LOOP, IL", last="x"): None,
    "3,4": None,
    _message("Loop", last="x"): None,
}
LISTED = [("Loop", 1), ("loop", 2), ("LAKE", 3), ("LAKE, NORTH", 4), (None, 5)]


def _state(spark, root):
    return {t: rows_of(report_stream.read_increments(spark, root, t)) for t in ("community_year", "type_weather", "rejects", "arrivals")}


def test_recovered_reports_are_counted_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    communities = spark.createDataFrame(LISTED, "community string, code int")
    sent = [_message("Loop"), *CASES]
    batch = spark.createDataFrame([(0, i, v, datetime.datetime(2016, 1, 1, i % 2, tzinfo=UTC)) for i, v in enumerate(sent)],
                                  "partition int, offset long, value string, timestamp timestamp")
    writer = report_stream.IncrementWriter(root)
    writer(batch.union(batch), 0)
    before = _state(spark, root)
    assert len(before["rejects"]) == len(CASES)

    with monkeypatch.context() as patched:  # the second table fails, when the first one is written
        patched.setattr(recovery.deltas, "type_weather_deltas",
                        lambda reports: reports.select(F.raise_error(F.lit("made up for the test")).cast("string").alias("primary_type")))
        with pytest.raises(PySparkException, match="made up"):
            recovery.recover_reports(spark, root, communities)
    assert _state(spark, root) == before

    recovery.recover_reports(spark, root, communities)
    after = _state(spark, root)
    expected = {i + 1: name for i, name in enumerate(CASES.values()) if name}
    assert {r["offset"]: r["community"] for r in report_stream.recovered_reports(spark, root).collect()} == expected
    assert {r[0]: r[2] for r in after["community_year"]} == {"Loop": 3, "LAKE, NORTH": 1, "LAKE": 1}
    assert [r[1] for r in after["type_weather"]] == [5]
    assert after["rejects"] == [r for r in before["rejects"] if r[1] not in expected]
    assert [sum(r[i] for r in after["arrivals"]) for i in (1, 2, 3)] == [len(sent), 5, len(sent) - 5]

    recovery.recover_reports(spark, root, communities)
    writer(batch, 1)  # delivered again
    report_stream.compact_increments(spark, root)
    recovery.recover_reports(spark, root, communities)
    assert _state(spark, root) == after
