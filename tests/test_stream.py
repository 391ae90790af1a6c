"""The report stream equals the batch answer across micro-batch splits,
restarts, replayed micro-batches and redelivered messages."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from rowcompare import rows_of
from citywx.operators import deltas, messages
from citywx.schemas import MESSAGE_SCHEMA
from citywx.sources.tables import read_table
from citywx.streaming import report_stream


def _deliver(topic, name, src):
    """Copy one delivered file of the topic into the stream's source folder."""
    os.makedirs(src, exist_ok=True)
    for part in glob.glob(f"{topic}/in/{name}/part-*.parquet"):
        shutil.copy(part, f"{src}/{name}.parquet")


def _source(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
            .select("value", "partition", "offset", "timestamp"))


@pytest.fixture(scope="module")
def topic(spark, sf001, tmp_path_factory):
    """The sf0.01 messages split into five files; the last one re-delivers
    messages already sent in the first."""
    folder = str(tmp_path_factory.mktemp("topic"))
    msgs = read_table(spark, sf001, "report_messages").withColumn("_part", F.monotonically_increasing_id() % 4)
    for i in range(4):
        msgs.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/in/f{i}")
    msgs.filter(F.col("_part") == 0).limit(25).drop("_part").coalesce(1).write.parquet(f"{folder}/in/f4")
    return folder


def test_stream_with_restart_equals_batch(spark, sf001, topic, tmp_path):
    root, checkpoint, src = str(tmp_path / "root"), str(tmp_path / "ck"), str(tmp_path / "src")
    # First run sees two files, then the rest arrive and the query restarts
    # from its checkpoint.
    for name in ("f0", "f1"):
        _deliver(topic, name, src)
    report_stream.run_report_stream(_source(spark, src), root, checkpoint)
    for name in ("f2", "f3", "f4"):
        _deliver(topic, name, src)
    report_stream.run_report_stream(_source(spark, src), root, checkpoint)
    # A second restart with nothing new changes nothing.
    report_stream.run_report_stream(_source(spark, src), root, checkpoint)

    table = read_table(spark, sf001, "report_messages")
    decoded = messages.decode_reports(table)
    assert rows_of(report_stream.read_increments(spark, root, "community_year")) == \
        rows_of(deltas.community_year_deltas(decoded))
    assert rows_of(report_stream.read_increments(spark, root, "type_weather")) == \
        rows_of(deltas.type_weather_deltas(decoded))
    assert rows_of(report_stream.read_increments(spark, root, "rejects")) == \
        rows_of(messages.message_rejects(table))
    arrivals = report_stream.read_increments(spark, root, "arrivals").collect()
    distinct = table.dropDuplicates(["partition", "offset"]).count()
    assert sum(r["messages"] for r in arrivals) == distinct
    assert sum(r["accepted"] for r in arrivals) == decoded.count()


def test_replayed_micro_batch_adds_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    batch = read_table(spark, sf001, "report_messages").dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "value", "timestamp")
    writer = report_stream.IncrementWriter(root)
    writer(batch, 0)
    once = rows_of(report_stream.read_increments(spark, root, "community_year"))
    writer(batch, 0)
    assert rows_of(report_stream.read_increments(spark, root, "community_year")) == once


def test_reset_hides_older_increments(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    batch = read_table(spark, sf001, "report_messages").limit(50).select("partition", "offset", "value", "timestamp")
    report_stream.IncrementWriter(root)(batch, 0)
    assert report_stream.read_increments(spark, root, "type_weather").count() > 0
    report_stream.reset_increments(spark, root)
    assert report_stream.read_increments(spark, root, "type_weather").count() == 0


def test_hot_redelivered_message_counts_once(spark, tmp_path):
    root = str(tmp_path / "root")
    # A made-up message delivered 500 times in one micro-batch and again later.
    hot = (0, 7, "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1")
    other = (0, 8, "3,8,2015,15,BATTERY,LOOP,35.0,0,1,0,0,0,0,0")
    schema = "partition int, offset bigint, value string, timestamp timestamp"
    first = spark.createDataFrame([hot + (None,)] * 500 + [other + (None,)], schema)
    later = spark.createDataFrame([hot + (None,)] * 3, schema)
    writer = report_stream.IncrementWriter(root)
    writer(first, 0)
    writer(later, 1)
    writer(later, 1)
    got = {r["primary_type"]: r["count"] for r in report_stream.read_increments(spark, root, "type_weather").collect()}
    assert got == {"THEFT": 1, "BATTERY": 1}


def test_audit_records_copies_earlier_messages_and_attempts(spark, tmp_path):
    root = str(tmp_path / "root")
    schema = "partition int, offset bigint, value string, timestamp timestamp"
    # Made-up messages: offset 1 twice in the first batch, offset 2 again in the second.
    first = spark.createDataFrame([(0, 1, "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1", None)] * 2
                                  + [(0, 2, "bad", None)], schema)
    second = spark.createDataFrame([(0, 2, "bad", None), (0, 3, "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1", None)],
                                   schema)
    writer = report_stream.IncrementWriter(root)
    writer(first, 0)
    writer(second, 1)
    writer(second, 1)
    got = sorted(tuple(r) for r in report_stream.read_audit(spark, root).collect())
    assert got == [(0, 3, 1, 0, 2, 1, 1, 1), (1, 2, 0, 1, 1, 1, 0, 2)]


REPORT = "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1"  # made up for the tests


def _thefts(spark, root):
    return [r["count"] for r in report_stream.read_increments(spark, root, "type_weather").collect()]


def _messages(spark, offsets):
    return spark.createDataFrame([(0, o, REPORT, None) for o in offsets],
                                 "partition int, offset bigint, value string, timestamp timestamp")


def test_new_checkpoint_on_old_increments_counts_nothing_twice(spark, tmp_path):
    root, src = str(tmp_path / "root"), str(tmp_path / "src")
    _messages(spark, [1, 2]).write.parquet(src)
    report_stream.run_report_stream(_source(spark, src), root, str(tmp_path / "first"))
    report_stream.run_report_stream(_source(spark, src), root, str(tmp_path / "second"))
    assert _thefts(spark, root) == [2]
    _messages(spark, [2, 3]).write.mode("append").parquet(src)
    report_stream.run_report_stream(_source(spark, src), root, str(tmp_path / "second"))
    assert _thefts(spark, root) == [3]


def test_compaction_changes_no_totals_and_survives_a_replay(spark, tmp_path):
    root = str(tmp_path / "root")
    writer = report_stream.IncrementWriter(root)
    writer(_messages(spark, [1, 2]), 0)
    writer(_messages(spark, [2, 3]), 1)
    audit = rows_of(report_stream.read_audit(spark, root))
    report_stream.compact_increments(spark, root)
    assert _thefts(spark, root) == [3]
    assert rows_of(report_stream.read_audit(spark, root)) == audit
    writer(_messages(spark, [2, 3]), 1)
    writer(_messages(spark, [1, 4]), 2)
    assert _thefts(spark, root) == [4]


def test_unfinished_micro_batch_counts_for_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "root")

    def lost(classified):
        return classified.select(F.raise_error(F.lit("executor lost")).cast("timestamp").alias("window_start"))

    with monkeypatch.context() as broken:
        broken.setattr(report_stream, "hourly_arrivals", lost)
        with pytest.raises(Exception, match="executor lost"):
            report_stream.IncrementWriter(root, lambda: "old")(_messages(spark, [1]), 0)
    assert _thefts(spark, root) == []
    report_stream.IncrementWriter(root, lambda: "new")(_messages(spark, [1]), 0)
    assert _thefts(spark, root) == [1]
