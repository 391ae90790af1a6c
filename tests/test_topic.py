"""The report topic offline: values published as text and consumed as a stream."""

from __future__ import annotations

from citywx.schemas import MESSAGE_SCHEMA
from citywx.sources.tables import read_table
from citywx.sources.topic import publish_reports, read_report_stream


def test_published_values_are_written_unkeyed_as_text(spark, tmp_path):
    values = spark.createDataFrame([(1, "3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1")], "post_id long, value string")
    path = str(tmp_path / "topic")
    publish_reports(values, "text", {"path": path})
    assert [r[0] for r in spark.read.text(path).collect()] == ["3,8,2015,14,THEFT,LOOP,35.0,0,0,0,0,0,0,1"]


def test_offline_topic_stream_reads_messages(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    read_table(spark, sf0001, "report_messages").write.parquet(landing)
    stream = read_report_stream(spark, "parquet", path=landing)
    assert stream.isStreaming and stream.columns == ["value", "partition", "offset", "timestamp"]
    got = []
    query = (stream.writeStream.foreachBatch(lambda b, i: got.append(b.count()))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(got) == read_table(spark, sf0001, "report_messages").count()
    assert MESSAGE_SCHEMA["offset"].dataType == read_table(spark, sf0001, "report_messages").schema["offset"].dataType
