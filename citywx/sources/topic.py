"""The report topic: publishing report messages and reading them back.

On a cluster the topic is a Kafka topic (``fmt='kafka'`` with the usual
``kafka.bootstrap.servers`` and ``topic`` options).  Offline, a folder of
text files or of Parquet files in the topic's message layout stands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.schemas import MESSAGE_SCHEMA

# What one micro-batch takes at most; the rest of a backlog waits for the next ones.
OFFSETS_PER_TRIGGER = 20_000_000
FILES_PER_TRIGGER = 200


def publish_reports(values: DataFrame, fmt: str = "kafka", options: dict | None = None) -> None:
    """Send each ``value`` as one unkeyed message.

    With ``fmt='parquet'`` a new folder at ``options['path']`` stands in for
    an empty topic; each writing task is one partition of it.  Unlike text
    files it keeps a message that holds line breaks whole.
    """
    options = dict(options or {})
    out = values.select("value")
    if fmt == "text":
        out.write.mode("errorifexists").text(options["path"])
    elif fmt == "parquet":
        row = F.monotonically_increasing_id()  # the task above 33 bits that number its rows
        message = {"key": F.lit(None), "value": F.col("value"), "topic": F.lit(options.get("topic", "reports")),
                   "partition": F.shiftright(row, 33), "offset": row.bitwiseAND((1 << 33) - 1),
                   "timestamp": F.current_timestamp()}
        out.select(*[message[f.name].cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA]).write.mode(
            "errorifexists").parquet(options["path"])
    else:
        out.write.format(fmt).options(**options).save()


def read_report_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                       path: str | None = None) -> DataFrame:
    """The topic as a stream of (partition, offset, value, timestamp).

    ``options`` are those of the source and may set other limits per trigger.
    """
    options = dict(options or {})
    if fmt == "kafka":
        defaults = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": OFFSETS_PER_TRIGGER}
        raw = spark.readStream.format("kafka").options(**{**defaults, **options}).load()
        return raw.selectExpr("CAST(value AS STRING) AS value", "partition", "offset", "timestamp")
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**{"maxFilesPerTrigger": FILES_PER_TRIGGER, **options})
    return reader.format(fmt).load(path).select("value", "partition", "offset", "timestamp")
