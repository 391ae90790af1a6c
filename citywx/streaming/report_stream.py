"""The report stream: topic messages to stored increments of two views.

Each message is identified by (partition, offset).  The query consumes the
topic under a checkpoint and hands every micro-batch to ``foreachBatch``,
which first drops redeliveries: copies inside the batch collapse in a
grouping that is combined in each task before any shuffle, so one message
delivered many times never piles up in one task, and messages stored by
other micro-batches are removed by an anti-join with the ledger of message
ids.  The ledger is read only within the batch's offset range of each topic
partition, which Parquet statistics prune to the few files that can overlap.
The batch then decodes its new messages once and appends, for that batch:

* community-year increments,
* type-weather increments,
* quarantined messages with their reject reason,
* message counts per hour of message time (decoded and rejected),
* its new messages one by one, with the reports decoded from them (the ledger),
* last, an audit row, which makes all of the above count.

Every row written carries the id of the streaming query, the micro-batch and
an attempt label.  Readers keep the newest audited attempt of each
micro-batch, so a micro-batch that runs again after a failure adds nothing,
an unfinished one counts for nothing, and nothing has to be deleted.  A query
that starts over under a new checkpoint has a new id: it compares itself with
all that its predecessors stored, and adds only what they did not.

Increments live apart from the batch views, so refreshing the views leaves
them intact; a reset is recorded as a marker and readers ignore increments
written before it.  ``compact_increments`` rewrites the many small files of
an old stream as few large ones.

There is no watermark on the report's stated year: a report for an old year
counts whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citywx.operators import deltas, messages
from citywx.schemas import FLAGS
from citywx.sources import store
from citywx.sources.store import new_version

INCREMENT_KEYS = {
    "community_year": ["community", "year"],
    "type_weather": ["primary_type"],
    "arrivals": ["window_start"],
}
INCREMENT_COUNTS = {
    "community_year": deltas.COMMUNITY_YEAR_COUNTS,
    "type_weather": deltas.TYPE_WEATHER_COUNTS,
    "arrivals": ("messages", "accepted", "rejected"),
}
REPORT_FIELDS_SCHEMA = ("month int, day int, year int, hour int, primary_type string, community string, temperature double, "
                        + ", ".join(f"{f} int" for f in (*FLAGS, "clear")))
#: A report as the stream stores it, with the micro-batch that brought it.
REPORT_SCHEMA = f"partition int, offset bigint, timestamp timestamp, {REPORT_FIELDS_SCHEMA}, stream string, batch_id bigint"
ATTEMPT = ["stream", "batch_id", "attempt"]
ATTEMPT_SCHEMA = "stream string, batch_id bigint, attempt string"
TABLE_SCHEMAS = {
    "community_year": "community string, year int, " + ", ".join(f"{c} bigint" for c in deltas.COMMUNITY_YEAR_COUNTS),
    "type_weather": "primary_type string, " + ", ".join(f"{c} bigint" for c in deltas.TYPE_WEATHER_COUNTS),
    "rejects": "partition int, offset bigint, value string, reason string",
    "arrivals": "window_start timestamp, messages bigint, accepted bigint, rejected bigint",
    "ledger": "partition int, offset bigint, timestamp timestamp, accepted boolean, " + REPORT_FIELDS_SCHEMA,
    "audit": "received bigint, copies_in_batch bigint, seen_before bigint, new_messages bigint, "
             "accepted bigint, rejected bigint",
}
#: Streams of this name hold reports recovered from quarantine, not messages of a topic.
RECOVERY_PREFIX = "recovery-"
# Aggregates of a micro-batch have at most one row per message: this many go to a file.
ROWS_PER_FILE = 1_000_000


def increments_folder(spark: SparkSession, root: str) -> str:
    """The folder of the increments in use: that of the newest compaction, if any."""
    return f"{root.rstrip('/')}/increments/{store.latest_version(spark, root, 'increments') or 'first'}"


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return store.read_if_written(spark, f"{folder}/{table}", f"{TABLE_SCHEMAS[table]}, {ATTEMPT_SCHEMA}")


def _newest_attempts(audit: DataFrame) -> DataFrame:
    """The attempt that counts of each micro-batch."""
    return audit.groupBy("stream", "batch_id").agg(F.max("attempt").alias("attempt"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant, whatever the session's zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_arrivals(classified: DataFrame) -> DataFrame:
    """Messages per UTC hour of message time, split by decode outcome."""
    return classified.groupBy(utc_hour_start(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


class IncrementWriter:
    """The ``foreachBatch`` function of the report stream.

    ``stream_id`` tells the id of the streaming query, which a query keeps
    for as long as it keeps its checkpoint.
    """

    def __init__(self, root: str, stream_id: Callable[[], str] = lambda: "unnamed"):
        self.root = root
        self.stream_id = stream_id

    def _unseen(self, fresh: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """Messages of ``fresh`` that no other micro-batch stored before this one."""
        spark = fresh.sparkSession
        # One row per topic partition in the batch: a bounded, small collect.
        bounds = fresh.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
        in_range = F.lit(False)
        for partition, low, high in bounds:
            in_range = in_range | ((F.col("partition") == partition) & F.col("offset").between(low, high))
        others = (F.col("stream") != self.stream_id()) | (F.col("batch_id") < batch_id)
        seen = (
            _stored(spark, folder, "ledger").filter(in_range & others)
            .join(_newest_attempts(_stored(spark, folder, "audit").filter(others)), ATTEMPT, "left_semi")
            .select("partition", "offset")
        )
        return fresh.join(seen, ["partition", "offset"], "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = increments_folder(spark, self.root)
        labels = {"stream": F.lit(self.stream_id()), "batch_id": F.lit(batch_id).cast("long"),
                  "attempt": F.lit(new_version())}

        def append(df: DataFrame, table: str) -> None:
            df.withColumns(labels).write.mode("append").parquet(f"{folder}/{table}")

        # Copies collapse while being counted: a hash aggregate combined in each task.
        fresh = (
            batch.groupBy("partition", "offset", "value", "timestamp")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .persist()
        )
        classified = messages.classify_messages(self._unseen(fresh.drop("_copies"), folder, batch_id)).persist()
        try:
            received, distinct = fresh.agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1))).first()
            new, accepted = classified.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
            reports = classified.filter(F.col("reason").isNull())
            aggregates = {
                "community_year": deltas.community_year_deltas(reports),
                "type_weather": deltas.type_weather_deltas(reports),
                "arrivals": hourly_arrivals(classified),
            }
            for table, df in aggregates.items():
                append(df.coalesce(1 + new // ROWS_PER_FILE), table)
            append(classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"),
                   "rejects")
            append(classified.withColumn("accepted", F.col("reason").isNull())
                   .select("partition", "offset", "timestamp", "accepted", *messages.REPORT_COLUMNS).sortWithinPartitions("partition", "offset"), "ledger")
            audit = {"received": received, "copies_in_batch": received - distinct, "seen_before": distinct - new,
                     "new_messages": new, "accepted": accepted, "rejected": new - accepted}
            append(spark.range(1).select(*[F.lit(n).cast("long").alias(c) for c, n in audit.items()]), "audit")
        finally:
            classified.unpersist()
            fresh.unpersist()


def start_report_stream(messages_stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start consuming ``messages_stream`` (value, partition, offset, timestamp).

    With ``available_now`` the query processes what is available and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.
    """
    src = messages_stream.select("partition", "offset", "value", "timestamp")
    query_id: Future[str] = Future()  # known once the query has started
    writer = src.writeStream.foreachBatch(IncrementWriter(root, query_id.result)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    query_id.set_result(query.id)
    return query


def run_report_stream(messages_stream: DataFrame, root: str, checkpoint: str) -> None:
    """Process everything available now, then return."""
    query = start_report_stream(messages_stream, root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def compact_increments(spark: SparkSession, root: str) -> str:
    """Rewrite the stored increments as few large files, while no stream runs.

    Readers and later streams use the new folder and never list the old one,
    which is left for its owner to delete.  Micro-batches stay apart, so one
    that is replayed afterwards still replaces its own earlier attempt.
    """
    old, version = increments_folder(spark, root), new_version()
    audit = _stored(spark, old, "audit")
    for table in TABLE_SCHEMAS:
        rows = _stored(spark, old, table)
        if table != "audit":
            rows = rows.join(_newest_attempts(audit), ATTEMPT, "left_semi")
        if table == "ledger":  # sorted, so that a micro-batch reads only the files around its offsets
            rows = rows.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
        else:
            rows = rows.hint("rebalance")
        rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/increments/{version}/{table}")
    store.announce_version(spark, root, "increments", version)
    return version


def _resets_path(root: str) -> str:
    return f"{root.rstrip('/')}/increments/_resets"


def reset_increments(spark: SparkSession, root: str) -> str:
    """Record a reset: increments written before it are ignored from now on."""
    marker = new_version()
    spark.range(1).select(F.lit(marker).alias("reset")).write.mode("append").parquet(_resets_path(root))
    return marker


def live_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The attempt that counts of every micro-batch since the last reset."""
    reset = store.read_if_written(spark, _resets_path(root), "reset string").agg(F.max("reset")).first()[0]
    audit = _stored(spark, increments_folder(spark, root), "audit")
    return _newest_attempts(audit).filter(F.col("attempt") > F.lit(reset or ""))


def _live_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    return _stored(spark, increments_folder(spark, root), table).join(live_attempts(spark, root), ATTEMPT, "left_semi")


def stored_increment_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of the attempt that counts of every micro-batch since the last reset."""
    return _live_rows(spark, root, table).drop(*ATTEMPT)


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report that the increments count, with its message time."""
    return _live_rows(spark, root, "ledger").filter("accepted").drop("accepted", "attempt").select(
        "partition", "offset", "timestamp", *messages.REPORT_COLUMNS, "stream", "batch_id")


def recovered_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report that was taken out of quarantine and is counted now."""
    return stored_reports(spark, root).filter(F.col("stream").startswith(RECOVERY_PREFIX))


def read_increments(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The increments of ``table`` summed over micro-batches, one row per key
    (for 'rejects', the messages that are still in quarantine)."""
    rows = stored_increment_rows(spark, root, table)
    if table == "rejects":
        return rows.join(recovered_reports(spark, root), ["partition", "offset"], "left_anti")
    keys = INCREMENT_KEYS[table]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in INCREMENT_COUNTS[table]])


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: the newest attempt's counts and how many attempts finished.

    received = rows delivered, copies_in_batch = redelivered copies within
    the batch, seen_before = messages already counted by an earlier batch,
    new_messages = accepted + rejected.  Batches of a query that started over
    under a new checkpoint are numbered anew and listed beside the old ones.
    """
    counts = ["received", "copies_in_batch", "seen_before", "new_messages", "accepted", "rejected"]
    newest = F.max(F.struct("attempt", *counts))
    return (
        _stored(spark, increments_folder(spark, root), "audit").groupBy("stream", "batch_id")
        .agg(newest.alias("_newest"), F.count(F.lit(1)).alias("attempts"))
        .select("batch_id", *[f"_newest.{c}" for c in counts], "attempts")
    )
