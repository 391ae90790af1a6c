"""Reports brought back from quarantine and added to the stream's increments.

A community name with a comma in it gives a message too many fields, so the
report stream sets the message aside.  The other fields have fixed places, so
what lies between them is the name; if a listed community has it, the report
can be counted after all.  A recovery is stored like a micro-batch of its own:
it counts once its audit row is written, one that failed half-way is simply
run again, and from then on readers of the quarantine no longer see its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.operators import deltas, messages
from citywx.sources import store
from citywx.streaming import report_stream

FIELDS_BEFORE, FIELDS_AFTER = 5, 8


def _name_key(name: Column) -> Column:
    """Community names are equal whatever the case of A-Z and the spaces around them."""
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reports_with_commas(rejects: DataFrame, communities: DataFrame) -> DataFrame:
    """Rejected messages that are sound reports but for commas in the name of a listed community.

    The whole text between the fields around it is looked up first, then the
    part before its first comma.  ``community`` is the name as listed, the
    first one if several match; all columns of ``rejects`` but the reason stay.
    """
    f = F.split(F.regexp_replace("value", r",+\z", ""), ",", -1)
    n = F.size("_f")
    name = F.array_join(F.slice("_f", FIELDS_BEFORE + 1, n - FIELDS_BEFORE - FIELDS_AFTER), ",")
    # Judged like any message, with the name left empty.
    plain = F.array_join(F.concat(F.slice("_f", 1, FIELDS_BEFORE), F.array(F.lit("")), F.slice("_f", n - FIELDS_AFTER + 1, FIELDS_AFTER)), ",")
    kept = [c for c in rejects.columns if c not in ("value", "reason")]
    # The generator keeps Spark from putting the whole text work into each typed field.
    found = rejects.withColumn("_f", f).filter(n > messages.FIELD_COUNT).select(
        *kept, F.col("value").alias("_sent"), F.inline(F.array(F.struct(name.alias("_name"), plain.alias("value")))))
    sound = messages.classify_messages(found).filter(F.col("reason").isNull()).drop("value", "reason", "community").withColumnRenamed("_sent", "value")

    listed = communities.filter(F.col("community").isNotNull()).groupBy(_name_key(F.col("community")).alias("key")).agg(F.min("community").alias("listed"))
    whole = listed.select(F.col("key").alias("_whole_key"), F.col("listed").alias("_whole"))
    part = listed.select(F.col("key").alias("_part_key"), F.col("listed").alias("_part"))
    return (
        sound.join(whole, _name_key(F.col("_name")) == F.col("_whole_key"), "left")
        .join(part, _name_key(F.substring_index("_name", ",", 1)) == F.col("_part_key"), "left")
        .withColumn("community", F.coalesce("_whole", "_part")).filter(F.col("community").isNotNull())
        .drop("_name", "_whole_key", "_whole", "_part_key", "_part")
    )


def recover_reports(spark: SparkSession, root: str, communities: DataFrame) -> None:
    """Count the quarantined reports below ``root`` whose only fault is a comma in the community name.

    A second run finds nothing more to recover.
    """
    folder, version = report_stream.increments_folder(spark, root), store.new_version()
    labels = {"stream": F.lit(report_stream.RECOVERY_PREFIX + version), "batch_id": F.lit(0).cast("long"), "attempt": F.lit(version)}
    times = report_stream.stored_increment_rows(spark, root, "ledger").filter("not accepted").select("partition", "offset", "timestamp")
    rejects = report_stream.read_increments(spark, root, "rejects").filter("reason = 'field_count'")
    reports = store.stage(reports_with_commas(rejects, communities).join(times, ["partition", "offset"]),
                          f"{root.rstrip('/')}/recoveries", version)
    recovered = reports.count()
    if not recovered:
        return

    hours = reports.groupBy(report_stream.utc_hour_start(F.col("timestamp")).alias("window_start")).agg(F.count(F.lit(1)).alias("accepted"))
    audit = {"received": 0, "copies_in_batch": 0, "seen_before": 0, "new_messages": 0, "accepted": recovered, "rejected": -recovered}
    tables = {
        "community_year": deltas.community_year_deltas(reports),
        "type_weather": deltas.type_weather_deltas(reports),
        "arrivals": hours.select("window_start", F.lit(0).cast("long").alias("messages"), "accepted", (-F.col("accepted")).alias("rejected")),
        "ledger": reports.select("partition", "offset", "timestamp", F.lit(True).alias("accepted"), *messages.REPORT_COLUMNS),
        "audit": spark.range(1).select(*[F.lit(n).cast("long").alias(c) for c, n in audit.items()]),
    }
    for table, rows in tables.items():  # the audit row comes last and makes the others count
        rows.withColumns(labels).write.mode("append").parquet(f"{folder}/{table}")
