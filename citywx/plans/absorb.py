"""Reports handed over from the stream's increments to the batch data.

Reports received before a cut-off are stored one by one beside the incident
master, in parts that are only ever added.  The announcement of a batch view's
version names the newest part that the version counts, and readers take
exactly these parts off the increments.  So a view and its increments switch
together when the version is announced: no reader sees a report twice or
misses one, and a run that failed half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.operators import deltas
from citywx.sources import store
from citywx.streaming import report_stream

ABSORBED = "absorbed_reports"

#: How each view with increments counts reports, and how it adds such counts.
COUNTED = {
    "community_year": (deltas.community_year_deltas, deltas.current_community_year),
    "type_weather": (deltas.type_weather_deltas, deltas.current_type_weather),
}


def absorbed_reports(spark: SparkSession, root: str, upto: str | None = None, after: str | None = None) -> DataFrame:
    """The reports of all finished parts, or of those later than ``after`` and not later than ``upto``."""
    parts = [v for v in store.versions(spark, root, ABSORBED) if v > (after or "") and (upto is None or v <= upto)]
    if not parts:
        return spark.createDataFrame([], report_stream.REPORT_SCHEMA)
    return spark.read.schema(report_stream.REPORT_SCHEMA).parquet(
        *[f"{store.view_path(root, ABSORBED)}/version={v}" for v in parts])


def with_absorbed(name: str, view: DataFrame, reports: DataFrame) -> DataFrame:
    """View ``name`` with ``reports`` counted too."""
    count, add = COUNTED[name]
    return add(view, count(reports))


def publish_batch_view(view: DataFrame, root: str, name: str, keys: list[str]) -> str:
    """Publish a view made of incidents; one with increments counts the absorbed reports too."""
    spark = view.sparkSession
    part = store.latest_version(spark, root, ABSORBED) if name in COUNTED else None
    if part:
        view = with_absorbed(name, view, absorbed_reports(spark, root, part))
    return store.publish_view(view, root, name, keys, absorbed=part)


def pending_increments(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The increments of view ``name`` without the reports that its newest version counts."""
    increments = report_stream.read_increments(spark, root, name)
    counted = store.latest_entry(spark, root, name)["absorbed"]
    if counted is None:
        return increments
    # Increments written before a reset are gone already.
    live = report_stream.live_attempts(spark, root).select("stream", "batch_id")
    taken = COUNTED[name][0](absorbed_reports(spark, root, counted).join(live, ["stream", "batch_id"], "left_semi"))
    keys, counts = report_stream.INCREMENT_KEYS[name], report_stream.INCREMENT_COUNTS[name]
    return deltas.merge_counts(increments, taken.withColumns({c: -F.col(c) for c in counts}), keys, counts).filter(F.col(counts[0]) != 0)


def absorb_reports(spark: SparkSession, root: str, cutoff: str, keys: dict[str, list[str]]) -> None:
    """Move the reports received before ``cutoff`` (UTC) into the batch data and views below ``root``.

    ``keys`` holds the key columns of the views.  The totals that readers see stay the same; mean
    temperatures stay those of the incidents.  A second run with the same cut-off changes nothing.
    """
    stored = absorbed_reports(spark, root).select("partition", "offset")
    fresh = report_stream.stored_reports(spark, root).filter(F.col("timestamp") < F.lit(f"{cutoff}Z").cast("timestamp"))
    part = store.new_version()
    store.write_version(fresh.join(stored, ["partition", "offset"], "left_anti"), root, ABSORBED, part, ["partition", "offset"],
                        global_order=False)
    if not store.read_view_version(spark, root, ABSORBED, part).isEmpty():
        store.announce_version(spark, root, ABSORBED, part)

    newest = store.latest_version(spark, root, ABSORBED)
    for name in COUNTED:
        version, counted = store.latest_entry(spark, root, name)
        if newest and newest > (counted or ""):  # also parts that an earlier run stored and did not count
            view = with_absorbed(name, store.read_view_version(spark, root, name, version), absorbed_reports(spark, root, newest, counted))
            store.publish_view(view, root, name, keys[name], absorbed=newest)
