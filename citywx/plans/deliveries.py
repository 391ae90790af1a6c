"""New deliveries of incidents merged into the stored master and its counts.

The master and the counts made from it are written under one version label
and announced together, so readers never see one without the other, and a
delivery that failed half-way is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.operators import enrich, views
from citywx.operators.master import MASTER_VIEW, latest_versions, upsert
from citywx.sources import store

COUNTS_VIEW = "incident_master_counts"


def apply_delivery(spark: SparkSession, root: str, delivery: DataFrame, communities: DataFrame) -> str:
    """Merge ``delivery`` (typed incidents with updated_on) into the master below ``root``.

    The counts per community and year change only by the delivered ids: what
    these counted before is taken off, what they count now is added.  So a
    correction moves its incident to its new cell, and a delivery that is
    older or already applied changes nothing.  A master that was last written
    without counts, by an upsert alone, is counted whole.  Returns the new version.
    """
    old, new = store.latest_version(spark, root, MASTER_VIEW), store.new_version()
    delivered = store.stage(latest_versions(delivery), f"{root.rstrip('/')}/deliveries", new)
    master = store.read_view_version(spark, root, MASTER_VIEW, old) if old else None
    store.write_version(upsert(master, delivered), root, MASTER_VIEW, new, ["id"], global_order=False)

    def counted(version: str, sign: int = 1, all_ids: bool = False) -> DataFrame:
        rows = store.read_view_version(spark, root, MASTER_VIEW, version)
        rows = rows if all_ids else rows.join(delivered.select("id"), "id", "left_semi")
        counts = views.community_year_counts(enrich.incident_categories(rows, communities))
        return counts.withColumn("count", F.col("count") * sign)

    if old and store.is_written(spark, root, COUNTS_VIEW, old):
        counts = counted(new).unionByName(counted(old, -1)).unionByName(delivery_counts(spark, root, old))
    else:
        counts = counted(new, all_ids=True)
    counts = counts.groupBy("community", "year").agg(F.sum("count").alias("count")).filter(F.col("count") != 0)
    store.write_version(counts, root, COUNTS_VIEW, new, ["community", "year"])
    store.announce_version(spark, root, MASTER_VIEW, new)
    return new


def delivery_counts(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Master incidents per community and year as of one version."""
    return store.read_view_version(spark, root, COUNTS_VIEW, version)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts before and after a delivery side by side; a missing row counts 0."""
    both = before.select("community", "year", F.col("count").alias("previous"), F.lit(0).alias("crime_count")).unionByName(
        after.select("community", "year", F.lit(0).alias("previous"), F.col("count").alias("crime_count")))
    return both.groupBy("community", "year").agg(
        F.sum("previous").alias("previous"), F.sum("crime_count").alias("crime_count"),
    ).withColumn("change", F.col("crime_count") - F.col("previous"))
