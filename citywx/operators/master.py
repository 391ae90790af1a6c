"""The incident master: one current version per incident id.

An upsert unions the stored master with new rows and keeps, per id, the
row with the latest updated_on.  Reducing with ``max_by`` over a struct is
a partial aggregate, so repeated rows of an id collapse inside each task.
Merging the same extract twice, or an older one after a newer one, leaves
the master unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.functions.parse import to_wall_clock
from citywx.operators.ingest import INCIDENT_COLUMNS
from citywx.sources import store

MASTER_COLUMNS = INCIDENT_COLUMNS + ("updated_on",)


def versioned_incidents(incidents_with_updated: DataFrame) -> DataFrame:
    """Ingested incidents with updated_on parsed; unparsable ones left out."""
    return (
        incidents_with_updated.withColumn("updated_on", to_wall_clock(F.col("updated_on")))
        .filter(F.col("updated_on").isNotNull())
        .select(*MASTER_COLUMNS)
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the greatest updated_on.

    Rows tied on (id, updated_on) are copies of one version; the struct
    ordering still picks one deterministically.
    """
    others = [c for c in MASTER_COLUMNS if c not in ("id",)]
    packed = F.struct(*[F.col(c) for c in ["updated_on"] + [c for c in others if c != "updated_on"]])
    return (
        rows.groupBy("id").agg(F.max(packed).alias("_v"))
        .select("id", *[F.col(f"_v.{c}").alias(c) for c in others])
        .select(*MASTER_COLUMNS)
    )


def upsert(master: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The master after merging ``updates`` (both with MASTER_COLUMNS)."""
    combined = updates.select(*MASTER_COLUMNS)
    if master is not None:
        combined = master.select(*MASTER_COLUMNS).unionByName(combined)
    return latest_versions(combined)


MASTER_VIEW = "incident_master"


def merge_into_master(spark, root: str, updates: DataFrame) -> str:
    """Upsert ``updates`` into the stored master below ``root``; returns the
    new version.  The first merge creates the master."""
    version = store.latest_version(spark, root, MASTER_VIEW)
    current = store.read_view_version(spark, root, MASTER_VIEW, version) if version else None
    # The merge is already partitioned by id; sorting inside those partitions
    # keeps lookups by id selective without a second shuffle.
    return store.publish_view(upsert(current, updates), root, MASTER_VIEW, ["id"], global_order=False)


def distinct_versions(versioned: DataFrame) -> DataFrame:
    """Every version of every incident id, exact repeats once."""
    return versioned.select(*MASTER_COLUMNS).distinct()


def version_history(versions: DataFrame) -> DataFrame:
    """The distinct ``versions`` of the ids that have more than one updated_on.

    They are read twice, so they should be stored.  The ids are reduced by a
    partial aggregate first, so an id with many versions cannot skew the join.
    """
    reissued = (
        versions.groupBy("id").agg(F.countDistinct("updated_on").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    return versions.join(reissued, "id", "inner").select(*MASTER_COLUMNS, F.col("versions").cast("long"))
