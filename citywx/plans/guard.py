"""Deliveries of incidents that are published only if most of their rows can be used.

The rows of a delivery are stored once, kept and rejected ones apart, and
counted while they are written.  If too many are rejected, the delivery goes no
further: the master and its counts stay as they were, and the stored rejects
say what was wrong.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citywx.operators import ingest, master
from citywx.plans import deliveries
from citywx.sources import store

#: Most rejected rows of a delivery that is still published, in percent.
REJECT_LIMIT = 7.0


class Verdict(NamedTuple):
    """What became of a delivery; ``version`` is the master's newest version after it, if there is one."""

    rows: int
    rejected: int
    published: bool
    version: str | None


def publish_if_sound(spark: SparkSession, root: str, delivery: DataFrame, communities: DataFrame,
                     limit: float = REJECT_LIMIT) -> Verdict:
    """Merge a delivery into the incident master below ``root`` unless over ``limit`` percent of its rows are rejected.

    ``delivery`` has the raw fields of the extract with updated_on.  Its rows are
    kept below ``root``/checked, the rejected ones with the reason.  A delivery
    without rows is published and changes nothing.
    """
    path = f"{root.rstrip('/')}/checked/version={store.new_version()}"
    classified = ingest.typed_once(ingest.classify_incidents(delivery), ingest.INCIDENT_PARSED)
    seen = Observation()
    rows = ingest.with_outcome(classified).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    total, rejected = seen.get["rows"], seen.get["rejected"]

    if 100 * rejected > limit * total:
        return Verdict(total, rejected, False, store.latest_version(spark, root, master.MASTER_VIEW))
    kept = spark.read.schema(rows.schema).parquet(path).filter(F.col("outcome") == "kept")
    version = deliveries.apply_delivery(spark, root, master.versioned_incidents(kept), communities)
    return Verdict(total, rejected, True, version)
