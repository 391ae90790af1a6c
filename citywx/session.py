"""Session settings and the shared storage folder of a run.

Jobs that persist data (views, staged tables, stream checkpoints and increments) write below one
root folder.  On a cluster that root is the shared folder the cluster names
in ``spark.checkpoint.dir``; only when that setting is absent (a local
session, as in tests) does this module create a private folder and register
it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: a UTC session (timestamps shown in UTC) and
# adaptive execution so shuffles are coalesced and skewed joins split at
# run time.  Parsing and hourly windows do not depend on the session zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster (tens of terabytes of raw input).  Shuffles
# start from a high partition count and adaptive execution coalesces them
# to about 256 MB each; skewed join partitions are split.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "2048",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "citywx",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``extra`` holds further settings (event log, memory, ...).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted data, read from ``spark.checkpoint.dir``.

    When the setting is absent the session is local: a private folder is made
    and registered as the checkpoint directory, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
        if root is None:
            root = tempfile.mkdtemp(prefix="citywx-")
            _LOCAL_ROOTS[id(spark.sparkContext)] = root
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/citywx/{name}/run-{uuid.uuid4().hex}"
