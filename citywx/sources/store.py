"""Persisted tables below a root folder: versioned views and staged data.

Views are append-only: each publication writes a new ``version=...``
folder, then enter it in the view's list of published versions.  Readers see
the newest version on that list, so a refresh replaces a view without deleting
anything a reader might still be using, and an unfinished version is never served.
Views are written range-partitioned and sorted by their keys, so a point
lookup on the key reads few row groups.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version label that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def view_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/views/{name}"


def published_path(root: str, name: str) -> str:
    """Where the finished versions of a view are listed."""
    return f"{root.rstrip('/')}/published/{name}"


def publish_view(df: DataFrame, root: str, name: str, keys: list[str], global_order: bool = True,
                 absorbed: str | None = None) -> str:
    """Write ``df`` as the newest version of view ``name``, ordered by ``keys``.

    ``global_order`` range-partitions the rows so files cover disjoint key
    ranges (best for small aggregate views read by key).  Without it each
    file is sorted by the keys within the partitioning ``df`` already has,
    which avoids another shuffle for large tables such as the incident master.
    """
    version = new_version()
    write_version(df, root, name, version, keys, global_order)
    announce_version(df.sparkSession, root, name, version, absorbed)
    return version


def write_version(df: DataFrame, root: str, name: str, version: str, keys: list[str],
                  global_order: bool = True) -> None:
    """Write a version of a view that readers do not see before it is announced.

    Without a global order every file spans most of the first key's range, so its values go into Bloom
    filters, by which a lookup skips the row groups that lack the key.
    """
    ordered = df.orderBy(*keys) if global_order else df.sortWithinPartitions(*keys)
    writer = ordered.write.mode("errorifexists")
    if not global_order:
        writer = writer.option(f"parquet.bloom.filter.enabled#{keys[0]}", "true").option(
            f"parquet.bloom.filter.adaptive.enabled#{keys[0]}", "true")
    writer.parquet(f"{view_path(root, name)}/version={version}")


def announce_version(spark: SparkSession, root: str, name: str, version: str, absorbed: str | None = None) -> None:
    """Enter a finished version in the list that readers go by, with the newest
    part of the absorbed reports that it counts."""
    entry = {"version": version, "absorbed": absorbed}
    spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in entry.items()]).write.mode("append").parquet(
        published_path(root, name))


def _entries(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_if_written(spark, published_path(root, name), "version string, absorbed string")


def versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All finished versions of ``name``, oldest first: one entry a publication."""
    return sorted(r["version"] for r in _entries(spark, root, name).collect())


def latest_entry(spark: SparkSession, root: str, name: str) -> Row:
    """version and absorbed of the newest finished version; both None if there is none."""
    return _entries(spark, root, name).agg(F.max(F.struct("version", "absorbed")).alias("e")).select("e.*").first()


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest finished version of ``name``, if there is one."""
    return latest_entry(spark, root, name)["version"]


def read_view_version(spark: SparkSession, root: str, name: str, version: str) -> DataFrame:
    """One given version of view ``name``."""
    return spark.read.parquet(f"{view_path(root, name)}/version={version}")


def is_written(spark: SparkSession, root: str, name: str, version: str) -> bool:
    """Whether view ``name`` has files of the given version."""
    try:
        read_view_version(spark, root, name, version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_view(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of view ``name``."""
    return read_view_version(spark, root, name, latest_version(spark, root, name))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def lookup(view: DataFrame, columns: list[str] | None = None, **key_values) -> DataFrame:
    """Rows of a view whose key columns equal the given values, whole or
    restricted to ``columns``.  The filter reaches the Parquet scan."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    rows = view.filter(cond)
    return rows.select(*(list(key_values) + columns)) if columns else rows


def stage(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` below a run's folder and return it read back.

    Reading back cuts the lineage: later jobs start from the stored files
    instead of recomputing the plan.
    """
    path = f"{folder.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
