"""Single-pass ingest of the raw extract and weather lines into stored tables.

Every input row is classified once and written once, partitioned by its
outcome ('kept' or 'rejected'); the typed table and the rejects are then
partition-pruned reads of the same files.  Reading the raw text once
instead of once per output matters most at scale, where the parse of the
raw extract is the largest cost of a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.operators import ingest
from citywx.plans.inputs import CityData


def ingest_incidents(d: CityData) -> tuple[DataFrame, DataFrame]:
    """One pass over the extract: every row written once, partitioned by
    outcome; returns the stored (kept incidents, rejects)."""
    path = f"{d.run_folder}/incident_ingest"
    rows = ingest.with_outcome(d.classified_incidents())
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = d.spark.read.schema(rows.schema).parquet(path)
    kept = stored.filter(F.col("outcome") == "kept").select(*ingest.INCIDENT_COLUMNS)
    return kept, ingest.incident_rejects(stored.filter(F.col("outcome") == "rejected"))


def ingest_weather(d: CityData) -> tuple[DataFrame, DataFrame]:
    """One pass over the weather lines: kept observations and rejects written
    together, partitioned by outcome and file year."""
    path = f"{d.run_folder}/weather_ingest"
    classified = ingest.classify_weather_lines(ingest.weather_file_lines(d.raw("weather_lines")))
    rows = ingest.with_outcome(classified).select(*ingest.OBSERVATION_COLUMNS, "file_name", "line_no", "reason", "outcome")
    # Gathered by folder, so that each gets few files; large years are split.
    rows.hint("rebalance", "outcome", "file_year").write.mode("errorifexists").partitionBy("outcome", "file_year").parquet(path)
    stored = d.spark.read.schema(rows.schema).parquet(path)
    kept = stored.filter(F.col("outcome") == "kept").select(*ingest.OBSERVATION_COLUMNS)
    rejects = stored.filter(F.col("outcome") == "rejected").select("file_name", "line_no", "reason")
    return kept, rejects
