"""Approximate statistics that stay mergeable across tasks.

Both use sketches Spark combines partially (a HyperLogLog sketch that is
near-exact for small sets, and the Greenwald-Khanna quantile summary), so a type holding a large share of the
incidents is summarised inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets of the distinct-count sketch as a power of two: a standard error of
# 0.8%, so a 5% error bound sits six deviations out.
DISTINCT_LOG_BUCKETS = 14
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_blocks_per_type(incidents_with_block: DataFrame) -> DataFrame:
    """Per raw type: exact incident count and estimated distinct blocks."""
    # The sketch passes over empty text, which is a block like any other here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("block")), DISTINCT_LOG_BUCKETS)
    return incidents_with_block.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.hll_sketch_estimate(sketch).alias("distinct_blocks"),
    )


def approx_temperature_quartiles(weather_rows: DataFrame) -> DataFrame:
    """Per raw type: incident count and approximate quartiles of the day's
    mean temperature over its incidents (repeats kept)."""
    q = F.percentile_approx("mean_temperature", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return weather_rows.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("incidents"), q.alias("_q")
    ).select(
        "primary_type", "incidents",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
    )
