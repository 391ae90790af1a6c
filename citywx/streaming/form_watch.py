"""Watches the stream of submitted forms for double submissions.

The groups found so far are published as a view after every micro-batch that
brings posts.  Spark's state holds one row for each group of equal posts, those
of a single post included, for as long as the watch keeps its checkpoint: no
post comes too late to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from citywx.operators.double_posts import double_submissions
from citywx.sources import store

VIEW = "double_submissions"


def watch_forms(posts: DataFrame, root: str, checkpoint: str, gap_seconds: int = 10) -> None:
    """Process all ``posts`` (a stream) available now and publish the groups below ``root``."""
    def publish(groups: DataFrame, batch_id: int) -> None:
        store.publish_view(groups, root, VIEW, ["first_post_id"])

    query = (double_submissions(posts, gap_seconds).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
