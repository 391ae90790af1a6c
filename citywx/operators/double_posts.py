"""Submitted forms that were probably sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.operators.submissions import REQUIRED_TEXT
from citywx.schemas import FLAGS


def double_submissions(posts: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Groups of two or more posts with equal fields, each at most ``gap_seconds`` after the one before.

    Works on a table and, in complete output mode, on a stream.  Fields are equal as sent; null equals
    only null.  A group is named after its first post, of equal times the one with the smaller id.
    """
    group = F.session_window("posted_at", f"{gap_seconds} seconds")
    first = F.min(F.struct("posted_at", "post_id"))
    return (
        posts.groupBy(*REQUIRED_TEXT, *FLAGS, group.alias("session"))
        .agg(first.alias("first"), F.count(F.lit(1)).alias("posts"), F.max("posted_at").alias("last_at"))
        .filter("posts > 1")
        .select(F.col("first.post_id").alias("first_post_id"), "posts", F.col("first.posted_at").alias("first_at"), "last_at")
    )
