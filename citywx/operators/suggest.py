"""Which listed community an unknown name most likely means.

The nearest name by edit distance is looked for among names that share a pair
of neighbouring letters, found by a join on such pairs.  An edit touches at
most two pairs, so a name without any in common is at least half a name away;
only names whose best match is no nearer are compared with the whole list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def name_counts(**sources: DataFrame) -> DataFrame:
    """community and how many rows of each source hold it; null and empty names are left out."""
    rows = reduce(DataFrame.unionByName, [
        df.select("community", *[F.lit(int(name == other)).alias(other) for other in sources]) for name, df in sources.items()])
    return rows.filter("community <> ''").groupBy("community").agg(*[F.sum(name).alias(name) for name in sources])


def plain_name(name: Column) -> Column:
    """A name as it is compared: without outer spaces, a-z as A-Z."""
    return F.translate(F.trim(name), _LOWER, _UPPER)


def _letter_pairs(name: Column) -> Column:
    """Every two neighbouring letters, the ends of the name included."""
    marked = F.concat(F.lit("\u0002"), name, F.lit("\u0003"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: marked.substr(i, F.lit(2))))


def suggest_communities(names: DataFrame, communities: DataFrame) -> DataFrame:
    """Adds suggestion and distance to the ``names`` (community, ...) that are not listed.

    The distance counts inserted, deleted and replaced characters; ties go to the first name in binary
    order.  Both are null if no community is listed.
    """
    listed = communities.filter(F.col("community").isNotNull()).select("community").distinct()
    unknown = names.join(listed, "community", "left_anti").withColumn("plain", plain_name(F.col("community")))
    wanted = unknown.select("plain").distinct()
    known = listed.select(F.col("community").alias("suggestion"), plain_name(F.col("community")).alias("listed"))
    match = F.min(F.struct(F.levenshtein("plain", "listed").alias("distance"), "suggestion")).alias("match")

    pairs = wanted.withColumn("pair", F.explode(_letter_pairs(F.col("plain"))))
    similar = pairs.join(known.withColumn("pair", F.explode(_letter_pairs(F.col("listed")))), "pair").select(
        "plain", "listed", "suggestion").distinct()
    near = wanted.join(similar.groupBy("plain").agg(match), "plain", "left")
    sure = F.coalesce(2 * F.col("match.distance") < F.length("plain") + 1, F.lit(False))
    far = near.filter(~sure).select("plain").join(known, F.lit(True)).groupBy("plain").agg(match)
    best = near.filter(sure).unionByName(far)
    return unknown.join(best, "plain", "left").select(*names.columns, "match.suggestion", "match.distance")
