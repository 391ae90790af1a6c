"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citywx.llm.corpus import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    Every pass hangs the neighbours of each node onto its smallest neighbour, first the larger ones,
    then the smaller ones.  Neighbourhoods are only ever reduced to their minimum, never gathered, so
    a node with very many links costs no more than its links.  The passes end when nothing changes,
    after about as many as the logarithm of the longest chain.
    """
    edges = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("smallest"))
        hung = (edges.withColumnRenamed("low", "node").join(smallest.withColumnRenamed("high", "node"), "node")
                .select("high", F.col("smallest").alias("low"))).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("smallest"))
        edges = staged(hung.join(least, "high")
                       .select(F.explode(F.array(
                           F.struct("high", F.col("smallest").alias("low")),
                           F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))).alias("link"))
                       .select("link.*").where("high > low").distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
