"""Mixing documents so that each source contributes its target number of words.

Every document gets a rate, the number of times it should be taken.  Of all rates that meet the
sources' targets, entropy balancing picks those closest in relative entropy to taking each document
once.  With at most ``MOST_COPIES`` of a document the solution is an exponential tilt by size,

    rate = MOST_COPIES / (1 + exp(-tilt * size / mean size)),

with one tilt per source, the dual variable of its word constraint.  Newton's method solves the convex
dual over the table of (source, size) counts, which is all that the rates depend on.  Rates then become
whole copies by running sums along size, and what rounding leaves over is made up with the shortest
documents, so a source misses its target by less than one short document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citywx.llm.corpus import documents, staged, words_of

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 25
TOLERANCE = 1e-4


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Adds the target of each source to (place, source, source_size).

    Sources take the weights in turn, by code point, null last.  They share ``share`` times all words
    by weight; a target stops at MOST_COPIES times the source's size and the others share the rest.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1)
    ranked = (sources.withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(MOST_COPIES)).withColumn("room", F.col("most") / F.col("weight"))
              .withColumn("level", level))
    # The first source with room above the level of those from it onwards sets the level for all.
    common = F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "level"))).over(Window.partitionBy())["level"]
    return ranked.select("place", "source_size", F.least("most", F.coalesce(common * F.col("weight"), F.col("most"))).alias("target"))


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    return F.when(tilt.isNull(), F.lit(float(MOST_COPIES))).otherwise(MOST_COPIES / (1 + F.exp(-tilt * size / mean)))


def balanced_tilts(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to ``sources`` the tilt that meets each target; null where every document is taken in full.

    The constraint grows ever slower away from tilt 0, so Newton's steps from there never overshoot.
    """
    full = F.col("target") >= F.col("source_size") * (MOST_COPIES - 1e-9)
    state = staged(sources.withColumn("tilt", F.when(~full, F.lit(0.0))), "tilts")
    for _ in range(NEWTON_STEPS):
        rated = groups.join(state, "place").where(F.col("tilt").isNotNull()).withColumn(
            "rate", _rate(F.col("tilt"), F.col("size"), F.col("mean")))
        words, x = F.col("n") * F.col("size"), F.col("size") / F.col("mean")
        steps = rated.groupBy("place").agg(
            F.sum(words * F.col("rate")).alias("reached"),
            F.sum(words * x * F.col("rate") * (1 - F.col("rate") / MOST_COPIES)).alias("slope"))
        moved = state.join(steps, "place", "left").withColumn("off", F.col("target") - F.col("reached"))
        state = staged(moved.select(
            *sources.columns, (F.col("tilt") + F.coalesce(F.try_divide("off", "slope"), F.lit(0.0))).alias("tilt"),
            (F.abs("off") / F.greatest("target", F.lit(1.0))).alias("miss")), "tilts")
        if (state.agg(F.max("miss")).first()[0] or 0.0) < TOLERANCE:
            break
        state = state.drop("miss")
    return state.drop("miss")


def whole_copies(groups: DataFrame, tilts: DataFrame) -> DataFrame:
    """Adds to each (place, size, n) the number of copies that its n documents get together."""
    along = Window.partitionBy("place").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    source = Window.partitionBy("place")
    df = groups.join(tilts, "place").withColumn("rates", F.col("n") * _rate(F.col("tilt"), F.col("size"), F.col("mean")))
    df = df.withColumn("upto", F.sum("rates").over(along))
    rounded = F.floor(F.col("upto") + 0.5) - F.floor(F.col("upto") - F.col("rates") + 0.5)
    df = df.withColumn("copies", F.greatest(F.lit(0), F.least(rounded, MOST_COPIES * F.col("n"))))
    df = df.withColumn("left", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
    df = df.withColumn("spare", F.when(F.col("size") == 0, 0).when(F.col("left") > 0, MOST_COPIES * F.col("n") - F.col("copies")).otherwise(F.col("copies")))
    df = df.withColumn("covered", F.sum(F.col("spare") * F.col("size")).over(along) - F.col("spare") * F.col("size"))
    changed = F.least(F.greatest(F.floor((F.abs("left") - F.col("covered")) / F.greatest("size", F.lit(1))), F.lit(0)), F.col("spare"))
    return df.select("place", "size", "n", "source_size", "target",
                     (F.col("copies") + F.signum("left").cast("long") * changed).cast("long").alias("copies"))


def mixed(rows: DataFrame) -> DataFrame:
    """``rows`` (row_id, doc_id, text_hash, source, size) with source_size, target, copies and taken.

    Documents of equal source and size differ only in who gets an odd copy.  They are dealt into
    buckets by a hash of id and text, the copies go to buckets by running sums, and within a bucket to
    the first in hash order; so no task orders more than a small part of a large group.
    """
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("place", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-"))).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    groups = staged(rows.groupBy("place", "size").agg(F.count("*").alias("n"), F.first("source").alias("source")), "sizes")
    sources = groups.groupBy("place").agg(
        F.first("source").alias("source"), F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    means = sources.select("place", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0)).alias("mean"))
    targets = source_targets(sources).join(means, "place")
    groups = groups.drop("source")
    dealt = staged(whole_copies(groups, balanced_tilts(groups, targets)), "copies")

    upto = Window.partitionBy("place", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    own = rows.groupBy("place", "size", "bucket").agg(F.count("*").alias("own")).withColumn("upto", F.sum("own").over(upto))
    share = own.join(dealt, ["place", "size"]).select(
        "place", "size", "bucket", "own", "source_size", "target",
        F.expr("copies * upto div n - copies * (upto - own) div n").alias("copies"))
    order = Window.partitionBy("place", "size", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash", "row_id")
    copies = F.expr("copies div own + if(turn <= copies % own, 1, 0)")
    return (rows.withColumn("turn", F.row_number().over(order)).join(share, ["place", "size", "bucket"])
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select("row_id", "doc_id", "source", "size", "source_size", "target", "copies", "taken"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("row_id", "doc_id", F.xxhash64("text").alias("text_hash"), "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it, with the columns they came with.

    Documents without words are neither repeated nor dropped by need; they add nothing to a target.
    Rows that are equal in doc_id, source and text count as one document of their joint size.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", "text").alias("row_id"))
    sized = _sized(keyed.select("row_id", "row.doc_id", "row.source", "row.text"))
    sizes = staged(sized.groupBy("row_id").agg(*[F.first(c).alias(c) for c in ("doc_id", "text_hash", "source")], F.sum("size").alias("size")), "row_sizes")
    taken = mixed(sizes).where("copies > 0").select("row_id", "copies")
    return keyed.join(taken, "row_id").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    docs = documents(spark, data_dir).withColumn("row_id", F.monotonically_increasing_id())
    return mixed(staged(_sized(docs), "row_sizes")).select("doc_id", "size", "source_size", "target", "taken")
