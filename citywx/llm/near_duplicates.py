"""Near-duplicate documents by an inverted join over MinHash signatures.

A document's set of word shingles is reduced to a signature of ``COORDINATES`` minima.  Two sets of
similarity s agree in a share s of the coordinates on average, so near-duplicates agree in at least
``MATCHES`` of them but for odds of about one in a million.  Every document is posted under its
coordinate-value pairs and documents that meet in a posting are compared:

* equal sets are put together first and go on as one class;
* a class whose values recur in fewer than MATCHES coordinates can have no partner and drops out;
* of the recurring values only the rarest few are posted (prefix): any two classes that agree in
  MATCHES coordinates share one of those; what a common passage contributes is frequent and stays out;
* classes whose set sizes rule the similarity out are skipped.

In each posting all classes are first compared with its most central member, the one whose values
recur most in the corpus; a text that others were copied from is central.  Classes linked so are one
component, and only members of different components can still be missing a link.  For these the
shingles that no other of them has are counted: what they have in common with anyone is no more than
the rest, which rules out most partners by size alone.  Those left meet in blocks, each with each.  So a family of
thousands of copies costs a few comparisons a member, and still no link between components is lost.
Links count only once confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.components import connected_components
from citywx.llm.corpus import KeyFilter, WordHashes, documents, run_hashes, staged

COORDINATES = 64
MATCHES = 35
WORDS_PER_SHINGLE = 5
PERCENT = 80
#: Members of a posting that are compared at once, on average.
BLOCK = 200

_FACTORS = np.random.default_rng(20).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles, A-Z read as a-z.

    A text of fewer words is one shingle; one without words has none.
    """
    words = hashes.of((text or b"").lower().split())
    return np.unique(run_hashes(words, min(size, len(words)) or 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest of the reordered hashes, cut to 32 bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_FACTORS, shingles[start : start + 4096]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def with_signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (null for an empty set) and signature of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, names, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size, hashes)
                counts.append(len(shingles))
                names.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles))
            flat = np.concatenate(signatures) if signatures else np.empty(0, np.int32)
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature array<int>")


def _sizes_allow(a: str, b: str, percent: int):
    return (100 * F.least(a, b) >= percent * F.greatest(a, b))


def rare_postings(classes: DataFrame) -> DataFrame:
    """(item, node, n, central) for the rarest recurring coordinate-value pairs of each class (see above).

    central is how often all values of the class recur.
    """
    items = classes.select("node", "n", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", "n", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("item"))
    frequent = items.groupBy("item").agg(F.count("*").alias("found")).where("found > 1")
    shared = items.join(frequent, "item").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("found", "item"))).alias("shared"), F.sum("found").alias("central"))
    return (shared.where(F.size("shared") >= MATCHES)
            .select("node", "n", "central", F.explode(F.slice("shared", 1, F.size("shared") - (MATCHES - 1))).alias("post"))
            .select("post.item", "node", "n", "central"))


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in at least MATCHES coordinates."""
    own = classes.select("node", "signature")
    agreed = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    return (pairs.join(own.select(F.col("node").alias("a"), F.col("signature").alias("signature_a")), "a")
            .join(own.select(F.col("node").alias("b"), F.col("signature").alias("signature_b")), "b")
            .where(agreed >= MATCHES).select("a", "b"))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        shingles = lru_cache(maxsize=8)(lambda text: shingle_set(text, size, hashes))
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = shingles(left.as_py()), shingles(right.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def _in_several_parts(placed: DataFrame, more_than: int = 1) -> DataFrame:
    """Postings (item, node, part, ...) whose members lie in several components, with the largest as ``main``."""
    counted = placed.groupBy("item", "part").agg(F.count("*").alias("members"))
    several = (counted.groupBy("item").agg(F.max(F.struct("members", "part")).alias("top"), F.count("*").alias("parts"), F.sum("members").alias("members"))
               .where((F.col("parts") > 1) & (F.col("members") > more_than)).select("item", F.col("top.part").alias("main")))
    return placed.join(several, "item")


def common_shingles(texts: DataFrame, size: int) -> DataFrame:
    """node and how many of its shingles any other of the texts has too."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shingles = shingle_set(text.as_py(), size, hashes).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles)], ["node", "shingle"])

    shingles = texts.select("node", "text").mapInArrow(spell, "node long, shingle long")
    owners = shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"), F.count("*").alias("found"))
    alone = owners.where("node = last").groupBy("node").agg(F.sum("found").alias("alone"))
    sizes = shingles.groupBy("node").agg(F.count("*").alias("all"))
    return staged(sizes.join(alone, "node", "left").select("node", (F.col("all") - F.coalesce("alone", F.lit(0))).alias("common")), "common")


def links_between(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all classes which any chain of similar pairs joins."""
    posts = staged(rare_postings(classes), "postings")
    partners = staged(posts.select("node").distinct(), "partners")
    likely = KeyFilter(partners)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary"))
    # Not a semi-join: Spark would move that below the filter and deal out all texts.
    texts = staged(likely.marked(texts, "node").where("listed").drop("listed").join(partners, "node"), "texts")
    classes = likely.marked(classes, "node").where("listed").drop("listed")

    heads = posts.groupBy("item").agg(F.max(F.struct("central", "node", "n")).alias("head"), F.count("*").alias("members")).where("members > 1")
    to_head = staged(posts.join(heads, "item").where(F.col("node") != F.col("head.node"))
                     .where(_sizes_allow("n", "head.n", percent))
                     .select(F.greatest("node", "head.node").alias("a"), F.least("node", "head.node").alias("b")).distinct(), "to_head")
    first = staged(confirmed(_agreeing(to_head, classes), texts, size, percent), "first_links")

    parts = staged(connected_components(first), "parts")
    placed = posts.join(parts, "node", "left").select("item", "node", "n", F.coalesce("component", "node").alias("part"))
    mixed = staged(_in_several_parts(placed, more_than=2), "mixed")  # two alone have been compared already
    common = common_shingles(texts.join(mixed.select("node").distinct(), "node", "left_semi"), size)
    # A partner of n words shares at most ``common`` shingles: percent of the union bounds its size.
    limited = mixed.join(common, "node").withColumn("most", F.col("common") * (100 + percent) / percent - F.col("n"))
    smallest = limited.groupBy("item").agg(F.min("n").alias("least"))
    able = limited.join(smallest, "item").where("least <= most").select("item", "node", "n", "part", "most")
    open_ = staged(_in_several_parts(able), "open")
    return first.unionByName(links_in_postings(open_, texts, size, percent))


def links_in_postings(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """One link (a, b) for any two components of a posting that have similar members in a pair of blocks.

    The members of a posting are packed into blocks with their shingle sets.  Blocks of members outside
    the largest component meet all blocks, and all sets of two blocks are intersected at once.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), size, hashes).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {}
            for row in range(batch.num_rows):
                outside, all_ = batch["outside"][row].as_py(), batch["members"][row].as_py()
                shared = intersections([np.frombuffer(m["shingles"], np.uint64) for m in outside],
                                       [np.frombuffer(m["shingles"], np.uint64) for m in all_])
                n_x, n_y = (np.array([len(m["shingles"]) // 8 for m in side]) for side in (outside, all_))
                for i, j in np.argwhere(100 * shared >= percent * (n_x[:, None] + n_y - shared)):
                    x, y = outside[i], all_[j]
                    if x["part"] != y["part"]:
                        links.setdefault(frozenset((x["part"], y["part"])), (x["node"], y["node"]))
            a, b = zip(*links.values(), strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    sets = staged(texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text")
                  .mapInArrow(spell, "node long, shingles binary"), "sets")
    counts = members.groupBy("item").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    full = members.join(counts, "item").join(sets, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    packed = lambda rows, name: rows.groupBy("item", "block").agg(
        F.collect_list(F.struct("node", "part", "shingles")).alias(name)).drop("block")
    return packed(full.where("part <> main"), "outside").join(packed(full, "members"), "item").mapInArrow(compare, "a long, b long")


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each set on the left with each on the right."""
    sets = left + right
    values, codes, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one set has meets nothing; the rest become columns, some at a time.
    column = np.where(found > 1, np.cumsum(found > 1) - 1, -1)[codes]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, 8192):
        own = (column >= start) & (column < start + 8192)
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[own], column[own] - start] = 1
        out += has[: len(left)] @ has[len(left) :].T
    return out.astype(np.int64)


def near_duplicate_groups(docs: DataFrame, size: int = WORDS_PER_SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` in a
    hundred of their union.  component_id is the smallest doc_id a document can reach over links; the
    document that bears it is kept.  A document without words stands alone.  Rows without a doc_id
    link with nothing, have no component and are kept; rows that repeat a doc_id are one document.
    """
    signed = staged(with_signatures(docs, size), "signatures")
    classes = staged(signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")), "classes")
    components = connected_components(links_between(classes, docs, size, percent))
    groups = classes.join(components, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("class_component"))
    own = F.col("doc_id")
    component = F.when(own.isNotNull(), F.coalesce("class_component", own))
    return (signed.drop("signature").join(groups, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat an earlier document, with the columns they came with.

    Each row is judged by its own text.  Of rows that repeat both doc_id and text one stays; of different
    texts that share a doc_id, one stands under it and the others count as later than all documents.
    """
    rows = _with_nodes(docs)
    groups = near_duplicate_groups(rows.select(F.col("node").alias("doc_id"), F.col("own.text").alias("text")))
    dropped = staged(groups.where(~F.col("kept")).select(F.col("doc_id").alias("node")).distinct(), "dropped")
    rows = KeyFilter(dropped).marked(rows, "node")
    # Most rows stay where they are.  Not an anti-join: Spark would move that below the filter and deal out all texts.
    kept = (rows.where("listed or repeated").join(dropped.withColumn("gone", F.lit(True)), "node", "left")
            .where("gone is null").drop("gone"))
    once = kept.where("repeated").dropDuplicates(["node"])
    return (rows.where("not (listed or repeated)").unionByName(kept.where("not repeated"))
            .unionByName(once).select("own.*"))


def _with_nodes(docs: DataFrame) -> DataFrame:
    """Each row as ``own``, with a node that tells apart texts that share a doc_id, and whether its doc_id is repeated."""
    keys = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))
    repeated = staged(keys.groupBy("id").agg(F.count("*").alias("found"), F.min("text_hash").alias("first")).where("found > 1")
                      .select("id", "first"), "repeated_ids")
    rows = docs.select(F.struct(*docs.columns).alias("own"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))
    # Above every usual doc_id.
    other = F.shiftrightunsigned(F.xxhash64("id", "text_hash"), 2).bitwiseOR(F.lit(1 << 62))
    return rows.join(repeated, "id", "left").select(
        "own", F.when(F.col("text_hash") != F.col("first"), other).otherwise(F.col("id")).alias("node"),
        F.col("first").isNotNull().alias("repeated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over 4-word shingles, and the one of each that stays."""
    return near_duplicate_groups(documents(spark, data_dir), size=4, percent=80)
