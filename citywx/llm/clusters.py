"""Centroid clustering that looks again only at vectors whose cluster may have changed.

The gap of a vector is the distance to its second nearest centroid less that to its own.  A round that
moves its centroid by m and any other by at most M closes the gap by at most m + M, its cluster's drift.
So each cluster keeps its vectors in a heap, ordered by gap plus the drift that the cluster had gathered
when the gap was measured.  Entries at the head that the drift has overtaken are popped, compared with
every centroid exactly, and pushed again; nothing behind them can have changed.

Vectors lie in blocks, one row each with its own heaps, which Spark spreads over tasks.  The heaps are held
as sorted arrays: an array in order is a heap, and all expired entries come off its head in one cut.  Sums
of a cluster change only by the vectors that change sides, so the blocks send no more than these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import staged
from citywx.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
#: Larger components would have squared distances beyond a long.
LARGEST = 2**27
#: Distances are rounded; gaps are taken as smaller and drifts as larger by this share.
SLACK = 1e-9

BLOCK_COLUMNS = ["ids", "vectors", "clusters", "members", "expiries", "moved"]
BLOCK = "ids array<long>, vectors array<long>, clusters array<int>, members array<int>, expiries array<double>, moved array<long>"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass
class Centroids:
    """The centroids of a round and the drift each cluster has gathered so far."""

    at: np.ndarray
    drift: np.ndarray

    def moved_to(self, at: np.ndarray) -> Centroids:
        moves = np.sqrt(((at - self.at).astype(float) ** 2).sum(axis=1)) * (1 + SLACK)
        others = [np.delete(moves, c).max(initial=0.0) for c in range(len(moves))]
        return Centroids(at, self.drift + moves + others)


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """vec_id and v, the components times ``scale`` rounded down.

    Vectors of another length, and those with a null, non-finite or huge (over LARGEST) component, are left out.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= LARGEST))
    return vectors.where((F.size("embedding") == width) & fits).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: str = "1") -> np.ndarray:
    """The vectors whose ids have the smallest hashes; fewer if there are not as many."""
    rows = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "v")
    return np.array([r["v"] for r in rows.orderBy(F.col("hash").asc_nulls_last(), "v").limit(clusters).collect()], np.int64)


def _squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact whole numbers, a row for each vector."""
    largest = max(np.abs(rows).max(initial=0), np.abs(centroids).max(initial=0))
    if int(largest) ** 2 * 4 * rows.shape[1] < 2**53:  # sums of products of floats are exact, and fast
        x, c = rows.astype(float), centroids.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Vectors with their clusters (-1: none yet) and one heap a cluster.

    ``members`` holds the heaps one after another, ``expiries`` the drift at which each entry expires.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, clusters: np.ndarray | None = None,
                 members: np.ndarray | None = None, expiries: np.ndarray | None = None):
        self.ids, self.vectors = ids, vectors
        self.clusters = np.full(len(ids), -1, np.int32) if clusters is None else clusters.copy()
        self.members = np.empty(0, np.int32) if members is None else members
        self.expiries = np.empty(0) if expiries is None else expiries

    def popped(self, drift: np.ndarray) -> np.ndarray:
        """Takes the expired entries off the heaps; vectors in no heap yet count as expired."""
        if not len(self.members):
            return np.arange(len(self.ids), dtype=np.int32)
        ends = np.cumsum(np.bincount(self.clusters, minlength=len(drift)))
        starts = np.concatenate([[0], ends[:-1]])
        cuts = [s + np.searchsorted(self.expiries[s:e], reached, side="right") for s, e, reached in zip(starts, ends, drift, strict=True)]
        stays = np.zeros(len(self.members), bool)
        for cut, end in zip(cuts, ends, strict=True):
            stays[cut:end] = True
        out = self.members[~stays]
        self.members, self.expiries = self.members[stays], self.expiries[stays]
        return out

    def assign(self, centroids: Centroids) -> np.ndarray:
        """Brings clusters and heaps up to date.

        Returns how the clusters change: for each the sum of its vectors and, last, their number.
        """
        rows, k = self.popped(centroids.drift), len(centroids.at)
        squares = _squared_distances(self.vectors[rows], centroids.at)
        nearest = squares.argmin(axis=1).astype(np.int32)  # the first of equals: ties go to the smaller number
        if k > 1:
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
            gaps = two[:, 1] * (1 - SLACK) - two[:, 0]
        else:
            gaps = np.full(len(rows), np.inf)

        sides = self.clusters[rows] != nearest
        movers = np.column_stack([self.vectors[rows[sides]], np.ones(sides.sum(), np.int64)])
        to, away = nearest[sides], self.clusters[rows[sides]]
        change = np.stack([movers[to == c].sum(axis=0) - movers[away == c].sum(axis=0) for c in range(k)])

        self.clusters[rows] = nearest
        members = np.concatenate([self.members, rows])
        expiries = np.concatenate([self.expiries, gaps + centroids.drift[nearest]])
        order = np.lexsort((expiries, self.clusters[members]))
        self.members, self.expiries = members[order], expiries[order]
        return change

    def distances(self, centroids: Centroids) -> np.ndarray:
        """Squared distances of all vectors to their own centroids."""
        return ((self.vectors - centroids.at[self.clusters]) ** 2).sum(axis=1)


def _new_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        if batch.num_rows:
            yield Block(batch["vec_id"].to_numpy(zero_copy_only=False), batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1))


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, vectors, *state = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "vectors", "clusters", "members", "expiries"))
            yield Block(ids, vectors.reshape(len(ids), -1), *state)


def _assigned(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]], centroids: Centroids) -> DataFrame:
    """The blocks after one round of assignments, with what it changed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read(batches):
            change = block.assign(centroids)
            columns = [block.ids, block.vectors.ravel(), block.clusters, block.members, block.expiries, change.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], BLOCK_COLUMNS)

    return staged(rows.mapInArrow(run, BLOCK), "blocks")


def clustered(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance (squared) of all ``vectors`` (vec_id, v), and the final centroids.

    Each round assigns the vectors and moves every centroid that has any to their mean, rounded down.
    """
    centroids = Centroids(start, np.zeros(len(start)))
    totals = np.zeros((len(start), start.shape[1] + 1), object)
    blocks = _assigned(vectors, _new_blocks, centroids)
    for _ in range(rounds):
        # One row for each cluster and component, however many vectors there are.
        sums = blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("change"))
        for pos, change in sums.collect():
            totals[divmod(pos, totals.shape[1])] += int(change)
        means = [[s // row[-1] for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(totals, centroids.at, strict=True)]
        centroids = centroids.moved_to(np.array(means, np.int64))
        blocks = _assigned(blocks, _stored_blocks, centroids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _stored_blocks(batches):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (block.ids, block.clusters, block.distances(centroids)))), ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(rows, "vec_id long, cluster int, distance long"), centroids.at


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, cluster, distance, the distances summed over the cluster and over all, and the centroid's checksum.

    ``vectors`` holds vec_id and v.  Repeated rows count as often as they occur; a null vec_id is kept.
    Without vectors there are no rows.  Sums beyond a long are null.
    """
    spark = vectors.sparkSession
    start = first_centroids(vectors, clusters)
    if not len(start):
        return spark.createDataFrame([], RESULT)
    rows, centroids = clustered(vectors, start, rounds)
    inertia = dict(rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())

    def fitting(n: int) -> int | None:
        return int(n) if n < 2**63 else None

    per_cluster = [(c, fitting(n), fitting(sum(inertia.values())), _digest(centroids[c])) for c, n in inertia.items()]
    # One row a cluster, so every task can hold them all.
    sums = spark.createDataFrame(per_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of all embeddings."""
    return cluster_vectors(usable_vectors(read_table(spark, data_dir, "embeddings")))
