"""Exact search for the vectors with the largest inner products, by the threshold algorithm.

Vectors are dealt into blocks.  A block keeps a list for each dimension, sorted by that component.  A
search reads the lists from the end that suits the query, all to the same depth, and scores the rows it
meets.  No row further down can score more than the components at this depth would together; once that
bound is below the k-th best score so far, the search of the block is over.  Queries are taken through a
block together, and each leaves as soon as its own bound allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citywx.sources.tables import read_table

TOP = 5
SCALE = 256
QUERY_EVERY = 50
#: Rows and queries that a block holds, on average.  Every block meets every query, so large tables have larger
#: blocks, up to MOST_ROWS, once there are BLOCKS of them to share out.
ROWS, MOST_ROWS, BLOCKS, QUERIES = 2048, 8192, 64, 1024


class SortedLists:
    """The rows of a block with their lists; rows are in order of id, so ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.lists = np.argsort(self.rows, axis=0)
        self.sorted = np.take_along_axis(self.rows, self.lists, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of the query, ids, scores) of the best rows, without those that bear the query's id."""
        n, going = len(self.ids), np.arange(len(queries))
        met = np.zeros(n, bool)
        depth = min(16, n)
        while len(going):
            own = queries[going]
            # Lists that no query reads from an end add nothing at that end.
            met[self.lists[n - depth :, (own > 0).any(axis=0)]] = True
            met[self.lists[:depth, (own < 0).any(axis=0)]] = True
            seen = np.flatnonzero(met) if depth < n else np.arange(n)
            scores = own @ self.rows[seen].T
            other = self.ids[seen] != query_ids[going][:, None]
            bound = np.maximum(own, 0) @ self.sorted[n - depth] + np.minimum(own, 0) @ self.sorted[depth - 1]
            stay = []
            for i, q in enumerate(going):
                at = np.flatnonzero(other[i])
                if len(at) > top:
                    values = scores[i, at]
                    kth = np.partition(values, len(at) - top)[len(at) - top]
                    at = at[values >= kth]
                elif depth < n:
                    stay.append(i)
                    continue
                if depth < n and bound[i] >= kth:
                    stay.append(i)
                    continue
                at = at[np.argsort(-scores[i, at], kind="stable")[:top]]
                yield q, self.ids[seen[at]], scores[i, at]
            going = going[stay]
            depth = min(8 * depth, n)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and the vector's components times ``scale``, rounded down.

    Vectors that are null or empty or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _packed(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """Rows dealt into ``blocks`` by id; vectors of different lengths never meet."""
    return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name), F.size("v").alias("width")).agg(
        F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("v")).alias("values"))


def _matrix(values: pa.ListScalar, width: int) -> np.ndarray:
    flat = values.values.to_numpy()
    # Sums of products of floats are exact below 2 ** 53, and much faster.
    exact = np.abs(flat).max(initial=0).astype(float) ** 2 * width < 2**53
    return flat.reshape(-1, width).astype(np.float64 if exact else object)


def best_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``top`` vectors for each query.

    Both tables hold vec_id and v (whole numbers).  A query never matches rows of its own id; ties go
    to the smaller id.  Queries that are repeated rows are searched once.
    """
    n, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-n // min(MOST_ROWS, max(ROWS, n // BLOCKS)))), max(1, -(-n_queries // QUERIES))
    stored = _packed(vectors, blocks, "block").withColumn("asked", F.lit(-1).cast("long"))
    asked = _packed(queries.distinct(), query_blocks, "asked").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, width, number = (batch[c][i].as_py() for c in ("block", "width", "asked"))
                ids, rows = batch["ids"][i].values.to_numpy(), _matrix(batch["values"][i], width)
                if number < 0:
                    last, lists = (block, width), SortedLists(ids, rows)
                elif last == (block, width):  # otherwise the block has no vectors of this length
                    found = [(np.full(len(best), ids[q]), np.full(len(best), q + 1_000_000 * number), best, scores.astype(np.int64))
                             for q, best, scores in lists.search(ids, rows, top)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     ["query_id", "query", "vec_id", "score"])

    # Queries follow the block that they search.  A join could send them all, once for each block, through the driver.
    together = stored.unionByName(asked).repartition("block", "width").sortWithinPartitions("block", "width", "asked")
    found = together.mapInArrow(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours by inner product of every QUERY_EVERY-th embedding among all embeddings."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return best_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
