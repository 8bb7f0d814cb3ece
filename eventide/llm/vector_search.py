"""Exact nearest vectors by inner product, through a vector-approximation file.

Each component is kept as the middle of a cell ``CELL`` integers wide. Scanning these
approximations bounds every true score within half a cell times the query's absolute
sum. Exact vectors are then read from the best bound down, until no unread bound
reaches the k-th score found. Results are exact; most vectors are never read.

Vectors and queries travel in blocks. Every block of queries meets every block of
vectors once, in a task of bounded size, and the best k of each meeting are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.llm.text_arrays import row_batch
from eventide.llm.vector_blocks import BLOCK, LONG, blocks, matrix, meetings, products, same_width, usable

CELL = 4
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def nearest(query: np.ndarray, own: int, approximate: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
            rounded: np.ndarray | float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors, given approximate scores of all.

    ``rounded`` bounds what the approximate scores lost to rounding, for all or for each.
    """
    slack = (CELL - 1) / 2 * np.abs(query).sum() + rounded + np.zeros(len(ids))
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    unread, size = np.arange(len(ids)), 8 * k
    while len(unread):
        # Each place leaves ``unread`` once, so ties at the border are neither lost nor read twice.
        order = np.argpartition(-approximate[unread], size) if size < len(unread) else np.arange(len(unread))
        batch, unread = unread[order[:size]], unread[order[size:]]
        batch = batch[ids[batch] != own]
        best_ids = np.concatenate([best_ids, ids[batch]])
        best = np.concatenate([best, products(vectors[batch].astype(np.float64), query.astype(np.float64))])
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
        if len(best) >= k:  # only bounds that reach the k-th score are worth a read
            unread = unread[approximate[unread] + slack[unread] >= best[k - 1]]
        size *= 4
    return best_ids, best


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 1) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for each query.

    Both inputs have ``vec_id`` and ``vector`` (array of numbers). Scores are inner products of
    ``floor(scale * x)``; those outside the range of a long become its nearest end. A query
    does not meet rows of its own ``vec_id``; ties go to the smaller ``vec_id``. Null ids and
    vectors that are null, empty or hold a null or a component that is not finite take no
    part. Repeated rows count once. Without vectors or queries the result is empty.
    """
    kept = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & usable("vector")
    vectors, queries = (x.select("vec_id", F.col("vector").cast("array<double>")).where(kept).distinct()
                        for x in (vectors, queries))

    def describe(batch: pa.RecordBatch) -> dict:
        return {"ids": batch.column("vec_id").to_numpy(zero_copy_only=False), "vectors": matrix(batch.column("vector"), scale)}

    def search(asked: dict, block: dict):
        wanted, exact = same_width(asked["vectors"], block["vectors"])
        ids, query_ids = block["ids"], asked["ids"]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = wanted @ (np.floor(exact / CELL) * CELL + (CELL - 1) / 2).T
            rounded = 0.5 + 1e-12 * np.outer(np.linalg.norm(wanted, axis=1), np.linalg.norm(exact, axis=1) + CELL)
        scores = np.clip(scores, -LONG, LONG)
        found = [nearest(q, own, s, ids, exact, k, r) for q, own, s, r in zip(wanted, query_ids, scores, rounded)]
        yield row_batch(FOUND, query_id=np.repeat(query_ids, [len(i) for i, _ in found]),
                        vec_id=np.concatenate([i for i, _ in found]), score=np.concatenate([s for _, s in found]))

    found = meetings(blocks(queries, BLOCK // 4, describe), blocks(vectors, BLOCK, describe), vectors.count(),
                     search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, on components in 64ths."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"), scale=64)
