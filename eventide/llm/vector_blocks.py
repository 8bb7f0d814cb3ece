"""Vectors in blocks of arrays, and exact integer products between them.

Searches that must compare a stated set of queries with all vectors do so block by block:
vector blocks are dealt to slots, every query block is sent to every slot, and each
meeting of two blocks is one bounded step of a task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # vectors in a block
LEAST_SLOTS = 64
EXACT = 2.0**53  # whole numbers below this are exact as doubles
LONG = 2**63 - 1


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array, scale: float) -> np.ndarray:
    """One row of ``floor(scale * x)`` per vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(flat * scale)
    return rows


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows with ``query``, as long.

    Sums that a double may round are added up as Python integers. Those outside the
    range of a long become its nearest end.
    """
    if not vectors.size:
        return np.zeros(len(vectors), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        rounded = vectors @ query
        large = ~(np.abs(vectors).max(axis=1) * np.abs(query).sum() < EXACT)
    exact = np.where(large, 0, rounded).astype(np.int64)
    for row in np.flatnonzero(large):
        total = sum(int(x) * int(y) for x, y in zip(vectors[row].tolist(), query.tolist()))
        exact[row] = max(-LONG, min(LONG, total))
    return exact


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id, best first."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def blocks(rows: DataFrame, size: int, describe: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """``rows`` in blocks of at most ``size``: a column ``block`` with what ``describe`` says of each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                yield pa.record_batch({"block": [pickle.dumps(describe(batch.slice(at, size)))]})

    return rows.mapInArrow(pack, "block binary")


def meetings(queries: DataFrame, vectors: DataFrame, count: int,
             compare: Callable[[dict, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``compare`` yields for every block of queries with every block of vectors.

    ``count`` is the number of vectors: the slots grow with it, so that a slot holds
    a bounded number of blocks.
    """
    slots = max(LEAST_SLOTS, -(-count // (8 * BLOCK)))
    dealt = vectors.select(F.pmod(F.xxhash64("block"), F.lit(slots)).alias("slot"), "block")
    sent = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
                          F.col("block").alias("query_block"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, vector in zip(batch.column("query_block"), batch.column("block")):
                yield from compare(pickle.loads(query.as_py()), pickle.loads(vector.as_py()))

    return sent.join(dealt, "slot").select("query_block", "block").mapInArrow(meet, schema)
