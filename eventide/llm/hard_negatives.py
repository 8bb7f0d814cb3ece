"""Hard negatives for contrastive training: close to an anchor, yet of another label.

An anchor's positives are its nearest rows of the same label. Its hard negatives for one
positive are the highest-scoring rows of other labels within a window of shares of the
positive's score.

The anchors of a block form a minimum spanning tree. The score of a row with an anchor
differs from its score with the parent anchor by at most the length of the edge times the
norm of the row. These bounds go down the tree; only rows whose bounds overlap the scores
wanted of an anchor are scored exactly. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read, written
from eventide.llm.vector_blocks import BLOCK, LONG, best, blocks, matrix, meetings, products, same_width, usable

ANCHORS = 512  # anchors in a block


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``order, parent, edge`` of a minimum spanning tree over the points.

    ``order`` names the points so that parents come first; ``parent`` gives the place of
    each one's parent in that order (-1 for the root) and ``edge`` the distance to it.
    """
    n = len(points)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    nearest, distance = np.full(n, -1), np.full(n, np.inf)
    outside = np.ones(n, bool)
    at = 0
    for place in range(n):
        order[place], outside[at] = at, False
        parent[place], edge[place] = nearest[at], 0 if place == 0 else distance[at]
        with np.errstate(over="ignore", invalid="ignore"):
            found = np.linalg.norm(points - points[at], axis=1)
        closer = outside & ~(found >= distance)
        nearest[closer], distance[closer] = place, found[closer]
        if place + 1 < n:
            left = np.flatnonzero(outside)
            at = left[np.argmin(distance[left])]
    return order, parent, edge


class TreeBounds:
    """Bounds of the scores between a block of vectors and a tree of anchors, anchor by anchor."""

    def __init__(self, anchors: dict, block: dict):
        self.anchors, self.vectors = same_width(anchors["vectors"], block["vectors"])
        self.parent, self.edge = anchors["parent"], anchors["edge"]
        with np.errstate(over="ignore"):
            self.norms = np.linalg.norm(self.vectors, axis=1)
        self.low = np.zeros((len(self.anchors), len(self.vectors)))
        self.high = np.zeros_like(self.low)

    def follow(self, anchor: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of all scores with ``anchor``, whose parent was followed before."""
        above = self.parent[anchor]
        if above < 0:
            self.low[anchor], self.high[anchor] = -np.inf, np.inf
            self.score(anchor, np.arange(len(self.vectors)))
        else:
            with np.errstate(over="ignore", invalid="ignore"):
                reach = self.edge[anchor] * self.norms
                for side, bounds in ((-1, self.low), (1, self.high)):
                    # The last terms cover what doubles round.
                    bound = bounds[above] + side * (reach * (1 + 1e-9) + np.abs(bounds[above]) * 1e-12 + 1)
                    bounds[anchor] = np.clip(bound, -LONG, LONG)  # as scores are
        return self.low[anchor], self.high[anchor]

    def score(self, anchor: int, rows: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``, which also tighten the bounds of anchors below."""
        scores = products(self.vectors[rows], self.anchors[anchor])
        self.low[anchor, rows] = self.high[anchor, rows] = scores
        return scores


def nearest_of_label(anchors: dict, block: dict, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of a block that share an anchor's label, for every anchor."""
    bounds = TreeBounds(anchors, block)
    for anchor, (own, label) in enumerate(zip(anchors["ids"], anchors["labels"])):
        low, high = bounds.follow(anchor)
        same = np.flatnonzero((block["labels"] == label) & (block["ids"] != own))
        if len(same) > k:
            least = np.partition(low[same], len(same) - k)[len(same) - k]
            same = same[~(high[same] < least)]
        scores = bounds.score(anchor, same)
        first = best(scores, block["ids"][same], k)
        yield pa.record_batch({"anchor_id": np.full(len(first), own), "positive_id": block["ids"][same[first]],
                               "positive_score": scores[first]})


def within_windows(anchors: dict, block: dict, k: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    """For every anchor and positive, the ``k`` best rows of other labels in the window."""
    bounds = TreeBounds(anchors, block)
    for anchor, (own, label, positives) in enumerate(zip(anchors["ids"], anchors["labels"], anchors["positives"])):
        low, high = bounds.follow(anchor)
        windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100, p) for p in positives]
        windows = [w for w in windows if w[0] <= w[1]]
        if not windows:
            continue
        bottom, top = min(w[0] for w in windows), max(w[1] for w in windows)
        other = np.flatnonzero((block["labels"] != label) & ~(high < bottom) & ~(low > top))
        scores = bounds.score(anchor, other)
        for start, end, positive in windows:
            inside = np.flatnonzero((scores >= start) & (scores <= end))
            first = inside[best(scores[inside], block["ids"][other[inside]], k)]
            yield pa.record_batch({
                "anchor_id": np.full(len(first), own), "positive_id": np.full(len(first), positive["positive_id"]),
                "negative_id": block["ids"][other[first]],
                "positive_score": np.full(len(first), positive["positive_score"]), "negative_score": scores[first]})


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: float = 256, positives: int = 5,
                        negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` names some of them by
    ``vec_id``. Scores are inner products of ``floor(scale * x)``. Each anchor gets its
    ``positives`` best other rows of its label and, for each, the ``negatives`` best rows of
    other labels whose score is ``least`` to ``most`` percent of the positive's. Ties go to
    the smaller ``vec_id``; fewer rows are returned where there are fewer.

    Rows with a null id, label or vector, or with a component that is null or not finite, take
    no part. Of rows that share an id, the least by label, then vector, counts. Shorter vectors
    are filled up with zeros. Without anchors or vectors the result is empty.
    """
    kept = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
            .select("vec_id", "row.label", "row.vector"))
    kept = written(kept, "vectors")
    count = kept.count()
    chosen = kept.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")

    def describe(batch: pa.RecordBatch) -> dict:
        ids, labels = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
        return {"ids": ids, "labels": labels, "vectors": matrix(batch.column("vector"), scale)}

    def describe_anchors(batch: pa.RecordBatch) -> dict:
        block = describe(batch)
        order, parent, edge = spanning_tree(block["vectors"])
        found = batch.column("positives").to_pylist() if "positives" in batch.schema.names else []
        return {**{name: values[order] for name, values in block.items()}, "parent": parent, "edge": edge,
                "positives": [found[i] for i in order] if found else []}

    packed = written(blocks(kept, BLOCK, describe), "vector-blocks")
    near = meetings(blocks(chosen, ANCHORS, describe_anchors), packed, count,
                    lambda a, b: nearest_of_label(a, b, positives),
                    "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))

    found = meetings(blocks(chosen.join(near, "vec_id"), ANCHORS, describe_anchors), packed, count,
                     lambda a, b: within_windows(a, b, negatives, least, most),
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    A seventh of the labels is moved to the next class first, as noise to train against.
    """
    moved = F.when(F.expr("vec_id % 7 = 0"), (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").select("vec_id", moved.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
