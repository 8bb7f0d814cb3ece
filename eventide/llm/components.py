"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    The large star moves neighbours above the node, the small star those below it
    and the node itself. Sums and joins only: a node with very many neighbours is
    aggregated before the shuffle and its rows can be split.
    """
    if large:
        ends = edges.union(edges.select("b", "a")).toDF("node", "near")
    else:
        ends = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = ends.groupBy("node").agg(F.min("near").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    joined = ends.join(least, "node")
    if large:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``.

    ``component`` is the smallest node that links reach. The number of rounds grows
    with the logarithm of the longest path; each round is written to the shared folder.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        edges = written(_star(_star(edges, large=True), large=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
