"""A Merkle manifest: one digest for a whole dataset, and a proof for every document.

The documents of each source form a tree of runs of 16 digests, and the sources' own
digests form another on top. The trees are stored as node rows that name their parent
and hold the digests beside them. A recursive Spark query climbs from the leaves to the
root, collects what stands beside the path, and hashes each document's present state on
the way: it reaches the stored root only if the document is unchanged.

A block of 16 runs shares all its further ancestors, so its leaves climb together as one row,
and those whose present state gives the same hash climb as one. Digests are kept as 32 bytes;
what is hashed is their hexadecimal text. Everything is Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import read, written

WIDTH = 16  # digests in a run
TOP = ""  # the tree over the sources; a source's own tree is named "=" and the source, or "-" for null

NODES = ("id struct<tree: string, level: int, place: long>, left binary, right binary, "
         "parent struct<tree: string, level: int, place: long>, subroot binary")

# ``beside``: the digests that a proof needs, from the bottom up. ``folded``: the hashes that
# the present states of the block's leaves give at ``node``.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT id AS block, id AS node, folded, X'' AS beside, CAST(NULL AS BINARY) AS subroot FROM {blocks}
  UNION ALL
  SELECT block, nodes.parent, transform(folded, x -> unhex(sha2(lower(hex(concat(left, x, right))), 256))),
         concat(beside, left, right), coalesce(climb.subroot, nodes.subroot)
  FROM climb JOIN {nodes} AS nodes ON climb.node = nodes.id
)
SELECT block, folded, beside, coalesce(subroot, :root) AS subroot FROM climb
WHERE node.tree = :tree AND node.level = :level
"""


def hashed(digests: Column) -> Column:
    """SHA-256 of the hexadecimal text of one or more digests."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def chained(digests: Column) -> Column:
    """The digests of an array, one after the other."""
    return F.aggregate(digests, F.lit(b""), lambda x, y: F.concat(x, y))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes and its value, ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` written with their ``place`` (from 0) in their ``tree`` and its ``size``.

    Rows are sorted by ranges over all tasks, so a tree with most of them is not sorted in one.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(rows.withColumn("part", F.spark_partition_id())
                   .withColumn("at", F.monotonically_increasing_id()), "leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"))
    return (rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def runs_of(nodes: DataFrame, level: int, *columns: str) -> DataFrame:
    """Runs of up to 16 neighbours of a tree as ``members``, each run a node with its digest."""
    runs = nodes.groupBy("tree", F.expr(f"place div {WIDTH}").alias("place"), "size").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *columns))).alias("members"))
    alone = F.col("size") == 1  # a single node is not hashed again
    digest = F.when(alone, F.col("members")[0]["digest"]).otherwise(hashed(chained(F.col("members.digest"))))
    return runs.select("tree", "place", F.expr(f"(size + {WIDTH - 1}) div {WIDTH}").alias("size"), "members",
                       F.struct("tree", F.lit(level).alias("level"), "place").alias("id"), digest.alias("digest"))


def beside(members: str, at: Column) -> tuple[Column, Column]:
    """The digests before and after the member at place ``at`` of its run."""
    part = lambda start, length: chained(F.slice(f"{members}.digest", start, length))
    return part(F.lit(1), at), part(at + 2, F.lit(WIDTH))


def fold(states: Callable[[Column], Column]) -> Column:
    """What each present state that ``states`` gives of a member makes of the digest of its run."""
    def member_states(member: Column, at: Column) -> Column:
        left, right = beside("members", at)
        alone = F.col("digest") == member["digest"]  # the only node of its tree
        return F.transform(states(member), lambda x: F.when(alone, x).otherwise(hashed(F.concat(left, x, right))))

    return F.transform("members", member_states)


def grow(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Parent-linked rows for all ``nodes`` and those above them, and the last node of each tree."""
    links, ends = [], [nodes.where("size = 1")]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        runs = written(runs_of(nodes.where("size > 1"), level, "id"), "nodes")
        left, right = beside("members", F.col("at"))
        links.append(runs.select("*", F.posexplode("members").alias("at", "member")).select(
            "member.id", left.alias("left"), right.alias("right"), F.col("id").alias("parent"),
            F.when((F.col("tree") == TOP) & (F.col("member.id.tree") != TOP), F.col("member.digest")).alias("subroot")))
        nodes, most, level = runs.drop("members"), -(-most // WIDTH), level + 1
        ends.append(nodes.where("size = 1"))
    columns = ["tree", "id", "digest"]
    return links, reduce(DataFrame.union, [end.select(columns) for end in ends])


def prove_documents(documents: DataFrame, present: Column) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    ``documents`` has ``doc_id, source, lang, n_chars, text``; ``present`` is the text as found
    now, checked against the manifest of ``documents``. ``leaf``, ``subroot`` (of the source)
    and ``root`` belong to the manifest, ``proof_sha256`` hashes the digests beside the path
    from the leaf to the root, and ``folded_root`` is the root that the present text gives.

    Leaves stand in the order of ``doc_id`` within their source, null first, equal ids by
    their digests; a null source comes before all others. Nulls are hashed unlike empty
    texts, and repeated rows are leaves of their own. An empty table gives no rows.
    """
    spark = documents.sparkSession
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"), "doc_id",
        leaf_digest(*fields, F.col("text")).alias("digest"), leaf_digest(*fields, present).alias("present"))
    runs = runs_of(placed(leaves, ["doc_id", "digest", "present"]), 1, "doc_id", "present")
    runs = runs.withColumn("states", F.flatten(fold(lambda leaf: F.array(leaf["present"]))))
    blocks = runs_of(runs.withColumnRenamed("members", "leaves"), 2, "leaves", "states")
    blocks = written(blocks.withColumn("states", fold(lambda run: run["states"])), "blocks")
    links, subroots = grow(blocks.drop("members", "states"), 3)
    sources = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("source_tree"), "id", "digest")
    more, top = grow(placed(sources, ["source_tree"]).drop("source_tree"), 1)
    top = top.first()
    if top is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, "
                                         "proof_sha256 string, folded_root string, verified boolean")

    states = F.array_distinct(F.flatten("states"))
    nodes = reduce(DataFrame.union, links + more) if links + more else spark.createDataFrame([], NODES)
    # As many rows as there are blocks climb; the session's limit on recursion is meant for runaway queries.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    climbed = spark.sql(CLIMB, {"root": top["digest"], "tree": top["id"]["tree"], "level": top["id"]["level"]},
                        blocks=blocks.select("id", states.alias("folded")), nodes=nodes)
    text = lambda digest: F.lower(F.hex(digest))
    found = (blocks.select("id", "members", "states").join(climbed, F.col("id") == F.col("block"))
             .select("*", states.alias("distinct_states"), F.posexplode("members").alias("run_at", "run"))
             .select("*", F.posexplode("run.leaves").alias("at", "leaf")))
    path = F.concat(*beside("run.leaves", F.col("at")), *beside("members", F.col("run_at")), "beside")
    state = F.col("states")[F.col("run_at")][F.col("at")]
    folded = F.element_at("folded", F.array_position("distinct_states", state).cast("int"))
    return found.select(
        "leaf.doc_id", text(F.col("leaf.digest")).alias("leaf"), text(F.col("subroot")).alias("subroot"),
        F.lit(top["digest"].hex()).alias("root"), F.sha2(text(path), 256).alias("proof_sha256"),
        text(folded).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove all documents after the capital letters of every fifth were lost."""
    documents = read(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lost = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return prove_documents(documents, F.when(lost, lowered).otherwise(F.col("text")))
