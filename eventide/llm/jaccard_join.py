"""Link documents whose word shingles overlap almost wholly.

Two sets with a Jaccard similarity of at least t share a token among the first
|x| - ceil(t |x|) + 1 of each, if all sets are ordered alike. Ordering tokens from
rare to frequent makes those prefixes selective. A shared prefix token gives a
candidate only if the sizes allow the similarity (length filter) and the tokens
left after it suffice (positional filter). What is left is then bounded part by part: both
sets are divided alike into ``PARTS`` by hash, and no part can share more members than the
smaller of the two has (suffix filter). A candidate pair is verified once.

Equal sets count as one. In a large group of near copies not every pair is compared:
each prefix token first links its sets to the one nearest the group's common text,
and only pairs that this leaves in different components are looked at further. No
link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.tables import count_table, read, written
from eventide.llm.text_arrays import Words, mix, row_batch, small_batches

CELLS = 1 << 20  # counters of the shingle frequencies
PARTS = 32  # parts of a set whose sizes bound an overlap
SALTS = 16  # tasks over which the documents of one group are spread
COUNTS = pa.schema([("cell", pa.int32()), ("n", pa.int64())])
SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                  ("parts", pa.list_(pa.int32()))])
POSTINGS = pa.schema([("token", pa.int64()), ("set_id", pa.int64()), ("n", pa.int32()), ("at", pa.int32())])
MEMBERS = pa.schema([("set_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])


class ShingleSets:
    """The distinct shingles of each text of a batch, in sorted order per text.

    A text with fewer words than ``size`` is one shingle; without words it has none.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, lower=True)
        at, hashes = words.runs(size)
        text = words.text_of[at]
        for few in np.unique(words.counts[(words.counts > 0) & (words.counts < size)]):
            at, short = words.runs(int(few))
            whole = words.counts[words.text_of[at]] == few
            text = np.concatenate([text, words.text_of[at][whole]])
            order = np.argsort(text, kind="stable")
            text, hashes = text[order], np.concatenate([hashes, short[whole]])[order]
        bounds = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            hashes[a:b].sort()
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        self.text, self.hashes = text[new], hashes[new]
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix(self.hashes ^ np.uint64(0xA5A5A5A5)), out=sums[1:])
        # The sum of mixed members names a set whatever the order of its text.
        self.ids = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def part_sizes(self) -> np.ndarray:
        """Members of each text's set in each of ``PARTS`` parts, one row per text."""
        part = self.text * PARTS + (mix(self.hashes) % np.uint64(PARTS)).astype(np.int64)
        return np.bincount(part, minlength=len(self.sizes) * PARTS).reshape(-1, PARTS)


def _per_batch(documents: DataFrame, rows_of, schema: str) -> DataFrame:
    def run(batches):
        for batch in small_batches(batches):
            yield rows_of(batch)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, by hashed counter: equal shingles get equal
    counts, which is all that a common order needs."""

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in small_batches(batches):
            _, hashes = Words(batch.column("text"), lower=True).runs(size)
            total += np.bincount((hashes % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        at = np.flatnonzero(total)
        yield row_batch(COUNTS, cell=at.astype(np.int32), n=total[at])

    return count_table(documents.select("text").mapInArrow(count, "cell int, n long"), CELLS).astype(np.uint32)


def _needed(total, percent: int):
    """Least overlap of two sets of ``total`` members together."""
    return F.ceil(total * percent / F.lit(100.0 + percent))


def _possible(a: str, b: str, percent: int):
    """Length and positional filter of two postings of one token."""
    n_a, n_b, at_a, at_b = (F.col(f"{side}.{name}") for name in ("n", "at") for side in (a, b))
    return ((F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
            & (F.least(n_a - at_a, n_b - at_b) >= _needed(n_a + n_b, percent)))


def _suffixes_suffice(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose parts are alike enough in size to share what is needed."""
    total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda x, y: x + y)
    most = total(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)))
    return (pairs.join(parts.toDF("a", "parts_a"), "a").join(parts.toDF("b", "parts_b"), "b")
            .where(most >= _needed(total(F.col("parts_a")) + total(F.col("parts_b")), percent)).select("a", "b"))


def _verified(documents: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` whose whole sets are similar enough."""
    cell = lambda column: F.pmod(column, F.lit(CELLS)).cast("int").alias("cell")
    wanted = count_table(pairs.select(F.explode(F.array("a", "b")).alias("x")).select(
        cell(F.col("x")), F.lit(1).alias("n")), CELLS) > 0

    def members(batch):
        sets = ShingleSets(batch.column("text"), size)
        keep = np.flatnonzero(wanted[sets.ids % CELLS])
        return row_batch(MEMBERS, set_id=sets.ids[keep], shingles=[
            sets.hashes[sets.first[i]:sets.first[i + 1]].view(np.int64) for i in keep])

    sets = _per_batch(documents, members, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    sets = written(sets, "shingles")
    both = (pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
            .withColumn("common", F.size(F.array_intersect("in_a", "in_b"))))
    return both.where(F.col("common") * 100 >= percent * (F.size("in_a") + F.size("in_b") - F.col("common"))
                      ).select("a", "b")


def link_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents link when their sets of ``size``-word shingles (ASCII letters lower-cased)
    have a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest ``doc_id`` that links reach. Texts without words (null, empty, blank) have
    no shingles and stay alone. Repeated rows keep their number and share a component.
    """
    frequency = _frequencies(documents, size)

    def describe(batch):
        sets = ShingleSets(batch.column("text"), size)
        return row_batch(SETS, doc_id=batch.column("doc_id").cast(pa.int64()), n_shingles=sets.sizes,
                         set_id=sets.ids, parts=pa.array(list(sets.part_sizes().astype(np.int32)), pa.list_(pa.int32())))

    def prefixes(batch):
        sets = ShingleSets(batch.column("text"), size)
        # Frequency first, then the hash: the sets are sorted by hash and the sort is stable.
        often = frequency[(sets.hashes % np.uint64(CELLS)).astype(np.int64)]
        order = np.concatenate([np.zeros(0, np.int64)] + [
            a + np.argsort(often[a:b], kind="stable") for a, b in zip(sets.first.tolist(), sets.first[1:].tolist())])
        place = np.arange(len(order)) - sets.first[sets.text]
        n = sets.sizes[sets.text]
        keep = np.flatnonzero(place < n - -(-n * percent // 100) + 1)
        text = sets.text[keep]
        return row_batch(POSTINGS, token=sets.hashes[order[keep]].view(np.int64), set_id=sets.ids[text],
                         n=n[keep].astype(np.int32), at=place[keep].astype(np.int32))

    described = written(_per_batch(documents, describe, "doc_id long, n_shingles long, set_id long, parts array<int>"), "sets")
    postings = written(_per_batch(documents, prefixes, "token long, set_id long, n int, at int"), "prefixes")
    # Most tokens stand in one set only; narrow rows tell which do not.
    repeated = (postings.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
                .where("low <> high").select("token"))
    shared = written(postings.join(repeated, "token").distinct(), "postings")
    parts = written(described.join(shared.select("set_id").distinct(), "set_id", "left_semi")
                    .select("set_id", "parts").dropDuplicates(["set_id"]), "parts")
    # The set in which a token stands first holds the fewest rare tokens of its own.
    centres = shared.groupBy("token").agg(F.min(F.struct("at", "set_id", "n")).alias("c"))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    near = (shared.join(centres, "token").select(F.struct("n", "at", "set_id").alias("p"), "c")
            .where((F.col("p.set_id") != F.col("c.set_id")) & _possible("p", "c", percent))
            .select(*pair(F.col("p.set_id"), F.col("c.set_id"))).distinct())
    near = written(_suffixes_suffice(near, parts, percent), "pairs")
    links = written(_verified(documents, near, size, percent), "links")

    found = components(links)
    labelled = (shared.join(found.toDF("set_id", "component"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    apart = (labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("token"))
    labelled = written(labelled.join(apart, "token"), "postings")
    rest = (labelled.alias("x").join(labelled.alias("y"), (F.col("x.token") == F.col("y.token"))
                                     & (F.col("x.set_id") < F.col("y.set_id"))
                                     & (F.col("x.component") != F.col("y.component"))
                                     & _possible("x", "y", percent))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
            .join(near, ["a", "b"], "left_anti"))
    rest = written(_suffixes_suffice(rest, parts, percent), "pairs")
    if not rest.isEmpty():
        found = components(links.union(_verified(documents, rest, size, percent)))

    # Many documents may share one set or one group: each is looked up in SALTS tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = described.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    grouped = (salted.join(found.toDF("set_id", "root").select("set_id", "root", salts), ["set_id", "salt"], "left")
               .select("doc_id", "n_shingles", "salt", F.coalesce("root", "set_id").alias("root")))
    least = (grouped.groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("root", "least", salts))
    return grouped.join(least, ["root", "salt"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked at 0.9 similarity of their three-word shingles."""
    return link_near_copies(read(spark, data_dir, "documents"), size=3, percent=90)
