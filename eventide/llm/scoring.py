"""Score documents by masked pseudo-likelihood.

A small bidirectional network predicts each word from the two words on either side;
the sum of the log-probabilities of all words scores a document, and the mean per word
makes documents of different lengths comparable.

The vocabulary is counted over the whole corpus and grows with it. The network's output
is a binary tree with one word per leaf: a word's probability is the product of the turns
on the way to it, so all words together sum to one without visiting all of them. Words
met less than ``LEAST`` times give too few examples to learn from. They share one leaf,
whose probability is divided among them evenly.

Every word of every document is a training example. Each task trains a copy of
the network on its documents, and Spark combines the changes row by row. A task
changes most rows of the network however few documents it has, so the number of
tasks follows the ratio of words to rows, not the number of files.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.llm.text_arrays import Words, per_text_sum, row_batch, small_batches

LEAST = 5
SIDES = (-2, -1, 1, 2)  # places of the neighbours
WIDTH = 16  # length of a row; the last value of an output row is its bias
STEP_WORDS = 1 << 16  # examples per training step
LONG_RUN = 512  # from so many words below each node on, nodes are handled one by one
SCORE_WORDS = 1 << 14  # words scored at once
RATE, FULL = 0.1, 20  # in one step, up to FULL examples of a row add up; more are averaged
ROW_WORDS = 16  # beyond one task a core, each task learns from at least so many words for each word of the vocabulary
EXAMPLES = 2_000_000  # a corpus with fewer words is gone through several times
ROTATIONS = np.concatenate([np.roll(np.eye(WIDTH, dtype=np.float32), i * WIDTH // len(SIDES), 1)
                            for i in range(len(SIDES))])  # four rows side by side times this: their sum, each rotated
FINE = 1 << 11  # changes are whole multiples of 1 / FINE: four fit a long, and their sum depends on no order
COUNTS = pa.schema([("word", pa.int64()), ("n", pa.int64())])
CHANGES = pa.schema([("row", pa.int32()), ("n", pa.int32()), *((f"packed{i}", pa.int64()) for i in range(WIDTH // 4))])
SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                    ("log_likelihood", pa.float64()), ("per_token", pa.float64())])


def count_words(documents: DataFrame) -> Vocabulary:
    """The vocabulary of all documents; of rare words only their number and total reach Spark's driver."""

    def count(batches):
        for batch in small_batches(batches, max_bytes=16 << 20):
            hashes = [Words(part.column("text")).hashes for part in small_batches([batch])]
            found, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield row_batch(COUNTS, word=found.view(np.int64), n=n)

    found = (documents.select("text").mapInArrow(count, "word long, n long")
             .groupBy("word").agg(F.sum("n").alias("n"))
             .groupBy(F.when(F.col("n") >= LEAST, F.col("word")).alias("word"))
             .agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).toArrow())
    known = found.filter(pc.is_valid(found.column("word")))
    rare = found.filter(pc.is_null(found.column("word")))
    return Vocabulary(known.column("word").to_numpy(), known.column("n").to_numpy(),
                      pc.sum(rare.column("words")).as_py() or 0, pc.sum(rare.column("n")).as_py() or 0)


class Vocabulary:
    """Words by falling count, and the tree over them.

    The tree is cut where both parts weigh about the same. A cut before word ``s`` is
    node ``s``; ``below[0, s]`` and ``below[1, s]`` are the next nodes to its left and
    right, 0 for a leaf. ``below[0, 0]`` is the root.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, rare_words: int, rare_count: int):
        counts = np.append(counts, max(1, rare_count)).astype(np.float64)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        by_hash = np.argsort(hashes)
        self.hashes, self.rank, self.rare = hashes[by_hash], rank[:-1][by_hash], int(rank[-1])
        self.rare_share = -np.log(max(1, rare_words))
        self.size, self.total = len(counts), int(counts.sum())
        self.edge = self.size  # stands for places outside the document
        self.below, self.bias = np.zeros((2, self.size), np.int32), np.zeros(self.size)
        sums = np.concatenate([[0], np.cumsum(counts[order])])
        lo, hi, up, side = (np.array([x]) for x in (0, self.size, 0, 0))
        while True:
            open_ = hi - lo > 1
            lo, hi, up, side = lo[open_], hi[open_], up[open_], side[open_]
            if not len(lo):
                break
            half = (sums[lo] + sums[hi]) / 2
            cut = np.searchsorted(sums, half)
            cut = np.clip(cut - (half - sums[cut - 1] < sums[cut] - half), lo + 1, hi - 1)
            self.below[side, up] = cut
            self.bias[cut] = np.log((sums[hi] - sums[cut]) / (sums[cut] - sums[lo]))
            side = np.repeat([0, 1], len(cut))
            lo, hi, up = np.concatenate([lo, cut]), np.concatenate([cut, hi]), np.concatenate([cut, cut])

    def ids(self, words: Words) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(words), self.rare, np.int32)
        order = np.argsort(words.hashes.view(np.int64))  # words looked up in order are found in the processor's cache
        hashes = words.hashes.view(np.int64)[order]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        ids = np.empty(len(order), np.int32)
        ids[order] = np.where(self.hashes[at] == hashes, self.rank[at], np.int32(self.rare))
        return ids

    def neighbours(self, words: Words, ids: np.ndarray) -> np.ndarray:
        """For each of ``SIDES``, the word at that distance within the same text."""
        reach = max(SIDES)
        at = np.arange(len(ids)) + reach * (words.text_of + 1)
        padded = np.full(len(ids) + reach * (len(words.first) + 1), self.edge, np.int32)
        padded[at] = ids
        return np.stack([padded[at + side] for side in SIDES])

    def turns(self, ids: np.ndarray):
        """Level by level, for the words from number ``start`` on: their node, and whether they turn right.

        Words that have arrived stay at node 0. Rare words have longer ways, so in the order
        of ``ids`` nearly all that have arrived stand before ``start``.
        """
        start, node, below = 0, np.full(len(ids), self.below[0, 0]), self.below.ravel()
        while node.any():
            arrived = int((node > 0).argmax())
            start, node = start + arrived, node[arrived:]
            right = ids[start:] >= node
            yield start, node, right
            node = below.take(node + right * np.int32(self.size))


def in_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``ids`` by rising id, and the ids in that order."""
    both = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))  # several times as fast as argsort
    return both & 0xFFFFFFFF, (both >> 32).astype(np.int32)


def run_starts(rows: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))


def run_sums(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of rows; complex numbers add two columns at once."""
    return np.add.reduceat(steps.view(np.complex64), first, axis=0).view(np.float32)


class WindowNetwork:
    """Rows for the words around, one hidden layer, and a row for each node of the tree.

    A word has one row for all places around the centre; it enters the hidden layer
    rotated by its place, so word order counts.
    """

    def __init__(self, vocabulary: Vocabulary, seed: int = 7):
        self.vocabulary = vocabulary
        size = vocabulary.size
        self.rows = np.zeros((2 * size + 1, WIDTH), np.float32)  # nodes, then words and the edge
        self.rows[:size, -1] = vocabulary.bias
        random = np.random.default_rng(seed)
        for at in range(size, len(self.rows), 1 << 16):
            part = self.rows[at:at + (1 << 16)]
            part[:] = random.normal(0, 0.3, part.shape)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        rows = self.rows.take(self.vocabulary.size + around.T, 0)
        total = np.tanh(rows.reshape(-1, len(SIDES) * WIDTH) @ ROTATIONS)
        total[:, -1] = 1
        return total

    def log_probabilities(self, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        hidden = self.hidden(around)
        logs = np.where(ids == self.vocabulary.rare, self.vocabulary.rare_share, 0.0)
        for start, node, right in self.vocabulary.turns(ids):
            score = np.einsum("ij,ij->i", hidden[start:], self.rows.take(node, 0))
            turn = np.maximum(np.where(right, -score, score), 0) + np.log1p(np.exp(-np.abs(score)))
            logs[start:] -= turn * (node > 0)
        return logs

    def learn(self, ids: np.ndarray, around: np.ndarray, uses: np.ndarray) -> None:
        """One step on some words; ``uses`` counts the examples of every row."""
        order, ids = in_order(ids)  # words below one node now stand together
        around = around[:, order]
        hidden = self.hidden(around)
        back = np.zeros_like(hidden)
        for start, node, right in self.vocabulary.turns(ids):
            here, first = hidden[start:], run_starts(node)
            if len(first) * LONG_RUN < len(node):
                for a, b in pairwise([*first.tolist(), len(node)]):
                    if node[a]:
                        row = self.rows[node[a]]
                        wrong = right[a:b] - 1 / (1 + np.exp(-(here[a:b] @ row)))
                        back[start + a:start + b] += wrong[:, None] @ row[None]
                        row += wrong @ here[a:b] * np.float32(RATE * min(1, FULL / (b - a)))
                        uses[node[a]] += b - a
                continue
            out = self.rows.take(node, 0)
            wrong = right - 1 / (1 + np.exp(-np.einsum("ij,ij->i", here, out)))
            wrong = (wrong * (node > 0)).astype(np.float32)
            back[start:] += np.einsum("ij,i->ij", out, wrong)
            self._move(node, np.einsum("ij,i->ij", here, wrong, out=out), uses)
        back *= 1 - hidden**2
        steps = (back @ ROTATIONS.T).reshape(-1, WIDTH)
        order, rows = in_order(self.vocabulary.size + around.T.ravel())
        self._move(rows, steps.take(order, 0), uses)

    def _move(self, rows: np.ndarray, steps: np.ndarray, uses: np.ndarray) -> None:
        """Add to each row its steps; equal rows stand together."""
        first = run_starts(rows)
        n, rows = np.diff(np.append(first, len(rows))), rows[first]
        several = n > 1
        if 2 * np.count_nonzero(several) < len(n):  # mostly single steps, which need no sum
            total, some = steps.take(first, 0), np.flatnonzero(np.repeat(several, n))
            if len(some):
                begins = np.cumsum(n[several]) - n[several]
                total[several] = run_sums(steps.take(some, 0), begins)
        else:
            total = run_sums(steps, first)
        total *= (RATE * np.minimum(1, FULL / n)).astype(np.float32)[:, None]
        total += self.rows.take(rows, 0)
        self.rows[rows] = total
        uses[rows] += n


def training_tasks(vocabulary: Vocabulary, cores: int) -> int:
    """At most so many tasks train: one a core, or a multiple of that when there are many words for each row."""
    return cores * max(1, vocabulary.total // (ROW_WORDS * vocabulary.size * cores))


def train(documents: DataFrame) -> WindowNetwork:
    """A network that has learned from every word of ``documents``."""
    vocabulary = count_words(documents)
    passes = max(1, EXAMPLES // vocabulary.total)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)  # every task makes the same first network from it

    def learn(batches):
        mine = WindowNetwork(shared.value)
        uses = np.zeros(len(mine.rows), np.int64)
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            ids = mine.vocabulary.ids(words)
            around = mine.vocabulary.neighbours(words, ids)
            for _ in range(passes):
                for at in range(0, len(ids), STEP_WORDS):
                    mine.learn(ids[at:at + STEP_WORDS], around[:, at:at + STEP_WORDS], uses)
        uses[0] = 0  # where words wait that have arrived
        used, before = np.flatnonzero(uses), WindowNetwork(shared.value)
        for at in range(0, len(used), 1 << 16):
            rows = used[at:at + (1 << 16)]
            change = np.rint((mine.rows[rows] - before.rows[rows]) * FINE)
            packed = np.clip(change, -32768, 32767).astype("<i2").view("<i8")
            yield row_batch(CHANGES, row=rows.astype(np.int32), n=np.minimum(uses[rows], 1 << 30).astype(np.int32),
                            **{f"packed{i}": np.ascontiguousarray(packed[:, i]) for i in range(WIDTH // 4)})

    def value(i):
        return F.shiftright(F.shiftleft(f"packed{i // 4}", 48 - i % 4 * 16), 48)

    # As within a step: up to FULL examples of a row add up, more are averaged over the tasks.
    share = F.greatest(1 / F.count(F.lit(1)), F.least(F.lit(1.0), FULL / F.sum("n"))) / FINE
    changes = (documents.select("text").coalesce(training_tasks(vocabulary, context.defaultParallelism))
               .mapInArrow(learn, "row int, n int, " + ", ".join(f"packed{i} long" for i in range(WIDTH // 4)))
               .repartition("row").groupBy("row")
               .agg(*((F.sum(value(i)) * share).cast("float").alias(f"c{i}") for i in range(WIDTH))).toArrow())
    shared.destroy()
    network, rows = WindowNetwork(vocabulary), changes.column("row").to_numpy()
    for i in range(WIDTH):
        network.rows[rows, i] += changes.column(f"c{i}").to_numpy()
    return network


def score_documents(documents: DataFrame) -> DataFrame:
    """Train on all documents, then score each: ``doc_id, n_tokens, log_likelihood, per_token``.

    A text without words (null, empty, blanks) has 0 tokens, log-likelihood 0 and a
    null mean. Repeated rows are scored once each. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents))

    def score(batches):
        network = shared.value
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            ids = network.vocabulary.ids(words)
            around, logs = network.vocabulary.neighbours(words, ids), np.empty(len(ids))
            order, _ = in_order(ids)  # words below one node share its row in the processor's cache
            for at in range(0, len(ids), SCORE_WORDS):
                some = order[at:at + SCORE_WORDS]
                logs[some] = network.log_probabilities(ids[some], around[:, some])
            total, n = per_text_sum(logs, words.first), words.counts
            yield row_batch(SCORES, doc_id=batch.column("doc_id").cast(pa.int64()), n_tokens=n,
                            log_likelihood=total,
                            per_token=pa.array(total / np.maximum(n, 1), mask=n == 0))

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, log_likelihood double, per_token double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(read(spark, data_dir, "documents"))
