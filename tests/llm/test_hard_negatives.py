"""Hard negatives against brute force. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pyarrow as pa

from eventide.llm.hard_negatives import mine_hard_negatives, spanning_tree
from eventide.llm.quality import ngrams
from eventide.llm.vector_blocks import products
from eventide.llm.vector_search import search_vectors

VECTORS = "vec_id long, label int, vector array<double>, row int, ids string"


def make_vectors(n=700, seed=5):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    rows = []
    for i in range(n):
        centre = centres[i % 9]
        rows.append((i, (i // 9) % 4, [c + rng.gauss(0, rng.choice((0.05, 0.6))) for c in centre]))
    rows += [(n + i, i % 2, list(centres[0])) for i in range(60)]  # ties
    rows += [(2000, 1, None), (2001, None, [1.0]), (None, 1, [1.0]), (2002, 1, [1.0, None]), (2003, 1, [float("nan")]),
             (2004, 1, [float("inf")]), (2005, 1, []), (2006, 1, [2.0]), (2007, 2, [5e7, -3e15, 1.0]), (2008, 2, [4e12, 7.0])]
    return rows + rows[:3]


def expected(rows, anchors, positives, negatives):
    kept = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = (label, [math.floor(256 * x) for x in vector])
    for anchor in anchors & kept.keys():
        label, vector = kept[anchor]
        scores = sorted(((max(-2**63 + 1, min(2**63 - 1, sum(a * b for a, b in zip(vector, v)))), i)
                         for i, (_, v) in kept.items() if i != anchor), key=lambda s: (-s[0], s[1]))
        for score, positive in [s for s in scores if kept[s[1]][0] == label][:positives]:
            near = [s for s in scores if kept[s[1]][0] != label and 30 * score <= 100 * s[0] <= 90 * score]
            for rank, (found, negative) in enumerate(near[:negatives], 1):
                yield anchor, positive, rank, negative, score, found


def test_negatives_equal_brute_force(spark):
    rows = make_vectors()
    vectors = spark.createDataFrame([(*r, 1, "") for r in rows], VECTORS).repartition(4)
    anchors = {i for i in range(0, 3000, 9)} | {701, 2006, 2007, 2008}
    named = spark.createDataFrame([(i,) for i in anchors], "vec_id long")
    found = [tuple(r) for r in mine_hard_negatives(vectors, named, positives=4, negatives=6).collect()]
    want = list(expected(rows, anchors, 4, 6))
    assert len(want) > 1000 and sorted(found) == sorted(want)


def test_without_vectors_or_anchors_there_is_nothing(spark):
    some = spark.createDataFrame([(1, 1, [1.0], 0, ""), (2, 1, [1.0], 0, "")], VECTORS)
    assert mine_hard_negatives(some.limit(0), some).count() == 0
    assert mine_hard_negatives(some, some.limit(0)).count() == 0
    assert mine_hard_negatives(some, some).count() == 0  # one label only


def test_tree_has_parents_first_and_least_length():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [2.0]])
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == [0, 1, 2, 3, 4] and parent[0] == -1 and all(parent[1:] < np.arange(1, 5))
    assert edge.sum() == 11


def test_products_are_exact_beyond_doubles():
    rows = np.array([[2.0**40, 1.0], [3.0, 5.0], [2.0**62, 2.0**62]])
    assert products(rows, np.array([2.0**20, 1.0])).tolist() == [2**60 + 1, 3 * 2**20 + 5, 2**63 - 1]


def test_search_takes_large_components_and_empty_tables(spark):
    rows = [(i, [float(i), 5e7 - i, 1.0]) for i in range(40)] + [(50, [3e15, -3e15]), (51, [float("inf")]), (52, [None]), (53, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    kept = {i: [int(64 * x) for x in v] for i, v in rows[:41]}
    want = []
    for query in kept:
        scores = sorted((-max(-2**63 + 1, min(2**63 - 1, sum(a * b for a, b in zip(kept[query], v)))), i) for i, v in kept.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, search_vectors(vectors, vectors, 5, scale=64).collect())) == sorted(want)
    assert search_vectors(vectors.limit(0), vectors).count() == search_vectors(vectors, vectors.limit(0)).count() == 0


def test_weight_of_a_text_has_nothing_of_its_neighbours():
    texts = ["t", "", "ab", "good text", "x"]
    alone = {text: ngrams(pa.array([text]))[0].tolist() for text in texts}
    for order in (texts, texts[::-1]):
        grams, first = ngrams(pa.array(order))
        assert [grams[a:b].tolist() for a, b in zip(first, first[1:])] == [alone[text] for text in order]
