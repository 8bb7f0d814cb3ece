"""The Merkle manifest against a plain model. All texts are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventide.llm.manifest import prove_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree string, size int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(leaves):
    """The root above the leaves, and for each leaf the text left and right of its path."""
    level, paths, below = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    paths[leaf].append(("".join(level[run.start:at]), "".join(level[at + 1:run.stop])))
        level, below = ([digest("".join(level[run.start:run.stop])) for run in runs],
                        [[leaf for at in run for leaf in below[at]] for run in runs])
    return level[0], paths


def expected(rows, change):
    def leaf(row, text):
        fields = (row[0], row[3], row[2], row[4], text)
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))

    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append((row[0] is not None, row[0], leaf(row, row[1]), leaf(row, change(row[1]))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf[2] for leaf in sorted(sources[name])]) for name in names]
    root, tops = climb([tree[0] for tree in trees])
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (_, doc_id, original, present), path in zip(sorted(sources[name]), paths):
            folded = present
            for left, right in path + top:
                folded = digest(left + folded + right)
            yield (doc_id, original, subroot, root, digest("".join(a + b for a, b in path + top)), folded, folded == root)


def documents(sizes):
    texts = ["One", "two", None, "", "Ünï 中", "x" * 30_000]
    rows = [(100 * i, texts[i % 6], "en" if i % 3 else None, source, None if i % 5 == 0 else i, "own", "t", 1)
            for source, n in sizes.items() for i in range(n)]
    return rows


@pytest.mark.parametrize("sizes", [
    {None: 3, "": 1, "a": 300, "é": 16, "b": 17}, {"only": 1}, {"only": 40}, {f"s{i}": 1 for i in range(20)}])
def test_proofs_equal_a_plain_model(spark, sizes):
    rows = documents(sizes)
    rows += rows[:2]  # repeated rows
    found = prove_documents(spark.createDataFrame(rows, DOCS).repartition(5), F.lower("text")).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, lambda text: text and text.lower()))
    assert {r.verified for r in found} >= ({True, False} if len(rows) > 5 and sizes.get("a") else set())


def test_rows_without_an_id_come_first_and_empty_tables_give_no_rows(spark):
    rows = [(5, "b", None, "a", 1, "", "", 0), (None, "a", None, "a", 1, "", "", 0)]
    found = prove_documents(spark.createDataFrame(rows, DOCS), F.col("text")).collect()
    want = [row for row in expected(rows[::-1], lambda text: text)]
    assert {tuple(r) for r in found} == set(want)
    assert prove_documents(spark.createDataFrame([], DOCS), F.col("text")).collect() == []
