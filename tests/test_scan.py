"""Segmented scans and windows against brute-force Python on invented rows.

Tiny chunk widths make every key cross many chunk boundaries; one key holds
most rows, copies share a seq, and values include nulls.
"""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.counts import count_tumble, trailing_frames
from eventide.operators.scan import Agg, position, previous_row, running
from eventide.operators.sequential import running_top_k
from eventide.operators.windows import hop, sessions

SCHEMA = "k string, seq long, t long, v int"


def make_rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 5])
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        v = None if rnd.random() < 0.1 else rnd.randint(-20, 60)
        t = 1000 + seq // 2 + rnd.randint(-3, 3)
        rows.append((key, seq, t, v))
        if rnd.random() < 0.05:
            rows.append((key, seq, t, v))  # redelivered copy
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_running(rows, frame):
    out = []
    for key, seq, t, v in rows:
        mine = [r for r in rows if r[0] == key]
        if frame == "range":
            sel = [r for r in mine if r[1] <= seq]
        else:
            sel = [r for r in mine if r[1] < seq]
        vals = [r[3] for r in sel if r[3] is not None]
        out.append((key, seq, len(sel), sum(vals) if vals else None,
                    max(vals) if vals else None, min(vals) if vals else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width", [1, 3, 7, 100000])
@pytest.mark.parametrize("frame_kind", ["range", "before"])
def test_running_matches_brute_force(frame, rows, width, frame_kind):
    out = running(frame, ["k"], ["seq"],
                  [Agg("n", "count"), Agg("s", "sum", "v"), Agg("mx", "max", "v"),
                   Agg("mn", "min", "v")], frame=frame_kind, width=width)
    got = sorted((tuple(r) for r in out.select("k", "seq", "n", "s", "mx", "mn").collect()),
                 key=repr)
    assert got == brute_running(rows, frame_kind)


@pytest.mark.parametrize("width", [1, 4, 100000])
def test_position_and_previous_row(frame, rows, width):
    ranked = position(frame, ["k"], ["seq"], "n", width)
    got = sorted(((r.k, r.n) for r in ranked.collect()))
    want = []
    for key in {r[0] for r in rows}:
        want += [(key, i + 1) for i in range(sum(1 for r in rows if r[0] == key))]
    assert got == sorted(want)
    paired = previous_row(ranked, ["k"], "n", ["seq"])
    for r in paired.collect():
        if r.n == 1:
            assert r.prev_seq is None
        else:
            assert r.prev_seq <= r.seq


def test_global_running_max_before(frame, rows):
    out = running(frame, [], ["seq"], [Agg("m", "max", "t")], frame="before", width=5)
    for r in out.collect():
        earlier = [x[2] for x in rows if x[1] < r.seq]
        assert r.m == (max(earlier) if earlier else None)


@pytest.mark.parametrize("size,slide", [(6, 2), (7, 2), (10, 5)])
def test_hop_matches_brute_force(frame, rows, size, slide):
    out = hop(frame, ["k"], "t", size, slide, [Agg("n", "count"), Agg("s", "sum", "v")])
    got = sorted(tuple(r) for r in out.select("k", "_start", "n", "s").collect())
    want = {}
    for key, _, t, v in rows:
        start = t - t % slide
        while start > t - size:
            cur = want.setdefault((key, start), [0, None])
            cur[0] += 1
            if v is not None:
                cur[1] = (cur[1] or 0) + v
            start -= slide
    assert got == sorted((k, s, n, sm) for (k, s), (n, sm) in want.items())


@pytest.mark.parametrize("width", [1, 5, 100000])
def test_sessions_match_brute_force(frame, rows, width):
    out = sessions(frame, ["k"], "t", 3, [Agg("n", "count")], width)
    got = sorted(tuple(r) for r in out.select("k", "_start", "_last", "n").collect())
    want = []
    for key in sorted({r[0] for r in rows}):
        ts = sorted(r[2] for r in rows if r[0] == key)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 3:
                want.append((key, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last, n))
    assert got == sorted(want)


def test_count_windows(spark):
    # keys with 1, 4, 5, 6 and 9 rows
    data = [(k, i, 0, i) for k, n in [("a", 1), ("b", 4), ("c", 5), ("d", 6), ("e", 9)]
            for i in range(1, n + 1)]
    df = position(spark.createDataFrame(data, SCHEMA), ["k"], ["seq"], "n", 2)
    full = count_tumble(df, ["k"], "n", 5, [F.sum("v").alias("s")])
    assert sorted((r.k, r.group_no, r.s) for r in full.collect()) == [
        ("c", 1, 15), ("d", 1, 15), ("e", 1, 15)]
    sliding = trailing_frames(df, ["k"], "n", 5, F.col("end") % 2 == 0,
                              [F.count(F.lit(1)).alias("c")])
    got = {(r.k, r.end): r.c for r in sliding.collect()}
    assert got == {("b", 2): 2, ("b", 4): 4, ("c", 2): 2, ("c", 4): 4, ("d", 2): 2,
                   ("d", 4): 4, ("d", 6): 5, ("e", 2): 2, ("e", 4): 4, ("e", 6): 5,
                   ("e", 8): 5}


@pytest.mark.parametrize("width", [2, 9, 100000])
def test_running_top_k(frame, rows, width):
    kept = frame.where("v IS NOT NULL").select("k", "seq", "v")
    out = running_top_k(kept, ["k"], "v", 3, width=width)
    got = sorted((r.k, r.seq, r.top_1, r.top_2, r.top_3) for r in out.collect())
    want = []
    for key, seq, _, v in rows:
        if v is None:
            continue
        mine = sorted([r[3] for r in rows if r[0] == key and r[3] is not None and r[1] < seq],
                      reverse=True)
        copies = [r for r in rows if r[0] == key and r[1] == seq]
        # copies of one reading follow each other: the first sees one, the second both
        for i in range(len(copies)):
            top = sorted(mine + [v] * (i + 1), reverse=True)[:3]
            want.append((key, seq, *(top + [None] * (3 - len(top)))))
    want = sorted(set(want))
    assert sorted(set(got)) == want


def test_running_top_k_of_rows_without_key_or_seq(spark):
    rows = [(None, 0, 5), (None, 1, 7), (None, 2, 6), (None, 3, 6), ("a", None, 4), ("a", None, 4), ("a", 0, 9), ("a", 2, 1), ("a", 2, 1), ("a", 9, 3)]
    df = spark.createDataFrame(rows, "k string, seq long, v int").coalesce(1)
    found = lambda width: sorted(map(tuple, running_top_k(df, ["k"], "v", 2, width=width).collect()), key=repr)
    named = [("a", None, 4, 4, None), ("a", None, 4, 4, 4), ("a", 0, 9, 9, None), ("a", 2, 1, 9, 1), ("a", 2, 1, 9, 1), ("a", 9, 3, 9, 3)]
    assert found(2) == sorted([*named, (None, 0, 5, 5, None), (None, 1, 7, 7, 5), (None, 2, 6, 6, None), (None, 3, 6, 6, 6)], key=repr)
    assert found(100) == sorted([*named, (None, 0, 5, 5, None), (None, 1, 7, 7, 5), (None, 2, 6, 7, 6), (None, 3, 6, 7, 6)], key=repr)
    assert running_top_k(df.limit(0), ["k"], "v", 2).collect() == []


def test_running_top_k_shuffles_only_the_highest_values_of_a_chunk_ahead(frame):
    out = running_top_k(frame.where("v IS NOT NULL").select("k", "seq", "v"), ["k"], "v", 3, width=9)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 3, Partial" in plan and not any(step in plan for step in ("InPandas", "Join", "collect_list"))


@pytest.mark.parametrize("size,slide", [(6, 2), (7, 2), (10, 5), (60, 5)])
@pytest.mark.parametrize("width", [3, 100000])
def test_hop_additive_equals_hop(frame, size, slide, width):
    aggs = [Agg("n", "count"), Agg("s", "sum", "v")]
    from eventide.operators.windows import hop_additive
    want = sorted(tuple(r) for r in hop(frame, ["k"], "t", size, slide, aggs)
                  .select("k", "_start", "n", "s").collect())
    got = sorted(tuple(r) for r in hop_additive(frame, ["k"], "t", size, slide, aggs, width)
                 .select("k", "_start", "n", "s").collect())
    assert got == want


def test_null_keys_keep_their_carry(spark):
    rows = [(None, i, 0, 1) for i in range(1, 8)] + [("a", i, 0, 2) for i in range(1, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = running(df, ["k"], ["seq"], [Agg("s", "sum", "v")], frame="rows", width=2)
    got = sorted(((r.k or "", r.seq, r.s) for r in out.collect()))
    assert got == sorted([("", i, i) for i in range(1, 8)] + [("a", i, 2 * i) for i in range(1, 5)])
    ranked = previous_row(position(df, ["k"], ["seq"], "n", 2), ["k"], "n", ["seq"])
    assert sorted((r.k or "", r.seq, r.prev_seq) for r in ranked.collect())[:3] == [
        ("", 1, None), ("", 2, 1), ("", 3, 2)]


@pytest.mark.parametrize("width", [5, 50, None])
def test_span_totals_match_brute_force(spark, width):
    from eventide.operators.windows import span_totals

    rnd = random.Random(3)
    rows = []
    for _ in range(120):
        lo = rnd.randrange(0, 200, 5)
        hi = lo + rnd.choice([-5, 0, 5, 40, 300])  # -5: a row covering no point
        rows.append((rnd.choice(["x", "y"]), lo, hi, None if rnd.random() < 0.2 else rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "k string, lo long, hi long, v int")
    out = span_totals(df, ["k"], "lo", "hi", 5, [Agg("n", "count"), Agg("s", "sum", "v")], width)
    got = sorted(tuple(r) for r in out.select("k", "_point", "n", "s").collect())
    want = {}
    for k, lo, hi, v in rows:
        for p in range(lo, hi + 1, 5):
            cur = want.setdefault((k, p), [0, None])
            cur[0] += 1
            if v is not None:
                cur[1] = (cur[1] or 0) + v
    assert got == sorted((k, p, n, s) for (k, p), (n, s) in want.items())
