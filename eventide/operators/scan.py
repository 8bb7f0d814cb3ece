"""Skew-safe running (prefix) aggregates over an ordered key.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into
one task. When one sensor, user or word holds a third of all rows, that task
holds a third of the data. This module computes the same running values as a
*segmented scan*:

1. Cut the order column into ranges ("chunks") of ``width`` units. Rows of one
   key are spread over many ``(key, chunk)`` groups, each of bounded size.
2. Aggregate each ``(key, chunk)`` (map-side partial aggregation; one small row
   per group).
3. Over that small table, take per key the running aggregate of all *earlier*
   chunks (a window over chunk summaries, not over raw rows).
4. Put that carry-in into each chunk as one extra row ordered before the
   chunk's rows, and finish with one window partitioned by ``(key, chunk)``:
   the raw rows are shuffled once, and no join is needed.

Only associative aggregates are supported: count, sum, max, min (max and min
also work on structs, which gives "argmax" with tie-breaking fields).

Frames:

* ``rows``   - this row and every row before it in the full order (rows with
  equal order values are ordered arbitrarily; use it where such rows are equal).
* ``range``  - every row whose first order value is <= this row's.
* ``before`` - every row whose first order value is < this row's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Target number of rows per (key, chunk) group when the width is derived from
# the data; big enough that chunk summaries are a tiny fraction of the input,
# small enough that a hot key is cut into many tasks.
DEFAULT_ROWS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``name = op(expr)`` over the frame."""

    name: str
    op: str  # count | sum | max | min
    expr: Column | str | None = None

    def column(self) -> Column:
        if self.expr is None:
            return F.lit(1)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def chunk_of(col: Column, width: int) -> Column:
    """Id of the chunk holding ``col``: its first value, ``col - pmod(col, width)``.

    Exact long arithmetic (no division through doubles), ordered like the
    chunks themselves.
    """
    w = F.lit(width).cast("long")
    return col - F.pmod(col, w)


def positions_width() -> int:
    """Chunk width for scans ordered by a per-key position (1, 2, 3, ...).

    Positions rise by one per row, so this width alone bounds a chunk to
    ``DEFAULT_ROWS_PER_CHUNK`` rows of a key; no data statistics are needed.
    """
    return DEFAULT_ROWS_PER_CHUNK


def chunk_width(df: DataFrame, order_col: str,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int:
    """A chunk width (in order-column units) giving about ``rows_per_chunk`` rows.

    The width follows the span of the middle 98% of the values, so a few far-off
    ones add empty chunks instead of widening all. Runs one aggregate job over a
    single column and returns three numbers to the driver; no rows travel.
    """
    row = df.agg(F.percentile_approx(order_col, [0.01, 0.99]).alias("middle"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["middle"] is None:
        return 1
    low, high = row["middle"]
    span = int(high) - int(low) + 1
    chunks = max(1, int(row["n"]) // rows_per_chunk)
    return max(1, -(-span // chunks))


def _partial(op: str, col: Column) -> Column:
    if op == "count":
        return F.count(col)
    if op == "sum":
        return F.sum(col)
    if op == "max":
        return F.max(col)
    if op == "min":
        return F.min(col)
    raise ValueError(f"unsupported running aggregate {op!r}")


def _merge(op: str, col: Column) -> Column:
    """Aggregate that merges partial results of ``op``."""
    return F.sum(col) if op in ("count", "sum") else _partial(op, col)


def _surrogates(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-null stand-ins for ``keys``: an is-null flag and a filled value each.

    Grouping, joining and partitioning on these keeps null keys together
    (nulls match nulls) while the join stays a plain equi-join that can reuse
    the window's partitioning.
    """
    names = []
    types = dict(df.dtypes)
    for k in keys:
        fill = F.lit("") if types[k] == "string" else F.lit(0).cast(types[k])
        df = df.withColumn(f"_kn_{k}", F.col(k).isNull()) \
            .withColumn(f"_kv_{k}", F.coalesce(F.col(k), fill))
        names += [f"_kn_{k}", f"_kv_{k}"]
    return df, names


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
            frame: str = "rows", width: int | None = None) -> DataFrame:
    """Add one column per ``Agg`` holding its running value for every row.

    ``order[0]`` must be a long column; it decides the chunks. ``width`` fixes
    the chunk width (tests use tiny widths to cross many chunk boundaries);
    by default it is derived from the data with :func:`chunk_width`.

    The carry-in of earlier chunks enters each chunk as one extra row placed
    before the chunk's first row, so the chunk-partitioned window adds it in
    like any other row: no join, and null keys group like any other key.
    """
    if frame not in ("rows", "range", "before"):
        raise ValueError(frame)
    if frame != "rows" and len(order) != 1:
        raise ValueError("range frames take a single order column")
    if width is None:
        width = chunk_width(df, order[0])
    first = order[0]
    tmp = {a.name: f"_v_{a.name}" for a in aggs}
    staged = df.withColumn(CHUNK, chunk_of(F.col(first), width))
    for a in aggs:
        value = a.column()
        if a.op == "count":
            value = F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
        staged = staged.withColumn(tmp[a.name], value)
    staged = staged.withColumn("_carry_row", F.lit(False))

    summary = staged.groupBy(*keys, CHUNK).agg(
        *[_partial(_local_op(a.op), F.col(tmp[a.name])).alias(tmp[a.name]) for a in aggs])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, CHUNK,
        *[_merge(a.op, F.col(tmp[a.name])).over(earlier).alias(tmp[a.name]) for a in aggs])
    # the carry row sorts before every row of its chunk
    carry = carry.withColumn(first, F.col(CHUNK) - 1).withColumn("_carry_row", F.lit(True))
    both = staged.unionByName(carry, allowMissingColumns=True)

    within = Window.partitionBy(*keys, CHUNK)
    if frame == "rows":
        within = within.orderBy(F.col(first), F.col("_carry_row").desc(),
                                *order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    elif frame == "range":
        within = within.orderBy(first).rangeBetween(Window.unboundedPreceding, 0)
    else:
        within = within.orderBy(first).rangeBetween(Window.unboundedPreceding, -1)

    out = both
    for a in aggs:
        local = _partial(_local_op(a.op), F.col(tmp[a.name])).over(within)
        if a.op == "count":
            local = F.coalesce(local, F.lit(0))
        out = out.withColumn(a.name, local)
    return out.where(~F.col("_carry_row")).drop(CHUNK, "_carry_row", *tmp.values())


def _local_op(op: str) -> str:
    """Window aggregate over values already turned into counts (0/1) for ``count``."""
    return "sum" if op == "count" else op


def position(df: DataFrame, keys: list[str], order: list[str], name: str = "n",
             width: int | None = None) -> DataFrame:
    """1-based position of every row within its key in ``order``."""
    return running(df, keys, order, [Agg(name, "count")], "rows", width)


def previous_row(df: DataFrame, keys: list[str], n_col: str, cols: list[str],
                 prefix: str = "prev_") -> DataFrame:
    """Attach the columns of the row at position ``n - 1`` of the same key.

    An equi-join on ``(key, n)``: balanced however hot a key is, unlike ``lag``
    over a key-partitioned window. Null keys match each other.
    """
    staged, sur = _surrogates(df, keys)
    prev = staged.select(*sur, (F.col(n_col) + 1).alias(n_col),
                         *[F.col(c).alias(prefix + c) for c in cols])
    return staged.join(prev, on=[*sur, n_col], how="left").drop(*sur)
