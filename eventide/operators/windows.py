"""Time windows: tumbling, hopping (through panes) and sessions.

Time is a long column (epoch seconds or microseconds; pass sizes in the same
unit). Windows are epoch-aligned and half-open ``[start, start + size)``.

Hopping windows are computed through *panes*: rows are first aggregated per
key and pane of width ``gcd(size, slide)`` (one partial aggregate per pane,
combined map-side). Pane aggregates are then shuffled by block of time and key,
and copied to the ``size / slide`` windows that contain them only inside the task
that adds the copies up, so no copy is shuffled.
Only mergeable aggregates are allowed: ``count``, ``sum``, ``max``, ``min``.
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, chunk_width, running


def _agg(op: str, col: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[op](col)


def _merge(op: str, col: Column) -> Column:
    return F.sum(col) if op in ("count", "sum") else _agg(op, col)


def _expr(a: Agg) -> Column:
    return a.column()


def tumble(df: DataFrame, keys: list[str], time_col: str, size: int,
           aggs: list[Agg]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``_start`` (long)."""
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size))
    return (df.withColumn("_start", start)
            .groupBy(*keys, "_start")
            .agg(*[_agg(a.op, _expr(a)).alias(a.name) for a in aggs]))


def hop(df: DataFrame, keys: list[str], time_col: str, size: int, slide: int,
        aggs: list[Agg]) -> DataFrame:
    """Aggregate per key and hopping window; adds ``_start`` (long).

    Window starts are the multiples of ``slide``; a row at ``t`` lies in every
    window with ``t - size < start <= t``.
    """
    pane = gcd(size, slide)
    panes = tumble(df, keys, time_col, pane, aggs)
    t = F.col("_start")
    last = t - F.pmod(t, F.lit(slide))
    lower = t - F.lit(size)
    first = lower - F.pmod(lower, F.lit(slide)) + F.lit(slide)
    ranged = panes.withColumn("_first", first).withColumn("_last", last)
    tasks = tasks_for_points(df, [*map(F.col, keys), F.col(time_col) - F.pmod(F.col(time_col), F.lit(pane))], -(-size // slide))
    return merge_covered(ranged, keys, "_first", "_last", slide, size, aggs, "_start", tasks)


SPANS_PER_BLOCK = 16
POINTS_PER_TASK = 1 << 19


def tasks_for_points(df: DataFrame, cell: list[Column], copies: int) -> int:
    """How many tasks :func:`merge_covered` needs so that each holds about 500,000 points.

    Rows with equal ``cell`` values form one partial aggregate, which covers up to ``copies``
    points. Their number is estimated in one pass over these columns, without a shuffle of rows.
    """
    cells = df.agg(F.approx_count_distinct(F.xxhash64(*cell))).first()[0]
    return max(1, -(-cells * copies // POINTS_PER_TASK))


def merge_covered(df: DataFrame, keys: list[str], first_col: str, last_col: str, step: int,
                  span: int, aggs: list[Agg], name: str, tasks: int) -> DataFrame:
    """Merge partial aggregates at every point that rows cover; adds the point as ``name``.

    A row covers ``first, first + step, ..., last`` (multiples of ``step``, usually at
    most ``span`` long; none if ``first > last``). Points are cut into blocks of 16 spans.
    Rows are shuffled by block and key, about one in 16 to two blocks; copies for
    the single points arise and are merged within the tasks. A key's block holds a
    bounded number of points, so a hot key is spread over tasks. ``tasks`` grows with the
    input (:func:`tasks_for_points`), so the memory of one does not. Each holds a range of
    blocks, so that a ranking per point meets a point in few tasks.
    """
    length = step * -(-span // step) * SPANS_PER_BLOCK
    first, last, block = F.col(first_col), F.col(last_col), F.col("_block")
    long = lambda n: F.lit(n).cast("long")
    begin = lambda point: point - F.pmod(point, long(length))
    blocks = df.where(first <= last).withColumn(
        "_block", F.explode(F.sequence(begin(first), begin(last), long(length))))
    dealt = blocks.withColumn("_deal", F.xxhash64(*keys)).repartitionByRange(tasks, "_block", "_deal")
    points = dealt.withColumn(name, F.explode(F.sequence(
        F.greatest(first, block), F.least(last, block + long(length - step)), long(step))))
    return (points.groupBy(*keys, "_block", "_deal", name)
            .agg(*[_merge(a.op, F.col(a.name)).alias(a.name) for a in aggs]).drop("_block", "_deal"))


def sessions(df: DataFrame, keys: list[str], time_col: str, gap: int,
             aggs: list[Agg], width: int | None = None) -> DataFrame:
    """Gap sessions per key; adds ``_start`` and ``_last`` (longs).

    Rows whose times are at most ``gap`` apart along the sorted times of a key
    share a session. Computed without putting a key into one task: aggregate
    per distinct ``(key, time)``, find each time's predecessor with a
    segmented scan, mark session starts, and carry the latest start forward
    with a second scan; then aggregate per session.
    """
    per_time = (df.groupBy(*keys, time_col)
                .agg(*[_agg(a.op, _expr(a)).alias(a.name) for a in aggs]))
    width = width or chunk_width(df, time_col)
    with_prev = running(per_time, keys, [time_col], [Agg("_prev_t", "max", time_col)],
                        frame="before", width=width)
    starts = with_prev.withColumn(
        "_is_start",
        F.col("_prev_t").isNull() | (F.col(time_col) - F.col("_prev_t") > F.lit(gap)))
    marked = running(starts, keys, [time_col],
                     [Agg("_start", "max", F.when(F.col("_is_start"), F.col(time_col)))],
                     frame="range", width=width)
    return (marked.groupBy(*keys, "_start")
            .agg(F.max(time_col).alias("_last"),
                 *[_merge(a.op, F.col(a.name)).alias(a.name) for a in aggs]))


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``; adds ``rank`` 1..n.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which trims each
    partition to ``n`` rows per group *before* the shuffle, so a group's size
    never reaches one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


SPAN_STEPS_PER_CHUNK = 1 << 14


def span_totals(df: DataFrame, keys: list[str], lo_col: str, hi_col: str, step: int,
                aggs: list[Agg], width: int | None = None) -> DataFrame:
    """Additive totals at every point a row covers, without fanning rows out.

    Each row adds its aggregates (``count`` or ``sum``) to every point
    ``lo, lo + step, ..., hi`` of its key. Instead of copying rows to points
    and shuffling the copies, rows become change points: ``+value`` at ``lo``
    and ``-value`` at ``hi + step``. A running sum over the change points of a
    key (a segmented scan) gives the totals of each run of points up to the
    next change point, and the points of each run are generated map-side.

    Returns ``keys``, ``_point`` and one column per aggregate, for every point
    covered by at least one row. ``sum`` is null where all covering values are
    null. Change points are chunked by a fixed span of points (default 16384
    steps), which bounds every chunk to 2 x 16384 change points per key
    whatever the data volume.
    """
    width = width or step * SPAN_STEPS_PER_CHUNK
    deltas = {"_rows": F.lit(1).cast("long")}
    for a in aggs:
        if a.op == "count":
            deltas[a.name] = (F.lit(1) if a.expr is None else
                              F.when(a.column().isNotNull(), 1).otherwise(0)).cast("long")
        elif a.op == "sum":
            deltas[a.name] = a.column().cast("long")
            deltas[f"_n_{a.name}"] = F.when(a.column().isNotNull(), 1).otherwise(0).cast("long")
        else:
            raise ValueError("span_totals takes count and sum only")
    staged = df.select(*keys, F.col(lo_col).alias("_lo"), F.col(hi_col).alias("_hi"),
                       *[v.alias(k) for k, v in deltas.items()]).where(F.col("_lo") <= F.col("_hi"))
    names = list(deltas)
    opens = staged.groupBy(*keys, F.col("_lo").alias("_point")).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in names])
    closes = staged.groupBy(*keys, (F.col("_hi") + step).alias("_point")).agg(
        *[(-F.sum(F.coalesce(F.col(c), F.lit(0)))).alias(c) for c in names])
    changes = opens.unionByName(closes).groupBy(*keys, "_point").agg(
        *[F.sum(c).alias(c) for c in names])
    level = running(changes, keys, ["_point"], [Agg(f"_cum{c}", "sum", c) for c in names],
                    frame="range", width=width)
    following = running(changes.select(*keys, "_point", (-F.col("_point")).alias("_neg")),
                        keys, ["_neg"], [Agg("_next_neg", "max", "_neg")],
                        frame="before", width=width)
    runs = level.join(following.select(*keys, "_point", (-F.col("_next_neg")).alias("_next")),
                      [*keys, "_point"]).where(F.col("_cum_rows") > 0)
    points = runs.withColumn("_point", F.explode(
        F.sequence(F.col("_point"), F.col("_next") - step, F.lit(step).cast("long"))))
    outs = []
    for a in aggs:
        if a.op == "count":
            outs.append(F.col(f"_cum{a.name}").alias(a.name))
        else:
            outs.append(F.when(F.col(f"_cum_n_{a.name}") > 0, F.col(f"_cum{a.name}"))
                        .alias(a.name))
    return points.select(*keys, "_point", *outs)


def hop_additive(df: DataFrame, keys: list[str], time_col: str, size: int, slide: int,
                 aggs: list[Agg], width: int | None = None) -> DataFrame:
    """Hopping windows of additive aggregates through change points; adds ``_start``.

    Same result as :func:`hop` for ``count``/``sum``. Rows are aggregated per
    pane, and each pane covers the window starts ``(p - size, p]``; see
    :func:`span_totals`. Suited to dense windows (many windows per row).
    """
    pane = gcd(size, slide)
    panes = tumble(df, keys, time_col, pane, aggs)
    t = F.col("_start")
    lower = t - F.lit(size)
    ranged = panes.withColumn("_first", lower - F.pmod(lower, F.lit(slide)) + F.lit(slide)) \
        .withColumn("_last", t - F.pmod(t, F.lit(slide)))
    merged = [Agg(a.name, "sum", a.name) for a in aggs]  # pane partials add up
    out = span_totals(ranged, keys, "_first", "_last", slide, merged, width)
    casts = [F.col(a.name).cast("long").alias(a.name) for a in aggs]
    return out.select(*keys, F.col("_point").alias("_start"), *casts)


def window_apply(df: DataFrame, keys: list[str], time: str, size: int, function: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str, most_rows: int = 1_000_000) -> DataFrame:
    """What ``function`` makes of all rows of each tumbling window of each key.

    For results that no built-in aggregate gives: the rows of one window are handed over
    whole, as a pandas frame with the column ``window_start``. ``time`` and ``size`` are in
    epoch seconds. One task holds a window, so one with over ``most_rows`` rows stops the
    job with an error instead of exhausting its memory part by part.
    """
    start = F.col(time) - F.pmod(F.col(time), F.lit(size))

    def bounded(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) > most_rows:
            raise ValueError(f"a window holds {len(rows)} rows, more than {most_rows}: choose shorter windows or more keys")
        return function(rows)

    return df.withColumn("window_start", start).groupBy(*keys, "window_start").applyInPandas(bounded, schema)
