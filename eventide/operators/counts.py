"""Count windows and short row frames, built on per-key positions.

Every row first gets its 1-based position ``n`` within its key (a segmented
scan, see :mod:`eventide.operators.scan`). A count window is then a plain
group-by on ``(key, window number)``: groups hold at most a handful of rows,
so the shuffle is balanced however many rows one key has. Frames of the last
``k`` rows are built the same way: each row is copied to the ``k`` frames that
contain it and the frames are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_tumble(df: DataFrame, keys: list[str], n_col: str, size: int,
                 aggs: list[Column]) -> DataFrame:
    """One row per full group of ``size`` consecutive rows of a key.

    Group ``k`` holds positions ``size*k - size + 1`` to ``size*k``; a final,
    unfinished group gives nothing. Adds ``group_no``.
    """
    first_of_group = F.col(n_col) - 1 - F.pmod(F.col(n_col) - 1, F.lit(size))
    grouped = (df.withColumn("group_no", (first_of_group / size).cast("long") + 1)
               .groupBy(*keys, "group_no")
               .agg(F.count(F.lit(1)).alias("_size"), *aggs))
    return grouped.where(F.col("_size") == size).drop("_size")


def trailing_frames(df: DataFrame, keys: list[str], n_col: str, length: int,
                    emit_at: Column | None, aggs: list[Column],
                    self_cols: list[str] = ()) -> DataFrame:
    """Aggregate the frame of up to ``length`` rows ending at each position.

    A frame ends at position ``e`` and covers ``max(1, e - length + 1)..e``.
    ``emit_at`` is a predicate on the column ``end`` choosing which frames to
    produce (``None`` = every position). Frames end only at positions that
    exist. ``self_cols`` are copied from the row at the frame's end.
    """
    offsets = F.sequence(F.lit(0), F.lit(length - 1))
    spread = df.withColumn("_off", F.explode(offsets)) \
        .withColumn("end", F.col(n_col) + F.col("_off"))
    if emit_at is not None:
        spread = spread.where(emit_at)
    frames = spread.groupBy(*keys, "end").agg(
        F.max(F.col("_off") == 0).alias("_has_end"),
        *[F.max(F.when(F.col("_off") == 0, F.col(c))).alias(c) for c in self_cols],
        *aggs)
    return frames.where("_has_end").drop("_has_end")
