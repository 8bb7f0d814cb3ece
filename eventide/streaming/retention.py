"""Joining two streams whose rows are remembered for a limited time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.replay import replay
from eventide.sources.tables import read_table
from eventide.streaming.keyed import finished

KEEP_S = 3600


def join_with_retention(left: DataFrame, right: DataFrame, key: str, time: str, keep_s: int,
                        late_s: int = 0) -> DataFrame:
    """Pairs of rows with equal ``key`` whose ``time`` differs by at most ``keep_s`` seconds.

    Both inputs have the timestamp ``time``; no other column but ``key`` may stand in both.
    Every pair appears once, whichever row comes first. A row is forgotten when both
    streams have passed its time by ``keep_s``, plus ``late_s`` for rows out of order.
    """
    keep = F.expr(f"INTERVAL {keep_s} SECONDS")
    a = left.withWatermark(time, f"{late_s} seconds").alias("a")
    b = right.withWatermark(time, f"{late_s} seconds").alias("b")
    near = F.col(f"b.{time}").between(F.col(f"a.{time}") - keep, F.col(f"a.{time}") + keep)
    columns = [F.col(f"b.{c}") for c in right.columns if c not in (key, time)]
    return a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & near).select(
        f"a.{key}", *[f"a.{c}" for c in left.columns if c not in (key, time)], *columns)


def recent_member_classes(spark: SparkSession, data_dir: str, keep_s: int = KEEP_S) -> DataFrame:
    """Names and classes of members that arrived within an hour of each other, joined as streams."""
    members, classes = (replay(read_table(spark, data_dir, name), "arrival_ts") for name in ("members", "member_classes"))
    return finished(join_with_retention(members, classes, "id", "arrival_ts", keep_s), "member-classes")
