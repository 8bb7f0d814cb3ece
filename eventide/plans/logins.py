"""Failed-login detection.

Input ``login_events``: ``user_id, ip, event_type, event_time (epoch s), seq``.
A failure is event_type exactly ``'fail'``. One account may be under attack
from many addresses, so per-user order is computed with the segmented scan
and neighbours are found by joining on positions, never by a window holding
all of a user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, chunk_width, position, previous_row, running
from eventide.operators.timers import timer_runs
from eventide.sources.tables import read_table

WITHIN = 2


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def _is_fail():
    return F.col("event_type") == F.lit("fail")


def login_failure_pairs(spark: SparkSession, data_dir: str,
                        width: int | None = None) -> DataFrame:
    """Every two failures adjacent in arrival order at most 2 s apart."""
    ranked = position(logins(spark, data_dir), ["user_id"], ["seq"], "n", width)
    paired = previous_row(ranked, ["user_id"], "n", ["event_type", "event_time", "seq"])
    hit = (_is_fail() & (F.col("prev_event_type") == "fail")
           & (F.abs(F.col("event_time") - F.col("prev_event_time")) <= WITHIN))
    return paired.where(hit).select("user_id", F.col("prev_seq"), F.col("prev_event_time")
                                    .alias("prev_time"), "seq", "event_time")


def login_first_failure_pair(spark: SparkSession, data_dir: str,
                             width: int | None = None) -> DataFrame:
    """One alert per streak of failures, at its first close pair.

    A streak is the rows between successes. Failures are numbered per user;
    consecutive failures of the same streak form pairs, and the first pair
    whose signed gap is at most 2 s is the streak's alert.
    """
    base = logins(spark, data_dir)
    width = width or chunk_width(base, "seq")
    df = base.withColumn("_success", (F.col("event_type") == F.lit("success")).cast("long"))
    streaked = running(df, ["user_id"], ["seq"], [Agg("_succ", "sum", "_success")],
                       frame="rows", width=width) \
        .withColumn("streak", F.col("_succ") - F.col("_success"))
    fails = position(streaked.where(_is_fail()), ["user_id"], ["seq"], "m", width)
    paired = previous_row(fails, ["user_id"], "m", ["seq", "event_time", "streak"])
    close = paired.where((F.col("prev_streak") == F.col("streak"))
                         & (F.col("event_time") - F.col("prev_event_time") <= WITHIN))
    first = close.groupBy("user_id", "streak").agg(
        F.min_by(F.struct(F.col("prev_seq").alias("first_seq"),
                          F.col("prev_event_time").alias("first_time"),
                          "seq", "event_time"), F.col("m")).alias("a"))
    return first.select("user_id", "a.first_seq", "a.first_time", "a.seq", "a.event_time")


def login_fail_pattern(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """Two strictly consecutive failures in event-time order, under 2 s apart."""
    ranked = position(logins(spark, data_dir), ["user_id"], ["event_time", "seq"], "n", width)
    paired = previous_row(ranked, ["user_id"], "n", ["event_type", "event_time", "seq"])
    hit = (_is_fail() & (F.col("prev_event_type") == "fail")
           & (F.col("event_time") - F.col("prev_event_time") < WITHIN))
    return paired.where(hit).select(
        "user_id", F.col("prev_seq").alias("first_seq"),
        F.col("prev_event_time").alias("first_time"),
        F.col("seq").alias("second_seq"), F.col("event_time").alias("second_time"))


def login_failure_bursts(spark: SparkSession, data_dir: str,
                         width: int | None = None) -> DataFrame:
    """Bursts of at least two failures closing 2 s after their first failure."""
    bursts = timer_runs(logins(spark, data_dir), ["user_id"], "seq", "event_time", _is_fail(), WITHIN, width)
    return bursts.where("rows >= 2").select("user_id", F.col("seq").alias("first_seq"), "first_time", "last_time",
                                            F.col("rows").cast("int").alias("failures"))
