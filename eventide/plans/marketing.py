"""App-marketing jobs.

Input ``marketing_events``: ``user_id, behavior, channel, ts_ms, seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.messages import parse_csv_messages
from eventide.sources.tables import MARKETING_RECORD, read_table


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (channel, behavior) exactly as stored; a null channel is a group."""
    ev = read_table(spark, data_dir, "marketing_events")
    return ev.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))


def typed_marketing_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Comma-separated marketing messages to typed rows with event time.

    The text between commas is taken as is (no trimming); an empty field is
    null; a malformed message stops the job. ts_ms becomes a millisecond
    timestamp (UTC).
    """
    rows = parse_csv_messages(messages, MARKETING_RECORD, value_col)
    return rows.select("user_id", "behavior", "channel",
                       F.timestamp_millis("ts_ms").alias("event_time"))


FUNNEL_STEPS = ["download", "install", "update", "uninstall"]


def hourly_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and channel: events of each behaviour as one row.

    Behaviours are matched exactly (variants in case or blanks are not
    counted); a null channel is its own group. One pass, a partial aggregate
    per (hour, channel) and a pivot over the four fixed behaviours.
    """
    ev = read_table(spark, data_dir, "marketing_events")
    t = F.floor(F.col("ts_ms") / 1000).cast("long")
    hour = t - F.pmod(t, F.lit(3600))
    per = (ev.where(F.col("behavior").isin(FUNNEL_STEPS))
           .groupBy(hour.alias("_start"), "channel")
           .pivot("behavior", FUNNEL_STEPS).agg(F.count(F.lit(1))))
    return per.select(F.timestamp_seconds("_start").alias("window_start"), "channel",
                      *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(f"{b}s")
                        for b in FUNNEL_STEPS])
