"""Session windows on a stream, held open by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.replay import replay
from eventide.sources.tables import read_table
from eventide.streaming.keyed import LATEST_S, finished


def reading_sessions(readings: DataFrame, gap_s: int = 5, latest_s: int = LATEST_S) -> DataFrame:
    """Sessions per sensor that end after ``gap_s`` seconds of event time without a reading.

    A session is given out once the watermark, ``latest_s`` behind the latest reading, has
    passed its end. Until then a late reading extends it or joins it with its neighbour.
    """
    timed = readings.withColumn("time", F.timestamp_seconds("ts")).withWatermark("time", f"{latest_s} seconds")
    return (timed.groupBy("id", F.session_window("time", f"{gap_s} seconds").alias("session"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
            .select("id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
                    "readings", "vc_sum"))


def sensor_sessions_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions per sensor as a stream; same rows as the batch job."""
    readings = replay(read_table(spark, data_dir, "sensor_readings"), "seq", end_time="ts", end_after_s=2 * LATEST_S)
    return finished(reading_sessions(readings), "sessions").where("id is not null")  # the end of a replay has no sensor
