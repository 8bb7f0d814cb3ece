"""Label a live stream by a switch that a second feed turns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sensors import control_labels
from eventide.session import work_dir
from eventide.sinks.exactly_once import append_once, committed_rows
from eventide.sources.replay import replay
from eventide.sources.tables import read_table
from eventide.streaming.runner import run_available


def switched_feed(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Readings and settings as one feed, to be ordered by ``place``: at equal times settings come first."""
    place = lambda time, reading: F.struct(F.col(time).alias("time"), F.lit(reading).alias("reading")).alias("place")
    return (readings.select(place("arrival_ts", True), "seq", "id", F.lit(None).cast("string").alias("value"))
            .unionByName(settings.select(place("ts", False), "value"), allowMissingColumns=True))


class SwitchLabels:
    """Labels readings with the setting in force, micro-batch by micro-batch.

    All tasks of a micro-batch share its settings and the last one before it, a single row, so
    a reading finds its setting in whichever batch that came. A repeated micro-batch changes nothing.
    """

    LABELS = "seq long, id string, label string"
    SETTINGS = "ts timestamp, value string, batch long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.labels, self.settings = os.path.join(folder, "labels"), os.path.join(folder, "settings")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Label the readings of one micro-batch of a :func:`switched_feed`."""
        rows = rows.persist()
        try:
            latest = F.max(F.struct("ts", "value")).alias("s")  # of equal times the greatest value, null lowest
            before = committed_rows(self.spark, self.settings, self.SETTINGS).where(F.col("batch") < batch_id)
            settings = before.agg(latest).where("s is not null").select("s.*").union(
                rows.where("not place.reading").select("place.time", "value"))
            readings = rows.where("place.reading").select(F.col("place.time").alias("arrival_ts"), "seq", "id")
            append_once(control_labels(readings, settings), self.labels, batch_id)
            append_once(settings.agg(latest).where("s is not null").select("s.*", F.lit(batch_id).cast("long").alias("batch")),
                        self.settings, batch_id)
        finally:
            rows.unpersist()

    def run(self, feed: DataFrame) -> DataFrame:
        """Process all that is available of a feed; the labels of every reading so far."""
        run_available(feed.writeStream.foreachBatch(self.add), os.path.join(self.folder, "checkpoint"))
        return committed_rows(self.spark, self.labels, self.LABELS)


def sensor_control_labels_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the control setting in force when it arrived, as a stream; same rows as the batch job."""
    feed = switched_feed(read_table(spark, data_dir, "sensor_readings"), read_table(spark, data_dir, "control_values"))
    return SwitchLabels(spark, work_dir(spark, "control-labels")).run(replay(feed, "place"))
