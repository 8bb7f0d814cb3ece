"""Click-stream counts kept current while rows arrive.

* :func:`page_views_writer` keeps the running total of page views.
* :func:`hourly_views_writer` counts views per hour under Spark's watermark. A late view
  updates its hour; the state of an hour is dropped once the watermark passes its end.
* :class:`HourlyCounts` judges every single row by the rows before it, as the batch job
  does, and keeps rows that come too late apart.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_lateness
from eventide.plans.traffic import HOUR, LATE_ALLOWED, LATE_DELAY
from eventide.session import work_dir
from eventide.sinks.store import KeyedStore
from eventide.sources.streams import stream_table
from eventide.streaming.aggregates import upsert_writer
from eventide.streaming.runner import run_available


def _views(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("behavior") == "pv")


def page_views_writer(rows: DataFrame, store: KeyedStore):
    """Upsert the number of page views so far after every micro-batch."""
    return upsert_writer(_views(rows), ["behavior"], [F.count(F.lit(1)).alias("views")], store)


def hourly_views_writer(rows: DataFrame, store: KeyedStore, delay: int = LATE_DELAY + LATE_ALLOWED):
    """Upsert views per ``hour`` (a window struct); views ``delay`` seconds late for it are dropped.

    The watermark moves between micro-batches, so rows of one batch are never late for each other.
    """
    timed = (_views(rows).withColumn("event_time", F.timestamp_seconds("ts"))
             .withWatermark("event_time", f"{delay} seconds")
             .withColumn("hour", F.window("event_time", f"{HOUR} seconds")))
    return upsert_writer(timed, ["hour"], [F.count(F.lit(1)).alias("views")], store)


class HourlyCounts:
    """Events per hour and behavior, and the rows too late for their hour, below one folder.

    Every batch adds to the hours it touches and emits them anew. A stored row also holds
    what its last batch added, so a batch repeated after a failure is not counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedStore(spark, os.path.join(folder, "totals"),
                                 ["window_start", "behavior"], ["_batch"])
        self.clock = KeyedStore(spark, os.path.join(folder, "clock"), ["_batch"], ["latest"])
        self.late = KeyedStore(spark, os.path.join(folder, "late"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        this = F.lit(batch_id).cast("long")
        clock = self.clock.current()
        carry = clock.where(F.col("_batch") < this).agg(F.max("latest")).first()[0] if clock else None
        rows = classify_lateness(batch, "ts", HOUR, LATE_DELAY, LATE_ALLOWED, carry=carry).persist()
        try:
            window_end = F.timestamp_seconds("window_end_s")
            self.late.append(rows.where("status = 'too_late'").select(
                *batch.columns, window_end.alias("window_end"), this.alias("_batch"),
                F.lit(uuid.uuid4().hex).alias("_attempt")))
            counts = (rows.where("status <> 'too_late'")
                      .groupBy(F.timestamp_seconds(F.col("window_end_s") - HOUR).alias("window_start"), "behavior")
                      .agg(F.count(F.lit(1)).alias("events")).withColumn("added", F.col("events")))
            before = self.totals.current()
            if before is not None:
                repeated = F.when(F.col("_batch") == this, F.col("added")).otherwise(0)
                counts = counts.unionByName(before.select(
                    "window_start", "behavior", (F.col("events") - repeated).alias("events"),
                    F.lit(0).cast("long").alias("added")))
            changed = (counts.groupBy("window_start", "behavior")
                       .agg(F.sum("events").alias("events"), F.sum("added").alias("added")).where("added > 0"))
            self.totals.upsert(changed.withColumn("_batch", this), ["window_start", "behavior"], ["_batch"])
            self.clock.upsert(rows.agg(F.max("ts").alias("latest")).withColumn("_batch", this),
                              ["_batch"], ["latest"])
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        """Current counts: window_start, behavior, events."""
        return self.totals.current().select("window_start", "behavior", "events")

    def too_late(self) -> DataFrame:
        """Rows too late for their hour, unchanged, plus the hour's end."""
        rows = self.late.appended()
        last = rows.groupBy("_batch").agg(F.max("_attempt").alias("_attempt"))
        return rows.join(last, ["_batch", "_attempt"], "left_semi").drop("_batch", "_attempt")


def page_view_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of the running total of page views: one row, 0 when there are none."""
    folder = work_dir(spark, "page-views")
    store = KeyedStore(spark, os.path.join(folder, "total"))
    run_available(page_views_writer(stream_table(spark, data_dir, "user_behavior"), store),
                  os.path.join(folder, "checkpoint"))
    return store.current().agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"))


def hourly_page_views_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour, counted as a stream: window_start, window_end, views."""
    folder = work_dir(spark, "hourly-views")
    store = KeyedStore(spark, os.path.join(folder, "hours"))
    run_available(hourly_views_writer(stream_table(spark, data_dir, "user_behavior"), store),
                  os.path.join(folder, "checkpoint"))
    return store.current().select(F.col("hour.start").alias("window_start"),
                                  F.col("hour.end").alias("window_end"), "views")


def hourly_counts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and behavior without too-late rows, counted as a stream."""
    folder = work_dir(spark, "hourly-counts")
    counts = HourlyCounts(spark, folder)
    rows = stream_table(spark, data_dir, "user_behavior")
    run_available(rows.writeStream.foreachBatch(counts.process), os.path.join(folder, "checkpoint"))
    return counts.result()
