"""Continuous hot-URL ranking that re-ranks windows when late requests arrive.

Each micro-batch of raw log lines (in arrival order) is processed in
``foreachBatch``:

1. GET requests are tagged with the window ends they still count in, using
   the largest event time of all earlier requests (this batch's earlier rows
   plus the maximum carried from previous batches).
2. They are counted per (window end, url) together with the open-window counts
   of earlier batches.
3. Every window the batch touched is re-ranked and its top 5 written as this
   batch's ranking delta; reading the rankings takes, per window and rank,
   the row of the latest batch, so later rankings replace earlier ones while
   each batch writes only what it touched.
4. Windows whose end plus 61 s lies at or below the new maximum can never
   change again; only the counts of the others are kept in the state.

The counts of all windows of a batch can outnumber its requests a hundred times. They are
ranked in the tasks that add them up and are neither stored nor shuffled.

Rows too late for every window go to a side table. Every output of a batch
goes to a new folder named by batch id and attempt; only complete folders
are read, and a batch replayed after a failure writes the same content
again, so readers see each batch once (rankings are merged by batch id).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.access import SLIDE, first_open_end, get_requests, rank_windows, \
    window_counts, window_ranges
from eventide.session import work_dir
from eventide.sinks.store import latest_per_key, list_names, path_exists
from eventide.sources.streams import stream_table
from eventide.streaming.runner import run_available, start

COUNTS_SCHEMA = T.StructType([
    T.StructField("_end", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("views", T.LongType())])


class LiveRanking:
    """State and outputs of the live ranking, all under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rankings = os.path.join(folder, "rankings")

    def _attempt(self, part: str, batch_id: int) -> str:
        """A new folder for one attempt of one batch; never an existing one."""
        return os.path.join(self.folder, part, f"b-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def _complete(self, part: str, marker: str = "") -> list[tuple[int, str]]:
        found = []
        root = os.path.join(self.folder, part)
        for name in list_names(self.spark, root):
            if name.startswith("b-") and path_exists(
                    self.spark, os.path.join(root, name, marker, "_SUCCESS")):
                found.append((int(name[2:14]), os.path.join(root, name)))
        return sorted(found)

    def _previous(self, batch_id: int) -> tuple[DataFrame, int | None]:
        done = [(b, p) for b, p in self._complete("state", "counts") if b < batch_id]
        if not done:
            return self.spark.createDataFrame([], COUNTS_SCHEMA), None
        path = done[-1][1]
        counts = self.spark.read.parquet(os.path.join(path, "counts"))
        meta = self.spark.read.parquet(os.path.join(path, "meta")).first()
        return counts, meta["max_t"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts, carry = self._previous(batch_id)
            tagged = window_ranges(get_requests(batch), carry).persist()
            tagged.where(F.col("_lo") > F.col("_hi")).select("seq", "url", "t") \
                .write.parquet(self._attempt("too_late", batch_id))
            batch_max = tagged.agg(F.max("t")).first()[0]
            new_max = max(v for v in (carry, batch_max) if v is not None) \
                if (carry is not None or batch_max is not None) else None
            touched = tagged.where(F.col("_lo") <= F.col("_hi")).select("_lo", "_hi").distinct() \
                .select(F.explode(F.sequence("_lo", "_hi", F.lit(SLIDE).cast("long"))).alias("_end")) \
                .distinct().select(F.timestamp_seconds("_end").alias("window_end"))
            ranked = rank_windows(window_counts(tagged, counts)).join(touched, "window_end", "left_semi")
            ranked.withColumn("_batch", F.lit(batch_id).cast("long")) \
                .write.parquet(self._attempt("rankings", batch_id))
            first_open = first_open_end(F.lit(new_max).cast("long"))
            keep = window_counts(
                tagged.withColumn("_lo", F.greatest("_lo", first_open)).where(F.col("_lo") <= F.col("_hi")),
                counts.where(F.col("_end") >= first_open))
            path = self._attempt("state", batch_id)
            meta = self.spark.createDataFrame([(new_max,)], "max_t bigint")
            meta.write.parquet(os.path.join(path, "meta"))
            keep.write.parquet(os.path.join(path, "counts"))
            tagged.unpersist()
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        """Current rankings: per window and rank, the latest batch's row."""
        parts = [p for _, p in self._complete("rankings")]
        if not parts:
            return self.spark.createDataFrame(
                [], "window_end timestamp, rank int, url string, views bigint")
        deltas = self.spark.read.parquet(*parts)
        latest = latest_per_key(deltas.select("window_end", "rank", "url", "views", "_batch"),
                                ["window_end", "rank"], ["_batch"])
        return latest.select("window_end", "rank", "url", "views")


def start_hot_urls_live(lines: DataFrame, state: LiveRanking, checkpoint: str,
                        continuous: bool = True) -> StreamingQuery:
    """Start the live ranking over a stream of ``(seq, line)`` rows."""
    writer = lines.writeStream.foreachBatch(state.process)
    return start(writer, checkpoint, continuous)


def hot_urls_live(spark: SparkSession, data_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live ranking over all available log lines; return final rankings.

    By default they form one batch, so the order of the files does not matter.
    """
    folder = folder or work_dir(spark, "hot-urls-live")
    state = LiveRanking(spark, folder)
    lines = stream_table(spark, data_dir, "access_log", max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(state.process),
                  os.path.join(folder, "checkpoint"))
    return state.result()
