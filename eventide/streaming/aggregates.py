"""Grouped aggregates kept current in a keyed table as a stream runs.

The aggregate runs in ``update`` mode: every micro-batch emits only the
groups whose values changed, and those rows are upserted into a keyed table
(one document per group, keyed by the group key parts joined with ``-``).
The batch id is the version, so a replayed batch rewrites the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import work_dir
from eventide.sinks.store import KeyedStore
from eventide.sources.streams import stream_table
from eventide.streaming.runner import run_available, start


def upsert_writer(stream: DataFrame, keys: list[str], aggs: list[Column], store: KeyedStore):
    grouped = stream.groupBy(*keys).agg(*aggs)
    docs = grouped.withColumn("doc_id", F.concat_ws("-", *[F.col(k).cast("string") for k in keys]))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.withColumn("_batch", F.lit(batch_id).cast("long")),
                     keys, ["_batch"])

    return docs.writeStream.outputMode("update").foreachBatch(write)


def start_upsert_aggregate(stream: DataFrame, keys: list[str], aggs: list[Column],
                           store: KeyedStore, checkpoint: str,
                           continuous: bool = True) -> StreamingQuery:
    """Start keeping ``aggs`` per ``keys`` current in ``store``."""
    return start(upsert_writer(stream, keys, aggs, store), checkpoint, continuous)


def sensor_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count and level sum per sensor, kept as one document per sensor.

    Runs the streaming upsert over all available readings and returns the
    documents: doc_id, id, readings, vc_sum.
    """
    folder = work_dir(spark, "index-counts")
    store = KeyedStore(spark, os.path.join(folder, "index"))
    readings = stream_table(spark, data_dir, "sensor_readings")
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]
    run_available(upsert_writer(readings, ["id"], aggs, store), os.path.join(folder, "checkpoint"))
    return store.current().select("doc_id", "id", "readings", "vc_sum")
