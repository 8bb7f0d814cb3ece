"""Continuous ingestion of comma-separated marketing messages.

Messages arrive as text (one message per line) in a folder that stands for a
topic; each is parsed with the fixed marketing schema and appended to a typed
table. A malformed message fails the query instead of being skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.marketing import typed_marketing_events
from eventide.session import work_dir
from eventide.sources.streams import stream_lines
from eventide.streaming.runner import run_available, start


def ingest_writer(messages: DataFrame, sink_path: str):
    return typed_marketing_events(messages).writeStream.format("parquet").option("path", sink_path)


def start_marketing_ingest(spark: SparkSession, messages_folder: str, sink_path: str,
                           checkpoint: str, continuous: bool = True) -> StreamingQuery:
    return start(ingest_writer(stream_lines(spark, messages_folder), sink_path), checkpoint,
                 continuous)


def ingest_marketing_messages(spark: SparkSession, messages_folder: str) -> DataFrame:
    """Ingest every message available in ``messages_folder``; return the typed rows."""
    folder = work_dir(spark, "marketing-ingest")
    sink = os.path.join(folder, "events")
    run_available(ingest_writer(stream_lines(spark, messages_folder), sink),
                  os.path.join(folder, "checkpoint"))
    return spark.read.parquet(sink)
