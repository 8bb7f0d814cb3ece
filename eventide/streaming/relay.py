"""Continuous relay of sensor readings to an output topic as JSON messages.

The source and sink are declared tables: readings arrive as files in a
folder (or a topic), and each becomes one unkeyed message whose value is the
compact JSON object ``{"id":..,"ts":..,"vc":..}`` (null kept). With
``kafka_servers`` the messages go to a Kafka topic; otherwise they are
appended to a folder that stands for the topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.session import work_dir
from eventide.sinks.payloads import json_messages
from eventide.sources.streams import stream_table
from eventide.streaming.runner import run_available, start


def relay_writer(readings: DataFrame, topic_path: str | None = None,
                 kafka_servers: str | None = None, topic: str | None = None):
    messages = json_messages(readings, ["id", "ts", "vc"], keep=["seq"])
    if kafka_servers:
        return (messages.select("value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic))
    return messages.writeStream.format("parquet").option("path", topic_path)


def start_sensor_json_relay(readings: DataFrame, checkpoint: str, topic_path: str | None = None,
                            kafka_servers: str | None = None, topic: str | None = None,
                            continuous: bool = True) -> StreamingQuery:
    return start(relay_writer(readings, topic_path, kafka_servers, topic), checkpoint, continuous)


def sensor_json_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all available readings; return the output topic's messages."""
    folder = work_dir(spark, "json-relay")
    topic_path = os.path.join(folder, "topic")
    readings = stream_table(spark, data_dir, "sensor_readings")
    run_available(relay_writer(readings, topic_path), os.path.join(folder, "checkpoint"))
    return spark.read.parquet(topic_path).select("seq", "value")
