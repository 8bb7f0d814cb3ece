"""Event tables with fixed schemas.

Schemas are declared, never inferred: a reader that meets a column of another
type fails instead of silently changing the meaning of a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "login_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "receipts": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "access_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]),
    "marketing_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "control_values": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "members": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "member_classes": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
}

# A sensor reading as written to and read from headerless text files.
SENSOR_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

# A marketing event as carried by comma-separated topic messages.
MARKETING_RECORD = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table stored as Parquet under ``data_dir``.

    Columns are selected and cast to the declared schema, so a downstream
    projection prunes the scan and filters reach the Parquet reader.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file or a folder of them, as ``value``."""
    return spark.read.text(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless comma-separated records with a fixed schema.

    A malformed row stops the read (FAILFAST) rather than becoming nulls.
    An empty field is null.
    """
    return (spark.read.schema(schema)
            .option("header", "false")
            .option("mode", "FAILFAST")
            .csv(path))
