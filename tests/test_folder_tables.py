"""Jobs over tables stored as folders of part files in no order, and over awkward values.

Texts with quotes, blanks and broken JSON are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import chunk_width
from eventide.plans import sensors
from eventide.sources.messages import parse_csv_messages
from eventide.streaming import hot_urls_live


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    out = tmp_path_factory.mktemp("folders")
    for name in ("access_log", "text_lines", "sensor_readings"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3, F.xxhash64("seq")).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_chunk_width_ignores_far_off_values(spark):
    times = spark.range(1_700_000_000, 1_700_100_000).toDF("t")
    usual = chunk_width(times, "t", 1000)
    late = chunk_width(times.union(spark.range(1)), "t", 1000)
    assert late <= 1.1 * usual <= 1200


def test_csv_round_trip_keeps_blanks(spark, tmp_path):
    rows = spark.createDataFrame([(" a ", 1, 2, None, 1)], "id string, ts long, vc int, arrival_ts timestamp, seq long")
    rows.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert [r.id for r in sensors.sensor_csv_roundtrip(spark, str(tmp_path)).collect()] == [" a "]


def test_message_text_is_taken_as_is(spark):
    schema = T.StructType().add("a", "string").add("b", "string")
    messages = spark.createDataFrame([('"install", x',), ('"a,b',)], "value string")
    assert [tuple(r) for r in parse_csv_messages(messages, schema).collect()] == [('"install"', " x"), ('"a', "b")]
