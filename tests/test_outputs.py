"""Main and side outputs: written apart, and together complete."""

import datetime as dt
import glob
import os

from eventide.plans import ads, orders, sensors
from tables import write_tables

ARRIVED = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def newest(spark, purpose):
    """The newest output folder of this purpose."""
    return max(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{purpose}-*")), key=os.path.getmtime)


def readings(spark):
    levels = [31, 30, None, 40, 41, 12]
    return write_tables(spark, sensor_readings=[
        ("a", 100 + i, vc, ARRIVED + dt.timedelta(seconds=6 * i), i) for i, vc in enumerate(levels)])


def test_levels_are_routed_to_folders(spark):
    every = sensors.split_by_level(spark, readings(spark))
    folder = newest(spark, "levels")
    main, side = (spark.read.parquet(f"{folder}/output={name}") for name in ("main", "side"))
    assert sorted(r.seq for r in main.collect()) == [0, 3, 4]
    assert sorted(r.seq for r in side.collect()) == [1, 2, 5]
    assert every.count() == 6


def test_readings_are_forwarded_beside_alerts(spark):
    data_dir = readings(spark)
    alerts = sensors.sensor_no_drop_alerts(spark, data_dir)
    forwarded = spark.read.parquet(newest(spark, "no-drop-readings"))
    assert sorted(forwarded.collect(), key=lambda r: r.seq) == sorted(
        sensors.readings(spark, data_dir).collect(), key=lambda r: r.seq)
    assert spark.read.parquet(newest(spark, "no-drop-alerts")).collect() == alerts.collect() != []


def test_payments_timeouts_and_orphans_are_apart(spark):
    data_dir = write_tables(spark, order_events=[
        (1, "create", None, 1000, 1), (1, "pay", "x", 1100, 2), (2, "create", None, 1000, 3), (3, "pay", "y", 1000, 4)])
    orders.order_pay_timeouts(spark, data_dir)
    folder = newest(spark, "order-payments")
    for status, order in (("paid", 1), ("timeout", 2), ("no_order", 3)):
        assert [r.order_id for r in spark.read.parquet(f"{folder}/status={status}").collect()] == [order]
    orders.order_pay_pattern(spark, data_dir)
    folder = newest(spark, "order-pattern")
    assert [r.order_id for r in spark.read.parquet(f"{folder}/status=timeout").collect()] == [2]


def test_filtered_clicks_leave_their_alerts(spark):
    data_dir = write_tables(spark, ad_clicks=[(1, 7, "p", "c", 1000, i) for i in range(103)])
    assert ads.fraud_filtered_clicks(spark, data_dir).count() == 100
    assert [r.alert_seq for r in spark.read.parquet(newest(spark, "filtered-clicks-alerts")).collect()] == [100]
