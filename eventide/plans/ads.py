"""Ad-click jobs: running counts, sliding-window clicks, click-fraud blacklist.

Input ``ad_clicks``: ``user_id, ad_id, province, city, ts (epoch s), seq``.
Provinces are grouped exactly as stored (case and blanks matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_day
from eventide.operators.scan import Agg, position
from eventide.operators.windows import hop, hop_additive, top_n
from eventide.sinks.outputs import write_outputs
from eventide.sources.tables import read_table

CLICK_LIMIT = 100
LOCAL_OFFSET_HOURS = 8


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def province_ad_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (province, ad); the final values of a running count."""
    return clicks(spark, data_dir).groupBy("province", "ad_id") \
        .agg(F.count(F.lit(1)).alias("clicks"))


def numbered_clicks(df: DataFrame, width: int | None = None) -> DataFrame:
    """Number each click within (user, ad, local day) in arrival order.

    The robot user clicking one ad is a hot key; the segmented scan spreads
    it over many tasks. Adds ``local_day`` (UTC+8 calendar date) and ``n``.
    """
    staged = df.withColumn("local_day", local_day(F.col("ts"), LOCAL_OFFSET_HOURS))
    return position(staged, ["user_id", "ad_id", "local_day"], ["seq"], "n", width)


def click_fraud(df: DataFrame, limit: int = CLICK_LIMIT, drop: bool = False,
                width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(clicks, alerts) of the daily click blacklist.

    A user clicking one ad more than ``limit`` times in a local day raises one
    alert, at click ``limit + 1``. Clicks are forwarded unchanged; with
    ``drop`` the clicks past the limit are removed from the forwarded stream.
    """
    numbered = numbered_clicks(df, width)
    alerts = (numbered.where(F.col("n") == limit + 1)
              .select("user_id", "ad_id", "local_day", F.col("seq").alias("alert_seq"),
                      F.timestamp_seconds("ts").alias("alert_ts")))
    kept = numbered.where(F.col("n") <= limit) if drop else numbered
    return kept.select(*df.columns), alerts


def click_fraud_alerts(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """Blacklist alerts: the 101st click of a user on an ad in a local day."""
    return click_fraud(clicks(spark, data_dir), width=width)[1]


def fraud_filtered_clicks(spark: SparkSession, data_dir: str,
                          width: int | None = None) -> DataFrame:
    """The click stream without clicks past the 100th per user, ad and local day.

    The alerts for the 101st click are written beside it.
    """
    kept, alerts = click_fraud(clicks(spark, data_dir), drop=True, width=width)
    return write_outputs("filtered-clicks", clicks=kept, alerts=alerts)["clicks"]


def _province_windows(df: DataFrame, width: int | None = None) -> DataFrame:
    counts = hop_additive(df, ["province"], "ts", 3600, 5, [Agg("clicks", "count")], width)
    return counts.select(F.timestamp_seconds(F.col("_start") + 3600).alias("window_end"),
                         "province", F.col("clicks").cast("long").alias("clicks"))


def windowed_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province in one-hour windows sliding by five seconds.

    Clicks are counted per province and 5-second pane; each pane becomes two
    change points (where its 720 windows begin and end), a running sum over
    the change points gives every window's count, and the windows are
    generated map-side, with no shuffle of the 720-fold output.
    """
    return _province_windows(clicks(spark, data_dir).select("province", "ts"))


def filtered_windowed_ad_clicks(spark: SparkSession, data_dir: str,
                                width: int | None = None) -> DataFrame:
    """Sliding-window clicks per province after the blacklist filter."""
    kept = fraud_filtered_clicks(spark, data_dir, width)
    return _province_windows(kept.select("province", "ts"), width)


def province_hot_ads(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top 3 ads per province by clicks in one-hour windows sliding 5 minutes.

    Clicks are counted per (province, ad, 5-minute pane), fanned out to the
    12 windows containing each pane, and ranked per (window, province) with a
    group limit applied before the shuffle; ties go to the smaller ad id.
    """
    counts = hop(clicks(spark, data_dir).select("province", "ad_id", "ts"),
                 ["province", "ad_id"], "ts", 3600, 300, [Agg("clicks", "count")])
    ranked = top_n(counts, ["_start", "province"],
                   [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return ranked.select(F.timestamp_seconds(F.col("_start") + 3600).alias("window_end"),
                         "province", "rank", "ad_id", F.col("clicks").cast("long").alias("clicks"))
