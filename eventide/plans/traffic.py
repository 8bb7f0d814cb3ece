"""Shop click-stream jobs: page views, visitors, hot items, lateness.

Every job reads ``user_behavior`` (``user_id, item_id, category_id, behavior,
ts, seq``). A page view is a row whose behavior is exactly ``'pv'``; case and
blanks matter. Redelivered rows (same ``seq``) count wherever a job counts
rows, because the stream delivers them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import polynomial_hash_bits
from eventide.operators.lateness import classify_lateness
from eventide.operators.scan import Agg, chunk_width, running
from eventide.operators.windows import hop, tasks_for_points, top_n, tumble
from eventide.session import work_dir
from eventide.sources.tables import SCHEMAS, read_table

HOUR = 3600


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows, projected early so the scan reads few columns."""
    ub = read_table(spark, data_dir, "user_behavior")
    return ub.where(F.col("behavior") == F.lit("pv"))


# ---------------------------------------------------------------- totals

def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of page-view rows (0 when none)."""
    return page_views(spark, data_dir).agg(F.count(F.lit(1)).alias("views"))


def unique_visitor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of distinct users with at least one page view.

    Planned as an aggregate by user (shuffled by user, de-duplicated map-side)
    followed by a global count of the tiny per-partition results.
    """
    users = page_views(spark, data_dir).select("user_id").distinct()
    return users.agg(F.count(F.lit(1)).alias("visitors"))


# ---------------------------------------------------------------- hourly

def _hour(col: str = "ts"):
    return F.col(col) - F.pmod(F.col(col), F.lit(HOUR))


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour: window_start, window_end, views."""
    per = tumble(page_views(spark, data_dir), [], "ts", HOUR, [Agg("views", "count")])
    return per.select(F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + HOUR).alias("window_end"),
                      "views")


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing users per UTC hour, with the hour's end.

    De-duplicates (hour, user) first - a shuffle by both columns, so a busy
    hour is spread over many tasks - then counts per hour.
    """
    pairs = (page_views(spark, data_dir)
             .select(_hour().alias("_start"), "user_id").distinct())
    per = pairs.groupBy("_start").agg(F.count(F.lit(1)).alias("visitors"))
    return per.select(F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + HOUR).alias("window_end"),
                      "visitors")


def approx_hourly_visitors(spark: SparkSession, data_dir: str,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewing users per hour in bounded memory (HyperLogLog++).

    Each hour keeps a fixed-size sketch whatever its traffic; copies of a row
    do not change a sketch.
    """
    per = (page_views(spark, data_dir)
           .groupBy(_hour().alias("_start"))
           .agg(F.approx_count_distinct("user_id", rsd).alias("visitors")))
    return per.select(F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + HOUR).alias("window_end"),
                      F.col("visitors").cast("long").alias("visitors"))


BITMAP_BITS = 30


def bitmap_hourly_visitors(spark: SparkSession, data_dir: str,
                           bits: int = BITMAP_BITS) -> DataFrame:
    """Hourly visitors as set bits of a 2^bits map addressed by a string hash.

    The bit of a user is the base-31 polynomial hash of the decimal text of
    its id, modulo 2^bits. Different users can share a bit, so the count can
    only undercount. Each hour's map is built as Spark bitmaps of 32768 bits
    per bucket (``bitmap_construct_agg``) and the set bits are summed, so no
    hour ever needs one 2^bits array in memory.
    """
    views = page_views(spark, data_dir).select(
        _hour().alias("_start"),
        (polynomial_hash_bits(F.col("user_id").cast("string"), bits) + 1).alias("_bit"))
    buckets = (views.groupBy("_start", F.bitmap_bucket_number("_bit").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map")))
    per = buckets.groupBy("_start").agg(F.sum(F.bitmap_count("_map")).alias("visitors"))
    return per.select(F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + HOUR).alias("window_end"),
                      F.col("visitors").cast("long").alias("visitors"))


def running_hourly_visitors(spark: SparkSession, data_dir: str,
                            width: int | None = None) -> DataFrame:
    """For every page view, distinct visitors its hour has seen up to its seq.

    A user's first view of an hour (lowest seq) is a +1 at that seq. The count
    for a view is the running sum of those +1s over seq within the hour (all
    first-views with seq <= the view's seq), computed with the segmented scan
    so a busy hour is not a single task.
    """
    views = page_views(spark, data_dir).select(
        "seq", "user_id", _hour().alias("_start"))
    width = width or chunk_width(views, "seq")
    firsts = (views.groupBy("_start", "user_id").agg(F.min("seq").alias("seq"))
              .select("_start", "seq", F.lit(None).cast("long").alias("user_id"),
                      F.lit(1).alias("_new"), F.lit(False).alias("_is_view")))
    rows = views.select("_start", "seq", "user_id", F.lit(0).alias("_new"),
                        F.lit(True).alias("_is_view"))
    both = rows.unionByName(firsts)
    counted = running(both, ["_start"], ["seq"], [Agg("_seen", "sum", "_new")],
                      frame="range", width=width)
    return (counted.where("_is_view")
            .select("seq", "user_id",
                    F.timestamp_seconds("_start").alias("window_start"),
                    F.col("_seen").cast("long").alias("visitors_so_far")))


def traffic_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dashboard: views, distinct visitors and the most viewed item.

    Three aggregates over one scan: views per (hour, item) feed both the
    hour's total and its top item (max of ``(views, -item_id)`` breaks ties
    by smaller id); visitors come from distinct (hour, user) pairs.
    """
    views = page_views(spark, data_dir).select(_hour().alias("_start"), "user_id", "item_id")
    per_item = views.groupBy("_start", "item_id").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_item.groupBy("_start").agg(
        F.sum("n").alias("views"),
        F.max(F.struct(F.col("n"), (-F.col("item_id")).alias("neg_item"))).alias("_top"))
    visitors = (views.select("_start", "user_id").distinct()
                .groupBy("_start").agg(F.count(F.lit(1)).alias("visitors")))
    return (per_hour.join(visitors, "_start")
            .select(F.timestamp_seconds("_start").alias("window_start"),
                    F.col("views").cast("long").alias("views"),
                    "visitors",
                    (-F.col("_top.neg_item")).alias("top_item_id"),
                    F.col("_top.n").alias("top_item_views")))


# ---------------------------------------------------------------- hot items

def hot_items(spark: SparkSession, data_dir: str, size: int = HOUR, slide: int = 300,
              n: int = 5) -> DataFrame:
    """Top ``n`` items by page views in every ``size`` window sliding ``slide``.

    Views are counted per item and 5-minute pane first. Panes are shuffled by item
    and block of time and added up to the 12 windows that contain them within each
    task; the top ``n`` per window are kept with a group limit applied before the
    last shuffle. Ties go to the smaller id.
    """
    views = page_views(spark, data_dir).select("item_id", "ts")
    counts = hop(views, ["item_id"], "ts", size, slide, [Agg("views", "count")])
    ranked = top_n(counts, ["_start"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select(F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
                         "rank", "item_id", F.col("views").cast("long").alias("views"))


HOT_ITEMS_SPARK_SQL = """
WITH panes AS (
  SELECT item_id, ts - pmod(ts, 300) AS pane, count(*) AS views
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY item_id, ts - pmod(ts, 300)
),
blocks AS (
  SELECT item_id, xxhash64(item_id) AS deal, pane, views,
         explode(sequence(pane + 300 - pmod(pane + 300, 57600),
                          pane + 3600 - pmod(pane + 3600, 57600), 57600)) AS block
  FROM panes
),
spread AS (
  SELECT /*+ REPARTITION_BY_RANGE({tasks}, block, deal) */ * FROM blocks
),
windows AS (
  SELECT item_id, window_end, sum(views) AS views
  FROM (SELECT item_id, block, deal, views,
               explode(sequence(greatest(pane + 300, block),
                                least(pane + 3600, block + 57300), 300)) AS window_end
        FROM spread)
  GROUP BY item_id, block, deal, window_end
),
ranked AS (
  SELECT window_end, item_id, views,
         row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank
  FROM windows
)
SELECT timestamp_seconds(window_end) AS window_end, rank, item_id, views
FROM ranked
WHERE rank <= 5
"""


def sql_hot_items(spark: SparkSession, data_dir: str,
                  view: str = "user_behavior_view") -> DataFrame:
    """Hot items as a SQL query over a registered view of the click stream.

    The query counts 5-minute panes, distributes them by 16-hour block of window ends
    and item over as many tasks as their number asks for, adds them up to the 12 one-hour windows that contain them without
    another shuffle, then ranks inside each window.
    """
    read_table(spark, data_dir, "user_behavior").createOrReplaceTempView(view)
    views = spark.sql(f"SELECT item_id, ts - pmod(ts, 300) AS pane FROM {view} WHERE behavior = 'pv'")
    tasks = tasks_for_points(views, [F.col("item_id"), F.col("pane")], 12)
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(view=view, tasks=tasks))


# ---------------------------------------------------------------- lateness

LATE_DELAY = 1800
LATE_ALLOWED = 3600


def lateness_audit(spark: SparkSession, data_dir: str,
                   width: int | None = None) -> DataFrame:
    """Label every row on time, late or too late for its UTC hour.

    The watermark a row meets is the largest ts among rows with smaller seq,
    minus 30 minutes; a closed hour still accepts rows for one more hour.
    """
    ub = read_table(spark, data_dir, "user_behavior").select("seq", "ts")
    labelled = classify_lateness(ub, "ts", HOUR, LATE_DELAY, LATE_ALLOWED, width=width)
    return labelled.select("seq", "ts", F.timestamp_seconds("window_end_s").alias("window_end"),
                           "status")


def _labelled_rows(spark: SparkSession, data_dir: str, width: int | None) -> DataFrame:
    ub = read_table(spark, data_dir, "user_behavior")
    return classify_lateness(ub, "ts", HOUR, LATE_DELAY, LATE_ALLOWED, width=width)


def hourly_counts_with_lateness(spark: SparkSession, data_dir: str,
                                width: int | None = None) -> DataFrame:
    """Rows per (hour, behavior) counting on-time and late rows, not too-late ones."""
    accepted = _labelled_rows(spark, data_dir, width).where(F.col("status") != "too_late")
    per = accepted.groupBy((F.col("window_end_s") - HOUR).alias("_start"), "behavior") \
        .agg(F.count(F.lit(1)).alias("events"))
    return per.select(F.timestamp_seconds("_start").alias("window_start"), "behavior", "events")


def too_late_rows(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Side output: rows too late for their hour, unchanged, plus the hour's end."""
    late = _labelled_rows(spark, data_dir, width).where(F.col("status") == "too_late")
    return late.select("user_id", "item_id", "category_id", "behavior", "ts", "seq",
                       F.timestamp_seconds("window_end_s").alias("window_end"))


# ---------------------------------------------------------------- catalog

def catalog_table_scan(spark: SparkSession, data_dir: str,
                       table: str = "user_behavior", database: str | None = None) -> DataFrame:
    """Register the click stream as a persistent catalog table, read it by name.

    The table goes into ``database``; by default a new database of this run,
    stored under the shared work folder, so no existing table is replaced. The
    table points at the files in place; no row is copied. ``data_dir`` must be absolute.
    """
    if database is None:
        database = f"eventide_{uuid.uuid4().hex[:12]}"
        location = work_dir(spark, "catalog")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    return spark.catalog.createTable(name, path=f"{data_dir}/user_behavior.parquet", source="parquet",
                                     schema=SCHEMAS["user_behavior"])
