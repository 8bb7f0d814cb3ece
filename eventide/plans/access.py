"""Web access-log jobs: ingestion with quarantine and hot-URL rankings.

Input ``access_log``: ``seq, line`` (raw server log lines, seq unique).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.lateness import watermark_before
from eventide.operators.scan import Agg
from eventide.operators.windows import merge_covered, tasks_for_points, top_n
from eventide.sources.access_log import parse_access_log
from eventide.sources.tables import read_table

SIZE = 600
SLIDE = 5
DELAY = 1
LATENESS = 60
TOP = 5


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests from raw log lines (invalid lines go to quarantine)."""
    requests, _ = parse_access_log(read_table(spark, data_dir, "access_log"))
    return requests


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their seq."""
    _, quarantine = parse_access_log(read_table(spark, data_dir, "access_log"))
    return quarantine


def get_requests(lines: DataFrame) -> DataFrame:
    """Valid GET requests as ``seq, url, t`` (t in epoch seconds)."""
    requests, _ = parse_access_log(lines)
    return requests.where(F.col("method") == "GET") \
        .select("seq", "url", F.unix_seconds("ts").alias("t"))


def first_open_end(latest: Column) -> Column:
    """The first window end that still accepts requests once one of time ``latest`` has arrived."""
    closed = latest - (DELAY + LATENESS)
    return closed - F.pmod(closed, F.lit(SLIDE)) + SLIDE


def window_ranges(gets: DataFrame, carry: int | None = None,
                  width: int | None = None) -> DataFrame:
    """Tag each request with the window ends it still counts in.

    The watermark a request meets is the largest event time among earlier
    requests (seq order, plus ``carry`` - the largest time of earlier
    batches, if any) minus the 1 s delay; a window still accepts the request
    until the watermark passes its end plus 60 s of allowed lateness. Window
    ends are multiples of 5 s in ``(t, t + 600]``. Adds ``_lo`` and ``_hi``,
    the first and last end that count the request (``_lo > _hi``: too late
    for all of them).
    """
    marked = watermark_before(gets, "t", "seq", 0, "_max", width)
    if carry is not None:
        marked = marked.withColumn("_max", F.greatest(F.col("_max"), F.lit(carry)))
    pane_end = F.col("t") - F.pmod(F.col("t"), F.lit(SLIDE)) + SLIDE
    lo = F.when(F.col("_max").isNull(), pane_end) \
        .otherwise(F.greatest(pane_end, first_open_end(F.col("_max"))))
    return marked.withColumn("_lo", lo).withColumn("_hi", pane_end + SIZE - SLIDE).drop("_max")


def counted_gets(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """GET requests of the access log tagged by :func:`window_ranges`."""
    return window_ranges(get_requests(read_table(spark, data_dir, "access_log")), None, width)


def hot_url_late_requests(spark: SparkSession, data_dir: str,
                          width: int | None = None) -> DataFrame:
    """Side output: GET requests too late for every window that contains them.

    Columns: seq, url, ts (event time).
    """
    rows = counted_gets(spark, data_dir, width)
    return rows.where(F.col("_lo") > F.col("_hi")) \
        .select("seq", "url", F.timestamp_seconds("t").alias("ts"))


def window_counts(counted: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Counted requests per (window end, url) as ``_end, url, views``.

    Requests are counted per (url, first end, last end) - for on-time rows
    that is a 5 s pane - and those counts are shuffled by url and block of time;
    copies for the (at most 120) windows arise and are added up within the tasks.
    ``earlier`` holds counts in the form of the result, which are added.
    """
    grouped = counted.where(F.col("_lo") <= F.col("_hi")) \
        .groupBy("url", "_lo", "_hi").agg(F.count(F.lit(1)).alias("views"))
    tasks = tasks_for_points(counted, [F.col("url"), F.col("t") - F.pmod("t", F.lit(SLIDE))], SIZE // SLIDE)
    if earlier is not None:
        tasks += earlier.count() // windows.POINTS_PER_TASK
        grouped = grouped.unionByName(earlier.select(
            "url", F.col("_end").alias("_lo"), F.col("_end").alias("_hi"), "views"))
    return merge_covered(grouped, ["url"], "_lo", "_hi", SLIDE, SIZE, [Agg("views", "count")], "_end", tasks)


def rank_windows(per_window: DataFrame) -> DataFrame:
    """Top 5 urls per window end (ties by url), as the output rows."""
    ranked = top_n(per_window, ["_end"], [F.col("views").desc(), F.col("url").asc()], TOP)
    return ranked.select(F.timestamp_seconds("_end").alias("window_end"), "rank", "url",
                         F.col("views").cast("long").alias("views"))


def rank_urls(counted: DataFrame) -> DataFrame:
    """Top 5 urls per window end from requests tagged with ``_lo``/``_hi``."""
    return rank_windows(window_counts(counted))


def hot_urls(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Top 5 GET urls per 10-minute window sliding 5 s, with lateness rules."""
    return rank_urls(counted_gets(spark, data_dir, width))
