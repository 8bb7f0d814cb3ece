"""A live counter of the shop: total views and distinct visitors after every page view."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.scan import Agg, running
from eventide.session import work_dir
from eventide.sinks.exactly_once import append_once, committed_rows
from eventide.sources.replay import replay
from eventide.sources.tables import read_table
from eventide.streaming.keyed import process_keyed
from eventide.streaming.runner import run_available


USER_GROUPS = 1024  # users are dealt into so many groups, each handled by one call a micro-batch
VIEWS_PER_BATCH = 1 << 22


class FirstViews(StatefulProcessor):
    """Marks the first view of every user; all that is kept of a user is that they came.

    One call handles a group of users. Those who are new in a micro-batch are added to the
    group's list as one array of ids, eight bytes each.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.came = handle.getListState("came", "users binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        views = pd.concat(list(rows))[["seq", "user_id"]].sort_values("seq", kind="stable")
        came = [np.frombuffer(row[0], dtype="int64") for row in self.came.get()]
        again = views["user_id"].duplicated().to_numpy()
        if came:
            again |= np.isin(views["user_id"].to_numpy(), np.concatenate(came))
        if not again.all():
            self.came.appendValue((views["user_id"].to_numpy(dtype="int64")[~again].tobytes(),))
        yield views.assign(again=again.astype("int64"))

    def close(self) -> None:
        pass


class SiteTotals:
    """Writes the totals after every view as micro-batches arrive.

    A micro-batch starts from the totals at the end of the one before, two numbers. One that
    is repeated after a failure changes nothing.
    """

    TOTALS = "seq long, user_id long, views_so_far long, visitors_so_far long"
    ENDS = "batch long, views long, visitors long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.totals, self.ends = os.path.join(folder, "totals"), os.path.join(folder, "ends")

    def add(self, views: DataFrame, batch_id: int) -> None:
        """Count the views of one micro-batch, which :class:`FirstViews` has marked."""
        ends = committed_rows(self.spark, self.ends, self.ENDS).where(F.col("batch") < batch_id)
        seen, came = ends.agg(F.coalesce(F.max("views"), F.lit(0)), F.coalesce(F.max("visitors"), F.lit(0))).first()
        views = views.withColumn("new", 1 - F.col("again")).persist()
        try:
            # Of copies of a user's first view, the marked one comes first.
            counted = running(views, [], ["seq", "again"], [Agg("views", "count"), Agg("visitors", "sum", "new")])
            append_once(counted.select("seq", "user_id", (F.col("views") + seen).alias("views_so_far"),
                                       (F.col("visitors") + came).alias("visitors_so_far")), self.totals, batch_id)
            append_once(views.agg(F.lit(batch_id).cast("long").alias("batch"), (F.count(F.lit(1)) + seen).alias("views"),
                                  (F.coalesce(F.sum("new"), F.lit(0)) + came).alias("visitors")), self.ends, batch_id)
        finally:
            views.unpersist()

    def run(self, clicks: DataFrame) -> DataFrame:
        """Process all clicks that are available; the totals after every page view."""
        users = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("users")
        views = clicks.where("behavior = 'pv'").select("seq", "user_id", users)
        marked = process_keyed(views, ["users"], FirstViews(), "seq long, user_id long, again int")
        run_available(marked.writeStream.foreachBatch(self.add), os.path.join(self.folder, "checkpoint"))
        return committed_rows(self.spark, self.totals, self.TOTALS)


def site_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every page view in order of arrival, the views and distinct visitors so far."""
    clicks = replay(read_table(spark, data_dir, "user_behavior"), "seq", VIEWS_PER_BATCH)
    return SiteTotals(spark, work_dir(spark, "site-totals")).run(clicks)
