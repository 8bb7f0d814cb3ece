"""Timers that start when none runs.

Rows of a key are taken in order. A row that may start a timer does so if none runs; a timer
runs out at the first later row past its deadline, and any other row stops it. Which
rows start a timer depends on all starts before, yet no task needs to see a whole key:

* Rows that stop timers cut a key into stretches, each beginning with a start. A short
  stretch is gone through by one SQL expression.
* Within a stretch every further start is later than all rows before it. Only such
  rows (records) matter, and their times rise, so the start after one at ``t`` is the first
  record later than ``t + duration``. In a long stretch every record is linked to the start
  that would follow it, and the links are doubled: after k steps all starts within 2^k of
  the first are known. The links are ordinary rows, spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, _surrogates, positions_width, previous_row, running
from eventide.session import work_dir

FEW = 1000  # rows of a stretch that one expression goes through

# Goes through the sorted rows of a stretch: ``done`` are the timers that ran out, ``open`` runs.
TIMERS = """
aggregate(rows, named_struct('done', CAST(array() AS array<{timer}>), 'open', CAST(NULL AS {timer})),
  (a, x) -> named_struct(
    'done', if(x.time > a.open.first_time + {duration}, concat(a.done, array(a.open)), a.done),
    'open', CASE WHEN NOT x.may_start THEN CAST(NULL AS {timer})
                 WHEN x.time <= a.open.first_time + {duration}
                 THEN named_struct('seq', a.open.seq, 'first_time', a.open.first_time, 'last_time', x.time, 'rows', a.open.rows + 1)
                 ELSE named_struct('seq', x.seq, 'first_time', x.time, 'last_time', x.time, 'rows', 1L) END),
  a -> if(a.open IS NULL, a.done, concat(a.done, array(a.open))))
"""
TIMER = "struct<seq: bigint, first_time: bigint, last_time: bigint, rows: bigint>"


def _written(df: DataFrame) -> DataFrame:
    """``df`` from a new file: later steps do not compute it again."""
    path = work_dir(df.sparkSession, "timers")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _next_starts(records: DataFrame, group: list[str], duration: int) -> DataFrame:
    """Every record ``n`` with ``next``, the first record of its stretch later than its deadline.

    Times are dealt to buckets as long as a timer. The next start lies in the bucket of the
    deadline, or it is the first record of the next bucket that has any.
    """
    bucket = lambda t: F.expr(f"{t} div {duration + 1}")
    placed = records.withColumn("bucket", bucket("t"))
    firsts = placed.groupBy(*group, "bucket").agg(F.min(F.struct("t", "n")).alias("first"))
    # The latest bucket up to each one, counted from the end: buckets and deadlines in one scan.
    wanted = placed.select(*group, "n", (F.col("t") + duration + 1).alias("after")).withColumn("bucket", bucket("after"))
    within = (wanted.join(placed.select(*group, "bucket", "t", F.col("n").alias("m")), [*group, "bucket"])
              .where("t >= after").groupBy(*group, "n").agg(F.min("m").alias("same")))
    marks = firsts.select(*group, (-F.col("bucket")).alias("at"), F.lit(None).cast("long").alias("n"),
                          F.struct(F.col("bucket").alias("b"), F.col("first.n").alias("m")).alias("mark")).unionByName(
        wanted.select(*group, (-F.col("bucket")).alias("at"), "n"), allowMissingColumns=True)
    beyond = (running(marks, group, ["at"], [Agg("found", "min", "mark")], "before")
              .where("n is not null").select(*group, "n", F.col("found.m").alias("beyond")))
    return beyond.join(within, [*group, "n"], "left").select(
        *group, "n", F.coalesce("same", "beyond").alias("next")).where("next is not null")


def _starts(records: DataFrame, group: list[str], duration: int) -> DataFrame:
    """The records that start a timer, by doubling the links from record to next start."""
    links = _written(_next_starts(records, group, duration))
    found = _written(records.groupBy(*group).agg(F.min("n").alias("n")))
    while not links.isEmpty():
        reached = found.join(links, [*group, "n"]).select(*group, F.col("next").alias("n"))
        found = _written(found.union(reached))
        ahead = links.select(*group, F.col("n").alias("next"), F.col("next").alias("far"))
        links = _written(links.join(ahead, [*group, "next"]).select(*group, "n", F.col("far").alias("next")))
    return found


def _timers_of_long(rows: DataFrame, group: list[str], duration: int) -> DataFrame:
    """``group`` and ``timer`` for every timer that runs out in long stretches."""
    before = running(rows.where("may_start"), group, ["n"], [Agg("latest", "max", "time")], "before", positions_width())
    records = _written(before.where("latest is null or time > latest").select(*group, "n", F.col("time").alias("t")))
    starts = _starts(records, group, duration).withColumn("begins", F.col("n"))
    covered = running(rows.join(starts, [*group, "n"], "left"), group, ["n"], [Agg("start", "max", "begins")],
                      width=positions_width())
    member = lambda *fields: F.when(F.col("may_start"), F.struct("n", *fields))
    runs = covered.groupBy(*group, "start").agg(
        F.min(member("seq", "time")).alias("first"), F.max(member("time")).alias("last"),
        F.count(F.when(F.col("may_start"), 1)).alias("rows"),
        F.max(F.when(~F.col("may_start"), F.col("time"))).alias("stopped"))
    return runs.where(F.col("stopped").isNull() | (F.col("stopped") > F.col("first.time") + duration)).select(
        *group, F.struct("first.seq", F.col("first.time").alias("first_time"), F.col("last.time").alias("last_time"),
                         "rows").alias("timer"))


def timer_runs(df: DataFrame, keys: list[str], order: str, time: str, may_start: Column, duration: int,
               width: int | None = None, few: int = FEW) -> DataFrame:
    """One row per timer that runs out: ``keys, seq, first_time, last_time, rows``.

    ``seq`` and ``first_time`` belong to the row that started it, ``last_time`` to the
    last row up to its deadline; ``rows`` counts them. A timer that a row stops in time
    gives nothing. One that still runs at the end of its key runs out. ``time`` and
    ``duration`` are whole numbers of one unit. Null keys are a key of their own.
    """
    rows = df.select(*keys, F.col(order).alias("order"), "seq", F.col(time).cast("long").alias("time"),
                     F.coalesce(may_start, F.lit(False)).alias("may_start"))
    rows, safe = _surrogates(rows, keys)
    # A row that stops timers is the last of its stretch.
    stops = (~F.col("may_start")).cast("long")
    rows = running(rows, safe, ["order"], [Agg("n", "count"), Agg("stops", "sum", stops)], width=width)
    rows = _written(rows.withColumn("stretch", F.col("stops") - stops).drop("order", "stops"))
    group = [*keys, *safe, "stretch"]
    long = rows.groupBy(*safe, "stretch").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > few).drop("size")
    some = not long.isEmpty()
    short = rows.join(long, [*safe, "stretch"], "left_anti") if some else rows
    found = short.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("n", "time", "may_start", "seq"))).alias("rows"))
    found = found.select(*keys, F.explode(F.expr(TIMERS.format(timer=TIMER, duration=duration))).alias("timer"))
    if some:
        many = _timers_of_long(rows.join(long, [*safe, "stretch"], "left_semi"), [*safe, "stretch"], duration)
        names = [F.when(~F.col(f"_kn_{k}"), F.col(f"_kv_{k}")).alias(k) for k in keys]
        found = found.union(many.select(*names, "timer"))
    return found.select(*keys, "timer.*")
