"""Water-level sensor jobs.

Input ``sensor_readings``: ``id, ts (device epoch s), vc (level), arrival_ts
(arrival time, microseconds), seq (arrival order)``. Redelivered rows share a
seq; wherever a job counts readings, each copy is a separate reading.

One sensor may send a large share of all readings, so no job here partitions
raw rows by sensor alone: running values use the segmented scan, windows are
pre-aggregated, and timers are followed by links between rows.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.udfs import register_all
from eventide.operators.counts import count_tumble, trailing_frames
from eventide.operators.scan import Agg, position, positions_width, previous_row, running
from eventide.operators.sequential import running_top_k
from eventide.operators.timers import timer_runs
from eventide.operators.windows import hop, sessions, top_n, tumble, window_apply
from eventide.session import work_dir
from eventide.sinks.outputs import write_outputs, write_routed
from eventide.sinks.payloads import json_messages
from eventide.sinks.store import KeyedStore
from eventide.sources.tables import SENSOR_RECORD, read_records, read_table

SECOND_US = 1_000_000


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def levelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that carry a level (null vc left out)."""
    return readings(spark, data_dir).where(F.col("vc").isNotNull())


def _vc_long():
    return F.col("vc").cast("long")


# ------------------------------------------------------------ filters, routing

def high_water_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with level above 30, all columns unchanged."""
    return readings(spark, data_dir).where(F.col("vc") > 30)


def reading_fields_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field of a reading above level 30 as its own text row."""
    fields = F.array(
        F.struct(F.lit(1).alias("field_no"), F.col("id").alias("value")),
        F.struct(F.lit(2).alias("field_no"), F.col("ts").cast("string").alias("value")),
        F.struct(F.lit(3).alias("field_no"), F.col("vc").cast("string").alias("value")))
    return (readings(spark, data_dir).where(F.col("vc") > 30)
            .select("seq", F.explode(fields).alias("f"))
            .select("seq", "f.field_no", "f.value"))


def split_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels above 30 to the output ``main``, all else without its time to ``side``.

    Both are written apart from each other in one pass; the result holds both.
    """
    high = F.coalesce(F.col("vc") > 30, F.lit(False))
    return write_routed("levels", readings(spark, data_dir).select(
        F.when(high, "main").otherwise("side").alias("output"), "id",
        F.when(high, F.col("ts")).alias("ts"), "vc", "seq"), "output")


# ------------------------------------------------------------ grouped totals

def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: level sum, number of levels, number of readings."""
    return readings(spark, data_dir).groupBy("id").agg(
        F.sum(_vc_long()).alias("vc_sum"), F.count("vc").alias("vc_count"),
        F.count(F.lit(1)).alias("readings"))


def sensor_high_level_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the truncated integer mean of its levels of at least 40."""
    high = readings(spark, data_dir).where(F.col("vc") >= 40)
    return high.groupBy("id").agg(
        (F.sum(_vc_long()) / F.count("vc")).cast("int").alias("avg_vc"))


MEAN_LEVEL_SQL = """
SELECT id, weighted_mean(vc_total, vc_count) AS avg_vc
FROM (SELECT id, pmod(xxhash64(seq), 64) AS part,
             sum(CAST(vc AS BIGINT)) AS vc_total, count(vc) AS vc_count
      FROM {view}
      GROUP BY id, pmod(xxhash64(seq), 64))
GROUP BY id
"""


def sensor_mean_level(spark: SparkSession, data_dir: str,
                      view: str = "sensor_readings_view") -> DataFrame:
    """Per sensor mean level through the registered aggregate ``weighted_mean``.

    SQL pre-aggregates (sum, count) per sensor and hash part of seq; the
    registered aggregate merges at most 64 partial rows per sensor.
    """
    register_all(spark)
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(MEAN_LEVEL_SQL.format(view=view))


def sensor_id_length(spark: SparkSession, data_dir: str,
                     view: str = "sensor_readings_view") -> DataFrame:
    """Per reading, the id and its length through the registered ``text_length``."""
    register_all(spark)
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, text_length(id) AS id_length FROM {view}")


def sensor_id_parts(spark: SparkSession, data_dir: str,
                    view: str = "sensor_readings_view") -> DataFrame:
    """Pieces of each id cut at '_' through the registered table function."""
    register_all(spark)
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT r.seq, r.id, p.word, p.length "
                     f"FROM {view} r, LATERAL split_parts(r.id) p")


def sensor_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's two highest levels as ranked rows (copies count)."""
    ranked = top_n(levelled(spark, data_dir), ["id"], [F.col("vc").desc()], 2)
    return ranked.select("id", "rank", "vc")


def sensor_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reading (lowest seq) of every distinct (sensor, level)."""
    first = (readings(spark, data_dir).groupBy("id", "vc")
             .agg(F.min_by(F.struct("ts", "seq"), F.col("seq")).alias("r")))
    return first.select("id", "r.ts", "vc", "r.seq")


def sensor_event_timers(spark: SparkSession, data_dir: str, after: int = 5) -> DataFrame:
    """Event-time callbacks at ts + 5 s; equal (sensor, time) fire once."""
    return (readings(spark, data_dir)
            .groupBy("id", (F.col("ts") + after).alias("fire_time"))
            .agg(F.count(F.lit(1)).alias("readings")))


def sensor_heartbeats(spark: SparkSession, data_dir: str, every_s: int = 2,
                      horizon_s: int = 10) -> DataFrame:
    """Heartbeat ticks every 2 s of processing time after each reading.

    A renewing timer never stops on its own; a batch replay bounds it with
    ``horizon_s``: each reading reports its sensor at arrival + 2 s, + 4 s, ...
    up to arrival + horizon. Columns: id, seq, tick_no, tick_time.
    """
    ticks = F.sequence(F.lit(1), F.lit(horizon_s // every_s))
    return (readings(spark, data_dir).select("id", "seq", "arrival_ts",
                                            F.explode(ticks).alias("tick_no"))
            .select("id", "seq", "tick_no",
                    F.timestamp_micros(F.unix_micros("arrival_ts")
                                       + F.col("tick_no") * F.lit(every_s * SECOND_US))
                    .alias("tick_time")))


# ------------------------------------------------------------ running values

def sensor_running_count(spark: SparkSession, data_dir: str,
                         width: int | None = None) -> DataFrame:
    """For every reading, its position in its sensor's arrival order."""
    counted = position(readings(spark, data_dir), ["id"], ["seq"], "count", width)
    return counted.select("seq", "id", "count")


def sensor_running_max(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """For every reading, the reading with the highest level so far (later wins ties)."""
    best = F.struct(F.col("vc"), F.col("seq"), F.col("ts"))
    out = running(levelled(spark, data_dir), ["id"], ["seq"], [Agg("_best", "max", best)],
                  frame="range", width=width)
    return out.select("seq", "id", F.col("_best.seq").alias("max_seq"),
                      F.col("_best.ts").alias("max_ts"), F.col("_best.vc").alias("max_vc"))


def sensor_running_reduce(spark: SparkSession, data_dir: str,
                          width: int | None = None) -> DataFrame:
    """For every reading, its own ts and the highest level of its sensor so far."""
    out = running(levelled(spark, data_dir), ["id"], ["seq"], [Agg("max_vc", "max", "vc")],
                  frame="range", width=width)
    return out.select("seq", "id", "ts", "max_vc")


def sensor_running_sum(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """For every reading, the latest device time so far and the cumulative level sum."""
    out = running(levelled(spark, data_dir), ["id"], ["seq"],
                  [Agg("max_ts", "max", "ts"), Agg("vc_sum", "sum", _vc_long())],
                  frame="rows", width=width)
    return out.select("seq", "id", "max_ts", "vc_sum")


def sensor_running_avg(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """For every reading, the mean level of its sensor so far."""
    out = running(levelled(spark, data_dir), ["id"], ["seq"],
                  [Agg("_sum", "sum", _vc_long()), Agg("_n", "count", "vc")],
                  frame="rows", width=width)
    return out.select("seq", "id", (F.col("_sum") / F.col("_n")).alias("avg_vc"))


def sensor_last3_stats(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """For every reading, count and level sum over it and the two before it."""
    ranked = position(levelled(spark, data_dir), ["id"], ["seq"], "n", width)
    frames = trailing_frames(ranked, ["id"], "n", 3, None,
                             [F.count(F.lit(1)).alias("readings"),
                              F.sum(_vc_long()).alias("vc_sum")], ["seq"])
    return frames.select("seq", "id", "readings", "vc_sum")


def sensor_running_top3(spark: SparkSession, data_dir: str,
                        width: int | None = None) -> DataFrame:
    """After every reading, the three highest levels its sensor has sent so far."""
    base = levelled(spark, data_dir).select("id", "seq", "vc")
    out = running_top_k(base, ["id"], "vc", 3, width=width)
    return out.select("seq", "id", "top_1", "top_2", "top_3")


def sensor_sum_changelog(spark: SparkSession, data_dir: str,
                         width: int | None = None) -> DataFrame:
    """Retract changelog of the level sum per sensor.

    The running sum and running count of levels give, for every reading, the
    sum after it and (by subtracting its own level) the sum before it. The
    first reading adds; a change retracts the old sum and adds the new one.
    """
    out = running(readings(spark, data_dir), ["id"], ["seq"],
                  [Agg("_n", "count"), Agg("_sum", "sum", _vc_long()),
                   Agg("_levels", "count", "vc")], frame="rows", width=width)
    before_levels = F.col("_levels") - F.col("vc").isNotNull().cast("long")
    old = F.when(before_levels > 0, F.col("_sum") - F.coalesce(_vc_long(), F.lit(0)))
    new = F.col("_sum")
    add = F.struct(F.lit(True).alias("is_add"), new.alias("vc_sum"))
    retract = F.struct(F.lit(False).alias("is_add"), old.alias("vc_sum"))
    changes = (F.when(F.col("_n") == 1, F.array(add))
               .when(old.eqNullSafe(new), F.array().cast("array<struct<is_add:boolean,vc_sum:bigint>>"))
               .otherwise(F.array(retract, add)))
    return (out.select("seq", "id", F.explode(changes).alias("c"))
            .select("seq", "c.is_add", "id", "c.vc_sum"))


# ------------------------------------------------------------ count windows

def sensor_count_tumbling(spark: SparkSession, data_dir: str,
                          width: int | None = None) -> DataFrame:
    """Level sum over each full group of five consecutive readings of a sensor."""
    ranked = position(readings(spark, data_dir), ["id"], ["seq"], "n", width)
    groups = count_tumble(ranked, ["id"], "n", 5,
                          [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                           F.sum(_vc_long()).alias("vc_sum")])
    return groups.select("id", "group_no", "first_seq", "last_seq", "vc_sum")


def sensor_count_sliding(spark: SparkSession, data_dir: str,
                         width: int | None = None) -> DataFrame:
    """At every second reading, the level sum over the last five readings at most."""
    ranked = position(readings(spark, data_dir), ["id"], ["seq"], "n", width)
    frames = trailing_frames(ranked, ["id"], "n", 5, F.col("end") % 2 == 0,
                             [F.count(F.lit(1)).alias("readings"),
                              F.sum(_vc_long()).alias("vc_sum")])
    return frames.select("id", F.col("end").alias("n"), "readings", "vc_sum")


def sensor_count_sliding_full(spark: SparkSession, data_dir: str,
                              width: int | None = None) -> DataFrame:
    """Level sum over full five-reading windows, advancing by two readings."""
    ranked = position(readings(spark, data_dir), ["id"], ["seq"], "n", width)
    at = (F.col("end") >= 5) & ((F.col("end") - 5) % 2 == 0)
    frames = trailing_frames(ranked, ["id"], "n", 5, at, [F.sum(_vc_long()).alias("vc_sum")])
    return frames.select("id", F.col("end").alias("n"), "vc_sum")


# ------------------------------------------------------------ time windows

def _window_aggs() -> list[Agg]:
    return [Agg("readings", "count"), Agg("vc_sum", "sum", F.col("vc").cast("long"))]


def _event_window_rows(df: DataFrame, size: int) -> DataFrame:
    return df.select("id", F.timestamp_seconds("_start").alias("window_start"),
                     F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
                     "readings", "vc_sum")


def _arrival_window_rows(df: DataFrame, size_us: int) -> DataFrame:
    return df.select("id", F.timestamp_micros("_start").alias("window_start"),
                     F.timestamp_micros(F.col("_start") + size_us).alias("window_end"),
                     "readings", "vc_sum")


def _with_arrival_us(df: DataFrame) -> DataFrame:
    return df.withColumn("_arrival_us", F.unix_micros("arrival_ts"))


def sensor_tumbling_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sum per sensor in 5 s event-time windows."""
    return _event_window_rows(
        tumble(readings(spark, data_dir), ["id"], "ts", 5, _window_aggs()), 5)


def sensor_hopping_6s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sum per sensor in 6 s event-time windows every 2 s."""
    return _event_window_rows(
        hop(readings(spark, data_dir), ["id"], "ts", 6, 2, _window_aggs()), 6)


def sensor_sessions_5s(spark: SparkSession, data_dir: str,
                       width: int | None = None) -> DataFrame:
    """Event-time sessions per sensor closed by 5 s without a reading."""
    out = sessions(readings(spark, data_dir), ["id"], "ts", 5, _window_aggs(), width)
    return out.select("id", F.timestamp_seconds("_start").alias("session_start"),
                      F.timestamp_seconds(F.col("_last") + 5).alias("session_end"),
                      "readings", "vc_sum")


def sensor_hourly_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median level per sensor and hour, and the median distance of its levels from it."""
    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        middle = rows["vc"].median()
        return pd.DataFrame({"id": rows["id"].iloc[:1], "window_start": pd.to_datetime(rows["window_start"].iloc[:1], unit="s"),
                             "median_vc": middle, "spread": (rows["vc"] - middle).abs().median()})

    return window_apply(levelled(spark, data_dir).select("id", "ts", "vc"), ["id"], "ts", 3600, spread,
                        "id string, window_start timestamp, median_vc double, spread double")


def arrival_tumbling_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s windows of arrival (processing) time."""
    df = _with_arrival_us(readings(spark, data_dir))
    return _arrival_window_rows(
        tumble(df, ["id"], "_arrival_us", 5 * SECOND_US, _window_aggs()), 5 * SECOND_US)


def arrival_hopping_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s arrival-time windows starting every 2 s."""
    df = _with_arrival_us(readings(spark, data_dir))
    return _arrival_window_rows(
        hop(df, ["id"], "_arrival_us", 5 * SECOND_US, 2 * SECOND_US, _window_aggs()),
        5 * SECOND_US)


def arrival_sessions_5s(spark: SparkSession, data_dir: str,
                        width: int | None = None) -> DataFrame:
    """Arrival-time sessions per sensor closed by 5 s without a reading."""
    df = _with_arrival_us(readings(spark, data_dir))
    out = sessions(df, ["id"], "_arrival_us", 5 * SECOND_US, _window_aggs(), width)
    return out.select("id", F.timestamp_micros("_start").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + 5 * SECOND_US).alias("session_end"),
                      "readings", "vc_sum")


ARRIVAL_HOP_SQL = """
WITH panes AS (
  SELECT id, unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 2000000) AS pane,
         count(*) AS readings
  FROM {view}
  GROUP BY id, unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 2000000)
)
SELECT id, timestamp_micros(window_start) AS window_start, sum(readings) AS readings
FROM (SELECT id, readings, explode(sequence(pane - 4000000, pane, 2000000)) AS window_start
      FROM panes)
GROUP BY id, window_start
"""


def sql_arrival_hop_6s(spark: SparkSession, data_dir: str,
                       view: str = "sensor_readings_view") -> DataFrame:
    """SQL over a registered view: readings per sensor, 6 s arrival windows every 2 s."""
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(ARRIVAL_HOP_SQL.format(view=view))


# ------------------------------------------------------------ alerts

def jumps(df: DataFrame, width: int | None = None, threshold: int = 10) -> DataFrame:
    """Readings with a level that differs from their sensor's previous one by more than ``threshold``."""
    ranked = position(df, ["id"], ["seq"], "n", width)
    paired = previous_row(ranked, ["id"], "n", ["vc"])
    return (paired.where(F.abs(F.col("vc") - F.col("prev_vc")) > threshold)
            .select("id", "seq", "prev_vc", "vc"))


def sensor_jump_alerts(spark: SparkSession, data_dir: str,
                       width: int | None = None, threshold: int = 10) -> DataFrame:
    """Alert when a level differs from the sensor's previous level by more than 10."""
    return jumps(levelled(spark, data_dir), width, threshold)


def no_drop_outputs(df: DataFrame, width: int | None = None,
                    duration_s: int = 10) -> tuple[DataFrame, DataFrame]:
    """(readings, alerts): an alert when a level has not fallen for ``duration_s`` of processing time.

    Readings are forwarded unchanged; those without a level raise no alert. The first level and
    every one that is no fall starts a timer if none runs; a fall stops it.
    """
    base = df.where(F.col("vc").isNotNull()).withColumn("arrival_us", F.unix_micros("arrival_ts"))
    placed = position(base.select("id", "seq", "vc", "arrival_us"), ["id"], ["seq"], "place", width)
    placed = write_outputs("no-drop", placed=placed)["placed"]  # read three times below
    ranked = previous_row(placed, ["id"], "place", ["vc"])
    kept = F.coalesce(F.col("vc") >= F.col("prev_vc"), F.lit(True))
    duration = duration_s * SECOND_US
    alerts = timer_runs(ranked, ["id"], "place", "arrival_us", kept, duration, positions_width())
    return df, alerts.select("id", F.timestamp_micros(F.col("first_time") + duration).alias("alert_time"),
                             F.col("seq").alias("start_seq"))


def sensor_no_drop_alerts(spark: SparkSession, data_dir: str,
                          width: int | None = None, duration_s: int = 10) -> DataFrame:
    """Alerts of levels that did not fall for 10 s; readings and alerts are written apart."""
    forwarded, alerts = no_drop_outputs(readings(spark, data_dir), width, duration_s)
    return write_outputs("no-drop", readings=forwarded, alerts=alerts)["alerts"]


def control_labels(df: DataFrame, settings: DataFrame, width: int | None = None) -> DataFrame:
    """Label readings with the setting (``ts, value``) in force when they arrived.

    An as-of join done as one ordered scan: control rows and readings are
    merged on time, and every reading takes the greatest (time, value) of the
    control rows at or before its arrival. The segmented scan keeps this
    distributed however many readings or control rows there are.
    """
    ctl = settings.select(
        F.unix_micros("ts").alias("_t"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("id"),
        F.struct(F.unix_micros("ts").alias("t"), F.col("value").isNotNull().alias("has"),
                 F.col("value").alias("value")).alias("_setting"))
    rd = df.select(
        F.unix_micros("arrival_ts").alias("_t"), "seq", "id",
        F.lit(None).cast("struct<t:bigint,has:boolean,value:string>").alias("_setting"))
    merged = rd.withColumn("_is_reading", F.lit(True)).unionByName(
        ctl.withColumn("_is_reading", F.lit(False)))
    scanned = running(merged, [], ["_t"], [Agg("_cur", "max", "_setting")],
                      frame="range", width=width)
    value = F.col("_cur.value")
    label = (F.when(value == "1", "switch_1").when(value == "2", "switch_2")
             .otherwise("other"))
    return scanned.where("_is_reading").select("seq", "id", label.alias("label"))


def sensor_control_labels(spark: SparkSession, data_dir: str,
                          width: int | None = None) -> DataFrame:
    """Label each reading with the control setting in force when it arrived."""
    return control_labels(readings(spark, data_dir), read_table(spark, data_dir, "control_values"), width)


# ------------------------------------------------------------ sinks

def sensor_latest_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value hash 'sensor' of each sensor's latest level (last write wins).

    Writes go through a keyed store where the greatest seq per field wins, so
    replays and out-of-order batches leave the same content.
    """
    writes = levelled(spark, data_dir).select(
        F.col("id").alias("field"), F.col("vc").cast("string").alias("value"), "seq")
    store = KeyedStore(spark, work_dir(spark, "hash-sensor"))
    store.upsert(writes, ["field"], ["seq"])
    return store.current().select("field", "value")


def sensor_index_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per sensor with its latest reading; time and level as text."""
    docs = readings(spark, data_dir).select(
        F.col("id").alias("doc_id"), "id", F.col("ts").cast("string").alias("ts"),
        F.col("vc").cast("string").alias("vc"), "seq")
    store = KeyedStore(spark, work_dir(spark, "index-sensor"))
    store.upsert(docs, ["doc_id"], ["seq"])
    return store.current().select("doc_id", "id", "ts", "vc")


def sensor_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: per id the ts and vc of its reading with the highest seq."""
    rows = readings(spark, data_dir).select("id", "ts", "vc", "seq")
    store = KeyedStore(spark, work_dir(spark, "table-upsert"))
    store.upsert(rows, ["id"], ["seq"])
    return store.current().select("id", "ts", "vc")


def sensor_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every reading to a table with no key; read the table back."""
    store = KeyedStore(spark, work_dir(spark, "table-append"))
    store.append(readings(spark, data_dir).select("id", "ts", "vc"))
    return store.appended()


DOC_SCHEMA = "id string, ts bigint, vc int"


def sensor_document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every reading as a new JSON document; read the index back."""
    folder = work_dir(spark, "index-append")
    docs = json_messages(readings(spark, data_dir), ["id", "ts", "vc"])
    docs.write.mode("append").text(os.path.join(folder, "docs"))
    back = spark.read.text(os.path.join(folder, "docs"))
    return back.select(F.from_json("value", DOC_SCHEMA).alias("d")).select("d.*")


def sensor_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings as headerless CSV files, read them back with a fixed schema."""
    folder = os.path.join(work_dir(spark, "csv-readings"), "files")
    readings(spark, data_dir).select("id", "ts", "vc").write.options(
        header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    return read_records(spark, folder, SENSOR_RECORD)


# ------------------------------------------------------------ connected feeds

def connected_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines and sensor readings merged into one tagged stream."""
    lines = read_table(spark, data_dir, "text_lines").select(
        F.lit("line").alias("kind"), "seq", F.col("line").alias("text"),
        F.char_length("line").cast("int").alias("length"),
        F.lit(None).cast("int").alias("level"))
    rd = readings(spark, data_dir).select(
        F.lit("reading").alias("kind"), "seq", F.col("id").alias("text"),
        F.char_length("id").cast("int").alias("length"), F.col("vc").alias("level"))
    return lines.unionByName(rd)
