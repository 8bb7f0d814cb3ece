"""Order payment jobs: timeouts, patterns, receipt joins and reconciliation.

Inputs ``order_events`` (``order_id, event_type, tx_id, event_time, seq``)
and ``receipts`` (``tx_id, pay_channel, event_time, seq``). Event types are
matched exactly (``'create'``, ``'pay'``). A payment is a ``pay`` row with a
tx_id that is neither null nor empty where receipts are involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import position
from eventide.sinks.outputs import write_routed
from eventide.sources.tables import read_table

TIMEOUT = 900
RECEIPT_BEFORE = 5
RECEIPT_AFTER = 10


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay rows carrying a transaction id, shaped for joining with receipts."""
    ev = events(spark, data_dir)
    pays = ev.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                    & (F.col("tx_id") != ""))
    return pays.select("order_id", "tx_id", F.col("event_time").alias("pay_time"),
                       F.col("seq").alias("pay_seq"))


def receipt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rc = read_table(spark, data_dir, "receipts")
    return rc.select("tx_id", "pay_channel", F.col("event_time").alias("receipt_time"),
                     F.col("seq").alias("receipt_seq"))


PAIR_COLUMNS = ["order_id", "tx_id", "pay_time", "receipt_time", "pay_channel",
                "pay_seq", "receipt_seq"]


def order_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments joined with receipts on tx_id, no time bound (repeats multiply)."""
    return payments(spark, data_dir).join(receipt_rows(spark, data_dir), "tx_id") \
        .select(*PAIR_COLUMNS)


def payment_receipt_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join: a receipt from 5 s before to 10 s after its payment."""
    p = payments(spark, data_dir)
    r = receipt_rows(spark, data_dir)
    joined = p.join(r, (p.tx_id == r.tx_id)
                    & r.receipt_time.between(p.pay_time - RECEIPT_BEFORE,
                                             p.pay_time + RECEIPT_AFTER))
    return joined.select(p.order_id, p.tx_id, "pay_time", "receipt_time", "pay_channel",
                         "pay_seq", "receipt_seq")


def payment_receipt_reconcile(spark: SparkSession, data_dir: str,
                              width: int | None = None) -> DataFrame:
    """One-to-one reconciliation of payments and receipts per tx_id.

    The i-th payment and the i-th receipt of a tx_id (both in seq order) are
    a pair; a pair within [-5 s, +10 s] is matched, otherwise both sides stay
    alone. One full outer equi-join on (tx_id, i).
    """
    p = position(payments(spark, data_dir), ["tx_id"], ["pay_seq"], "i", width)
    r = position(receipt_rows(spark, data_dir), ["tx_id"], ["receipt_seq"], "i", width)
    both = p.join(r, ["tx_id", "i"], "full_outer")
    gap = F.col("receipt_time") - F.col("pay_time")
    matched = F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull() \
        & gap.between(-RECEIPT_BEFORE, RECEIPT_AFTER)
    pay_side = F.struct(F.lit("no_receipt").alias("status"), F.col("order_id"),
                        F.col("pay_time"), F.lit(None).cast("long").alias("receipt_time"),
                        F.lit(None).cast("string").alias("pay_channel"))
    receipt_side = F.struct(F.lit("no_payment").alias("status"),
                            F.lit(None).cast("long").alias("order_id"),
                            F.lit(None).cast("long").alias("pay_time"),
                            F.col("receipt_time"), F.col("pay_channel"))
    pair = F.struct(F.lit("matched").alias("status"), F.col("order_id"), F.col("pay_time"),
                    F.col("receipt_time"), F.col("pay_channel"))
    outcomes = (F.when(matched, F.array(pair))
                .otherwise(F.filter(
                    F.array(F.when(F.col("pay_seq").isNotNull(), pay_side),
                            F.when(F.col("receipt_seq").isNotNull(), receipt_side)),
                    lambda x: x.isNotNull())))
    return (both.select("tx_id", F.explode(outcomes).alias("o"))
            .select("o.status", "tx_id", "o.order_id", "o.pay_time", "o.receipt_time",
                    "o.pay_channel"))


def _first_creates(ev: DataFrame) -> DataFrame:
    """Per order, the event time of its lowest-seq create."""
    creates = ev.where(F.col("event_type") == "create")
    return creates.groupBy("order_id").agg(
        F.min_by("event_time", "seq").alias("create_time"))


def _matched_payments(ev: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders with create_time, pay rows with an instance tag, match per order).

    The match of an order is its lowest-seq pay within [create, create + 15 min].
    Copies of one pay share a seq; ``_copy`` numbers them so exactly one copy
    is the match.
    """
    orders = _first_creates(ev)
    pays = (ev.where(F.col("event_type") == "pay")
            .select("order_id", "tx_id", F.col("event_time").alias("pay_time"),
                    F.col("seq").alias("pay_seq"))
            .withColumn("_copy", F.row_number().over(
                Window.partitionBy("order_id", "pay_seq").orderBy("tx_id"))))
    in_time = pays.join(orders, "order_id").where(
        F.col("pay_time").between(F.col("create_time"), F.col("create_time") + TIMEOUT))
    match = in_time.groupBy("order_id").agg(
        F.min_by(F.struct("pay_time", "tx_id", "pay_seq"), F.col("pay_seq")).alias("m"))
    return orders, pays, match


def order_pay_outcomes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(per-order outcome, orphan payments) of the 15-minute payment timeout."""
    ev = events(spark, data_dir)
    orders, pays, match = _matched_payments(ev)
    per_order = orders.join(match, "order_id", "left").select(
        "order_id",
        F.when(F.col("m").isNotNull(), "paid").otherwise("timeout").alias("status"),
        "create_time", F.col("m.pay_time"), F.col("m.tx_id"), F.col("m.pay_seq"))
    flagged = pays.join(match.select("order_id", F.col("m.pay_seq").alias("_match_seq")),
                        "order_id", "left")
    orphan = flagged.where(~F.coalesce((F.col("pay_seq") == F.col("_match_seq"))
                                       & (F.col("_copy") == 1), F.lit(False)))
    orphans = orphan.select("order_id", F.lit("no_order").alias("status"),
                            F.lit(None).cast("long").alias("create_time"),
                            "pay_time", "tx_id", "pay_seq")
    return per_order, orphans


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order paid within 15 min or timed out, plus every orphan payment.

    Paid orders, timeouts and orphan payments are written as outputs of their own.
    """
    per_order, orphans = order_pay_outcomes(spark, data_dir)
    return write_routed("order-payments", per_order.unionByName(orphans), "status")


def order_pay_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern: a create followed by the order's next pay within 15 minutes.

    Rows of an order are ordered by (event_time, seq); for each create the
    first later pay is the minimum over the following rows. An order holds a
    handful of rows, so the window per order is small. Matches and timeouts are
    written as outputs of their own.
    """
    ev = events(spark, data_dir)
    after = (Window.partitionBy("order_id").orderBy("event_time", "seq")
             .rowsBetween(1, Window.unboundedFollowing))
    nxt = F.min(F.when(F.col("event_type") == "pay",
                       F.struct("event_time", "seq"))).over(after)
    creates = ev.withColumn("_next", nxt).where(F.col("event_type") == "create")
    ok = F.col("_next").isNotNull() & (F.col("_next.event_time") - F.col("event_time") < TIMEOUT)
    found = creates.select("order_id", F.col("seq").alias("create_seq"),
                           F.col("event_time").alias("create_time"),
                           F.when(ok, "matched").otherwise("timeout").alias("status"),
                           F.when(ok, F.col("_next.event_time")).alias("pay_time"))
    return write_routed("order-pattern", found, "status")


def order_receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per created order: payment outcome and whether a timely receipt confirmed it."""
    ev = events(spark, data_dir)
    orders, _, match = _matched_payments(ev)
    per_order = orders.join(match, "order_id", "left").select(
        "order_id", "create_time", F.col("m.pay_time").alias("pay_time"),
        F.col("m.tx_id").alias("tx_id"))
    rc = receipt_rows(spark, data_dir)
    paid = per_order.where(F.col("pay_time").isNotNull())
    confirmed = (paid.join(rc, (paid.tx_id == rc.tx_id)
                           & rc.receipt_time.between(paid.pay_time - RECEIPT_BEFORE,
                                                     paid.pay_time + RECEIPT_AFTER),
                           "left_semi")
                 .select("order_id", F.lit(True).alias("_confirmed")))
    out = per_order.join(confirmed, "order_id", "left")
    status = F.when(F.col("pay_time").isNotNull(), "paid").otherwise("timeout")
    receipt = (F.when(F.col("pay_time").isNull(), F.lit(None))
               .when(F.col("_confirmed"), "confirmed").otherwise("unconfirmed"))
    return out.select("order_id", "create_time", status.alias("status"), "tx_id",
                      receipt.alias("receipt_status"))
