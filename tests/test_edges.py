"""Boundary cases of the jobs on small invented rows."""

import datetime as dt

from eventide.plans import access, ads, logins, orders, sensors, traffic
from tables import write_tables

T0 = 1709510400  # 2024-03-04 00:00:00 UTC


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_id_parts_are_cut_within_the_scan(spark):
    at = dt.datetime(2024, 3, 4)
    ids = ["a_1", "", "_", "__", "_a__b__", "plain", None, " é_😀x_ ", "__\n", "a_1"]
    d = write_tables(spark, sensor_readings=[(i, 1, 1, at, seq) for seq, i in enumerate(ids)])
    parts = sensors.sensor_id_parts(spark, d)
    assert collect(parts, "seq", "word", "length") == [
        (0, "1", 1), (0, "a", 1), (1, "", 0), (4, "", 0), (4, "", 0), (4, "a", 1), (4, "b", 1), (5, "plain", 5),
        (7, " ", 1), (7, " é", 2), (7, "😀x", 2), (8, "", 0), (8, "", 0), (8, "\n", 1), (9, "1", 1), (9, "a", 1)]
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and not any(step in plan for step in ("Python", "Join", "Exchange"))


def test_access_log_validation(spark):
    # invented log lines; some deliberately broken
    lines = [
        (1, "10.0.0.1 - - 04/03/2024:01:02:03 +0000 GET /a"),
        (2, "﻿10.0.0.2 u1 - 04/03/2024:01:02:04 +0000 get /b?q=1"),
        (3, "10.0.0.3 - - 31/02/2024:01:02:03 +0000 GET /c"),
        (4, "10.0.0.4 - - 04/03/2024:01:02:03 +0000 GET"),
        (5, ""),
        (6, "10.0.0.5 -  - 04/03/2024:01:02:03 +0000 GET /d"),
        (7, "10.0.0.6 - - 4/03/2024:01:02:03 +0000 GET /e"),
        (8, "10.0.0.7 - - 04/03/2024:01:02:05 +0000 POST /f extra field"),
    ]
    d = write_tables(spark, access_log=lines)
    ok = access.access_log_ingest(spark, d)
    assert collect(ok, "seq", "ip", "method", "url") == [
        (1, "10.0.0.1", "GET", "/a"), (2, "﻿10.0.0.2", "get", "/b?q=1"),
        (8, "10.0.0.7", "POST", "/f")]
    assert collect(access.access_log_quarantine(spark, d), "seq") == [(3,), (4,), (5,), (6,), (7,)]
    assert ok.where("seq = 1").first().ts == dt.datetime(2024, 3, 4, 1, 2, 3)


def test_login_pairs_and_patterns(spark):
    rows = [(7, "ip", "fail", T0, 1), (7, "ip", "fail", T0 + 2, 2), (7, "ip", "fail", T0 + 4, 3),
            (7, "ip", "success", T0 + 5, 4), (7, "ip", "fail", T0 + 10, 5),
            (7, "ip", "FAIL", T0 + 11, 6), (7, "ip", "fail", T0 + 12, 7),
            (8, "ip", "fail", T0 + 3, 8), (8, "ip", "fail", T0 + 2, 9)]
    d = write_tables(spark, login_events=rows)
    pairs = collect(logins.login_failure_pairs(spark, d, width=1), "prev_seq", "seq")
    assert pairs == [(1, 2), (2, 3), (8, 9)]
    first = collect(logins.login_first_failure_pair(spark, d, width=1), "first_seq", "seq")
    assert first == [(1, 2), (5, 7), (8, 9)]
    pattern = collect(logins.login_fail_pattern(spark, d, width=1), "first_seq", "second_seq")
    assert pattern == [(9, 8)]
    bursts = collect(logins.login_failure_bursts(spark, d, width=1),
                     "first_seq", "last_time", "failures")
    assert bursts == [(1, T0 + 2, 2), (8, T0 + 2, 2)]


def test_order_timeouts_at_the_deadline(spark):
    ev = [(1, "create", "", T0, 1), (1, "pay", "tx1", T0 + 900, 2),
          (2, "create", None, T0, 3), (2, "pay", "tx2", T0 + 901, 4),
          (3, "pay", "tx3", T0, 5), (4, "create", "", T0, 6), (4, "create", "", T0 + 5, 7),
          (4, "pay", "tx4", T0 + 10, 8), (4, "pay", "tx4", T0 + 10, 8)]
    rc = [("tx1", "card", T0 + 895, 1), ("tx4", "wallet", T0 + 21, 2)]
    d = write_tables(spark, order_events=ev, receipts=rc)
    got = collect(orders.order_pay_timeouts(spark, d), "order_id", "status", "pay_seq")
    assert got == [(1, "paid", 2), (2, "no_order", 4), (2, "timeout", None),
                   (3, "no_order", 5), (4, "no_order", 8), (4, "paid", 8)]
    pattern = collect(orders.order_pay_pattern(spark, d), "order_id", "create_seq", "status")
    assert pattern == [(1, 1, "timeout"), (2, 3, "timeout"), (4, 6, "matched"),
                       (4, 7, "matched")]
    audit = collect(orders.order_receipt_audit(spark, d), "order_id", "receipt_status")
    assert audit == [(1, "confirmed"), (2, None), (4, "unconfirmed")]
    rec = collect(orders.payment_receipt_reconcile(spark, d, width=1), "status", "tx_id")
    assert rec == [("matched", "tx1"), ("no_payment", "tx4"), ("no_receipt", "tx2"),
                   ("no_receipt", "tx3"), ("no_receipt", "tx4"), ("no_receipt", "tx4")]


def test_click_fraud_limit_and_local_midnight(spark):
    # 101 clicks before local midnight (16:00 UTC), 100 after; a user at exactly 100
    rows = [(1, 9, "north", "c", T0 + 15 * 3600 + i, i) for i in range(101)]
    rows += [(1, 9, "north", "c", T0 + 16 * 3600 + i, 1000 + i) for i in range(100)]
    rows += [(2, 9, "north", None, T0 + i, 2000 + i) for i in range(100)]
    d = write_tables(spark, ad_clicks=rows)
    alerts = ads.click_fraud_alerts(spark, d, width=7).collect()
    assert [(a.user_id, a.alert_seq, a.local_day) for a in alerts] == [
        (1, 100, dt.date(2024, 3, 4))]
    kept = ads.fraud_filtered_clicks(spark, d, width=7)
    assert kept.count() == 300


def test_lateness_boundaries(spark):
    h = T0 + 3600
    rows = [(1, 1, 1, "pv", h + 1800, 1),           # watermark becomes h
            (1, 1, 1, "pv", h - 1, 2),              # end h, wm h: late
            (1, 1, 1, "pv", h + 5400, 3),           # wm becomes h + 3600
            (1, 1, 1, "pv", h - 1, 4),              # wm >= end + 3600: too late
            (1, 1, 1, "pv", h + 1, 5)]              # end h + 3600, wm h + 3600: late
    d = write_tables(spark, user_behavior=rows)
    got = collect(traffic.lateness_audit(spark, d, width=2), "seq", "status")
    assert got == [(1, "on_time"), (2, "late"), (3, "on_time"), (4, "too_late"), (5, "late")]
    assert collect(traffic.too_late_rows(spark, d, width=2), "seq") == [(4,)]


def test_control_labels_ties_and_unset(spark):
    ts = dt.datetime(2024, 3, 4, 0, 0, 10)
    control = [(ts, "1"), (ts, "2"), (ts + dt.timedelta(seconds=5), " 1"),
               (ts + dt.timedelta(seconds=9), None)]
    readings = [("s", 1, 1, ts - dt.timedelta(seconds=1), 1), ("s", 1, 1, ts, 2),
                ("s", 1, 1, ts + dt.timedelta(seconds=6), 3),
                ("s", 1, 1, ts + dt.timedelta(seconds=9), 4)]
    d = write_tables(spark, control_values=control, sensor_readings=readings)
    got = collect(sensors.sensor_control_labels(spark, d, width=1), "seq", "label")
    assert got == [(1, "other"), (2, "switch_2"), (3, "other"), (4, "other")]


def test_sensor_changelog_and_no_drop(spark):
    a = dt.datetime(2024, 3, 4)
    s = dt.timedelta(seconds=1)
    rows = [("x", 1, None, a, 1), ("x", 2, 5, a + s, 2), ("x", 3, 0, a + 2 * s, 3),
            ("x", 4, 7, a + 12 * s, 4), ("x", 5, 7, a + 13 * s, 5), ("x", 6, 3, a + 30 * s, 6)]
    d = write_tables(spark, sensor_readings=rows)
    log = collect(sensors.sensor_sum_changelog(spark, d, width=1), "seq", "is_add", "vc_sum")
    assert log == [(1, True, None), (2, False, None), (2, True, 5), (4, False, 5),
                   (4, True, 12), (5, False, 12), (5, True, 19), (6, False, 19), (6, True, 22)]
    alerts = collect(sensors.sensor_no_drop_alerts(spark, d, width=1), "start_seq", "alert_time")
    assert alerts == [(4, a + 22 * s)]


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [(1, 9, "north", "c", T0 + 15 * 3600 + i, i) for i in range(102)]
    lines = [(1, "10.0.0.1 - - 04/03/2024:23:30:00 +0000 GET /a"),
             (2, "10.0.0.2 - - 31/02/2024:01:02:03 +0000 GET /b")]
    d = write_tables(spark, ad_clicks=rows, access_log=lines)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        alerts = [(a.alert_seq, a.local_day) for a in ads.click_fraud_alerts(spark, d, width=7).collect()]
        ts = [r.t for r in access.access_log_ingest(spark, d)
              .selectExpr("unix_seconds(ts) AS t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert alerts == [(100, dt.date(2024, 3, 4))]
    assert ts == [T0 + 23 * 3600 + 1800]
