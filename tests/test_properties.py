"""Order-dependent detectors against plain-Python models on random sequences.

Rows are invented: a few users or sensors, times that go back and forth,
redelivered copies, and tiny chunk widths so every scan crosses chunk
boundaries.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import logins, sensors
from tables import write_tables

T0 = 1709510400
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

login_rows = st.lists(st.tuples(st.sampled_from([1, 2]),
                                st.sampled_from(["fail", "fail", "success", "FAIL"]),
                                st.integers(-3, 6), st.booleans()),
                      min_size=1, max_size=40)


def build_logins(spec):
    rows, t = [], T0
    for i, (user, kind, step, copy) in enumerate(spec, start=1):
        t += step
        rows.append((user, "ip", kind, t, i))
        if copy:
            rows.append((user, "ip", kind, t, i))
    return rows


def model_pairs(rows):
    out, last = [], {}
    for user, _, kind, t, seq in rows:
        prev = last.get(user)
        if kind == "fail":
            if prev is not None and abs(t - prev[1]) <= 2:
                out.append((user, prev[0], prev[1], seq, t))
            last[user] = (seq, t)
        else:
            last.pop(user, None)
    return sorted(out)


def model_first_pairs(rows):
    out, fails, done = [], {}, {}
    for user, _, kind, t, seq in rows:
        if kind == "success":
            fails[user], done[user] = None, False
        elif kind == "fail":
            prev = fails.get(user)
            if prev is not None and not done.get(user) and t - prev[1] <= 2:
                out.append((user, prev[0], prev[1], seq, t))
                done[user] = True
            fails[user] = (seq, t)
    return sorted(out)


def model_bursts(rows):
    out, open_ = [], {}
    for user, _, kind, t, seq in rows:
        b = open_.get(user)
        if b is not None and t > b[2]:
            if b[4] >= 2:
                out.append((user, b[0], b[1], b[3], b[4]))
            b = open_[user] = None
        if kind == "fail":
            if b is None:
                open_[user] = [seq, t, t + 2, t, 1]
            else:
                b[3], b[4] = t, b[4] + 1
        else:
            open_[user] = None
    for user, b in open_.items():
        if b is not None and b[4] >= 2:
            out.append((user, b[0], b[1], b[3], b[4]))
    return sorted(out)


def model_pattern(rows):
    out = []
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[4]))
        for a, b in zip(mine, mine[1:]):
            if a[2] == "fail" and b[2] == "fail" and b[3] - a[3] < 2:
                out.append((user, a[4], a[3], b[4], b[3]))
    return sorted(out)


@SETTINGS
@given(login_rows)
def test_login_detectors_match_models(spark, spec):
    rows = build_logins(spec)
    d = write_tables(spark, login_events=rows)
    got = sorted(tuple(r) for r in logins.login_failure_pairs(spark, d, width=3).collect())
    assert got == model_pairs(rows)
    got = sorted(tuple(r) for r in logins.login_first_failure_pair(spark, d, width=3).collect())
    assert got == model_first_pairs(rows)
    got = sorted(tuple(r) for r in logins.login_failure_bursts(spark, d, width=3).collect())
    assert got == model_bursts(rows)
    got = sorted(tuple(r) for r in logins.login_fail_pattern(spark, d, width=3).collect())
    assert got == model_pattern(rows)


sensor_rows = st.lists(st.tuples(st.sampled_from(["hot", "hot", "cold"]),
                                 st.one_of(st.none(), st.integers(0, 40)),
                                 st.integers(0, 7), st.booleans()),
                       min_size=1, max_size=40)


def build_readings(spec):
    rows, a = [], dt.datetime(2024, 3, 4)
    for i, (sid, vc, gap, copy) in enumerate(spec, start=1):
        a += dt.timedelta(seconds=gap)
        rows.append((sid, T0 + i, vc, a, i))
        if copy:
            rows.append((sid, T0 + i, vc, a, i))
    return rows


def model_no_drop(rows):
    out, last, deadline = [], {}, {}
    for sid, _, vc, a, seq in rows:
        if vc is None:
            continue
        d = deadline.get(sid)
        if d is not None and d[0] < a:
            out.append((sid, d[0], d[1]))
            d = deadline[sid] = None
        level = last.get(sid)
        if level is None or (vc >= level and d is None):
            deadline[sid] = (a + dt.timedelta(seconds=10), seq)
        elif vc < level and d is not None:
            deadline[sid] = None
        last[sid] = vc
    out += [(sid, d[0], d[1]) for sid, d in deadline.items() if d is not None]
    return sorted(out)


def model_jumps(rows):
    out, last = [], {}
    for sid, _, vc, _, seq in rows:
        if vc is None:
            continue
        if sid in last and abs(vc - last[sid]) > 10:
            out.append((sid, seq, last[sid], vc))
        last[sid] = vc
    return sorted(out)


@SETTINGS
@given(sensor_rows)
def test_sensor_alerts_match_models(spark, spec):
    rows = build_readings(spec)
    d = write_tables(spark, sensor_readings=rows)
    got = sorted(tuple(r) for r in sensors.sensor_no_drop_alerts(spark, d, width=3).collect())
    assert got == model_no_drop(rows)
    got = sorted(tuple(r) for r in sensors.sensor_jump_alerts(spark, d, width=3).collect())
    assert got == model_jumps(rows)
