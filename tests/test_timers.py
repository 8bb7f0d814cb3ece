"""Timers over long stretches that nothing stops, against a plain loop. Rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.timers import timer_runs

ROWS = "user long, time long, fail boolean, seq long"


def model(rows, duration):
    users = {}
    for user, time, fail, seq in sorted(rows, key=lambda r: r[3]):
        users.setdefault(user, []).append((time, fail, seq))
    for user, events in users.items():
        run = None
        for time, fail, seq in events:
            if run and time > run[1] + duration:
                yield (user, *run)
                run = None
            if not fail:
                run = None
            elif run:
                run = (run[0], run[1], time, run[3] + 1)
            else:
                run = (seq, time, time, 1)
        if run:
            yield (user, *run)


def made_up_events(stops, n=600, seed=4):
    rng = random.Random(seed)
    return [(rng.choice((1, 1, 1, 2, None)), i // 2 + rng.choice((0, 0, 0, -30, 3, 12)), rng.random() >= stops, i) for i in range(n)]


@pytest.mark.parametrize("few", [10_000, 5])
@pytest.mark.parametrize("stops", [0, 0.02, 0.5])
def test_timers_equal_a_plain_loop(spark, stops, few):
    rows = made_up_events(stops)
    df = spark.createDataFrame(rows, ROWS).repartition(4)
    found = timer_runs(df, ["user"], "seq", "time", F.col("fail"), 4, width=50, few=few)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(model(rows, 4), key=repr)
