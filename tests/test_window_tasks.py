"""Window counts are dealt over more tasks as their number grows. All rows are made up."""

import tempfile

import pytest

from eventide.operators import windows
from eventide.plans import access, ads, traffic
from eventide.streaming.hot_urls_live import LiveRanking
from tables import write_tables


@pytest.fixture
def small_tasks(monkeypatch):
    """Tasks of 50 points; gives the numbers of tasks that were asked for."""
    asked, real = [], windows.tasks_for_points
    monkeypatch.setattr(windows, "POINTS_PER_TASK", 50)
    noted = lambda *given: asked.append(real(*given)) or asked[-1]
    for module in (windows, access, traffic):
        monkeypatch.setattr(module, "tasks_for_points", noted)
    return asked


def test_hot_items_use_more_tasks_for_more_items(spark, small_tasks):
    for n in (5, 100):
        folder = write_tables(spark, user_behavior=[(1, item, 1, "pv", 7200, item) for item in range(n)])
        assert sorted(r.item_id for r in traffic.hot_items(spark, folder).where("rank <= 5").collect()) == sorted([*range(5)] * 12)
    assert small_tasks[0] <= 2 and small_tasks[1] >= 20


def test_hot_items_in_sql_use_more_tasks_for_more_items(spark, small_tasks):
    for n in (5, 100):
        folder = write_tables(spark, user_behavior=[(1, item, 1, "pv", 7200, item) for item in range(n)])
        assert sorted(r.item_id for r in traffic.sql_hot_items(spark, folder).collect()) == sorted([*range(5)] * 12)
    assert small_tasks[0] <= 2 and small_tasks[1] >= 20


def test_hot_ads_use_more_tasks_for_more_ads(spark, small_tasks):
    for n in (5, 100):
        folder = write_tables(spark, ad_clicks=[(1, ad, "p", "c", 7200, ad) for ad in range(n)])
        assert sorted(r.ad_id for r in ads.province_hot_ads(spark, folder).collect()) == sorted([*range(3)] * 12)
    assert small_tasks[0] <= 2 and small_tasks[1] >= 20


def test_hot_urls_use_more_tasks_for_more_urls(spark, small_tasks):
    for n in (5, 40):
        rows = [(f"/{i:02}", 7200, 7205, 7795 + 5, i) for i in range(n)]
        counted = spark.createDataFrame(rows, "url string, t long, _lo long, _hi long, seq long")
        assert access.rank_urls(counted).where("url = '/00' and rank = 1").count() == 120
    assert small_tasks[1] > 4 * small_tasks[0]


def test_live_hot_urls_use_more_tasks_for_more_open_counts(spark, small_tasks, monkeypatch):
    tasks, real = [], access.merge_covered
    monkeypatch.setattr(access, "merge_covered", lambda *given: tasks.append(given[-1]) or real(*given))
    state = LiveRanking(spark, tempfile.mkdtemp(prefix="eventide-live-"))
    line = "10.0.0.1 - - 04/03/2024:00:{}:00 +0000 GET /{:02}"
    batches = [[(i, line.format("20", i)) for i in range(10)], [(40, line.format("25", 7))],
               [(41, line.format("59", 3)), (42, line.format("21", 5))]]
    for number, rows in enumerate(batches):
        tasks.clear()
        state.process(spark.createDataFrame(rows, "seq long, line string"), number)
        if number == 1:  # one request has 120 counts; 1,200 earlier ones are ranked too, 730 of them stay open
            assert tasks == [27, 17]
    best = {r.window_end.strftime("%H:%M:%S"): (r.url, r.views) for r in state.result().where("rank = 1").collect()}
    assert best["00:25:00"] == ("/00", 1) and best["00:26:00"] == ("/07", 2) and best["00:31:00"] == ("/07", 1)
    kept, latest = state._previous(3)
    assert {r.url for r in kept.collect()} == {"/03"} and kept.count() == 120 and latest % 3600 == 59 * 60
