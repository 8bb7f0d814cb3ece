"""Live click-stream counts: late rows, too-late rows, repeated batches, agreement with batch jobs."""

import os
import tempfile

from eventide.plans import traffic
from eventide.sources.tables import SCHEMAS
from eventide.streaming import traffic_live

SCHEMA = SCHEMAS["user_behavior"]
# Invented clicks, one list per arriving file: (user, item, category, behavior, ts, seq).
FILES = [
    [(1, 1, 1, "pv", 100, 1), (2, 1, 1, None, 200, 2), (1, 1, 1, "pv", 7300, 3)],
    [(3, 1, 1, "pv", 300, 4), (3, 1, 1, "pv", 300, 4), (1, 2, 1, "pv", 9000, 5), (4, 2, 1, "pv", 400, 6)],
    [(5, 2, 1, "pv", 500, 7), (5, 2, 1, "buy", 9100, 8), (6, 2, 1, "pv", 30000, 9)],
    [(7, 2, 1, "pv", 9200, 10), (7, 2, 1, "pv", 30100, 11)],
]


def _rows(df):
    return sorted(map(str, df.collect()))


def test_bounded_runs_equal_the_batch_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for live, batch in [(traffic_live.page_view_count_live, traffic.page_view_count),
                        (traffic_live.hourly_page_views_live, traffic.hourly_page_views),
                        (traffic_live.hourly_counts_live, traffic.hourly_counts_with_lateness)]:
        assert _rows(live(spark, data_dir)) == _rows(batch(spark, data_dir))
