"""Processors that handle many keys in one call, with state held in memory. All rows are made up."""

import pandas as pd

from eventide.streaming.site_totals import FirstViews


class ListInMemory:
    def __init__(self):
        self.rows = []

    def get(self):
        return iter(self.rows)

    def appendValue(self, row):
        self.rows.append(row)


class ValueInMemory:
    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class Handle:
    def getValueState(self, name, schema):
        return ValueInMemory()

    def registerTimer(self, time_ms):
        self.due = time_ms

    def getListState(self, name, schema):
        return ListInMemory()


def test_one_call_marks_the_first_views_of_many_users():
    views = FirstViews()
    views.init(Handle())
    mark = lambda seqs, users: pd.concat(views.handleInputRows((0,), iter([pd.DataFrame({"seq": seqs, "user_id": users})]), None))
    assert mark([4, 1, 2, 3], [7, 5, 6, 5]).set_index("seq")["again"].to_dict() == {1: 0, 2: 0, 3: 1, 4: 0}
    assert mark([5, 6, 7], [6, 8, 8])["again"].tolist() == [1, 0, 1]
    assert mark([8], [8])["again"].tolist() == [1]
    assert len(views.came.rows) == 2  # nothing is stored when nobody is new


class Watermark:
    def __init__(self, seconds):
        self.seconds = seconds

    def getCurrentWatermarkInMs(self):
        return self.seconds * 1000
