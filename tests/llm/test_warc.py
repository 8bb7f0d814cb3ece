"""Web archives: exact round trips and pushed filters. All pages are made up for the tests."""

import base64
import hashlib
import os

from eventide.llm import warc
from eventide.session import work_dir
from eventide.sinks.committed import CommittedFolder

PAGES = "page_id long, url string, html string, payload string, salt int"
ROWS = [
    (3, "https://made.up/a", "<p>same</p>", "", 0), (1, "https://made.up/b", "<p>same</p>", "", 0),
    (1, "https://made.up/b", "<p>same</p>", "", 0), (7, None, None, "", 0), (8, "two\r\nlines: of url", "", "", 0),
    (9, "https://made.up/中", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nno record\r\n\r\n", "", 0),
    (None, "https://made.up/n", "<p>same</p>", "", 0), (12, "ftp://made.up", "Ü" * 700_000, "", 0)]


def archive(spark, rows, **options):
    path = os.path.join(work_dir(spark, "archive"), "pages")
    warc.archive_pages(spark.createDataFrame(rows, PAGES), path, **options)
    return path


def test_pages_return_from_the_archive(spark):
    path = archive(spark, ROWS)
    found = spark.read.format("warc").load(path).collect()
    first = {}
    for page_id, _, html, *_ in sorted(ROWS, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", page_id)
    want = []
    for page_id, _, html, *_ in ROWS:
        payload = (html or "").encode()
        again = page_id != first[html or ""]
        want.append((f"urn:page:{page_id or ''}", "revisit" if again else "response",
                     base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     f"urn:page:{first[html or '']}" if again else None, len(payload), None if again else payload))
    got = [(r.record_id, r.record_type, r.payload_digest, r.refers_to, r.payload_bytes,
            None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    urls = {r.record_id: r.url for r in found}
    assert urls["urn:page:7"] is None and urls["urn:page:9"] == "https://made.up/中"
    assert urls["urn:page:8"] == "two%0D%0Alines:%20of%20url"


def test_small_payloads_may_be_stored_again(spark):
    found = spark.read.format("warc").load(archive(spark, ROWS, least_bytes=12))
    assert found.where("record_type = 'revisit'").count() == 0


def test_filters_on_headers_reach_the_reader(spark, capfd):
    found = spark.read.format("warc").option("payloads", "false").load(archive(spark, ROWS))
    kept = found.where("record_type = 'response' and url like 'https%' and payload_bytes > 20")
    assert [r.record_id for r in kept.collect()] == ["urn:page:9"]
    kept.explain()
    plan = capfd.readouterr().out
    assert "payload_bytes" in plan.split("Filter")[1].split("\n")[0] and "record_type#" not in plan.split("Filter")[1].split("\n")[0]


def test_payloads_of_other_records_are_not_read():
    class Stream:
        """Counts the bytes read of an archive in memory."""

        def __init__(self, data):
            import io
            self.inner, self.read_bytes = io.BytesIO(data), 0
            self.tell, self.seek, self.readline = self.inner.tell, self.inner.seek, self.inner.readline

        def read(self, size):
            self.read_bytes += size
            return self.inner.read(size)

    record = {"record_type": "response", "url": None, "date": None, "payload_digest": None, "refers_to": None}
    data = b"".join(warc.record_bytes({**record, "record_id": str(i), "payload": b"x" * i}) for i in range(1, 5))
    stream = Stream(data)
    found = list(warc.records(stream, lambda r: r["record_id"] == "3", payloads=True))
    assert [r["payload"] for r in found] == [b"xxx"] and stream.read_bytes == 3


def test_files_close_at_their_size_and_an_empty_table_has_none(spark):
    path = archive(spark, ROWS)
    again = os.path.join(work_dir(spark, "archive"), "copy")
    spark.read.format("warc").load(path).coalesce(1).write.format("warc").option("fileBytes", 1000).mode("append").save(again)
    assert len(CommittedFolder(again).files()) > 1
    assert spark.read.format("warc").load(again).count() == len(ROWS)
    assert spark.read.format("warc").load(archive(spark, [])).count() == 0
