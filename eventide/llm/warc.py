"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` gives one row per record, ``df.write.format("warc")`` writes
them. A task reads whole files; files are closed at ``FILE_BYTES``, so tasks stay bounded.
Filters on the record type and other header fields are pushed down: the reader parses a
record's headers first and passes over the payload of records that no filter keeps.

Pages with equal payloads are stored once: the others become ``revisit`` records, which
name the record that holds the payload.
"""

from __future__ import annotations

import io
import operator
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith)

from eventide.llm.tables import broadcast_if_small, read, written
from eventide.session import work_dir
from eventide.sinks.committed import CommittedFolder, WrittenFiles

SCHEMA = ("record_id string, record_type string, url string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                   ("date", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload", pa.binary())])
# Header fields of the standard and the columns that hold them.
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI", "date": "WARC-Date",
          "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
FORMS = {"record_id": "<{}>", "refers_to": "<{}>", "payload_digest": "sha1:{}"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
BATCH_BYTES = 16 << 20
READ_BYTES = 1 << 20
SALTS = 16  # tasks over which pages with one payload are spread


def header_value(text: str) -> str:
    """``text`` on one line without spaces: such characters are percent-encoded."""
    return "".join(quote(c) if c <= " " or c in "\x7f<>" else c for c in text)


def record_bytes(record: dict) -> bytes:
    """One record with its HTTP response; a revisit keeps the HTTP headers only."""
    payload = record["payload"] or b""
    whole = record["record_type"] != "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload) if whole else record['payload_bytes']}\r\n\r\n").encode()
    lines = ["WARC/1.1"]
    for column, name in FIELDS.items():
        if record[column] is not None:
            lines.append(f"{name}: {FORMS.get(column, '{}').format(header_value(record[column]))}")
    if not whole:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    size = len(http) + (len(payload) if whole else 0)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {size}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", http, payload if whole else b"", b"\r\n\r\n"])


def headers(stream) -> dict[str, str] | None:
    """The header fields up to the next blank line, names in lower case; None at the end."""
    first = stream.readline()
    if not first:
        return None
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(stream, keeps: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The records that ``keeps`` accepts, judged by their header fields alone."""
    while (fields := headers(stream)) is not None:
        end = int(fields["content-length"])
        record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        for column in ("record_id", "refers_to"):
            record[column] = record[column] and record[column].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        end += stream.tell()
        if keeps(record):
            http = headers(stream) if end > stream.tell() else {}
            whole = record["record_type"] != "revisit"
            size = end - stream.tell() if whole else int(http.get("content-length", 0))
            payload = stream.read(size) if payloads and whole else None
            yield {**record, "payload_bytes": size, "payload": payload}
        stream.seek(end + 4)  # two line ends close a record


# How a pushed filter judges the value of a header field.
TESTS = {EqualTo: operator.eq, In: lambda value, wanted: value in wanted,
         StringStartsWith: lambda value, start: value.startswith(start)}


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.tests = options["path"], []
        self.payloads = options.get("payloads", "true").lower() == "true"

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take filters on header fields; Spark applies the others."""
        for f in filters:
            if type(f) in TESTS and f.attribute[0] in FIELDS:
                self.tests.append((f.attribute[0], TESTS[type(f)], f.value))
            elif isinstance(f, IsNotNull) and f.attribute[0] in FIELDS:
                self.tests.append((f.attribute[0], lambda value, _: True, None))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(path) for path, _ in CommittedFolder(self.folder).files()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        def keeps(record: dict) -> bool:
            return all(record[name] is not None and test(record[name], value) for name, test, value in self.tests)

        if partition is None:  # Spark asks so for a folder without files
            return
        rows, size = [], 0
        with CommittedFolder(self.folder).system.open_input_file(partition.value) as file:
            for record in records(io.BufferedReader(file, READ_BYTES), keeps, self.payloads):
                rows.append(record)
                size += 512 + len(record["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.folder, self.file_bytes = options["path"], int(options.get("filebytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        rows = (row for batch in iterator for start in range(0, batch.num_rows, 64)
                for row in batch.slice(start, 64).to_pylist())
        folder, row = CommittedFolder(self.folder), next(rows, None)
        with folder.attempt() as written:
            while row is not None:
                with folder.new_file(written, ".warc") as stream:
                    while row is not None and stream.tell() < self.file_bytes:
                        stream.write(record_bytes(row))
                        row = next(rows, None)
        return written

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        CommittedFolder(self.folder).commit(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        CommittedFolder(self.folder).discard(messages)


class WarcSource(DataSource):
    """Options: ``path``; ``payloads`` (false: headers only); ``fileBytes`` (size at which files close)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column: ten hexadecimal digits make eight of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write the columns ``page_id``, ``url`` and ``html`` as WARC files to the new folder ``path``.

    The payload is the HTML in UTF-8; null is empty. Of pages with equal payloads of at least
    ``least_bytes``, the one with the smallest ``page_id`` becomes a ``response`` and the others
    revisit it; smaller payloads are all stored. Record ids are ``urn:page:<page_id>``. Rows that
    repeat the smallest id are responses too; a page without an id revisits one with an id, if
    any. A null URL leaves its field out. An empty table gives an archive without records.
    """
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    repeated = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = rows.join(broadcast_if_small(written(repeated, "payloads")), ["payload_digest", "salt"], "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    register(pages.sparkSession)
    (joined.select(name(F.col("page_id")).alias("record_id"),
                   F.when(again, "revisit").otherwise("response").alias("record_type"), "url",
                   F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "payload_digest",
                   F.when(again, name(F.col("first"))).alias("refers_to"), "payload_bytes",
                   F.when(~again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archive holds of each, from the record headers."""
    path = work_dir(spark, "archive")
    archive_pages(read(spark, data_dir, "pages"), path)
    number = lambda column: F.expr(f"try_cast(substring({column}, 10) as long)")
    return spark.read.format("warc").option("payloads", "false").load(path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
