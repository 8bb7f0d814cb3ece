"""Payloads for external systems, built as DataFrame columns.

The payload (a JSON message, a bulk-index line pair, a hash write) is built
with JVM expressions; delivering it is a ``foreachPartition`` with a
caller-supplied ``send(batch_of_strings)`` so that connections are opened once
per task and writes are batched, never one request per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep null members as JSON null instead of dropping them.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(*cols: str) -> Column:
    """Compact JSON object of ``cols`` in the given order, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def json_messages(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """One unkeyed message per row: ``keep`` columns plus ``value`` (JSON text)."""
    return df.select(*keep, json_value(*cols).alias("value"))


def bulk_index_lines(df: DataFrame, index: str, doc_cols: list[str],
                     id_col: str | None = None) -> DataFrame:
    """Bulk-API action and source lines (``action``, ``source``) per document.

    With ``id_col`` the action overwrites the document of that id; without, a
    new document is created.
    """
    meta = F.struct(F.lit(index).alias("_index"), *(
        [F.col(id_col).cast("string").alias("_id")] if id_col else []))
    action = F.to_json(F.struct(meta.alias("index")))
    return df.select(action.alias("action"), json_value(*doc_cols).alias("source"))


def hash_writes(df: DataFrame, name: str, field: str, value: str) -> DataFrame:
    """``HSET name field value`` commands as rows, values as decimal text."""
    return df.select(F.lit(name).alias("hash"), F.col(field).cast("string").alias("field"),
                     F.col(value).cast("string").alias("value"))


def deliver(df: DataFrame, send: Callable[[list], None], batch_size: int = 500) -> None:
    """Send every row of ``df`` through ``send`` in batches, once per partition."""

    def per_partition(rows: Iterable) -> None:
        batch = []
        for row in rows:
            batch.append(tuple(row))
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    df.foreachPartition(per_partition)


def write_console(df: DataFrame, label: str | None = None, rows: int = 20):
    """Print rows for a person to read: ``show`` for a batch, the console sink
    (returned unstarted) for a stream; ``label`` names the output."""
    if df.isStreaming:
        writer = df.writeStream.format("console").option("truncate", "false")
        return writer.queryName(label) if label else writer
    if label:
        print(label)
    df.show(rows, truncate=False)
    return None
