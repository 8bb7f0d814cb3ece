"""Relational tables over JDBC: append, and upsert through a staging table.

Needs a JDBC driver on the classpath; the connection settings are passed in,
never embedded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventide.sinks.store import latest_per_key


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append every row to ``table`` (a table declared without a key)."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], order: list[str],
                properties: dict[str, str], merge_sql: str) -> None:
    """Insert or update rows of ``table`` by ``keys``; the latest ``order`` wins.

    The latest row per key is written in parallel to a new staging table made
    by this call, then ``merge_sql`` - the database's MERGE / ON DUPLICATE KEY
    statement from ``{staging}`` into ``table`` - runs once, and the staging
    table is dropped. Replaying the same input leaves the same content.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    latest = latest_per_key(df, keys, order).drop(*[c for c in order if c not in keys])
    latest.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_sql.format(staging=staging))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.close()
    finally:
        conn.close()
