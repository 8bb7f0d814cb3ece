"""Event analytics on Spark.

Composable DataFrame operators for time, session and count windows, running
aggregates, top-N rankings, interval joins, late-data handling and
event-sequence detection, plus ready-made jobs built from them (page views,
unique visitors, hot items and URLs, click fraud, failed logins, order
timeouts, payment reconciliation, sensor alerts).

Layout:

* ``sources``   - table readers with fixed schemas, log and message parsers.
* ``sinks``     - file-backed document index, key-value hash and keyed tables.
* ``functions`` - column expressions (word cutting, epoch handling, hashes)
  and registered user functions.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the jobs, one function ``(spark, data_dir) -> DataFrame`` each.
* ``streaming`` - Structured Streaming forms of the jobs that run continuously.
"""

from eventide.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
