"""Raw web server log lines to typed requests, with a quarantine for bad lines.

Layout: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``, fields separated
by single spaces. A line is valid when cutting it at every single space gives
at least 7 pieces (empty pieces kept) and piece 4 is a real date-time written
exactly ``dd/MM/yyyy:HH:mm:ss``. Everything is JVM expressions, so parsing is
one map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The log writes UTC times; an explicit offset is appended before parsing so
# the result does not depend on the session time zone.
TIME_PATTERN = "dd/MM/yyyy:HH:mm:ssZ"
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _with_parse(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), " ", -1)
    stamp = F.get(parts, 3)
    parsed_ts = F.when(stamp.rlike(TIME_SHAPE),
                       F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit(TIME_PATTERN)))
    return (lines
            .withColumn("_parts", parts)
            .withColumn("_ts", parsed_ts)
            .withColumn("_valid", (F.size("_parts") >= 7) & F.col("_ts").isNotNull()))


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(seq, line)`` rows into (requests, quarantine).

    requests: seq, ip, user_id, ts, method, url - fields taken verbatim.
    quarantine: seq, line of every line that does not parse.
    """
    staged = _with_parse(lines)
    requests = (staged.where(F.col("_valid"))
                .select("seq",
                        F.get("_parts", 0).alias("ip"),
                        F.get("_parts", 1).alias("user_id"),
                        F.col("_ts").alias("ts"),
                        F.get("_parts", 5).alias("method"),
                        F.get("_parts", 6).alias("url")))
    quarantine = staged.where(~F.coalesce(F.col("_valid"), F.lit(False))).select("seq", "line")
    return requests, quarantine
