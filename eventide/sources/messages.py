"""Comma-separated topic messages to typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Take the text between commas as is: no trimming and no quotes;
# an empty field is null, a malformed message stops the job.
CSV_MESSAGE_OPTIONS = {
    "mode": "FAILFAST",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_message_struct(value: Column, schema: T.StructType) -> Column:
    return F.from_csv(value, schema.simpleString(), CSV_MESSAGE_OPTIONS)


def parse_csv_messages(messages: DataFrame, schema: T.StructType,
                       value_col: str = "value") -> DataFrame:
    """Parse each message's text into the columns of ``schema``."""
    return messages.select(csv_message_struct(F.col(value_col), schema).alias("r")).select("r.*")
