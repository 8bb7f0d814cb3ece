"""User functions registered by name and called from SQL.

Each has a built-in twin (``char_length``, ``explode(split(...))``, ``avg``)
that plans stay inside code generation; the registered forms exist for users
who extend the SQL surface with their own functions. Those in Python are
vectorised (Arrow batches) rather than row-at-a-time. Spark can call a table
function in Python only once per row, so ``split_parts`` is written in SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.IntegerType())
def text_length(text: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string (null stays null)."""
    return text.str.len().astype("Int32")


@pandas_udf(T.DoubleType())
def weighted_mean(total: pd.Series, count: pd.Series) -> float:
    """Mean from partial (sum, count) pairs; null when the count is 0.

    Takes partial states rather than raw values so that SQL can pre-aggregate
    with built-ins and the Python aggregate only ever sees a few rows per group.
    """
    n = count.sum()
    return float(total.sum()) / float(n) if n else None


# Pieces of a text cut at '_' with their lengths. Empty pieces at the end are dropped, others
# kept; a text without '_' is one piece. The pieces are made within ``explode``: put into a
# WHERE of the function, the same condition would make Spark join the pieces to the calling table.
SPLIT_PARTS = """
CREATE OR REPLACE TEMPORARY FUNCTION split_parts(text STRING) RETURNS TABLE(word STRING, length INT)
RETURN SELECT word, char_length(word)
       FROM explode(split(if(text = '', text, nullif(trim(TRAILING '_' FROM text), '')), '_')) AS pieces(word)
"""


def register_all(spark: SparkSession) -> None:
    spark.udf.register("text_length", text_length)
    spark.udf.register("weighted_mean", weighted_mean)
    spark.sql(SPLIT_PARTS)
