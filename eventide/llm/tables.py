"""Shared steps of the corpus operators: reading, bounded count tables, written stages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` (one file or a folder) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder in the shared work folder, and read back.

    Cuts the lineage: later steps, also after the loss of an executor, start from
    the written rows instead of computing them again.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_table(cells: DataFrame, size: int) -> np.ndarray:
    """Sum ``n`` by ``cell`` (0 to ``size`` - 1) into one array of ``size`` counts.

    Only the bounded table reaches Spark's driver, never rows of the corpus.
    """
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have at most ``rows`` narrow rows;
    a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
