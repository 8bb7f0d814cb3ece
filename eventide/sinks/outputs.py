"""Write a job's main and side outputs apart from each other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import work_dir


def write_outputs(purpose: str, **outputs: DataFrame) -> dict[str, DataFrame]:
    """Write each output to its own new folder; returns them read back, by name."""
    back = {}
    for name, df in outputs.items():
        path = work_dir(df.sparkSession, f"{purpose}-{name}")
        df.write.mode("overwrite").parquet(path)
        back[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return back


def write_routed(purpose: str, df: DataFrame, route: str) -> DataFrame:
    """Write ``df`` in one pass, each value of the column ``route`` to a folder of its own.

    Returns all rows read back. An output is read alone by a filter on ``route``,
    which opens only its folder.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").partitionBy(route).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
