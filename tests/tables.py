"""Write small invented tables with the fixed schemas to a fresh folder."""

import tempfile

from eventide.sources.tables import SCHEMAS


def write_tables(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="eventide-rows-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder
