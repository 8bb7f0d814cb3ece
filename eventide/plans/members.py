"""Join of the two member feeds.

Inputs ``members`` (``id, name, arrival_ts``) and ``member_classes``
(``id, class_id, arrival_ts``); ids repeat on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import read_table


def member_class_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (member row, class row) pair with equal id: id, name, class_id.

    A shuffled equi-join; adaptive execution splits a skewed id's partition.
    """
    a = read_table(spark, data_dir, "members").select("id", "name")
    b = read_table(spark, data_dir, "member_classes").select("id", "class_id")
    return a.join(b, "id").select("id", "name", "class_id")
