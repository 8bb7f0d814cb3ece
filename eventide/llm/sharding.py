"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The
shards take turns, each claiming its most preferred free slot, until the table is full:
all hold equally many slots, give or take one, and few slots change hands when a shard
comes or goes. The table's size is a parameter, so it is broadcast; placing a row is one
look-up. Placement uses Spark SQL functions only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.session import work_dir

SLOTS = 65_537  # prime, so every step visits all slots


def claimed_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot."""
    if not shards or len(shards) > slots:
        raise ValueError(f"expected 1 to {slots} shards, got {len(shards)}")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, got {slots}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def place_rows(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with a column ``shard`` (replacing one of that name).

    Equal keys share a shard; rows with a null key are spread by all their columns, so
    they do not pile up. An empty table stays empty.
    """
    numbers = F.split(F.lit(",".join(map(str, claimed_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = (rows.sparkSession.range(1).select(F.posexplode(numbers).alias("slot", "number"))
             .select("slot", F.element_at(names, F.col("number").cast("int") + 1).alias("shard")))
    rows = rows.drop("shard")
    plain = [c for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*plain)).otherwise(F.xxhash64(key))
    return (rows.withColumn("slot_of_row", F.pmod(hashed, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), F.col("slot_of_row") == F.col("slot")).drop("slot", "slot_of_row"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows with one folder per shard, without moving rows between tasks."""
    placed.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write whole documents to 256 shards; what each written shard holds."""
    names = [f"shard-{i:03d}" for i in range(256)]
    placed = place_rows(read(spark, data_dir, "documents"), "doc_id", names)
    path = f"{work_dir(spark, 'shards')}/documents"
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", "source", "n_chars", "shard")
