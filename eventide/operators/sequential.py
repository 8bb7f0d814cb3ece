"""The highest values of a key so far, in order of arrival, found on bounded chunks of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventide.operators.scan import CHUNK, chunk_of, chunk_width
from eventide.operators.windows import top_n


def _keep_highest(df: DataFrame, value: str, places: list[str], order: WindowSpec) -> DataFrame:
    """Add the highest values up to each row as the columns ``places``, highest first.

    A value enters at the first place. Every place keeps the higher of what it holds and what
    enters, and passes the lower one on to the next, so it holds the maximum of all that
    entered it: a running maximum per place, all over the same sorted rows.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    entering = F.col(value)
    for place in places:
        df = df.withColumn("_enters", entering).withColumn("_held", F.max("_enters").over(earlier))
        df = df.withColumn(place, F.greatest("_held", "_enters"))
        entering = F.when(F.col("_held").isNotNull() & F.col("_enters").isNotNull(), F.least("_held", "_enters"))
    return df.drop("_enters", "_held")


def running_top_k(df: DataFrame, keys: list[str], value: str, k: int,
                  seq: str = "seq", width: int | None = None,
                  prefix: str = "top_") -> DataFrame:
    """After every row, the ``k`` largest values of its key so far (seq order).

    Equal values are counted separately; missing places are null. The key is
    cut into seq chunks. The ``k`` largest values of all earlier chunks, found
    from the ``k`` largest of each, enter a chunk as extra rows before its first
    one. Only rows with a key and a seq belong to a history that spans chunks:
    those without a key start anew in every chunk, and those without a seq form
    a chunk of their own.
    """
    if width is None:
        width = chunk_width(df, seq)
    places = [f"{prefix}{i + 1}" for i in range(k)]
    staged = df.withColumn(CHUNK, chunk_of(F.col(seq), width))

    best = top_n(staged.dropna(subset=[*keys, CHUNK]).select(*keys, CHUNK, value),
                 [*keys, CHUNK], [F.col(value).desc()], k, "_rank")
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK, "_rank")
    carry = (_keep_highest(best, value, places, by_chunk)
             .withColumn("_carry", F.lag(F.array(*places)).over(by_chunk)).where("_rank = 1")
             .select(*keys, CHUNK, F.explode("_carry").alias(value)))

    # Carried values have a chunk but no seq, which sorts them before the rows of their chunk.
    both = staged.unionByName(carry.where(F.col(value).isNotNull()), allowMissingColumns=True)
    within = Window.partitionBy(*keys, CHUNK).orderBy(F.col(seq).asc_nulls_first())
    others = [c for c in df.columns if c not in keys]
    return (_keep_highest(both, value, places, within)
            .where(F.col(seq).isNotNull() | F.col(CHUNK).isNull()).select(*keys, *others, *places))
