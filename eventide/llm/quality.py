"""Select documents that resemble good text, by importance resampling.

Two generative models are counts of hashed n-grams: one of target text (documents
labelled good), one of the raw corpus. A document's weight is its likelihood under
the first divided by that under the second, taken for a passage of fixed length, so that
long documents are not judged more sharply than short ones. Adding Gumbel noise to the log-weight
and keeping the k largest keys draws k documents without replacement, in proportion
to their weights.

The n-grams are three successive bytes, plus one event for a word that repeats its
predecessor; both show shouting, symbol noise, tables and stuttering in any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import count_table, read, written
from eventide.llm.text_arrays import Words, row_batch, small_batches, text_bytes

BUCKETS = 1 << 16
TARGET_ROWS = 20_000  # at most so many labelled documents model the target text
PASSAGE = 100  # weights are those of an average passage of so many n-grams
DOUBT = 12.5  # a log-weight below minus this is clear evidence against a text
PRIOR = 10.0  # occurrences added to both sides of every ratio
CELLS = pa.schema([("cell", pa.int32()), ("n", pa.int64())])


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and where each text's features begin.

    A byte and the two after it make a feature; behind the end of a text stand zeros.
    """
    words, first = Words(texts), text_bytes(texts)[1]
    data = words.data.astype(np.uint32)
    second, third = np.append(data, [0, 0])[1:-1].astype(np.uint32), np.append(data, [0, 0])[2:].astype(np.uint32)
    last = first[1:] - 1
    second[last[last >= 0]] = third[last[last >= 0]] = third[last[last >= 1] - 1] = 0
    grams = (data << 16 | second << 8 | third) * np.uint32(2654435761) >> 16
    # The word that repeats its predecessor marks its first byte with a bucket of its own.
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1])
                           & (words.text_of[1:] == words.text_of[:-1])) + 1
    grams[words.starts[again]] = 1
    return grams.astype(np.int64), first


def log_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log of target over raw probability for every bucket.

    The raw model counts all documents. The target model counts at most
    ``TARGET_ROWS`` documents labelled good and not toxic, chosen by a hash of their id.
    """
    good = (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
            .withColumn("target", F.lit(True)))
    marked = (documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("target")))

    def count(batches):
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in small_batches(batches):
            grams, first = ngrams(batch.column("text"))
            target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), np.diff(first))
            total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
            total[BUCKETS:] += np.bincount(grams[target], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield row_batch(CELLS, cell=at.astype(np.int32), n=total[at])

    raw, target = count_table(marked.mapInArrow(count, "cell int, n long"),
                              2 * BUCKETS).reshape(2, BUCKETS).astype(float)
    if not target.sum():  # nothing to resemble: all documents weigh the same
        return np.zeros(BUCKETS)
    # Against the count expected if the target were like the raw text. The same number is
    # added to both, which draws the ratio of rarely seen n-grams towards one.
    expected = raw * target.sum() / raw.sum()
    return np.log((target + PRIOR) / (expected + PRIOR))


def kth_largest(keys: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a long column, found digit by digit (16 bits each)."""
    if k <= 0:
        return None
    low, rest = -(2**63), k
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(F.col(column), shift)
        inside = (F.col(column) >= low) & (F.col(column) <= low + 2 ** (shift + 16) - 1)
        rows = keys.where(inside).groupBy(digit.alias("digit")).count().toArrow().to_pylist()
        for row in sorted(rows, key=lambda r: -r["digit"]):
            if row["count"] >= rest:
                low = row["digit"] << shift
                break
            rest -= row["count"]
    return low


def select_documents(documents: DataFrame, labels: DataFrame, keep: int | None = None,
                     seed: int = 17) -> DataFrame:
    """``documents`` with ``log_weight``, ``sample_key`` and ``selected`` (replacing columns
    of those names).

    ``keep`` is the sample size k; by default the number of documents that the models do
    not clearly speak against (log-weight of -``DOUBT`` or more). Rows that tie with the
    k-th key are all selected, so repeated rows share one fate. A text without n-grams has
    weight 1 (log 0). Without good labels all weigh the same.
    """
    ratios = log_ratios(documents, labels).astype(np.float32)

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for batch in small_batches([pa.RecordBatch.from_arrays([texts], ["text"])]):
            grams, first = ngrams(batch.column("text"))
            sizes = np.diff(first)
            sums = np.zeros(len(sizes))
            if len(grams):  # each text on its own, so that its weight has nothing of its neighbours
                sums[sizes > 0] = np.add.reduceat(ratios[grams].astype(np.float64), first[:-1][sizes > 0])
            parts.append(PASSAGE * sums / np.maximum(sizes, 1))
        return pa.array(np.concatenate(parts))

    uniform = (F.abs(F.xxhash64("doc_id", F.lit(seed)) % (1 << 52)) + 0.5) / float(1 << 52)
    weighed = (documents.withColumn("log_weight", log_weight("text"))
               .withColumn("sample_key", F.round(F.col("log_weight") - F.log(-F.log(uniform)), 6)))
    fixed = F.round(F.col("sample_key") * 1e6).cast("long")
    keys = written(weighed.select("log_weight", fixed.alias("fixed")), "importance")
    if keep is None:
        keep = keys.where(F.col("log_weight") >= -DOUBT).count()
    limit = kth_largest(keys, "fixed", min(keep, keys.count()))
    return weighed.withColumn("selected", F.lit(False) if limit is None else fixed >= limit)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight and selection of every document."""
    chosen = select_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return chosen.select("doc_id", "log_weight", "sample_key", "selected")
