"""Remove passages that an earlier document already holds.

Counting every window of a corpus exactly would shuffle all of it. Instead each window
is first estimated by a count-min sketch: the sketches of all tasks are added, and an
estimate is never below the true count. Only windows estimated to occur twice are then
grouped exactly, so none is lost and false alarms cost time, not correctness.

The sketch counts one rare run of words per stretch of windows (the run with the least
hash in each window) instead of every window. Equal windows share that run, so its
count still bounds theirs from above, at a twentieth of the sketch's load. These runs are
counted first, and the sketch gets so many cells that few of them share one at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read
from eventide.llm.text_arrays import Words, mix, row_batch, small_batches

LEAST_BITS = 24  # least width of each of the two sketch rows: 2 MB of bits in a task
CELLS_PER_RUN = 4
CELLS = pa.schema([("cell", pa.int64()), ("n", pa.int32())])
WINDOWS = pa.schema([("window", pa.int64()), ("doc_id", pa.int64()), ("text_id", pa.int32()), ("at", pa.int32())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def anchors(words: Words, window: int, run: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every window, and the least hash of a short run within it."""
    run = min(run, window)
    at, hashes = words.runs(window)
    least = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    run_at, run_hashes = words.runs(run)
    least[run_at] = run_hashes
    reach, span = 1, window - run + 1
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return at, hashes, least[at]


def rare_runs(texts: pa.Array, window: int) -> np.ndarray:
    """The least hash of each stretch of windows that share it."""
    words = Words(texts)
    at, _, least = anchors(words, window)
    text = words.text_of[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return least[new]


def sketch_bits(documents: DataFrame, window: int) -> int:
    """Bits of a cell's number, so that each row has ``CELLS_PER_RUN`` cells or more for every run."""

    def count(batches):
        n = sum(len(rare_runs(batch.column("text"), window)) for batch in small_batches(batches))
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    runs = documents.select("text").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    return max(LEAST_BITS, (CELLS_PER_RUN * runs - 1).bit_length())


def sketch_cells(values: np.ndarray, bits: int) -> np.ndarray:
    """The two cells of each value, one per sketch row."""
    width = np.uint64((1 << bits) - 1)
    return np.concatenate([values & width, (mix(values) & width) + np.uint64(1 << bits)]).astype(np.int64)


def repeated_cells(documents: DataFrame, window: int, width: int) -> np.ndarray:
    """Bits of the sketch cells that count two or more."""

    def sketch(batches):
        for batch in small_batches(batches, max_bytes=16 << 20):
            found = [sketch_cells(rare_runs(part.column("text"), window), width) for part in small_batches([batch])]
            cells, n = np.unique(np.concatenate(found), return_counts=True)
            yield row_batch(CELLS, cell=cells, n=np.minimum(n, 2).astype(np.int32))

    bits = (documents.select("text").mapInArrow(sketch, "cell long, n int")
            .groupBy("cell").agg(F.sum("n").alias("n")).where("n >= 2")
            .groupBy(F.shiftright("cell", 15).alias("block"))
            .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(32767)).alias("bits")).toArrow())
    table = np.zeros((2 << width) // 8, np.uint8)
    for block, part in zip(bits.column("block").to_pylist(), bits.column("bits").to_pylist()):
        table[block * 4096:(block + 1) * 4096] = np.frombuffer(part, np.uint8)
    return table


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row; ``kept`` joins words by a space.

    A word goes if a window of ``window`` words around it also starts in a document with
    a smaller ``doc_id``. Windows are judged on the input, not on what is left. A null
    text has no words. Rows with a null ``doc_id`` keep all words; repeated rows lose the
    same words.
    """
    width = sketch_bits(documents, window)
    shared = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents, window, width))
    documents = documents.select("doc_id", "text", F.hash("text").alias("text_id"))

    def suspects(batches):
        repeated = shared.value
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            at, hashes, least = anchors(words, window)
            cells = sketch_cells(least, width)
            hit = (repeated[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1
            both = np.flatnonzero(hit[:len(at)] & hit[len(at):])
            text = words.text_of[at[both]]
            take = pa.array(text)
            yield row_batch(WINDOWS, window=hashes[both].view(np.int64), doc_id=batch.column("doc_id").cast(pa.int64()).take(take),
                            text_id=batch.column("text_id").take(take), at=(at[both] - words.first[text]).astype(np.int32))

    windows = documents.mapInArrow(suspects, "window long, doc_id long, text_id int, at int")
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                .where("earliest < latest").select("window", "earliest"))
    later = (windows.join(earliest, "window").where("doc_id > earliest")
             .groupBy("doc_id", "text_id").agg(F.collect_list("at").alias("covered")))

    def cut(batches):
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            covered = batch.column("covered")
            text = np.repeat(np.arange(batch.num_rows), covered.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            starts = words.first[text] + covered.flatten().to_numpy(zero_copy_only=False)
            change = np.bincount(starts, minlength=len(words) + 1)[:len(words) + 1]
            change = change - np.bincount(np.minimum(starts + window, len(words)), minlength=len(words) + 1)
            gone = np.cumsum(change)[:len(words)] > 0
            raw, kept = words.data.tobytes(), []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                stay = a + np.flatnonzero(~gone[a:b])
                kept.append(b" ".join([raw[x:y] for x, y in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]).decode())
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            yield row_batch(KEPT, doc_id=batch.column("doc_id").cast(pa.int64()), n_words=words.counts,
                            n_removed=np.diff(removed), kept=kept)

    return (documents.join(later, ["doc_id", "text_id"], "left").select("doc_id", "text", "covered")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what each document keeps after passage removal."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
