"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that its predecessor kept;
its result is written as Parquet and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import find_benchmark_text
from eventide.llm.jaccard_join import link_near_copies
from eventide.llm.packing import pack_documents
from eventide.llm.personal_data import find_personal_data, redacted
from eventide.llm.quality import select_documents
from eventide.llm.tables import read, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble good text too little."""
    return select_documents(docs, read(spark, data_dir, "labels")).where("selected").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows of one document become one. Documents without an id are kept as they are.
    """
    named = docs.where("doc_id is not null")
    first = link_near_copies(named).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*COLUMNS).union(docs.where("doc_id is null").select(*COLUMNS))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten or more successive words of a benchmark item."""
    hit = find_benchmark_text(docs, read(spark, data_dir, "benchmark")).where("n_hit > 0")
    return docs.join(hit.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def blank_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    found = find_personal_data(docs, *COLUMNS)
    text = redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into 2048-token sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
