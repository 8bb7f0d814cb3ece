"""Find benchmark passages in documents, by a prefix-filtered set join.

Each benchmark item is cut into windows of words. A document can only contain a window
if it contains the window's rarest word, so that word alone - the necessary prefix at a
containment of one - is joined with the documents' words. The word's place gives the
place of the whole window, which must fit into the document (positional and length
bounds); the words there are then compared exactly. Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, read, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters (lower-cased), digits and all non-ASCII characters."""
    cut = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(F.coalesce(cut, F.array().cast("array<string>")), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id, phrase, n``: each item's windows of ``size`` words, or all its words if fewer."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), size).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n")).distinct())


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``documents``.

    ``n_hit`` counts words inside any occurrence of a window, ``item_ids`` are the items
    with an occurring window, as sorted strings. Null and empty texts have no words.
    Repeated rows are judged one by one; items with a null id count as hits without a name.
    """
    texts = written(documents.select("doc_id", words_of(F.col("text")).alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").alias("n_words"),
        F.array_join("words", " ").alias("words")), "words")
    windows = written(benchmark_windows(benchmark, size), "windows")
    tokens = texts.select("row", "n_words", F.posexplode(F.split("words", " ")).alias("at", "word"))

    parts = windows.select("phrase", "n").distinct().select(
        "phrase", "n", F.posexplode(F.split("phrase", " ")).alias("offset", "word"))
    counts = tokens.join(broadcast_if_small(parts.select("word").distinct()), "word", "left_semi").groupBy("word").count()
    rarest = written(parts.join(counts, "word")  # a window with a word that no document has is no hit
              .groupBy("phrase", "n").agg(F.min(F.struct("count", "word", "offset")).alias("rare"),
                                          F.count(F.lit(1)).alias("met")).where("met = n")
              .select("phrase", "n", "rare.word", "rare.offset"), "prefixes")
    places = (tokens.join(broadcast_if_small(rarest), "word")
              .select("row", "phrase", "n", (F.col("at") - F.col("offset")).alias("start"), "n_words")
              .where("start >= 0 and start + n <= n_words")
              .groupBy("row").agg(F.collect_list(F.struct("start", "n", "phrase")).alias("places")))
    there = F.filter("places", lambda p: F.array_join(F.slice("split", p["start"] + 1, p["n"]), " ") == p["phrase"])
    hits = written(texts.select("row", "words").join(places, "row")
                   .withColumn("split", F.split("words", " "))
                   .select("row", F.explode(there).alias("hit")).select("row", "hit.*"), "hits")
    covered = (hits.select("row", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at"))
               .distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (hits.select("row", "phrase").distinct().join(windows, "phrase")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (texts.select("row", "doc_id", "n_words").join(covered, "row", "left").join(items, "row", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark, with a digest of the items found."""
    found = find_benchmark_text(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
