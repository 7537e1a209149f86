"""Full-text search over bills: an index of words, and answers ranked by BM25.

The index holds one row per word and bill, sorted by word and split by word and bill, so that a search reads only
the files and row groups of its words, and a word that nearly every bill has is spread over many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicspark.functions.billparts import texts_col
from civicspark.operators import bills
from civicspark.plans.raw_table import raw_rows
from civicspark.plans.store import scratch_table
from civicspark.plans.table_log import TableLog
from civicspark.session import store_path

SEARCHED_KEYS = ["official-title", "header", "text"]
PHRASES = ["rural library", "lunar orchard relief", "Harbor safety"]
# BM25: how soon further occurrences of a word stop counting, and how much long bills are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words_of(text: Column) -> Column:
    """The words of a text: unbroken runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))


def searched_texts(raw: DataFrame) -> DataFrame:
    """``doc_id`` and ``texts`` of every bill, from its latest version (largest raw_id of the latest date).

    Each document is parsed once per search, and only the texts of the versions chosen are shuffled.
    """
    history = bills.document_history(bills.classify_versions(bills.with_bill_facts(raw.select("raw_id", "raw_data"))))
    versions = scratch_table(history.select("doc_id", "raw_id", "action_date", texts_col("data", SEARCHED_KEYS).alias("texts")), "bill-texts")
    latest = versions.groupBy("doc_id").agg(F.max(F.struct("action_date", "raw_id")).alias("v")).select("v.raw_id")
    return versions.join(latest, "raw_id", "left_semi").select("doc_id", "texts")


def write_index(log: TableLog, texts: DataFrame) -> None:
    """Store the index of ``texts`` (``doc_id``, ``texts``) in place of the one before.

    ``posting`` has each word of each bill with its count and the bill's length in words; ``size`` the number of bills and of
    all their words.
    """
    words = scratch_table(texts.select("doc_id", words_of(F.array_join("texts", "\n")).alias("words")), "bill-words").withColumn("length", F.size("words"))
    counts = words.select("doc_id", "length", F.explode("words").alias("word")).groupBy("word", "doc_id", "length").agg(F.count(F.lit(1)).alias("count"))
    postings = log.write(counts.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id"), "posting")
    size = log.write(words.agg(F.count(F.lit(1)).alias("bills"), F.sum("length").alias("words")), "size")
    log.publish(replaced={"posting": postings, "size": size})


def search(log: TableLog, phrases: list[str], top: int = 20) -> DataFrame:
    """The ``top`` most relevant bills for each phrase, from the stored index; equal scores go by ``doc_id``.

    Case, order and repeats of a phrase's words don't matter. A phrase without a word that any bill has gives no row.
    """
    spark, postings, size = log.spark, log.read("posting"), log.read("size").first()
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
    # Literal words reach the scan as a filter; there are no more of them than the caller's phrases have.
    found = postings.where(F.col("word").isin([r.word for r in asked.select("word").distinct().collect()]))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    f, n = F.col("count"), F.col("n")
    relative = F.col("length") / (size.words / size.bills) if size.words else F.lit(1.0)
    rarity = F.log(1 + (size.bills - n + 0.5) / (n + 0.5))
    weight = rarity * (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    scored = found.join(asked.join(spread, "word"), "word").groupBy("phrase", "doc_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("phrase", "rank", "doc_id", "score")


def search_bills(spark: SparkSession, tables_dir: str, phrases: list[str] | None = None, top: int = 20) -> DataFrame:
    """Write a full-text index of the bills and find the most relevant bills for each phrase."""
    log = TableLog(spark, store_path(spark, tables_dir, "search"))
    write_index(log, searched_texts(raw_rows(spark, tables_dir)))
    return search(log, PHRASES if phrases is None else phrases, top)
