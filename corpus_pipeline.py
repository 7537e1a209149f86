"""Turns the documents table into a training corpus, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.decontaminate import drop_leaks
from civicspark.llm.exact_dedup import drop_exact_copies
from civicspark.llm.mixing import draw
from civicspark.llm.simhash import drop_near_copies
from civicspark.llm.toxicity import drop_toxic, severity_labels
from civicspark.plans.store import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents more likely harmless than toxic, by a model learned from the labelled ones."""
    return drop_toxic(docs, severity_labels(spark, tables_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of close fingerprints."""
    return drop_near_copies(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any test item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn for the target mix; the last column, ``draws``, says how often each is to be used."""
    drawn = draw(docs)
    draws = drawn.columns[-1]
    return drawn.where(F.col(draws) > 0).select(*docs.columns, draws)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus made from the documents table; each stage is stored before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
