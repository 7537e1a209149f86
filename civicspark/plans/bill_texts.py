"""Jobs over what bills say: their actions, and how their text changes from version to version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.billparts import actions_col, texts_col
from civicspark.operators import bills
from civicspark.operators.ids import assign_ids
from civicspark.plans.raw_table import raw_rows
from civicspark.plans.store import scratch_table


def bill_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per action of every bill version: when it happened, what was done and which committees it names."""
    found = raw_rows(spark, tables_dir).select("raw_id", F.posexplode(actions_col("raw_data")).alias("place", "a"))
    dates = F.transform("a.dates", lambda d: bills.parse_bill_date(d))
    return found.select(
        "raw_id",
        (F.col("place") + 1).alias("position"),
        F.array_min(dates).cast("timestamp_ntz").alias("action_date"),
        F.col("a.text").alias("action_text"),
        F.col("a.committees").alias("committees"),
    )


def text_changes(versions: DataFrame) -> DataFrame:
    """Passages that each version adds to or removes from the version before it.

    ``versions`` has ``doc_id``, ``raw_id``, ``action_date`` and ``passages``. All versions are numbered in order, so that
    neighbours meet by their number and a bill with very many versions is no hot key. They exchange hashes of
    their passages; the texts themselves are shuffled once.
    """
    numbered = scratch_table(
        assign_ids(versions, ["doc_id", "action_date", "raw_id"], 0, "n").withColumn("hashes", F.transform("passages", lambda p: F.xxhash64(p))), "bill-passages"
    )

    def neighbour(name: str, offset: int) -> DataFrame:
        return numbered.select((F.col("n") + offset).alias("n"), *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "raw_id", "hashes")])

    around = numbered.select("n").join(neighbour("last", 1), "n", "left").join(neighbour("next", -1), "n", "left")

    def only_here(name: str, change: str, later: Column, earlier: Column) -> Column:
        gone = F.array_except("hashes", f"{name}_hashes")
        here = F.filter("passages", lambda p: F.array_contains(gone, F.xxhash64(p)))
        rows = F.transform(here, lambda p: F.struct(later.alias("raw_id"), earlier.alias("previous_raw_id"), F.lit(change).alias("change"), p.alias("passage")))
        return F.when((F.col(f"{name}_doc_id") == F.col("doc_id")) & (F.size(gone) > 0), rows).otherwise(F.array().cast(CHANGES))

    added = only_here("last", "added", F.col("raw_id"), F.col("last_raw_id"))
    removed = only_here("next", "removed", F.col("next_raw_id"), F.col("raw_id"))
    return numbered.join(around, "n").select("doc_id", F.explode(F.concat(added, removed)).alias("x")).select("doc_id", "x.*")


CHANGES = "array<struct<raw_id:bigint,previous_raw_id:bigint,change:string,passage:string>>"


def bill_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that each new version of a bill adds to or removes from the version before it."""
    facts = bills.with_bill_facts(raw_rows(spark, tables_dir).select("raw_id", "raw_data"))
    history = bills.document_history(bills.classify_versions(facts))
    return text_changes(history.select("doc_id", "raw_id", "action_date", F.array_distinct(texts_col("data", ["text"])).alias("passages")))
