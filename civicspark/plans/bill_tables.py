"""Jobs that build and profile the bill tables from the raw table.

Each job takes ``(spark, tables_dir)``: it reads the input tables from ``tables_dir``, writes the
table it builds under the store (see :mod:`civicspark.session`) and returns the stored rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.docwalk import find_keys_col, path_profile_col
from civicspark.operators import bills
from civicspark.plans.raw_table import raw_rows
from civicspark.plans.store import scratch_table, write_and_read
from civicspark.plans.table_log import Stored, TableLog
from civicspark.session import store_path

DEEP_KEYS = ["congress", "legis-num", "legis-type", "action", "attestation-group"]


class BillViews:
    """The bill tables derived from one search of the raw table, computed lazily.

    The searched facts are written once to scratch storage, so a job that needs several bill tables
    parses each document only once and leaves nothing in Spark's cache. ``raw`` gives other bills
    (``raw_id``, ``raw_data``) than those of the raw table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, raw: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        raw = raw if raw is not None else raw_rows(spark, tables_dir).select("raw_id", "raw_data")
        facts = bills.with_bill_facts(raw).withColumn("raw_data", F.lit(None).cast("string"))
        self.facts = scratch_table(facts, "bill-facts")

    @cached_property
    def versions(self) -> DataFrame:
        return bills.classify_versions(self.facts)

    @cached_property
    def history(self) -> DataFrame:
        return bills.document_history(self.versions)

    @cached_property
    def rejects(self) -> DataFrame:
        return bills.bill_rejects(self.versions)

    @cached_property
    def documents(self) -> DataFrame:
        return bills.documents(self.history)

    @cached_property
    def endorsements(self) -> DataFrame:
        return bills.endorsements(self.facts)

    @cached_property
    def endorser_versions(self) -> DataFrame:
        return bills.endorser_versions(self.facts)

    @cached_property
    def mentions(self) -> DataFrame:
        return bills.committee_mentions(self.facts)

    @cached_property
    def committees(self) -> DataFrame:
        return bills.committees(self.mentions)


def bill_log(spark: SparkSession, tables_dir: str) -> TableLog:
    """The store of the four bill tables, their rejects and what merges need to know."""
    return TableLog(spark, store_path(spark, tables_dir, "bills"))


def publish_table(spark: SparkSession, tables_dir: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Replace one bill table and return its stored rows.

    Later merges can't tell which raw rows it was built from, so they have to start with a full rebuild.
    """
    log = bill_log(spark, tables_dir)
    stored = log.write(df, name, partition_by)
    log.publish(replaced={name: stored}, dropped=("processed",))
    return log.open(stored)


def store_versions(log: TableLog, raw: DataFrame) -> tuple[DataFrame, dict[str, Stored]]:
    """Search and classify raw rows, and write each document once, together with what was found in it.

    Returns the facts of all rows, and the history, rejects and ids of processed rows as parts of what was written.
    """
    versions = bills.classify_versions(bills.with_bill_facts(raw.select("raw_id", "raw_data")), keep_facts=True)
    versions = versions.withColumnRenamed("raw_data", "data").withColumn("accepted", F.col("reason").isNull())
    written = log.write(versions, "versions", ["accepted"])
    tables = {
        "document_history": written.part(["raw_id", "doc_id", "doc_type", "data", "action_date"], "accepted"),
        "rejects": written.part(["raw_id", "reason"], "not accepted"),
        "processed": written.part(["raw_id"]),
    }
    return log.open(written).drop("data"), tables


def build_document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document_history table: one row per accepted bill version; rejects stored beside it."""
    log = bill_log(spark, tables_dir)
    _, tables = store_versions(log, raw_rows(spark, tables_dir))
    log.publish(replaced={name: tables[name] for name in ("document_history", "rejects")}, dropped=("processed",))
    return log.open(tables["document_history"])


def bill_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versions that cannot enter the document tables, with the first rule they break."""
    return BillViews(spark, tables_dir).rejects


def build_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table: one row per bill with its earliest action date."""
    views = BillViews(spark, tables_dir)
    return publish_table(spark, tables_dir, "document", views.documents)


def build_endorsements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endorsement table, stored partitioned by id_type."""
    views = BillViews(spark, tables_dir)
    return publish_table(spark, tables_dir, "endorsement", views.endorsements, ["id_type"])


def committee_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committee-name mention with its id and cleaned name."""
    return BillViews(spark, tables_dir).mentions


def build_committees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committee table: the most mentioned name of each committee id."""
    views = BillViews(spark, tables_dir)
    return publish_table(spark, tables_dir, "committee", views.committees)


def committee_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention counts of every spelling of every committee name."""
    return bills.committee_name_variants(BillViews(spark, tables_dir).mentions)


def committee_name_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling that reaches its committee's largest mention count."""
    return bills.committee_name_ties(bills.committee_name_variants(BillViews(spark, tables_dir).mentions))


def endorser_id_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sponsor and cosponsor id by shape, showing which ones the endorsement table drops."""
    facts = BillViews(spark, tables_dir).facts
    return (
        bills.person_mentions(facts)
        .where(F.col("id").isNotNull())
        .groupBy("id", "role")
        .agg(
            F.coalesce(F.first("id_type"), F.lit("none")).alias("shape"),
            F.countDistinct("raw_id").alias("versions"),
        )
    )


def deep_key_values(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Every value stored under the given keys at any depth of every raw document."""
    raw = raw_rows(spark, tables_dir).select("raw_id", "raw_data")
    found = raw.select("raw_id", F.explode(find_keys_col("raw_data", keys or DEEP_KEYS)).alias("m"))
    return found.select(
        "raw_id", F.col("m.key").alias("key"), F.col("m.depth").alias("depth"), F.col("m.value").alias("value")
    )


def json_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key path of the raw documents with how often it occurs and as which kind of value.

    Each document is profiled on its own first (one row per path and document), so the shuffle
    carries per-document counts, and the per-path sums are partially aggregated.
    """
    raw = raw_rows(spark, tables_dir).select("raw_data")
    per_doc = raw.select(F.explode(path_profile_col("raw_data")).alias("p")).select("p.*")
    return per_doc.groupBy("path").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("objects").alias("objects"),
        F.sum("lists").alias("lists"),
        F.sum("strings").alias("strings"),
        F.sum("nulls").alias("nulls"),
    )


def duplicate_raw_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill files loaded more than once with identical content.

    Groups on the file name and the SHA-256 of raw_data, so the shuffle carries a fixed-size key
    instead of whole documents.
    """
    raw = raw_rows(spark, tables_dir)
    keyed = raw.select(
        "raw_id",
        "raw_file",
        F.sha2("raw_data", 256).alias("h"),
    )
    return (
        keyed.groupBy("raw_file", "h")
        .agg(
            F.min("raw_id").alias("first_raw_id"),
            F.max("raw_id").alias("last_raw_id"),
            F.count(F.lit(1)).alias("loads"),
        )
        .where(F.col("loads") > 1)
        .select("raw_file", "first_raw_id", "last_raw_id", "loads")
    )


def dedupe_raw_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table without repeated loads of the same file content, keeping the first load.

    The group key is (raw_file, SHA-256 of raw_data); only ids travel through the
    shuffle, and the kept rows are then selected from the raw table by a semi-join on raw_id.
    """
    raw = raw_rows(spark, tables_dir)
    keep = (
        raw.select(
            "raw_id",
            "raw_file",
            F.sha2("raw_data", 256).alias("h"),
        )
        .groupBy("raw_file", "h")
        .agg(F.min("raw_id").alias("raw_id"))
        .select("raw_id")
    )
    out = raw.join(keep, "raw_id", "left_semi").select("raw_id", "raw_data", "raw_file", "raw_date")
    return write_and_read(out, store_path(spark, tables_dir, "raw_deduplicated"))
