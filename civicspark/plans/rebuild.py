"""Validated replacement and incremental merging of the four stored bill tables.

The tables lie in the store that the single ``build_*`` jobs use too. A full rebuild replaces all of them. A merge
appends the history, endorsements and rejects of new raw rows, and replaces the two tables with one row per bill and
per committee. Either is one entry of the store's log, added only after all checks have passed.

Beside the tables the store keeps the ids of raw rows already merged, and how often each committee name was
mentioned, so that a merge can decide names again without reading old bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills
from civicspark.operators.quality import enum_violations
from civicspark.plans.bill_tables import bill_log, store_versions
from civicspark.plans.ingest import load_archives, load_files
from civicspark.plans.raw_table import open_raw, raw_rows
from civicspark.plans.store import write_table
from civicspark.plans.table_log import Stored, TableLog
from civicspark.schemas import ENUMS
from civicspark.session import store_path
from civicspark.sources.tables import read_table

TABLES = ["document", "document_history", "endorsement", "committee"]


class ValidationError(RuntimeError):
    """The built tables break a key, reference or enum rule; nothing was replaced."""


def validate(spark: SparkSession, tables: dict[str, DataFrame], raw_ids: DataFrame) -> list[str]:
    """Names of the rules the tables break (empty when all pass)."""
    doc, hist, endo, com = (tables[t] for t in ("document", "document_history", "endorsement", "committee"))
    problems = []
    d = doc.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("doc_id").alias("k"), F.count("doc_id").alias("nn")).first()
    if d["nn"] != d["n"] or d["k"] != d["n"]:
        problems.append("document.doc_id not null and unique")
    h = hist.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("raw_id").alias("k")).first()
    if h["k"] != h["n"]:
        problems.append("document_history.raw_id unique")
    if hist.select("doc_id").join(doc.select("doc_id"), "doc_id", "left_anti").limit(1).count():
        problems.append("document_history.doc_id present in document")
    c = com.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("committee_id").alias("k"), F.count("name").alias("nn")
    ).first()
    if c["k"] != c["n"] or c["nn"] != c["n"]:
        problems.append("committee.committee_id unique and name not null")
    if endo.select("raw_id").distinct().join(raw_ids, "raw_id", "left_anti").limit(1).count():
        problems.append("endorsement.raw_id present in raw")
    bad_enums = enum_violations(endo, "endorsement", "sponsor", ENUMS["sponsor"]).unionByName(
        enum_violations(endo, "endorsement", "id_type", ENUMS["idtype"])
    )
    if bad_enums.limit(1).count():
        problems.append("endorsement enums")
    return problems


def _mention_counts(facts: DataFrame) -> DataFrame:
    mentions = bills.committee_mentions(facts)
    return bills.committee_name_variants(mentions.where(F.col("committee_id").isNotNull() & F.col("committee").isNotNull()))


def _committees_from_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("committee_id").agg(
        F.lit(None).cast("int").alias("parent_committee_id"),
        F.min_by("committee", F.struct((-F.col("footprint")).alias("neg"), F.col("committee"))).alias("name"),
        F.lit(None).cast("string").alias("type"),
    )


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The published bill tables."""
    log = bill_log(spark, tables_dir)
    return {name: log.open(stored) for name, stored in log.tables().items()}


def _row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = stored_tables(spark, tables_dir)
    return spark.createDataFrame([(t, int(tables[t].count())) for t in TABLES], "table_name string, row_count long")


def _cascade(spark: SparkSession, tables_dir: str) -> None:
    """Empty the stored tables that refer to committees (the committee roster)."""
    roster = read_table(spark, tables_dir, "congress_roster")
    write_table(roster.limit(0), store_path(spark, tables_dir, "congress_roster"))


def _check_and_publish(log: TableLog, replaced: dict[str, Stored], appended: dict[str, Stored], raw_ids: DataFrame) -> None:
    before = log.tables()
    after = {**before, **replaced, **{name: before[name].joined(more) for name, more in appended.items()}}
    problems = validate(log.spark, {name: log.open(after[name]) for name in TABLES}, raw_ids)
    if problems:
        raise ValidationError("; ".join(problems))
    log.publish(replaced, appended)


def rebuild_from(spark: SparkSession, tables_dir: str, raw: DataFrame, cascade: bool = False) -> None:
    """Build all four tables from ``raw`` and replace the stored ones, only if validation passes."""
    log = bill_log(spark, tables_dir)
    facts, tables = store_versions(log, raw)
    tables["document"] = log.write(bills.documents(log.open(tables["document_history"])), "document")
    tables["endorsement"] = log.write(bills.endorsements(facts), "endorsement", ["id_type"])
    tables["committee_counts"] = log.write(_mention_counts(facts), "committee_counts")
    tables["committee"] = log.write(_committees_from_counts(log.open(tables["committee_counts"])), "committee")
    _check_and_publish(log, tables, {}, raw.select("raw_id"))
    if cascade:
        _cascade(spark, tables_dir)


def merge_into(spark: SparkSession, tables_dir: str, raw_batch: DataFrame, all_raw: DataFrame) -> None:
    """Merge raw rows not merged before into the stored tables.

    A bill's date becomes the earlier of the stored and new dates, new versions, rejects and
    endorsements are appended, and mention counts are added so that committees whose counts change
    are decided again. Rows already merged are skipped, so merging the same rows twice changes nothing.
    Without tables to merge into, everything in ``all_raw`` is built.
    """
    log = bill_log(spark, tables_dir)
    stored = stored_tables(spark, tables_dir)
    if not {*TABLES, "processed", "committee_counts", "rejects"} <= set(stored):
        return rebuild_from(spark, tables_dir, all_raw)
    new = raw_batch.select("raw_id", "raw_data").join(stored["processed"], "raw_id", "left_anti")
    facts, appended = store_versions(log, new)
    appended["endorsement"] = log.write(bills.endorsements(facts), "endorsement", ["id_type"])
    dates = stored["document"].select("doc_id", "action_date").unionByName(log.open(appended["document_history"]).select("doc_id", "action_date"))
    counts = stored["committee_counts"].unionByName(_mention_counts(facts))
    counts = counts.groupBy("committee_id", "committee").agg(F.sum("footprint").alias("footprint"))
    replaced = {"document": log.write(bills.documents(dates), "document"), "committee_counts": log.write(counts, "committee_counts")}
    replaced["committee"] = log.write(_committees_from_counts(log.open(replaced["committee_counts"])), "committee")
    _check_and_publish(log, replaced, appended, all_raw.select("raw_id"))


def rebuild_bills(spark: SparkSession, tables_dir: str, cascade: bool = False) -> DataFrame:
    """Rebuild the four bill tables from the whole raw table, replacing them only if all checks pass.

    Returns the rows written per table.
    """
    rebuild_from(spark, tables_dir, raw_rows(spark, tables_dir), cascade)
    return _row_counts(spark, tables_dir)


def incremental_rebuild(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Build the tables from raw rows loaded before ``cutoff`` (default: the median load time),
    then merge the rows loaded at or after it. The result equals a full rebuild."""
    raw = raw_rows(spark, tables_dir)
    if cutoff is None:
        cutoff = raw.select(
            F.percentile_approx(F.unix_micros(F.col("raw_date").cast("timestamp")), 0.5, 10000).alias("m")
        ).first()["m"]
        cut = F.timestamp_micros(F.lit(cutoff)).cast("timestamp_ntz")
    else:
        cut = F.lit(cutoff).cast("timestamp_ntz")
    rebuild_from(spark, tables_dir, raw.where(F.col("raw_date") < cut))
    merge_into(spark, tables_dir, raw.where(F.col("raw_date") >= cut), raw)
    return _row_counts(spark, tables_dir)


def refresh_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all waiting files and archives into the raw table, then rebuild the bill tables from old and new rows.

    Returns every bill with its date, its versions and how many of these were loaded from files or archives.
    Unreadable files, members and archives are set aside with their reason.
    """
    raw = open_raw(spark, tables_dir)
    load_files(raw, read_table(spark, tables_dir, "bill_files"))
    load_archives(raw, read_table(spark, tables_dir, "bill_archives"))
    rebuild_from(spark, tables_dir, raw.rows())
    tables = stored_tables(spark, tables_dir)
    versions = tables["document_history"].groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("raw_id") > raw.last_given_id()).alias("loaded")
    )
    return tables["document"].select("doc_id", "action_date").join(versions, "doc_id")
