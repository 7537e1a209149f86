"""Roll-call jobs: vote menus, per-vote documents and crawl bookkeeping from fetched responses."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import rollcalls
from civicspark.plans.store import new_version_name, write_table
from civicspark.session import store_path
from civicspark.sources.tables import read_table

ROLL_CALL_FILES = "crawl_id long, vote_number string, name string, json string, congress int, session int"


def vote_menu_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vote listed in every successfully fetched vote menu."""
    r = rollcalls.classify_responses(read_table(spark, tables_dir, "vote_responses"))
    menus = r.where((F.col("kind") == "menu") & (F.col("method") == "GET") & (F.col("status") == 200))
    entries = rollcalls.menu_entries(menus.select("fetch_id", "crawl_id", "congress", "session", "body"))
    return entries.select(
        "fetch_id", "crawl_id", "congress", "session", "position", *rollcalls.MENU_FIELDS
    )


def available_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each crawl, which congress sessions have a vote menu that answered a probe with 200."""
    return rollcalls.available_sessions(read_table(spark, tables_dir, "vote_responses"))


def write_roll_calls(df: DataFrame, target: str) -> None:
    """JSON lines partitioned by congress and session; an existing target is refused."""
    df.write.mode("errorifexists").partitionBy("congress", "session").json(target)


def build_roll_calls_to(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    congresses=rollcalls.DEFAULT_CONGRESSES,
    sessions=rollcalls.DEFAULT_SESSIONS,
) -> DataFrame:
    """Build the roll calls of the session grid, write them to ``target`` and report the votes
    whose document is missing beside it (``target`` + ``_missing``)."""
    responses = read_table(spark, tables_dir, "vote_responses")
    grid = rollcalls.session_grid(spark, congresses, sessions)
    calls = rollcalls.roll_calls(responses, grid).persist(StorageLevel.MEMORY_AND_DISK)
    write_roll_calls(calls, target)
    write_table(calls.where(F.col("json").isNull()).drop("json"), target.rstrip("/") + "_missing", mode="errorifexists")
    calls.unpersist()
    return spark.read.schema(ROLL_CALL_FILES).json(target).select(
        "crawl_id", "congress", "session", "vote_number", "name", "json"
    )


def build_roll_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions to menus to vote documents per crawl, written as JSON lines by congress and session.

    Every run writes a new folder under the store; writing over an existing one is refused.
    """
    target = store_path(spark, tables_dir, f"roll_calls/{new_version_name()}")
    return build_roll_calls_to(spark, tables_dir, target)


def vote_menu_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl and session: votes listed, fetched and missing, over every session in the menus."""
    calls = rollcalls.roll_calls(read_table(spark, tables_dir, "vote_responses"), None)
    return calls.groupBy("crawl_id", "congress", "session").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("json").alias("fetched"),
        (F.count(F.lit(1)) - F.count("json")).alias("missing"),
    )


def roll_call_refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes listed in the newest menu of each session but never fetched successfully."""
    return rollcalls.refetch_list(read_table(spark, tables_dir, "vote_responses"))


def put_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of a freshly written roll-call output as a ``put <path>`` line for a loader.

    Lists the files with the binary-file source reading paths only (the content column is never
    selected, so file bodies are not read).
    """
    target = store_path(spark, tables_dir, f"roll_calls/{new_version_name()}")
    build_roll_calls_to(spark, tables_dir, target)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(target)
        .select("path")
    )
    return files.select("path", F.concat(F.lit("put "), F.col("path")).alias("line"))
