"""Party roster jobs: continuous tenures and simultaneous memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.intervals import merge_islands
from civicspark.sources.tables import read_table


def tenure_islands(roster: DataFrame) -> DataFrame:
    """Merged [start_at, end_at) periods per (bio_id, party_id); a null end stays open."""
    valid = roster.where(
        F.col("party_id").isNotNull()
        & F.col("bio_id").isNotNull()
        & F.col("start_at").isNotNull()
        & (F.col("end_at").isNull() | (F.col("end_at") >= F.col("start_at")))
    ).select("bio_id", "party_id", "start_at", "end_at")
    return merge_islands(valid, ["bio_id", "party_id"])


def party_tenure_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's overlapping or touching party memberships merged into continuous periods."""
    return tenure_islands(read_table(spark, tables_dir, "party_roster"))


def roster_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members recorded in two different parties at the same time.

    The merged periods of one member are joined with each other on bio_id (a member has a handful
    of periods, so the join is bounded per member); each overlapping pair is listed once.
    """
    islands = tenure_islands(read_table(spark, tables_dir, "party_roster"))
    a = islands.select(
        "bio_id", F.col("party_id").alias("party_a"), F.col("start_at").alias("start_a"), F.col("end_at").alias("end_a")
    )
    b = islands.select(
        "bio_id", F.col("party_id").alias("party_b"), F.col("start_at").alias("start_b"), F.col("end_at").alias("end_b")
    )
    overlap = (
        (F.col("party_a") < F.col("party_b"))
        & ((F.greatest("start_a", "start_b") < F.least("end_a", "end_b")) | (F.col("end_a").isNull() & F.col("end_b").isNull()))
    )
    return a.join(b, "bio_id").where(overlap).select(
        "bio_id",
        "party_a",
        "start_a",
        "party_b",
        "start_b",
        F.greatest("start_a", "start_b").alias("overlap_start"),
        F.least("end_a", "end_b").alias("overlap_end"),
    )
