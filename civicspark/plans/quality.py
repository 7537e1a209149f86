"""Data-quality jobs over the reference tables and the built bill and member tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import quality
from civicspark.plans.raw_table import raw_rows
from civicspark.schemas import ENUMS, KEYS, LENGTH_LIMITS, NOT_EMPTY, NOT_NULL
from civicspark.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def derive_senate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """senate_list with its key set to bio id, a dot and Senate id."""
    return quality.derive_senate_keys(read_table(spark, tables_dir, "senate_list"))


def derive_congress_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """congress with its key set to meeting number, a dot and session number."""
    return quality.derive_congress_keys(read_table(spark, tables_dir, "congress"))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated primary keys in every keyed table."""
    keyed = {"senate_list": quality.derive_senate_keys, "congress": quality.derive_congress_keys}
    tables = [
        quality.primary_key_violations(keyed.get(table, lambda t: t)(read_table(spark, tables_dir, table)), table, key)
        for table, key in KEYS.items()
    ]
    return _union([*tables, quality.primary_key_violations(raw_rows(spark, tables_dir).select("raw_id"), "bill_raw", ["raw_id"])])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose reference has no parent row, for every foreign key of the schema."""
    from civicspark.plans.bill_tables import BillViews
    from civicspark.plans.members import member_records

    def t(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    members = member_records(spark, tables_dir).select("bio_id")
    views = BillViews(spark, tables_dir)
    roster = t("congress_roster")
    return _union(
        [
            quality.foreign_key_orphans(t("party_roster"), "party_id", t("party"), "party_id", "party_roster.party_id"),
            quality.foreign_key_orphans(t("party_roster"), "bio_id", members, "bio_id", "party_roster.bio_id"),
            quality.foreign_key_orphans(t("senate_list"), "bio_id", members, "bio_id", "senate_list.bio_id"),
            quality.foreign_key_orphans(roster, "bio_id", members, "bio_id", "congress_roster.bio_id"),
            quality.foreign_key_orphans(
                roster, "committee_id", views.committees, "committee_id", "congress_roster.committee_id"
            ),
            quality.foreign_key_orphans(
                roster,
                "congress_id",
                quality.derive_congress_keys(t("congress")),
                "congress_id",
                "congress_roster.congress_id",
            ),
            quality.foreign_key_orphans(
                views.history, "doc_id", views.documents, "doc_id", "document_history.doc_id"
            ),
            quality.foreign_key_orphans(
                views.endorsements, "raw_id", raw_rows(spark, tables_dir).select("raw_id"), "raw_id", "endorsement.raw_id"
            ),
        ]
    )


def required_rules(table: str) -> list[tuple[str, str, Column]]:
    """The NOT NULL and non-empty rules of a table as ``(column, rule, violated)``."""
    nulls = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL[table]]
    return nulls + [(c, "not_empty", F.col(c) == F.lit("")) for c in NOT_EMPTY.get(table, [])]


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the NOT NULL and non-empty rules, all rules of a table in one pass."""
    return _union([quality.rule_violations(read_table(spark, tables_dir, table), table, required_rules(table)) for table in NOT_NULL])


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings longer than the column limits of the schema, per table and column."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in LENGTH_LIMITS:
        by_table.setdefault(table, []).append((column, limit))
    frames = []
    for table, limits in by_table.items():
        df = read_table(spark, tables_dir, table)
        frames.append(quality.length_violations(df, table, limits))
    return _union(frames)


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the closed value sets in the built endorsement and document tables."""
    from civicspark.plans.bill_tables import BillViews

    views = BillViews(spark, tables_dir)
    return _union(
        [
            quality.enum_violations(views.endorsements, "endorsement", "sponsor", ENUMS["sponsor"]),
            quality.enum_violations(views.endorsements, "endorsement", "id_type", ENUMS["idtype"]),
            quality.enum_violations(views.documents, "document", "chamber_of_origin", ENUMS["chamber"]),
        ]
    )
