"""Reports over the bill tables: versions, sponsors, committees and their dates.

All of them start from :class:`~civicspark.plans.bill_tables.BillViews`, so each raw document is
searched once per job. Joins between endorsements and versions happen inside the row (see
:func:`civicspark.operators.bills.endorser_versions`); joins against rosters are equi-joins on
member ids; aggregations are partially aggregated so hot bills and members are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills, intervals
from civicspark.operators.quality import derive_congress_keys
from civicspark.plans.bill_tables import BillViews
from civicspark.sources.tables import read_table

PERSON_TYPES = ["bio_id", "senate_id"]


def latest_bill_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent version of each bill (latest date, then largest raw_id) and its version count."""
    history = BillViews(spark, tables_dir).history
    latest = F.max_by(
        F.struct("raw_id", "doc_type", "action_date"), F.struct("action_date", "raw_id")
    )
    return (
        history.groupBy("doc_id")
        .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
        .select("doc_id", "v.raw_id", "v.doc_type", "v.action_date", "versions")
    )


def bill_version_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bill: versions, first and last dates, days between them and the document types seen."""
    history = BillViews(spark, tables_dir).history
    return (
        history.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("action_date").alias("first_date"),
            F.max("action_date").alias("last_date"),
            F.array_sort(F.collect_set("doc_type")).alias("doc_types"),
        )
        .select(
            "doc_id",
            "versions",
            "first_date",
            "last_date",
            F.datediff(F.col("last_date").cast("date"), F.col("first_date").cast("date")).alias("span_days"),
            "doc_types",
        )
    )


def versions_by_year_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and distinct bills per calendar year of action and document type."""
    history = BillViews(spark, tables_dir).history
    return history.groupBy(F.year("action_date").alias("year"), "doc_type").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("doc_id").alias("bills")
    )


def _person_versions(views: BillViews) -> DataFrame:
    return views.endorser_versions.where(F.col("accepted") & F.col("id_type").isin(PERSON_TYPES))


def sponsor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member id: distinct bills sponsored, cosponsored, and versions in any role."""
    rows = _person_versions(BillViews(spark, tables_dir))
    return rows.groupBy("id_type", "id").agg(
        F.countDistinct(F.when(F.col("sponsor") == "sponsor", F.col("doc_id"))).alias("sponsored"),
        F.countDistinct(F.when(F.col("sponsor") == "cosponsor", F.col("doc_id"))).alias("cosponsored"),
        F.countDistinct("raw_id").alias("versions"),
    )


def cosponsor_pairs_of(views: BillViews, min_bills: int = 1) -> DataFrame:
    """Pairs of person ids that share accepted versions, with the number of distinct bills.

    Pairs are formed inside each version from its own sorted, distinct person ids (the pairs are
    the output itself), then deduplicated per bill before the count, so the many versions of one
    hot bill collapse map-side.
    """
    people = bills.version_people(views.facts)
    pairs = people.select("doc_id", F.explode(bills.pairs_within(F.col("ids"))).alias("p")).select(
        "p.id_a", "p.id_b", "doc_id"
    )
    return (
        pairs.groupBy("id_a", "id_b")
        .agg(F.countDistinct("doc_id").alias("bills"))
        .where(F.col("bills") >= min_bills)
    )


def cosponsor_pairs(spark: SparkSession, tables_dir: str, min_bills: int = 1) -> DataFrame:
    """Pairs of members appearing together on versions, with the number of distinct bills shared."""
    return cosponsor_pairs_of(BillViews(spark, tables_dir), min_bills)


def committee_referrals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bills and versions linked to each committee per calendar year of action."""
    views = BillViews(spark, tables_dir)
    counts = (
        views.endorser_versions.where(F.col("accepted") & (F.col("id_type") == "committee_id"))
        .groupBy(F.col("id").alias("committee_id"), F.year("action_date").alias("year"))
        .agg(F.countDistinct("doc_id").alias("bills"), F.countDistinct("raw_id").alias("versions"))
    )
    names = views.committees.select("committee_id", "name")
    return counts.join(names, "committee_id", "left").select("committee_id", "year", "name", "bills", "versions")


def sponsor_party_as_of_views(views: BillViews, roster: DataFrame) -> DataFrame:
    sponsors = (
        views.endorser_versions.where(
            F.col("accepted") & (F.col("id_type") == "bio_id") & (F.col("sponsor") == "sponsor")
        )
        .select("raw_id", "id", "action_date")
    )
    return intervals.as_of_lookup(
        sponsors, roster, "id", "bio_id", "action_date", "party_id", "party_id"
    ).select("raw_id", "id", "action_date", "party_id")


def sponsor_party_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party of each bill sponsor on the date of the version they sponsored."""
    roster = read_table(spark, tables_dir, "party_roster")
    return sponsor_party_as_of_views(BillViews(spark, tables_dir), roster)


def senate_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senate-shaped endorser ids resolved to the member bio id valid on the version's date."""
    views = BillViews(spark, tables_dir)
    senate = read_table(spark, tables_dir, "senate_list")
    rows = views.endorser_versions.where(F.col("accepted") & (F.col("id_type") == "senate_id")).select(
        "raw_id", F.col("id").alias("senate_id"), "sponsor", "action_date"
    )
    return intervals.as_of_lookup(
        rows, senate, "senate_id", "senate_id", "action_date", "bio_id", "bio_id", skip_null_values=True
    ).select("raw_id", "senate_id", "sponsor", "bio_id")


def bill_session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The congress session (by derived key) in which each bill first saw action."""
    documents = BillViews(spark, tables_dir).documents.select("doc_id", "action_date")
    sessions = derive_congress_keys(read_table(spark, tables_dir, "congress")).where(
        F.col("congress_id").isNotNull()
    )
    return intervals.range_lookup(documents, "action_date", sessions, "congress_id", "congress_id").select(
        "doc_id", "action_date", "congress_id"
    )


def bipartisan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version with one bio_id sponsor: cosponsors with a party, and those of another party.

    Sponsor and cosponsors of a version are separated inside the row; each (version, member) gets
    its party by an as-of equi-join on the member id, and the per-version tally is a grouped
    aggregation over that version's cosponsors only.
    """
    views = BillViews(spark, tables_dir)
    roster = read_table(spark, tables_dir, "party_roster")
    per_version = bills.version_people(views.facts, ("bio_id",)).where(F.size("sponsors") == 1)
    members = per_version.select(
        "raw_id",
        "doc_id",
        "action_date",
        F.explode(
            F.concat(
                F.array(F.struct(F.get("sponsors", 0).alias("id"), F.lit(True).alias("is_sponsor"))),
                F.transform(
                    F.array_except("cosponsors", "sponsors"),
                    lambda c: F.struct(c.alias("id"), F.lit(False).alias("is_sponsor")),
                ),
            )
        ).alias("m"),
    ).select("raw_id", "doc_id", "action_date", "m.id", "m.is_sponsor")
    parties = intervals.as_of_lookup(members, roster, "id", "bio_id", "action_date", "party_id", "party_id")
    tally = parties.groupBy("raw_id", "doc_id").agg(
        F.max(F.when(F.col("is_sponsor"), F.col("party_id"))).alias("sponsor_party"),
        F.collect_list(F.when(~F.col("is_sponsor"), F.col("party_id"))).alias("cos"),
    )
    return tally.where(F.col("sponsor_party").isNotNull()).select(
        "raw_id",
        "doc_id",
        "sponsor_party",
        F.size("cos").cast("long").alias("known"),
        F.size(F.filter("cos", lambda p: p != F.col("sponsor_party"))).cast("long").alias("other"),
        F.when(F.size("cos") > 0, F.size(F.filter("cos", lambda p: p != F.col("sponsor_party"))) / F.size("cos"))
        .cast("double")
        .alias("share"),
    )


def unknown_endorsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids in the endorsements that match no directory member or Senate list entry."""
    from civicspark.plans.members import member_records

    views = BillViews(spark, tables_dir)
    counts = (
        views.endorsements.where(F.col("id_type").isin(PERSON_TYPES))
        .groupBy("id_type", "id")
        .agg(F.countDistinct("raw_id").alias("versions"))
    )
    members = member_records(spark, tables_dir).select(F.lit("bio_id").alias("id_type"), F.col("bio_id").alias("id"))
    senators = (
        read_table(spark, tables_dir, "senate_list")
        .where(F.col("senate_id").isNotNull())
        .select(F.lit("senate_id").alias("id_type"), F.col("senate_id").alias("id"))
    )
    known = members.unionByName(senators).distinct()
    return counts.join(known, ["id_type", "id"], "left_anti")


def committee_roster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members seated on each committee in each congress session, with the committee name."""
    roster = read_table(spark, tables_dir, "congress_roster").where(
        F.col("bio_id").isNotNull() & F.col("committee_id").isNotNull() & F.col("congress_id").isNotNull()
    )
    sizes = roster.groupBy("congress_id", "committee_id").agg(F.countDistinct("bio_id").alias("members"))
    names = BillViews(spark, tables_dir).committees.select("committee_id", "name")
    return sizes.join(names, "committee_id", "left").select("congress_id", "committee_id", "name", "members")
