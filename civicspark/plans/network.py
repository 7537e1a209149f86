"""Network views of sponsorship: influence ranks, co-appearance groups and the committee tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills, graph
from civicspark.plans.bill_analytics import PERSON_TYPES
from civicspark.plans.bill_tables import BillViews
from civicspark.sources.tables import read_table


def cosponsor_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence rank of every member in the cosponsorship network (cosponsors point at sponsors).

    Edge weights are counted inside each version (cosponsor x sponsor of that version) and summed
    with partial aggregation; the ranks are then iterated on the aggregated graph.
    """
    facts = BillViews(spark, tables_dir).facts
    people = F.filter(bills.tagged_endorsers(F.col("f")), lambda e: e["id_type"].isin(*PERSON_TYPES))
    per_version = facts.select(
        "raw_id",
        F.array_distinct(F.transform(F.filter(people, lambda e: e["sponsor"] == "sponsor"), lambda e: e["id"])).alias("s"),
        F.array_distinct(F.transform(F.filter(people, lambda e: e["sponsor"] == "cosponsor"), lambda e: e["id"])).alias("c"),
        F.array_distinct(F.transform(people, lambda e: e["id"])).alias("all"),
    )
    nodes = per_version.select(F.explode("all").alias("id"))
    links = per_version.select(
        F.explode(F.flatten(F.transform("c", lambda c: F.transform("s", lambda s: F.struct(c.alias("src"), s.alias("dst")))))).alias("l")
    ).select("l.src", "l.dst")
    edges = links.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return graph.pagerank(nodes, edges)


def cosponsor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the co-appearance network, named by their smallest member id.

    Members of one version are connected anyway, so each is linked to the version's first id only.
    """
    people = bills.version_people(BillViews(spark, tables_dir).facts)
    links = people.select(F.explode("ids").alias("a"), F.get("ids", 0).alias("b"))
    return graph.connected_components(links.select(F.col("a").alias("id")), links)


# Subcommittee ids share the first three characters of their full committee, whose id ends in 00.
PARENT_SUFFIX = "00"


def committee_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root committee and depth of every committee seen in the bills or the committee roster.

    The stored committee table leaves parent links empty, so a subcommittee's parent is derived
    from its id (``HAS28`` under ``HAS00``) when that parent is known; the walk then follows parent
    links up to the root.
    """
    views = BillViews(spark, tables_dir)
    known = (
        views.committees.select("committee_id")
        .unionByName(read_table(spark, tables_dir, "congress_roster").select("committee_id"))
        .where(F.col("committee_id").isNotNull())
        .distinct()
    )
    candidate = F.when(
        (F.length("committee_id") > 2) & ~F.col("committee_id").endswith(PARENT_SUFFIX),
        F.concat(F.expr("substring(committee_id, 1, length(committee_id) - 2)"), F.lit(PARENT_SUFFIX)),
    )
    with_parent = known.withColumn("cand", candidate)
    linked = with_parent.join(
        known.select(F.col("committee_id").alias("cand"), F.lit(True).alias("exists")), "cand", "left"
    ).select(F.col("committee_id").alias("id"), F.when(F.col("exists"), F.col("cand")).alias("parent_id"))
    tree = graph.tree_roots(linked)
    names = views.committees.select(F.col("committee_id").alias("id"), "name")
    return tree.join(names, "id", "left").select(
        F.col("id").alias("committee_id"), "name", F.col("parent_id").alias("parent_committee_id"), F.col("root_id").alias("root_committee_id"), "depth"
    )
