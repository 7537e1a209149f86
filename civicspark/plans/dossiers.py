"""What is known about each bill: how far it got, and one complete record to show on a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills, intervals
from civicspark.operators.progress import bill_progress as progress_of
from civicspark.plans.bill_tables import BillViews
from civicspark.plans.members import member_records
from civicspark.plans.votes import bill_roll_calls_of
from civicspark.sources.tables import read_table

NAMED = "array<struct<id:string,name:string>>"
CALLS = "array<struct<congress:int,session:int,vote_number:string,question:string,result:string>>"


def bill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each bill got and when, from introduction to enrolment."""
    return progress_of(BillViews(spark, tables_dir).facts)


def linked_names(endorsers: DataFrame, senate_list: DataFrame, members: DataFrame, committees: DataFrame) -> DataFrame:
    """Who is linked to each bill, by name: distinct ``doc_id``, ``role``, ``id`` and ``name``.

    ``role`` is ``sponsor``, ``cosponsor`` or ``committee``. A Senate id becomes the member's id that is valid on the date of the
    version, and stays if there is none. Repeats go before names are looked up, so that a bill's many versions count once.
    """
    role = F.when(F.col("id_type") == "committee_id", F.lit("committee")).otherwise(F.col("sponsor"))
    linked = endorsers.where("accepted").select("doc_id", role.alias("role"), "id_type", "id", "action_date").distinct()
    senators = intervals.as_of_lookup(
        linked.where(F.col("id_type") == "senate_id"), senate_list, "id", "senate_id", "action_date", "bio_id", "bio_id", skip_null_values=True
    )
    known = linked.where(F.col("id_type") != "senate_id").select("doc_id", "role", "id")
    ids = known.unionByName(senators.select("doc_id", "role", F.coalesce("bio_id", "id").alias("id"))).distinct()
    family = members.select(F.col("bio_id").alias("id"), F.get_json_object("data", "$.familyName").alias("name"), F.lit(False).alias("is_committee"))
    names = family.unionByName(committees.select(F.col("committee_id").alias("id"), "name", F.lit(True).alias("is_committee")))
    return ids.withColumn("is_committee", F.col("role") == "committee").join(names, ["id", "is_committee"], "left").select("doc_id", "role", "id", "name")


def bill_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per bill: title and chamber of its latest version, sponsors, cosponsors and committees by name, roll calls."""
    views = BillViews(spark, tables_dir)
    versions = bills.classify_versions(views.facts, keep_facts=True).where("reason is null")
    number = F.get("f.legis_num", F.lit(0))
    chamber = F.when(number.startswith("H"), "house").when(number.startswith("S"), "senate")
    latest = F.max_by(F.struct(F.col("f.title").alias("title"), chamber.alias("chamber")), F.struct("action_date", "raw_id"))
    records = versions.groupBy("doc_id").agg(F.min("action_date").alias("action_date"), latest.alias("v"))

    linked = linked_names(views.endorser_versions, read_table(spark, tables_dir, "senate_list"), member_records(spark, tables_dir), views.committees)
    people = linked.groupBy("doc_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("role") == role, F.struct("id", "name")))).alias(f"{role}s") for role in ("sponsor", "cosponsor", "committee")]
    )
    calls = bill_roll_calls_of(read_table(spark, tables_dir, "vote_responses"), views.documents)
    calls = calls.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("congress", "session", "vote_number", "question", "result"))).alias("roll_calls"))

    def or_empty(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name).cast(kind), F.array().cast(kind)).alias(name)

    lists = [or_empty(name, NAMED) for name in ("sponsors", "cosponsors", "committees")]
    return records.join(people, "doc_id", "left").join(calls, "doc_id", "left").select("doc_id", "action_date", "v.title", "v.chamber", *lists, or_empty("roll_calls", CALLS))
