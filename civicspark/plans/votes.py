"""Jobs over single votes: the table of votes, party unity, agreement, positions, and votes on bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import rollcalls, votes
from civicspark.plans.bill_tables import BillViews
from civicspark.plans.members import member_records
from civicspark.plans.table_log import TableLog
from civicspark.session import store_path
from civicspark.sources.tables import read_table

UNKNOWN_SENATE_ID = "0"
# ``118thH.R.2`` once white space is gone: the number of the congress, its ending, and the bill's own number.
BILL_NAME = r"^([0-9]+)(?:st|nd|rd|th)(.*)$"


def votes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single votes of the newest copy of every roll call, computed without storing them."""
    return votes.senator_votes(votes.newest_vote_documents(read_table(spark, tables_dir, "vote_responses")))


def build_senator_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of single votes: who voted how in each roll call. Fetching a vote again changes nothing."""
    log = TableLog(spark, store_path(spark, tables_dir, "votes"))
    stored = log.write(votes_of(spark, tables_dir), "senator_vote")
    log.publish(replaced={"senator_vote": stored})
    return log.open(stored)


def party_unity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each senator votes with the majority of their own party, per congress."""
    return votes.party_unity(build_senator_votes(spark, tables_dir))


def senator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pair of senators voted alike."""
    return votes.senator_agreement(build_senator_votes(spark, tables_dir))


def senator_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The senators of each congress on one scale, those who vote alike close together."""
    return votes.senator_positions(build_senator_votes(spark, tables_dir))


def _unspaced(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)\s", "")


def bill_roll_calls_of(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Votes in the newest menu of each session, linked to the bills that they name as their issue."""
    menus = rollcalls.newest_menus(responses, ["congress", "session"])
    listed = rollcalls.menu_entries(menus, [*rollcalls.MENU_FIELDS, "issue"]).where(F.col("vote_number").isNotNull())
    first = F.min_by(F.struct("issue", "vote_date", "question", "result"), "position").alias("v")
    calls = listed.groupBy("congress", "session", "vote_number").agg(first)
    name = _unspaced(F.col("doc_id"))
    bills = documents.select("doc_id", F.regexp_extract(name, BILL_NAME, 1).alias("number"), F.regexp_extract(name, BILL_NAME, 2).alias("issue"))
    named = calls.select(F.col("congress").cast("string").alias("number"), _unspaced(F.col("v.issue")).alias("issue"), "congress", "session", "vote_number", "v.vote_date", "v.question", "v.result")
    return bills.join(named, ["number", "issue"]).select("doc_id", "congress", "session", "vote_number", "vote_date", "question", "result")


def bill_roll_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-call votes linked to the bills they were taken on, with question and result."""
    return bill_roll_calls_of(read_table(spark, tables_dir, "vote_responses"), BillViews(spark, tables_dir).documents)


def member_ids(members: DataFrame, senate_list: DataFrame) -> DataFrame:
    """Which ids stand for which member: ``bio_id``, ``id_type`` and ``id``, each link once.

    A member may have several Senate ids, and a Senate id may be listed for several members.
    """
    senators = senate_list.where((F.col("senate_id") != UNKNOWN_SENATE_ID) & F.col("bio_id").isNotNull())
    own = members.select("bio_id", F.lit("bio_id").alias("id_type"), F.col("bio_id").alias("id"))
    return own.unionByName(senators.select("bio_id", F.lit("senate_id").alias("id_type"), F.col("senate_id").alias("id"))).distinct()


def member_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per member: name, party, distinct bills sponsored and cosponsored, votes taken and missed."""
    members = member_records(spark, tables_dir)
    ids = member_ids(members, read_table(spark, tables_dir, "senate_list"))
    endorsed = BillViews(spark, tables_dir).endorser_versions.where("accepted").select("id_type", "id", "sponsor", "doc_id").distinct()
    role = lambda name: F.count_distinct(F.when(F.col("sponsor") == name, F.col("doc_id")))
    bills = endorsed.join(ids, ["id_type", "id"]).groupBy("bio_id").agg(role("sponsor").alias("sponsored"), role("cosponsor").alias("cosponsored"))
    cast = votes_of(spark, tables_dir).select(F.lit("senate_id").alias("id_type"), F.col("senate_id").alias("id"), F.struct(*votes.ROLL_CALL).alias("call"), "vote_cast")
    taken = cast.join(ids, ["id_type", "id"]).groupBy("bio_id").agg(
        F.count_distinct("call").alias("votes"), F.count_distinct(F.when(F.col("vote_cast") == votes.NOT_VOTING, F.col("call"))).alias("missed")
    )
    roster = read_table(spark, tables_dir, "party_roster").where("party_id is not null and start_at is not null")
    # Of the latest starts the smallest party id: the largest of (start, -party).
    party = roster.groupBy("bio_id").agg(F.max(F.struct("start_at", (-F.col("party_id")).alias("other"))).alias("p")).select("bio_id", (-F.col("p.other")).alias("party_id"))
    named = members.select("bio_id", F.get_json_object("data", "$.familyName").alias("family_name"), F.get_json_object("data", "$.givenName").alias("given_name"))
    return named.join(party, "bio_id", "left").join(bills, "bio_id", "left").join(taken, "bio_id", "left").fillna(0, ["sponsored", "cosponsored", "votes", "missed"])
