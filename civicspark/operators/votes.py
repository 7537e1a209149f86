"""Single votes of senators, and what they say about parties and pairs of senators.

Vote documents list some hundred members each, so members are unnested and repeated entries dropped inside the
row. Pairs of senators are compared by matrix products: roll calls are dealt into blocks, a block's votes form a
small matrix of senators by roll calls, and its product with itself counts all pairs of the block at once.
Only these sums are shuffled, one row per pair and block instead of one per pair and roll call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.functions.xmljson import xml_to_json_col
from civicspark.operators.rollcalls import _element_text, _good_get, classify_responses

ROLL_CALL = ["congress", "session", "vote_number"]
MEMBER_FIELDS = {"lis_member_id": "senate_id", "party": "party", "state": "state", "vote_cast": "vote_cast"}
YEA, NAY, NOT_VOTING = "Yea", "Nay", "Not Voting"
BLOCK_ROLL_CALLS = 512


def newest_vote_documents(responses: DataFrame) -> DataFrame:
    """The newest well-formed copy of every roll call over all crawls: its key and ``json``."""
    votes = _good_get(classify_responses(responses).where(F.col("kind") == "vote")).withColumn("json", xml_to_json_col("body")["json"])
    # Malformed copies count as older than all others; a filter before this would convert every document twice.
    newest = F.max_by("json", F.struct(F.col("json").isNotNull(), "fetched_at", "fetch_id")).alias("json")
    return votes.groupBy(*ROLL_CALL).agg(newest).where(F.col("json").isNotNull())


def _listed(parent: Column, path: str) -> Column:
    """The child at ``path`` as an array, whether there is one, many or none."""
    child = F.try_variant_get(parent, path, "variant")
    return F.coalesce(F.try_variant_get(child, "$", "array<variant>"), F.when(child.isNotNull(), F.array(child)), F.array().cast("array<variant>"))


def senator_votes(documents: DataFrame) -> DataFrame:
    """One row per senator and roll call; of repeated entries the first counts."""
    groups = _listed(F.parse_json("json"), "$.roll_call_vote.members")
    members = F.flatten(F.transform(groups, lambda group: _listed(group, "$.member")))
    fields = [F.nullif(F.trim(_element_text(F.col("m"), path)), F.lit("")).alias(name) for path, name in MEMBER_FIELDS.items()]
    rows = documents.select(*ROLL_CALL, F.posexplode(members).alias("place", "m")).select(*ROLL_CALL, "place", *fields)
    first = F.min_by(F.struct("party", "state", "vote_cast"), "place").alias("v")
    return rows.where(F.col("senate_id").isNotNull()).groupBy(*ROLL_CALL, "senate_id").agg(first).select(*ROLL_CALL, "senate_id", "v.*")


def _cast(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("vote_cast").isin(YEA, NAY))


def party_unity(votes: DataFrame) -> DataFrame:
    """Per congress, senator and party: votes where the party had a majority, and those cast with it."""
    cast = _cast(votes).where(F.col("party").isNotNull())
    sides = cast.groupBy(*ROLL_CALL, "party").agg(F.count_if(F.col("vote_cast") == YEA).alias("yeas"), F.count_if(F.col("vote_cast") == NAY).alias("nays"))
    lines = sides.where("yeas <> nays").select(*ROLL_CALL, "party", F.when(F.col("yeas") > F.col("nays"), YEA).otherwise(NAY).alias("line"))
    counts = cast.join(lines, [*ROLL_CALL, "party"]).groupBy("congress", "senate_id", "party").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("vote_cast") == F.col("line")).alias("with_party")
    )
    return counts.withColumn("unity", F.col("with_party") / F.col("votes"))


def _blocks(votes: DataFrame) -> DataFrame:
    """Votes with the ``block`` of their roll call; a block has about ``BLOCK_ROLL_CALLS`` of one congress."""
    calls = votes.select(*ROLL_CALL).distinct().groupBy("congress").count().agg(F.max("count")).first()[0] or 0
    return votes.select(*ROLL_CALL, "senate_id", "vote_cast").withColumn("block", F.pmod(F.xxhash64("session", "vote_number"), F.lit(1 + calls // BLOCK_ROLL_CALLS)))


def _matrix(block: pd.DataFrame, values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The senators of a block in code-point order, and their values by roll call, 0 where they have none."""
    senators, row = np.unique(block["senate_id"].to_numpy(object), return_inverse=True)
    column = block.groupby(["session", "vote_number"]).ngroup().to_numpy()
    table = np.zeros((len(senators), column.max() + 1))
    table[row, column] = values
    return senators, table


def senator_agreement(votes: DataFrame) -> DataFrame:
    """For every pair of senators with a common roll call: how many they share and in how many they agree."""

    def pairs(block: pd.DataFrame) -> pd.DataFrame:
        senators, sides = _matrix(block, np.where(block["vote_cast"] == YEA, 1, -1))
        present = np.abs(sides)
        shared, balance = present @ present.T, sides @ sides.T
        a, b = np.nonzero(np.triu(shared, 1))
        return pd.DataFrame({"senate_a": senators[a], "senate_b": senators[b], "shared": shared[a, b].astype(int), "agreed": ((shared + balance)[a, b] / 2).astype(int)})

    counted = _blocks(_cast(votes)).groupBy("congress", "block").applyInPandas(pairs, "senate_a string, senate_b string, shared long, agreed long")
    summed = counted.groupBy("senate_a", "senate_b").agg(F.sum("shared").alias("shared"), F.sum("agreed").alias("agreed"))
    return summed.withColumn("agreement", F.col("agreed") / F.col("shared"))


def senator_positions(votes: DataFrame) -> DataFrame:
    """One place per senator and congress on the scale that explains most of how they voted.

    That is the first principal component of the votes, each roll call centred on its mean. It only needs the
    products of senators with each other, which are summed over blocks and are few per congress.
    """

    def products(block: pd.DataFrame) -> pd.DataFrame:
        side = pd.Series(np.where(block["vote_cast"] == YEA, 1.0, -1.0), block.index)
        centred = side - side.groupby([block["session"], block["vote_number"]]).transform("mean")
        senators, table = _matrix(block, centred)
        a, b = np.indices((len(senators),) * 2).reshape(2, -1)
        voted = np.diag(_matrix(block, np.ones(len(block)))[1].sum(axis=1)).reshape(-1)
        return pd.DataFrame({"congress": block["congress"].iloc[0], "a": senators[a], "b": senators[b], "product": (table @ table.T).reshape(-1), "votes": voted.astype(int)})

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        senators, a = np.unique(rows["a"].to_numpy(object), return_inverse=True)
        table = np.zeros((len(senators),) * 2)
        table[a, np.searchsorted(senators, rows["b"].to_numpy(object))] = rows["product"]
        position = np.linalg.eigh(table)[1][:, -1] if np.abs(table).max() > 1e-9 else np.zeros(len(senators))
        position[np.abs(position) < 1e-12] = 0
        position *= np.sign(next((x for x in position if x), 1))
        votes_by_senator = rows[rows["a"] == rows["b"]].sort_values("a")["votes"].to_numpy()
        return pd.DataFrame({"congress": rows["congress"].iloc[0], "senate_id": senators, "votes": votes_by_senator, "position": position})

    schema = "congress int, a string, b string, product double, votes long"
    summed = _blocks(_cast(votes)).groupBy("congress", "block").applyInPandas(products, schema).groupBy("congress", "a", "b").agg(
        F.sum("product").alias("product"), F.sum("votes").alias("votes")
    )
    return summed.groupBy("congress").applyInPandas(place, "congress int, senate_id string, votes long, position double")
