"""Loading the tables that users supply: parties, party and committee rosters, the Senate list and congress sessions.

Every row is accepted or set aside with the first rule it breaks, so a load never fails as a whole. Of rows
with one key a single one is accepted. It is found by a grouped minimum over row numbers, so a key that holds a large share
of all rows is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import quality
from civicspark.plans.bill_tables import BillViews
from civicspark.plans.members import member_records
from civicspark.plans.quality import required_rules
from civicspark.plans.store import scratch_table
from civicspark.plans.table_log import TableLog
from civicspark.schemas import KEYS, LENGTH_LIMITS
from civicspark.session import store_path
from civicspark.sources.tables import read_table

ACCEPTED = "accepted"


def judge_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with column ``outcome``: ``accepted``, or the first rule that the row breaks.

    The rules are ``required``, ``too_long``, ``no_parent`` and ``duplicate``, in this order. ``parents`` gives for a column the
    values that it may have, as a table of one column; a null refers to nothing and passes.
    """
    columns, key = rows.columns, KEYS[table]
    required = [violated for *_, violated in required_rules(table)] + [F.col(c).isNull() for c in key]
    too_long = [F.length(F.rtrim(F.col(c))) > limit for t, c, limit in LENGTH_LIMITS if t == table]
    # A comparison with null is unknown, not a violation.
    broken = lambda rules: reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules], F.lit(False))
    orphan = F.lit(False)
    for column, parent in parents.items():
        known = parent.toDF(column).distinct().withColumn(f"_{column}_known", F.lit(True))
        rows = rows.join(known, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{column}_known").isNull())
    rule = F.when(broken(required), "required").when(broken(too_long), "too_long").when(orphan, "no_parent")
    # Written once, so that row numbers stay the same when tasks run again.
    judged = scratch_table(rows.select(*columns, rule.alias("rule"), F.monotonically_increasing_id().alias("row")), f"judged-{table}")
    first = judged.where("rule is null").groupBy(*key).agg(F.min("row").alias("row")).select("row", F.lit(ACCEPTED).alias("first"))
    return judged.join(first, "row", "left").select(*columns, F.coalesce("rule", "first", F.lit("duplicate")).alias("outcome"))


def load_reference_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five tables that users supply and return how many rows of each were accepted or broke which rule.

    Accepted rows are stored under the table's name, the others under ``<table>_rejects`` with their ``outcome``. All five
    tables are replaced at once.
    """
    members = member_records(spark, tables_dir).select("bio_id")
    committees = BillViews(spark, tables_dir).committees.select("committee_id")
    log = TableLog(spark, store_path(spark, tables_dir, "reference"))
    tables, counts = {}, []

    def load(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
        stored = log.write(judge_rows(rows, name, parents), name, ["outcome"])
        tables[name] = stored.part(rows.columns, f"outcome = '{ACCEPTED}'")
        tables[f"{name}_rejects"] = stored.part([*rows.columns, "outcome"], f"outcome != '{ACCEPTED}'")
        counts.append(log.open(stored).groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.count(F.lit(1)).alias("rows")))
        return log.open(tables[name])

    read = lambda name: read_table(spark, tables_dir, name)
    parties = load("party", read("party"), {})
    sessions = load("congress", quality.derive_congress_keys(read("congress")), {})
    load("party_roster", read("party_roster"), {"party_id": parties.select("party_id"), "bio_id": members})
    load("senate_list", quality.derive_senate_keys(read("senate_list")), {"bio_id": members})
    load("congress_roster", read("congress_roster"), {"bio_id": members, "committee_id": committees, "congress_id": sessions.select("congress_id")})
    log.publish(replaced=tables)
    return reduce(DataFrame.unionByName, counts)
