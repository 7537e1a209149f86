"""Approximate and bounded-memory summaries of sponsorship at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills
from civicspark.plans.bill_analytics import PERSON_TYPES
from civicspark.plans.bill_tables import BillViews

QUANTILES = [0.5, 0.9, 0.99]
SKETCH_LOG2_ENTRIES = 14


def approx_distinct_cosponsors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cosponsors per year of action (theta sketches).

    Each year keeps one sketch of bounded size, merged map-side. It counts up to its number of entries
    exactly, and beyond with a standard error of about 1%.
    """
    views = BillViews(spark, tables_dir)
    rows = views.endorser_versions.where(
        F.col("accepted") & (F.col("sponsor") == "cosponsor") & F.col("id_type").isin(PERSON_TYPES)
    ).select(F.year("action_date").alias("year"), "id")
    sketch = rows.groupBy("year").agg(F.theta_sketch_agg("id", SKETCH_LOG2_ENTRIES).alias("s"))
    return sketch.select(F.col("year").cast("int"), F.theta_sketch_estimate("s").cast("long").alias("estimate"))


def approx_cosponsor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of the number of distinct cosponsors per version.

    The count per version is computed inside each row; the quantiles come from one mergeable
    quantile sketch with rank error 1/10000.
    """
    people = bills.version_people(BillViews(spark, tables_dir).facts)
    n = people.select(F.size("cosponsors").alias("n"))
    qs = n.agg(F.percentile_approx("n", QUANTILES, 10000).alias("v"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("long").alias("value"))


def top_sponsors_approx(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most active endorsers by number of versions, in bounded memory.

    Person ids are made distinct inside each version, so versions per id is a plain count
    (partially aggregated: one counter per id and task); the top ``k`` is a bounded
    take-ordered, never a full sort.
    """
    facts = BillViews(spark, tables_dir).facts
    people = F.filter(bills.tagged_endorsers(F.col("f")), lambda e: e["id_type"].isin(*PERSON_TYPES))
    ids = facts.select(F.explode(F.array_distinct(F.transform(people, lambda e: e["id"]))).alias("id"))
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return counts.orderBy(F.desc("versions"), F.asc("id")).limit(k)
