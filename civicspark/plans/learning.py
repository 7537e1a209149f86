"""Learning from the bill tables: committee referral prediction and sponsor identity matching."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, StringIndexer, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills
from civicspark.operators.members import judged_rows
from civicspark.plans.bill_tables import BillViews
from civicspark.plans.store import scratch_table
from civicspark.plans.members import member_directory_rows
from civicspark.sources.tables import read_table

# The model is fitted on at most so many bills, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
# Share of bills (by a hash of doc_id) held out for evaluation; versions of a bill stay together.
HOLDOUT_PERCENT = 20
# Honorifics written before sponsor names in bills.
HONORIFICS = ["Mr.", "Ms.", "Mrs.", "Dr.", "Miss", "Mx."]


def referral_examples(views: BillViews) -> DataFrame:
    """One example per accepted version: title, bio or Senate sponsor id, and the first committee
    it is referred to (its first committee-name mention with an id)."""
    versions = bills.classify_versions(views.facts, keep_facts=True).where(F.col("reason").isNull())
    examples = versions.select(
        "raw_id",
        "doc_id",
        F.col("f.title").alias("title"),
        F.get(F.filter("f.persons", lambda p: p["role"] == "sponsor"), 0)["id"].alias("sponsor"),
        F.get(F.filter("f.mentions", lambda m: m["committee_id"].isNotNull()), 0)["committee_id"].alias("committee_id"),
    )
    return (
        examples.where(F.col("title").isNotNull() & F.col("committee_id").isNotNull())
        .withColumn("sponsor", F.coalesce("sponsor", F.lit("unknown")))
        .withColumn("holdout", (F.abs(F.xxhash64("doc_id")) % 100) < HOLDOUT_PERCENT)
    )


def referral_pipeline() -> Pipeline:
    """Title words (TF-IDF over hashed terms) and sponsor (one-hot) into a multinomial logistic model."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="committee_id", outputCol="label", handleInvalid="keep"),
            Tokenizer(inputCol="title", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="tfidf"),
            StringIndexer(inputCol="sponsor", outputCol="sponsor_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="sponsor_ix", outputCol="sponsor_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["tfidf", "sponsor_vec"], outputCol="features"),
            LogisticRegression(maxIter=25, regParam=0.01, family="multinomial"),
        ]
    )


def committee_referral_model(spark: SparkSession, tables_dir: str, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Learn from introduced bills which committee a title and a sponsor lead to, and predict held-out bills.

    Returns one row per held-out version: the committee it names, the predicted one, the commonest committee
    in training as a baseline, and whether the prediction is right, so accuracy is ``avg(correct)``.
    """
    introduced = read_table(spark, tables_dir, "referral_bills").select("raw_id", "raw_data")
    examples = scratch_table(referral_examples(BillViews(spark, tables_dir, introduced)), "referrals")
    known = examples.where(~F.col("holdout")).dropDuplicates(["doc_id"])
    training = scratch_table(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows), "referral-training")
    commonest = training.groupBy("committee_id").count().orderBy(F.desc("count"), "committee_id").first()
    if commonest is None:
        nothing = F.lit(None).cast("string")
        return examples.where("holdout").select("raw_id", "doc_id", "committee_id", nothing.alias("predicted_committee_id"), nothing.alias("baseline_committee_id"), F.lit(False).alias("correct"))
    model = referral_pipeline().fit(training)
    scored = model.transform(examples.where("holdout"))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_committee_id", labels=list(model.stages[0].labels)).transform(scored)
    return scored.select(
        "raw_id",
        "doc_id",
        "committee_id",
        "predicted_committee_id",
        F.lit(commonest.committee_id).alias("baseline_committee_id"),
        (F.col("committee_id") == F.col("predicted_committee_id")).alias("correct"),
    )


def _family_key(name: F.Column) -> F.Column:
    """Lower-cased family name of a written sponsor name, honorific removed."""
    pattern = r"^(" + "|".join(h.replace(".", r"\.") for h in HONORIFICS) + r")\s+"
    return F.lower(F.trim(F.regexp_replace(F.trim(name), pattern, "")))


def member_identity_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link sponsor and cosponsor names written in bills to directory members when the written id
    does not name a directory member.

    Rule 1 (``normalized_id``): the id with spaces removed and upper-cased names a member.
    Rule 2 (``family_name``): exactly one member has the written family name.
    Otherwise the match is ``ambiguous`` (several members) or ``none``. One row per unresolved
    (raw_id, role, written id and name); names without any id go by the second rule.
    """
    views = BillViews(spark, tables_dir)
    mentions = views.facts.select("raw_id", F.explode("f.persons").alias("p")).select(
        "raw_id", F.col("p.role").alias("role"), F.col("p.id").alias("written_id"), F.col("p.name").alias("written_name")
    )
    rows = judged_rows(member_directory_rows(spark, tables_dir)).where("has_brackets")
    directory = rows.groupBy("id").agg(F.min_by(F.col("n.familyName"), F.struct("page_id", "row_no")).alias("family"))
    ids = directory.select(F.col("id").alias("written_id"))
    senate_shaped = F.coalesce(F.col("written_id").rlike("^S[1-9]"), F.lit(False))
    unresolved = mentions.join(ids, "written_id", "left_anti").where(~senate_shaped).dropDuplicates(
        ["raw_id", "role", "written_id", "written_name"]
    )
    norm = unresolved.withColumn("norm_id", F.upper(F.regexp_replace("written_id", r"\s", "")))
    by_id = norm.join(directory.select(F.col("id").alias("norm_id")), "norm_id", "left_semi").withColumn(
        "bio_id", F.col("norm_id")
    ).withColumn("method", F.lit("normalized_id"))
    rest = norm.join(directory.select(F.col("id").alias("norm_id")), "norm_id", "left_anti").withColumn(
        "family_key", _family_key(F.col("written_name"))
    )
    families = directory.groupBy(F.lower("family").alias("family_key")).agg(
        F.count(F.lit(1)).alias("members"), F.min("id").alias("only_id")
    )
    by_name = rest.join(families, "family_key", "left").select(
        *norm.columns,
        F.when(F.col("members") == 1, F.col("only_id")).alias("bio_id"),
        F.when(F.col("members") == 1, F.lit("family_name"))
        .when(F.col("members") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("none"))
        .alias("method"),
    )
    cols = ["raw_id", "role", "written_id", "written_name", "bio_id", "method"]
    return by_id.select(*cols).unionByName(by_name.select(*cols))
