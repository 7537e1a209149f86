"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. Raking then scales the cells to each
marginal's target shares in turn until all of them hold together. A cell's factor is the expected
number of times each of its documents is drawn; the fraction is settled by a hash of the document, so
the draw is the same on every run.

A document's topic is a given column, or else the nearest of ``TOPICS`` groups of texts that share their long words.
The groups and the rarity of each word are learned from all texts, by k-means on Spark.

Defined results: a null source, language or given topic is a group of its own, ``(none)``; texts without long words
have the topic ``(none)``; empty texts carry no tokens and are drawn like the rest of their cell; if
targets contradict each other, raking ends where it no longer comes closer. Columns called ``cell``, ``rate``
or ``draws`` stay, and the new ones get the next free name (``draws_2``).
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.slices import in_slices, small_batches
from civicspark.llm.columns import free_names
from civicspark.llm.words import plain_words
from civicspark.plans.store import scratch_table
from civicspark.session import checkpoint_dir

TOPICS = 16
TOPIC_WORD_BYTES = 5
TOPIC_BUCKETS = 1 << 12
TOPIC_ROUNDS = 20
TOPIC_SEED = 7
LEAST_RARITY = 1e-6
TEMPERING = 0.7
TOLERANCE = 1e-4
CELLS_PER_TASK = 100_000
ROUNDS_PER_JOB = 4
MARGINALS = ("source", "lang", "topic")
NONE = "(none)"


def long_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the long words, and the damped number of times that each occurs."""
    counts = Counter(zlib.crc32(w) % TOPIC_BUCKETS for w in words if len(w) >= TOPIC_WORD_BYTES)
    return np.fromiter(counts, np.int64, len(counts)), 1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))


@dataclass
class Topics:
    """Groups of texts by their long words: centres of unit length, scaled by how rare each word is."""

    centres: np.ndarray

    def topic(self, words: list[bytes]) -> str:
        buckets, weights = long_words(words)
        return f"topic {int((self.centres[:, buckets] @ weights).argmax())}" if len(buckets) else NONE


@F.arrow_udf(VectorUDT())
@in_slices
def _word_vector(texts: pa.Array) -> pa.Array:
    """The long words of each text as a sparse vector; null for a text without any."""
    found = [long_words(plain_words(text)) for text in texts.to_pylist()]
    orders = [buckets.argsort() for buckets, _ in found]
    lengths = np.array([len(order) for order in orders])
    ends = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    indices = np.concatenate([buckets[order] for (buckets, _), order in zip(found, orders)]).astype(np.int32)
    values = np.concatenate([weights[order] for (_, weights), order in zip(found, orders)])
    kind, size = np.zeros(len(found), np.int8), np.full(len(found), TOPIC_BUCKETS, np.int32)
    parts = [pa.array(kind), pa.array(size), pa.ListArray.from_arrays(ends, indices), pa.ListArray.from_arrays(ends, values)]
    return pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"], mask=pa.array(lengths == 0))


def find_topics(docs: DataFrame, topics: int = TOPICS) -> Topics:
    """Group all texts by the angle between their word vectors."""
    small_batches(docs.sparkSession)
    vectors = scratch_table(docs.select(_word_vector("text").alias("words")), "word-vectors").where(F.col("words").isNotNull())
    if vectors.isEmpty():
        return Topics(np.zeros((1, TOPIC_BUCKETS)))
    # Words that all texts share keep a little weight, because a text of nothing else would have no direction.
    rarity = np.maximum(IDF(inputCol="words").fit(vectors).idf.toArray(), LEAST_RARITY)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(rarity), inputCol="words", outputCol="features").transform(vectors)
    model = KMeans(k=topics, maxIter=TOPIC_ROUNDS, seed=TOPIC_SEED, distanceMeasure="cosine").fit(scaled.select("features"))
    return Topics(np.stack(model.clusterCenters()) * rarity)


def described(docs: DataFrame, topic_col: str | None) -> Column:
    """Topic and number of words of each document."""
    if topic_col is None:
        model = docs.sparkSession.sparkContext.broadcast(find_topics(docs))
    given = F.lit(None).cast("string") if topic_col is None else F.coalesce(docs[topic_col].cast("string"), F.lit(NONE))

    @F.arrow_udf(T.StructType([T.StructField("topic", T.StringType()), T.StructField("tokens", T.LongType())]))
    def describe(texts: pa.Array, topics: pa.Array) -> pa.Array:
        found, sizes = [], []
        for text, topic in zip(texts.to_pylist(), topics.to_pylist()):
            words = plain_words(text)
            found.append(model.value.topic(words) if topic is None else topic)
            sizes.append(len(words))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sizes, pa.int64())], ["topic", "tokens"])

    return describe(docs["text"], given)


def tempered_targets(cells: DataFrame, marginal: str, power: float = TEMPERING) -> DataFrame:
    """Target shares that favour small groups: each group's tokens to ``power``, scaled to sum 1."""
    sizes = cells.groupBy(marginal).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(marginal, (F.col("size") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (the marginals' columns and ``tokens``) with ``mass``, shares that meet all targets.

    ``targets`` maps a marginal to its groups' shares (the marginal's column and ``target``).
    """
    checkpoint_dir(cells.sparkSession)
    fitted = cells.where(F.col("tokens") > 0).withColumn("mass", F.col("tokens").cast("double"))
    for marginal, shares in targets.items():
        fitted = fitted.join(shares.withColumnRenamed("target", f"{marginal}_target"), marginal)
    fitted = fitted.checkpoint()
    # Spark's driver keeps a thread for every shuffle and job of the last minute. As long as one task can hold the
    # cells, no round shuffles them, and a job does several rounds.
    tasks = 1 + fitted.count() // CELLS_PER_TASK
    fitted = fitted.coalesce(tasks)
    gap = float("inf")
    while True:
        rounds = fitted
        for k in range(ROUNDS_PER_JOB):
            for marginal in targets:
                held = F.sum("mass").over(Window.partitionBy(marginal))
                rounds = rounds.withColumn(f"{marginal}_factor", F.col(f"{marginal}_target") / held)
                rounds = rounds.withColumn("mass", F.col("mass") * F.col(f"{marginal}_factor"))
            gaps = [F.abs(F.col(f"{marginal}_factor") - 1) for marginal in targets]
            rounds = rounds.withColumns({f"mass_{k}": F.col("mass"), f"gap_{k}": F.greatest(F.lit(0.0), *gaps)})
        rounds = rounds.checkpoint().coalesce(tasks)
        for k, found in enumerate(rounds.agg(*[F.max(f"gap_{k}") for k in range(ROUNDS_PER_JOB)]).first()):
            before, gap = gap, found or 0.0
            if not tolerance < gap < 0.99 * before:
                return rounds.select(*cells.columns, F.col(f"mass_{k}").alias("mass"))
        fitted = rounds.select(*fitted.columns)


def draw(docs: DataFrame, power: float = TEMPERING, topic_col: str | None = None) -> DataFrame:
    """``docs`` with their ``cell`` (source, language, topic, tokens), expected draws ``rate`` and ``draws``.

    Rates keep the total of tokens: groups above their target are thinned, those below are repeated.
    """
    known = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), described(docs, topic_col).alias("described"))
    cell = known.select(
        "doc",
        F.struct(
            F.coalesce(F.col("doc")["source"].cast("string"), F.lit(NONE)).alias("source"),
            F.coalesce(F.col("doc")["lang"].cast("string"), F.lit(NONE)).alias("lang"),
            "described.topic",
            "described.tokens",
        ).alias("cell"),
        (F.pmod(F.xxhash64(F.col("doc")["doc_id"], F.col("doc")["text"]), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("chance"),
    )
    cells = cell.groupBy(*[F.col("cell")[m].alias(m) for m in MARGINALS]).agg(F.sum("cell.tokens").alias("tokens")).checkpoint()
    fitted = rake(cells, {m: tempered_targets(cells.where("tokens > 0"), m, power) for m in MARGINALS})
    totals = fitted.agg(F.sum("tokens"), F.sum("mass")).first()
    scale = (totals[0] or 1) / (totals[1] or 1.0)
    rates = fitted.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINALS], (F.col("mass") / F.col("tokens") * scale).alias("rate"))
    same = [F.col("cell")[m] == rates[f"cell_{m}"] for m in MARGINALS]
    rate = F.coalesce("rate", F.lit(1.0))
    results = zip(free_names(docs.columns, "cell", "rate", "draws"), [F.col("cell"), rate, F.floor(rate + F.col("chance"))])
    return cell.join(rates, same, "left").select(*[F.col("doc")[c].alias(c) for c in docs.columns], *[result.alias(name) for name, result in results])


def document_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document is drawn for a corpus with tempered source, language and topic shares."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return draw(docs).select("doc_id", "cell.*", "rate", "draws")
