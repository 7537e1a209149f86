"""Toxicity severity by cumulative-link ordinal regression.

One weight per hashed feature is shared by all ordered thresholds: ``P(grade >= k) = sigmoid(w.x - t_k)``
with ``x`` marking the words that occur in a text, and the beginnings of words, which inflected forms
have in common. The expected severity is the sum of these probabilities. Marks, not frequencies, keep a
few insults visible in a very long text.

The model is fitted on a bounded sample of labelled documents (``max_training_rows``); every
document is scored whole. Words enter the model only if their link to the grade is far beyond chance,
so that long clean texts don't gather noise.

Defined results: null and empty texts carry no words and get the base severity of the intercepts;
without labels of at least two grades nothing is rejected. Null labels are ignored, and of repeated
labels the most severe counts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.words import plain_words

BUCKETS = 1 << 20
MAX_TRAINING_ROWS = 20_000
MIN_DOCUMENTS = 5
MIN_Z = 5.0
STEM_BYTES = 4
NEAR_COPY = 0.8
RIDGE = 0.02
STEPS = 1_000
STEP_SIZE = 0.05


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, marked: list[np.ndarray]) -> np.ndarray:
        """Expected grade of texts given by the buckets of their words."""
        scores = np.array([self.weights[buckets].sum() for buckets in marked], np.float64)
        return _sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_buckets(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text's words and of their beginnings."""
    words = set(plain_words(text))
    words |= {w[:STEM_BYTES] + b"*" for w in words if len(w) > STEM_BYTES}
    return np.unique(np.fromiter((zlib.crc32(w) % BUCKETS for w in words), np.int64, len(words)))


def fit(marked: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Fit weights and ordered thresholds by gradient descent on the words picked by a score test."""
    levels = int(grades.max()) if len(grades) else 0
    if levels == 0 or grades.min() == levels:
        return SeverityModel(np.zeros(BUCKETS), np.full(1, np.inf))
    excess = (grades > 0) - (grades > 0).mean()
    seen, pull = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS)
    for buckets, more in zip(marked, excess):
        seen[buckets] += 1
        pull[buckets] += more
    picked = np.flatnonzero((seen >= MIN_DOCUMENTS) & (np.abs(pull) >= MIN_Z * np.sqrt(seen * excess.var())))
    position = np.full(BUCKETS, -1)
    position[picked] = np.arange(len(picked))
    columns = [found[found >= 0] for found in (position[buckets] for buckets in marked)]
    rows = np.repeat(np.arange(len(marked)), [len(c) for c in columns])
    columns = np.concatenate(columns)

    reached = np.array([(grades >= k).mean() for k in range(1, levels + 1)])
    thresholds = -np.log(np.clip(reached, 1e-6, 1 - 1e-6) / np.clip(1 - reached, 1e-6, 1))
    weights = np.zeros(len(picked))
    momentum, memory = np.zeros(len(picked) + levels), np.zeros(len(picked) + levels)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, weights[columns], len(marked))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below, above = _sigmoid(edges[grades] - score), _sigmoid(edges[grades + 1] - score)
        likelihood = np.maximum(above - below, 1e-12)
        slope_w = np.bincount(columns, (1 - above - below)[rows], len(picked)) + RIDGE * weights
        slope_t = np.bincount(grades, -above * (1 - above) / likelihood, levels + 1)[:levels]
        slope_t += np.bincount(grades, below * (1 - below) / likelihood, levels + 1)[1:]
        slope = np.concatenate([slope_w, slope_t])
        momentum = 0.9 * momentum + 0.1 * slope
        memory = 0.99 * memory + 0.01 * slope**2
        change = STEP_SIZE * momentum / (1 - 0.9**step) / (np.sqrt(memory / (1 - 0.99**step)) + 1e-8)
        weights -= change[: len(picked)]
        thresholds = np.maximum.accumulate(thresholds - change[len(picked) :])
    full = np.zeros(BUCKETS, np.float32)
    full[picked] = weights
    return SeverityModel(full, thresholds)


def _near_copies(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > NEAR_COPY * (len(a) + len(b) - shared)


def train(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> SeverityModel:
    """Fit on at most ``max_training_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``grade`` (0 is harmless). Near copies would repeat one opinion:
    of texts with one grade that share their two lowest and two highest buckets, and more than
    ``NEAR_COPY`` of all, only one is used.
    """
    graded = labels.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([word_buckets(t).astype(np.int32).tobytes() for t in texts.to_pylist()], pa.binary())

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "grade", buckets("text").alias("words"))
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    distinct: dict[tuple[int, ...], list[np.ndarray]] = {}
    for grade, words in zip(table.column("grade").to_pylist(), table.column("words")):
        marked = np.frombuffer(words.as_buffer(), np.int32)
        if len(marked):
            alike = distinct.setdefault((grade, *marked[:2].tolist(), *marked[-2:].tolist()), [])
            if not any(_near_copies(marked, other) for other in alike):
                alike.append(marked)
    used = [(marked, key[0]) for key, alike in distinct.items() for marked in alike]
    return fit([m for m, _ in used], np.array([g for _, g in used], np.int64))


def severity(spark: SparkSession, model: SeverityModel, text: Column) -> Column:
    """Expected severity of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.severity([word_buckets(t) for t in texts.to_pylist()]), pa.float64())

    return score(text)


def severity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from the labels table: 0 harmless, 1 toxic in an otherwise good text, 2 toxic in a poor one."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return labels.select("doc_id", grade.alias("grade"))


def toxic_threshold(model: SeverityModel) -> float:
    """Expected severity of a text that is as likely toxic as not."""
    return float(_sigmoid(model.thresholds[0] - model.thresholds).sum()) if np.isfinite(model.thresholds[0]) else np.inf


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents more likely harmless than toxic, in the input's columns."""
    model = train(docs, labels)
    return docs.where(severity(docs.sparkSession, model, F.col("text")) < toxic_threshold(model))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, severity_labels(spark, tables_dir))
    scored = docs.select("doc_id", severity(spark, model, F.col("text")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= toxic_threshold(model))
