"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded: how often each kind
of character follows each other kind, and which words occur (hashed). A hidden layer turns that into a short
vector; gated attention weighs the passages of a document, and the weighted vector is scored. So a document
can be judged by the one passage that gives it away, however long the rest is.

The model is fitted on at most ``max_training_rows`` labelled documents; every document is scored whole.

Defined results: null and empty texts are one empty passage and get the model's score for it; without labels
of both kinds every score is the share of good labels, or 0.5 without any. Null labels are ignored, and of
repeated labels the lower counts. A column ``score`` stays, and the new one is then called ``score_2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.columns import free_name

PASSAGE_BYTES = 512
CHUNK_PASSAGES = 2048
# Kinds of characters: capitals, other letters, digits, blanks, line feeds, then groups of signs and the rest.
SIGN_GROUPS = [b".", b",;:", b"!?", b"'\"`", b"()[]{}<>", b"|/\\", b"*", b"#", b"$%&@", b"-_=+~^"]
KINDS = 6 + len(SIGN_GROUPS)
WORD_BUCKETS = 128
WIDTH = KINDS * KINDS + WORD_BUCKETS
HIDDEN, GATES = 16, 8
BASE = 0x9E3779B97F4A7C15
MAX_TRAINING_ROWS = 4_000
EPOCHS, BATCH_DOCS, STEP_SIZE, RIDGE = 30, 128, 0.01, 1e-4
GOOD_SCORE = 0.7


def _kinds() -> np.ndarray:
    kinds = np.full(256, KINDS - 1, np.int64)
    kinds[128:] = 1
    kinds[ord("A") : ord("Z") + 1], kinds[ord("a") : ord("z") + 1], kinds[ord("0") : ord("9") + 1] = 0, 1, 2
    kinds[[9, 13, 32]], kinds[10] = 3, 4
    for group, signs in enumerate(SIGN_GROUPS):
        kinds[list(signs)] = 5 + group
    return kinds


KIND_OF_BYTE = _kinds()


def passages(text: bytes | None) -> list[bytes]:
    """A text in pieces of ``PASSAGE_BYTES``; at least one, which may be empty."""
    text = text or b""
    return [text[at : at + PASSAGE_BYTES] for at in range(0, len(text), PASSAGE_BYTES)] or [b""]


def encode(pieces: list[bytes]) -> np.ndarray:
    """One row per passage: roots of the shares of pairs of character kinds and of hashed words."""
    data = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    owner = np.repeat(np.arange(len(pieces)), sizes)
    kinds = KIND_OF_BYTE[data]
    inside = owner[1:] == owner[:-1]
    pairs = (owner[:-1] * KINDS + kinds[:-1]) * KINDS + kinds[1:]
    styles = np.bincount(pairs[inside], minlength=len(pieces) * KINDS * KINDS).reshape(len(pieces), -1)

    blank = np.concatenate([[True], (kinds == 3) | (kinds == 4)])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    up = np.cumprod(np.full(len(data), BASE, np.uint64))
    down = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    hashes = (sums[ends] - sums[starts]) * down[starts] * np.uint64(BASE)
    buckets = (hashes >> np.uint64(32)).astype(np.int64) % WORD_BUCKETS
    words = np.bincount(owner[starts] * WORD_BUCKETS + buckets, minlength=len(pieces) * WORD_BUCKETS).reshape(len(pieces), -1)
    shares = [counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) for counts in (styles, words)]
    return np.sqrt(np.concatenate(shares, axis=1)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Weights of the encoder, of the gated attention and of the final score."""

    base: float = 0.0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, base: float, seed: int = 1) -> QualityModel:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, HIDDEN), "shift": (HIDDEN,), "signal": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "judge": (HIDDEN,), "bias": (1,)}
        flat = ("shift", "bias")
        return cls(base, {name: np.zeros(shape) if name in flat else rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()})

    def forward(self, encoded: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts``, with all that led to them."""
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(encoded))))
        hidden = np.tanh(encoded @ w["encode"] + w["shift"])
        signal, gate = np.tanh(hidden @ w["signal"]), _sigmoid(hidden @ w["gate"])
        pull = (signal * gate) @ w["attend"]
        pull = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
        attention = pull / np.add.reduceat(pull, starts)[owner]
        whole = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = _sigmoid(whole @ w["judge"] + w["bias"] + self.base)
        return {"owner": owner, "hidden": hidden, "signal": signal, "gate": gate, "attention": attention, "whole": whole, "score": score}

    def slopes(self, encoded: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, f = self.weights, self.forward(encoded, starts)
        error = (f["score"] - labels) / len(labels)
        back = (error[:, None] * w["judge"])[f["owner"]]
        from_attention = f["attention"] * (f["hidden"] * back).sum(axis=1)
        pull = from_attention - f["attention"] * np.add.reduceat(from_attention, starts)[f["owner"]]
        signal = pull[:, None] * w["attend"] * f["gate"] * (1 - f["signal"] ** 2)
        gate = pull[:, None] * w["attend"] * f["signal"] * f["gate"] * (1 - f["gate"])
        hidden = f["attention"][:, None] * back + signal @ w["signal"].T + gate @ w["gate"].T
        hidden *= 1 - f["hidden"] ** 2
        return {
            "encode": encoded.T @ hidden,
            "shift": hidden.sum(axis=0),
            "signal": f["hidden"].T @ signal,
            "gate": f["hidden"].T @ gate,
            "attend": (f["signal"] * f["gate"]).T @ pull,
            "judge": f["whole"].T @ error,
            "bias": np.array([error.sum()]),
        }

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores of whole texts, some passages at a time."""
        if not self.weights:
            return np.full(len(texts), _sigmoid(np.array(self.base)))
        found = np.zeros(len(texts))
        for first, group in _groups(texts):
            sizes = [len(pieces) for pieces in group]
            encoded = np.concatenate([encode(part) for part in _parts([p for pieces in group for p in pieces])])
            found[first : first + len(group)] = self.forward(encoded, np.cumsum(sizes) - sizes)["score"]
        return found


def _parts(pieces: list[bytes]) -> Iterator[list[bytes]]:
    for at in range(0, len(pieces), CHUNK_PASSAGES):
        yield pieces[at : at + CHUNK_PASSAGES]


def _groups(texts: list[bytes | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Texts as lists of passages, in groups of about ``CHUNK_PASSAGES``, with the number of the first text."""
    group: list[list[bytes]] = []
    first = size = 0
    for row, text in enumerate(texts):
        group.append(passages(text))
        size += len(group[-1])
        if size >= CHUNK_PASSAGES or row == len(texts) - 1:
            yield first, group
            group, first, size = [], row + 1, 0


def fit(bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on encoded documents, each a table of passages, by adaptive gradient steps in a fixed order."""
    good = float(labels.mean()) if len(labels) else 0.5
    if good in (0.0, 1.0) or not len(labels):
        return QualityModel(float(np.log((good + 1e-6) / (1 - good + 1e-6))))
    model, rng = QualityModel.fresh(float(np.log(good / (1 - good)))), np.random.default_rng(2)
    momentum = {name: np.zeros_like(value) for name, value in model.weights.items()}
    memory = {name: np.zeros_like(value) for name, value in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH_DOCS):
            picked = order[at : at + BATCH_DOCS]
            sizes = np.array([len(bags[i]) for i in picked])
            slopes = model.slopes(np.concatenate([bags[i] for i in picked]).astype(np.float32), np.cumsum(sizes) - sizes, labels[picked])
            step += 1
            for name, slope in slopes.items():
                slope = slope + RIDGE * model.weights[name]
                momentum[name] = 0.9 * momentum[name] + 0.1 * slope
                memory[name] = 0.999 * memory[name] + 0.001 * slope**2
                change = momentum[name] / (1 - 0.9**step) / (np.sqrt(memory[name] / (1 - 0.999**step)) + 1e-8)
                model.weights[name] = model.weights[name] - STEP_SIZE * change
    return model


def train(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_training_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is not).
    """
    judged = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = docs.select("doc_id").distinct().join(judged, "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([np.concatenate([encode(part) for part in _parts(passages(t.as_py()))]).astype(np.float16).tobytes() for t in texts], pa.binary())

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    table = rows.select("doc_id", "quality", encoded("text").alias("encoded")).toArrow().sort_by("doc_id")
    bags = [np.frombuffer(value.as_buffer(), np.float16).reshape(-1, WIDTH) for value in table.column("encoded")]
    return fit(bags, np.array(table.column("quality").to_pylist(), np.float64))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist()), pa.float64())

    return docs.withColumn(free_name(docs.columns, "score"), scores(F.col(text_col).cast("binary")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fourth of them, chosen by id, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
