"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting is one pass whose tasks each send one count vector per language; the resulting matrix of
log probabilities (``BUCKETS`` rows, one column per language) is broadcast, and texts are scored in
numpy batches: every n-gram picks its row and the rows of a text are added up.

Defined results: a null text or one without any letter is ``und`` with score 0; equal scores go to
the language first in alphabetical order; without any labelled text every document is ``und``. Of more than
``MAX_LANGUAGES`` labels, the most frequent are learned. Columns called ``lang_pred`` or ``score`` stay as
they are, and the new ones get the next free name (``score_2``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.columns import free_names

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
UNKNOWN = "und"
CHUNK_CHARS = 1 << 18
# Each language costs half a megabyte in the table that every task gets.
MAX_LANGUAGES = 256
MAYBE_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions and raised digits are none."""
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


def gram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order n, the bucket of the n-gram that starts at each character."""
    mixed = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        ahead = np.zeros_like(codes)
        ahead[: len(codes) - order + 1] = codes[order - 1 :]
        mixed = (mixed ^ ahead) * np.uint32(0x9E3779B1) + np.uint32(order)
        if order in ORDERS:
            yield (mixed >> np.uint32(16)).astype(np.int64)


def chunks(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters of texts, lower-cased and closed by a blank, in chunks with the place where each text starts.

    Chunks hold whole texts, so a chunk is at most ``CHUNK_CHARS`` longer than its longest text.
    """
    parts: list[str] = []
    size = 0
    for text in texts:
        parts.append(text.lower() + " ")
        size += len(parts[-1])
        if size >= CHUNK_CHARS:
            yield _coded(parts)
            parts, size = [], 0
    if parts:
        yield _coded(parts)


def _coded(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(lengths) - lengths


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for codes, _ in chunks(texts):
                for buckets in gram_buckets(codes):
                    counts += np.bincount(buckets, minlength=BUCKETS)
    yield from _vectors(totals)


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("counts").to_pylist()):
            totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, np.int64)
    yield from _vectors(totals)


def _vectors(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, counts in totals.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [counts.tobytes()]})


def train(labelled: DataFrame, max_languages: int = MAX_LANGUAGES) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, shape (BUCKETS, languages), from columns ``lang`` and ``text``."""
    schema = "lang string, counts binary"
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages + 1).collect()
    if len(common) > max_languages:
        known = known.where(F.col("lang").isin([row.lang for row in common[:max_languages]]))
    rows = known.mapInArrow(_count, schema).repartition("lang").mapInArrow(_add_up, schema).collect()
    rows.sort(key=lambda row: row.lang)
    counts = np.array([np.frombuffer(row.counts, np.int64) for row in rows], np.float64).reshape(-1, BUCKETS) + SMOOTHING
    return [row.lang for row in rows], np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def identify(docs: DataFrame, languages: list[str], weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language among those learned."""
    model = docs.sparkSession.sparkContext.broadcast((languages, weights))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, matrix = model.value
        values = [text or "" for text in texts.to_pylist()]
        sums = np.zeros((len(values), max(1, len(names))))
        done = 0
        for codes, starts in chunks(values if names else []):
            rows = sum(matrix[buckets] for buckets in gram_buckets(codes))
            sums[done : done + len(starts)] = np.add.reduceat(rows, starts, axis=0, dtype=np.float64)
            done += len(starts)
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        known = [bool(names) and has_letter(value) for value in values]
        return pa.StructArray.from_arrays(
            [
                pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array([float(s) if k else 0.0 for s, k in zip(share, known)], pa.float64()),
            ],
            ["lang", "score"],
        )

    found, lang_pred, score = free_names(docs.columns, "found", "lang_pred", "score")
    judged = docs.withColumn(found, predict(F.col(text_col)))
    return judged.select(*docs.columns, F.col(found)["lang"].alias(lang_pred), F.col(found)["score"].alias(score))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    languages, weights = train(docs.where(~held_out))
    scored = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, weights)
    return scored.select("doc_id", "held_out", "lang_pred", "score")
