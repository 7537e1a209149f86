"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Every fingerprint's Hamming distances to a set of reference fingerprints are computed once. By the
triangle inequality two fingerprints within ``max_bits`` differ by at most that much in each of
these distances, so a pair with a larger coordinate difference is discarded unseen; the survivors'
real distance is then verified.

Pairs meet by an equi-join: cut into ``max_bits + 2`` blocks, close fingerprints agree in at least
two whole blocks. Copies share one fingerprint and are joined as one row.

Defined results: texts without words (null ones too) have fingerprint zero and are linked like any
other; rows that repeat both id and text count as one document and stay or go together.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.graph import connected_components
from civicspark.plans.store import scratch_table

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = 16
HASH_SEED = 42


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is the majority of that bit over all its word shingles' hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words - 1 :].tolist())] or [digest(joined, HASH_SEED)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes())


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column (a signed 64-bit integer) of a text column."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_of(t.as_py() or b"", words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of_batch(text.cast("binary"))


def pivot_values(count: int = PIVOTS) -> list[int]:
    """Reference fingerprints: hashes of the numbers from zero, so half of all bits apart on average."""
    return [xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(count)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) at most ``max_bits`` apart."""
    table = prints.select(
        "fp",
        F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(p)))).cast("byte") for p in pivot_values(pivots)]).alias("far"),
    )
    count = max_bits + 2
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = [sum(1 << bit for b in pair for bit in range(edges[b], edges[b + 1])) for pair in combinations(range(count), 2)]
    keyed = table.select(
        "fp",
        "far",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("blocks", "value"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = reduce(F.greatest, [F.abs(F.col("a.far")[i] - F.col("b.far")[i]) for i in range(pivots)])
    return a.join(
        b,
        (F.col("a.blocks") == F.col("b.blocks"))
        & (F.col("a.value") == F.col("b.value"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (apart <= max_bits)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's id with its fingerprint and the smallest id reachable over close fingerprints."""
    prints = scratch_table(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fp")), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("smallest"))
    groups = connected_components(distinct.select(F.col("fp").alias("id")), close_pairs(distinct, max_bits))
    members = distinct.join(groups.withColumnRenamed("id", "fp"), "fp")
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = members.join(smallest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select("id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without an id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
