"""Benchmark decontamination by greedy string tiling.

Documents and test items are joined on shared seeds, runs of ``MIN_MATCH`` words. For each pair that
could reach the threshold, the longest common word runs are marked one after another, without
overlap, down to the seed length; running Karp-Rabin hashes find the runs of one length, and the words
confirm them. The share of an item's words under such tiles is its coverage, so a passage is caught
also when its sentences were reordered. Where a tile ends at a number of the item and the text has another
number there, it is another exercise of the same wording and doesn't match.

Items of fewer than ``MIN_MATCH`` words match where all their words follow each other. Such a match is
weak evidence: every text says "yes" somewhere. It is always reported, but decides about a document only
if the item has several words and is rare, which a count over all documents tells. In scripts without
blanks each character counts as a word.

The benchmark is dealt into blocks of about ``BLOCK_WORDS`` words and one block at a time is
broadcast, so neither its size nor that of the documents matters to a task's memory.

Defined results: null and empty texts and items match nothing; repeated items are reported once per row.
If the documents have a column ``leaks`` already, it stays and the new one is called ``leaks_2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.columns import free_name, free_names
from civicspark.llm.words import UNSPACED, full_words, is_figure
from civicspark.plans.store import scratch_table

MIN_MATCH = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 1_000_000
# A short item decides only if at most this share of the documents, or a single one, has it.
RARE_SHARE = 1e-4
BASE = 0x9E3779B97F4A7C15
HITS = "array<struct<item_id:bigint,coverage:double,decisive:boolean>>"


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    up = np.cumprod(np.full(len(words), BASE, np.uint64))
    down = np.cumprod(np.full(len(words), pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.astype(np.uint64) * up)])
    return (sums[length:] - sums[:-length]) * down[: len(words) - length + 1]


def tiles(text: np.ndarray, item: np.ndarray, longest: int, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles that ``item`` shares with ``text``: place in the text, place in the item and length.

    Negative words match nothing. ``longest`` is an upper bound of the longest common run.
    """
    text_free, item_free = text >= 0, np.ones(len(item), bool)
    found = []
    for length in range(min(longest, len(item), len(text)), min_match - 1, -1):
        places: dict[int, list[int]] = {}
        for at, value in enumerate(run_hashes(item, length).tolist()):
            if item_free[at : at + length].all():
                places.setdefault(value, []).append(at)
        hashes = run_hashes(text, length)
        for start in np.flatnonzero(np.isin(hashes, np.fromiter(places, np.uint64, len(places)))).tolist():
            if not text_free[start : start + length].all():
                continue
            for at in places[int(hashes[start])]:
                if item_free[at : at + length].all() and np.array_equal(text[start : start + length], item[at : at + length]):
                    text_free[start : start + length] = item_free[at : at + length] = False
                    found.append((start, at, length))
                    break
    return found


def tiled_words(text: np.ndarray, item: np.ndarray, longest: int, min_match: int = MIN_MATCH) -> int:
    """How many words of ``item`` lie under greedy tiles shared with ``text``."""
    return sum(length for *_, length in tiles(text, item, longest, min_match))


class SeedIndex:
    """The seeds of a block of test items, and the check of a text against them."""

    def __init__(self, items: list[tuple[int, str]], min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE):
        self.min_match, self.min_coverage = min_match, min_coverage
        self.numbers: dict[str, int] = {}
        self.ids = [item_id for item_id, _ in items]
        self.items = [
            np.array([self.numbers.setdefault(w, len(self.numbers)) for w in full_words(text)], np.int64) for _, text in items
        ]
        self.figures = np.array([is_figure(w) for w in self.numbers], bool)
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for owner, item in enumerate(self.items):
            if 0 < len(item) < min_match:
                self.short.setdefault(len(item), {}).setdefault(tuple(item.tolist()), []).append(owner)
        self.common: set[int] = set()
        self.short_hashes = {n: np.concatenate([run_hashes(np.array(item), n) for item in same]) for n, same in self.short.items()}
        hashes = [run_hashes(item, min_match) for item in self.items]
        order = np.argsort(np.concatenate([*hashes, np.zeros(0, np.uint64)]), kind="stable")
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])[order]
        self.owners = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.places = np.concatenate([*[np.arange(len(h)) for h in hashes], np.zeros(0, np.int64)]).astype(np.int64)[order]

    def matches(self, text: str | None) -> list[dict]:
        """Items of which ``text`` covers at least ``min_coverage``."""
        words = full_words(text)
        numbers = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        short = [
            {"item_id": self.ids[owner], "coverage": 1.0, "decisive": len(self.items[owner]) > 1 and owner not in self.common}
            for owner in self.short_owners(numbers)
        ]
        return short + self._long_matches(words, numbers)

    def count_short(self, texts: list[str | None], counts: np.ndarray) -> None:
        """Add to ``counts`` in how many of ``texts`` each short item occurs."""
        for text in texts:
            words = [self.numbers.get(w, -1) for w in full_words(text)]
            counts[self.short_owners(np.array(words, np.int64))] += 1

    def short_owners(self, numbers: np.ndarray) -> list[int]:
        """Places in ``items`` of the short items that a text has."""
        found: list[int] = []
        for length, same in self.short.items():
            starts = np.flatnonzero(np.isin(run_hashes(numbers, length), self.short_hashes[length]))
            for run in np.unique(numbers[starts[:, None] + np.arange(length)], axis=0).tolist():
                found += same.get(tuple(run), [])
        return found

    def _long_matches(self, words: list[str], numbers: np.ndarray) -> list[dict]:
        if len(words) < self.min_match or not len(self.hashes):
            return []
        unknown = np.concatenate([[0], np.cumsum(numbers < 0)])
        starts = np.flatnonzero(unknown[self.min_match :] == unknown[: -self.min_match])
        if not len(starts):
            return []
        wanted = run_hashes(numbers, self.min_match)[starts]
        first, last = np.searchsorted(self.hashes, wanted), np.searchsorted(self.hashes, wanted, "right")
        counts = last - first
        if not counts.any():
            return []
        starts = np.repeat(starts, counts)
        entries = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        owners, places = self.owners[entries], self.places[entries]
        found = []
        for owner in np.unique(owners).tolist():
            mine = owners == owner
            coverage = self._coverage(words, numbers, self.items[owner], starts[mine], places[mine])
            if coverage >= self.min_coverage:
                found.append({"item_id": self.ids[owner], "coverage": coverage, "decisive": True})
        return found

    def _coverage(self, words: list[str], text: np.ndarray, item: np.ndarray, starts: np.ndarray, places: np.ndarray) -> float:
        run = np.arange(self.min_match)
        if len(np.unique(places[:, None] + run)) < self.min_coverage * len(item):
            return 0.0
        order = np.lexsort((starts, starts - places))
        diagonal, at = (starts - places)[order], starts[order]
        breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(at) != 1)) + 1
        longest = int(np.diff([0, *breaks.tolist(), len(at)]).max()) + self.min_match - 1
        reached = np.unique(starts[:, None] + run)
        gaps = np.flatnonzero(np.diff(reached) != 1) + 1
        origin = np.insert(reached, gaps, -1)
        found = tiles(np.where(origin < 0, -1, text[origin]), item, longest, self.min_match)
        if self._other_figures(words, item, [(int(origin[start]), at, length) for start, at, length in found]):
            return 0.0
        return sum(length for *_, length in found) / len(item)

    def _other_figures(self, words: list[str], item: np.ndarray, found: list[tuple[int, int, int]]) -> bool:
        """Whether a number of the item, next to a tile and under none, is another one in the text."""
        free = self.figures[item]
        for _, at, length in found:
            free[at : at + length] = False
        edges = [edge for start, at, length in found for edge in ((start - 1, at - 1), (start + length, at + length))]
        return any(
            0 <= there < len(words) and 0 <= here < len(item) and free[here] and is_figure(words[there]) and self.numbers.get(words[there]) != item[here]
            for there, here in edges
        )


def _matches_in(index: Broadcast):
    @F.arrow_udf(HITS)
    def matches(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("decisive", pa.bool_())]))
        return pa.array([index.value.matches(t) for t in texts.to_pylist()], kind)

    return matches


def common_short_items(texts: DataFrame, index: SeedIndex, rare_share: float = RARE_SHARE) -> set[int]:
    """Places of the short items in ``index`` that more texts have than leaks would explain.

    The counts, one per short item and task, are summed before they reach the driver.
    """
    if not index.short:
        return set()
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(shared.value.items), np.int64), 0
        for batch in batches:
            shared.value.count_short(batch.column(0).to_pylist(), counts)
            rows += batch.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"owner": pa.array([-1, *seen.tolist()], pa.int64()), "n": pa.array([rows, *counts[seen].tolist()], pa.int64())})

    totals = {r.owner: r.n for r in texts.mapInArrow(count, "owner bigint, n bigint").groupBy("owner").agg(F.sum("n").alias("n")).collect()}
    limit = max(1.0, rare_share * totals.pop(-1, 0))
    return {owner for owner, n in totals.items() if n > limit}


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``leaks``: the test items that each text contains.

    Each has ``item_id``, ``coverage`` and ``decisive``, which says whether the match alone shows a leak.
    ``benchmark`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    words = items.agg(F.sum(F.regexp_count("text", F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")))).first()[0] or 0
    blocks = 1 + int(words) // block_words
    leaks, digest = free_names(docs.columns, "leaks", "leak_digest")
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = SeedIndex([(r.item_id, r.text) for r in sorted(rows, key=repr)])
        index.common = common_short_items(docs.select(text_col), index)
        matches = _matches_in(spark.sparkContext.broadcast(index))
        if blocks == 1:
            return docs.withColumn(leaks, matches(F.col(text_col)))
        hits = docs.select(F.sha2(text_col, 256).alias(digest), matches(F.col(text_col)).alias("found"))
        parts.append(scratch_table(hits.where(F.size("found") > 0), "leaks"))
    # Matches depend on the text alone, so only digests and matches are carried between blocks.
    by_text = reduce(DataFrame.unionByName, parts).select(digest, F.explode("found").alias("hit")).groupBy(digest).agg(F.collect_set("hit").alias(leaks))
    found = docs.withColumn(digest, F.sha2(text_col, 256)).join(by_text, digest, "left")
    return found.select(*[docs[c] for c in docs.columns], F.coalesce(leaks, F.array().cast(HITS)).alias(leaks))


def is_contaminated(leaks: Column) -> Column:
    """Whether a column of matches holds one that shows a leak."""
    return F.exists(leaks, lambda hit: hit["decisive"])


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents into which no test item leaked, in the input's columns."""
    leaks = free_name(docs.columns, "leaks")
    return find_leaks(docs, benchmark).where(~is_contaminated(F.col(leaks))).select(*docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the benchmark items it contains and whether it counts as contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", is_contaminated(F.col("leaks")).alias("contaminated"), "leaks")
