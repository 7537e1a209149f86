"""Removes long passages that occur elsewhere, found by sorting suffixes.

A byte goes if any ``length``-byte string that covers it also starts at another place of the collection.
Sorting every suffix isn't needed for that. In each ``length``-byte string one place is marked, the
``GRAM`` bytes with the smallest hash; equal strings have the same mark. Only suffixes at marks whose
surroundings occur more than once are compared. A match is longer than the two halves next to its mark
together, so both places agree in the half after the mark or in the one before it: they meet by the hash
of either. A deep-shallow sort orders them, and the common prefixes of neighbours, to the right and to the
left of the mark, tell how far a match reaches.

Equal texts are worked on once. Texts that are one short phrase over and over would be marked at every
repeat; inside such a run all bytes go anyway, and only marks near its ends are kept. Repeats at varying
distances are no such run.

Defined results: a null text is empty; texts shorter than ``length`` bytes lose nothing; repeated rows
are equal texts and lose all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.suffix_sort import longest_matches
from civicspark.plans.store import scratch_table

LENGTH = 400
GRAM = 64
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 19
# Places are packed into the low bits of hashes, so marks are looked for in pieces of so many places.
PLACE_BITS = 22


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Mixed rolling hash of the ``GRAM`` bytes from each place on."""
    up = np.cumprod(np.full(len(data), BASE, np.uint64))
    down = np.cumprod(np.full(len(data) - GRAM + 1, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from prefix and suffix minima of blocks."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def marked_places(data: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marked places of the ``wanted`` strings of ``length`` bytes, and the hashes there.

    Pieces overlap by ``length - 1`` bytes, so each string lies whole in one of them.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    step = (1 << PLACE_BITS) - length
    places, found = [], []
    for at in range(0, len(wanted), step):
        hashes = gram_hashes(data[at : at + step + length - 1])
        keyed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        least = sliding_minimum(keyed, length - GRAM + 1)
        picked = np.unique((least[wanted[at : at + step]] & low).astype(np.int64))
        places.append(picked + at)
        found.append(hashes[picked].view(np.int64))
    distinct, first = np.unique(np.concatenate(places), return_index=True)
    return distinct, np.concatenate(found)[first]


def marks(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Marks of texts of at least ``length`` bytes, and the runs of a short repeated phrase.

    Returns text number, place, hash and end; the end is 0 for a mark, and for a run where it ends. A mark
    is listed with the hash of the half after it and with that of the half before it, where these exist.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) - length + 2, np.int8)
    inside[starts] += 1
    inside[starts + sizes - length + 1] -= 1
    places, found = marked_places(data, np.cumsum(inside[:-1], dtype=np.int8) > 0, length)
    owner = np.searchsorted(starts, places, "right") - 1

    apart = np.diff(places)
    near = (apart <= GRAM) & (found[1:] == found[:-1]) & (owner[1:] == owner[:-1])
    near[1:] &= ~near[:-1] | (apart[1:] == apart[:-1])
    number = np.concatenate([[0], np.cumsum(~near)])
    opens = np.flatnonzero(np.concatenate([[True], ~near]))
    closes = np.append(opens[1:], len(places)) - 1
    first, last = places[opens][number], places[closes][number]
    kept = (places - first <= 2 * length) | (last - places <= 2 * length)
    runs = (closes > opens) & (places[closes] + GRAM - places[opens] >= length + GRAM)
    local = places - starts[owner]
    opened = opens[runs]
    after = (length + GRAM) // 2
    before = length - after + 1
    ahead = np.flatnonzero(kept & (local + after <= sizes[owner]))
    behind = np.flatnonzero(kept & (local >= before))
    halves = [xxhash.xxh64_intdigest(joined[p : p + after]) for p in places[ahead].tolist()]
    halves += [xxhash.xxh64_intdigest(joined[p - before : p + GRAM], 1) for p in places[behind].tolist()]
    listed = np.concatenate([ahead, behind])
    return (
        np.concatenate([owner[listed], owner[opened]]),
        np.concatenate([local[listed], local[opened]]),
        np.concatenate([np.array(halves, np.uint64).view(np.int64), found[opened]]),
        np.concatenate([np.zeros(len(listed), np.int64), (local[closes] + GRAM)[runs]]),
    )


def _mark_texts(length: int):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            keys: list[bytes] = []
            texts: list[bytes] = []
            size = 0
            for row, key in enumerate(batch.column("key").to_pylist()):
                if key not in seen:
                    seen.add(key)
                    keys.append(key)
                    texts.append(batch.column("content")[row].as_py())
                    size += len(texts[-1])
                if texts and (size >= CHUNK_BYTES or row == batch.num_rows - 1):
                    owner, place, found, end = marks(texts, length)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "key": pa.array(keys, pa.binary()).take(pa.array(owner)),
                            "place": pa.array(place.astype(np.int32)),
                            "gram": pa.array(found),
                            "end": pa.array(end.astype(np.int32)),
                        }
                    )
                    keys, texts, size = [], [], 0

    return mark


def _contexts(length: int):
    """What can belong to a match around each mark: reversed bytes before it, and bytes from it on."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*[batch.column(c).to_pylist() for c in ("key", "content", "marks")]):
                yield pa.RecordBatch.from_pydict(
                    {
                        "gram": pa.array([m["gram"] for m in found], pa.int64()),
                        "key": pa.array([key] * len(found), pa.binary()),
                        "place": pa.array([m["place"] for m in found], pa.int32()),
                        "before": pa.array([text[max(0, m["place"] - length + GRAM) : m["place"]][::-1] for m in found], pa.binary()),
                        "after": pa.array([text[m["place"] : m["place"] + length] for m in found], pa.binary()),
                    }
                )

    return cut


def _match_groups(length: int):
    """Matches around the marks of each hash; rows arrive sorted by it."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[bytes, int, int]] = []
        for _, group in groupby(rows(batches), key=lambda row: row[0]):
            same: dict[tuple[bytes, bytes], set[tuple[bytes, int]]] = {}
            for _, key, place, before, after in group:
                same.setdefault((before, after), set()).add((key, place))
            contexts = list(same)
            reaches = longest_matches([c[0] for c in contexts], [c[1] for c in contexts], length)
            for (before, after), (left, right) in zip(contexts, reaches):
                members = same[before, after]
                if len(members) > 1 and len(before) + len(after) >= length:
                    left, right = len(before), len(after)
                if right:
                    out.extend((key, place - left, place + right) for key, place in members)
            if len(out) > 10_000:
                yield _spans(out)
                out = []
        yield _spans(out)

    return match


def _spans(found: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    keys, starts, ends = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans as maximal runs."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged]


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key``, ``content`` and ``spans`` (may overlap) of texts with repeated strings.

    ``texts`` has ``key`` (equal for equal texts), ``rank`` and ``content`` (binary); of rows with one key,
    the row with the smallest rank stands for all.
    """
    long = texts.where(F.octet_length("content") >= length)
    found = scratch_table(
        long.select("key", "content").mapInArrow(_mark_texts(length), "key binary, place int, gram bigint, end int"), "marks"
    )
    spot = F.xxhash64("key", "place")
    repeated = found.where(F.col("end") == 0).groupBy("gram").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where("a <> b")
    # Stored, so that the join below shuffles both sides itself and can split the marks of a very common passage.
    repeated = scratch_table(repeated.select("gram"), "repeated-marks")
    runs = found.where(F.col("end") > 0)
    by_text = (
        found.where(F.col("end") == 0).join(repeated, "gram").unionByName(runs)
        .groupBy("key")
        .agg(F.collect_set(F.struct("place", "gram", "end")).alias("marks"))
    )
    chosen = long.groupBy("key").agg(F.min("rank").alias("rank"))
    marked = scratch_table(long.join(by_text.join(chosen, "key"), ["key", "rank"]).select("key", "content", "marks"), "marked-texts")
    contexts = marked.select("key", "content", F.filter("marks", lambda m: m["end"] == 0).alias("marks")).mapInArrow(
        _contexts(length), "gram bigint, key binary, place int, before binary, after binary"
    )
    matches = contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_match_groups(length), "key binary, start int, end int")
    spans = matches.unionByName(runs.select("key", F.col("place").alias("start"), "end"))
    return marked.select("key", "content").join(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "key")


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, runs, kept = [], [], []
        for content, spans in zip(batch.column("content").to_pylist(), batch.column("spans").to_pylist()):
            merged = merge_spans([(s["start"], s["end"]) for s in spans])
            edges = [0, *[edge for span in merged for edge in span], len(content)]
            kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(content) - len(kept[-1]))
            runs.append(len(merged))
        yield pa.RecordBatch.from_pydict(
            {"key": batch.column("key"), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())}
        )


def cut_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of texts that lose some but occur once."""
    return repeated_spans(texts, length).mapInArrow(_cut_out, "key binary, n_removed bigint, n_spans bigint, kept binary")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many bytes are repeated elsewhere, the digest of the rest, and whether any went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    content = F.coalesce("text", F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(content, 256))
    ids = scratch_table(docs.select("doc_id", digest.alias("digest"), F.octet_length(content).cast("long").alias("n_bytes")), "digests")
    rank = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    cut = cut_repeats(docs.select(digest.alias("key"), rank.alias("rank"), content.alias("content")))
    cut = cut.select(F.col("key").alias("digest"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept"))
    copies = ids.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    whole = F.col("copies").isNotNull() & (F.col("n_bytes") >= LENGTH)
    report = ids.join(copies.join(cut, "digest", "full"), "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", F.lower(F.hex("digest")))).alias("kept_sha256"),
    )
    return report.withColumn("has_repeats", F.col("n_removed") > 0)
