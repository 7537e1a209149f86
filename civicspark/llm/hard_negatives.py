"""Hard-negative mining over Hilbert-ordered blocks with zone maps.

Vectors are ordered along a Hilbert curve through the dimensions that vary most, so neighbours end up in the same
block. Blocks of ``BLOCK_ROWS`` vectors are stored as Parquet rows, beside the smallest and largest value of
every dimension in the block. By interval arithmetic these zone maps bound the scores that an anchor can
reach in a block. Anchors look for their positives first. Each positive then opens a window of scores for
negatives, and only blocks whose bounds reach into an anchor's windows are compared with it; files without
such a block aren't read.

Anchors come in passes of about ``ANCHORS_PER_PASS``, which travel to every task, and each task returns at most a few
rows per anchor. Zone maps save work where vectors form clusters; directions spread evenly over many
dimensions leave every block possible, and then each is compared.

Defined results: a score is the integer inner product of components ``floor(scale * x)``, exact below 2^53.
Rows with a null label or vector, or any null or non-finite component, take no part; shorter vectors count
as if filled with zeros. Rows that repeat an id are rows of their own, also as anchors, but never partners of
that id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.plans.store import scratch_table

SCALE = 256
BLOCK_ROWS = 1024
ANCHORS_PER_PASS = 8192
ANCHORS_AT_ONCE = 1024
CURVE_DIMS, CURVE_BITS = 12, 5


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives are wanted, and the window in percent of the positive's score."""

    positives: int = 5
    negatives: int = 5
    low: int = 80
    high: int = 100


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of integer points, shape (rows, dimensions), along the Hilbert curve through their grid.

    The coordinates are turned level by level into the frame of the cell that holds the point; a Gray code of
    what remains is the way travelled along the curve.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for axis in x:
            upper = (axis & side) > 0
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(x, x[1:]):
        axis ^= before
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


def components(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components as floats, shape (rows, width), of a list column without nulls."""
    sizes = np.diff(vectors.offsets.to_numpy())
    table = np.zeros((len(vectors), width))
    table[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.floor(SCALE * table)


def usable(rows: DataFrame) -> DataFrame:
    """Rows that can take part: ``id``, ``label`` and ``vector`` with finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)


def store_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """All rows in Hilbert order as blocks with zone maps, stored by ``shelf``, and the width of vectors."""
    spark = rows.sparkSession
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, squares, least, most = 0, np.zeros(width), np.zeros(width), np.full(width, np.inf), np.full(width, -np.inf)
        for batch in batches:
            if batch.num_rows:
                x = components(batch.column(0), width)
                count, sums, squares = count + len(x), sums + x.sum(axis=0), squares + (x**2).sum(axis=0)
                least, most = np.minimum(least, x.min(axis=0)), np.maximum(most, x.max(axis=0))
        if count:
            yield pa.RecordBatch.from_pydict({"dim": np.arange(width), "n": np.full(width, count), "s": sums, "q": squares, "low": least, "high": most})

    dims = rows.select("vector").mapInArrow(spread, "dim long, n long, s double, q double, low double, high double").groupBy("dim")
    variance = F.sum("q") / F.sum("n") - (F.sum("s") / F.sum("n")) ** 2
    widest = dims.agg(F.min("low").alias("low"), F.max("high").alias("high"), variance.alias("v")).orderBy(F.desc("v"), "dim").limit(CURVE_DIMS).collect()
    chosen, low, high = [r.dim for r in widest], np.array([r.low for r in widest]), np.array([r.high for r in widest])

    @F.arrow_udf("long")
    def place(vectors: pa.Array) -> pa.Array:
        if not chosen:
            return pa.array([0] * len(vectors), pa.int64())
        share = (components(vectors, width)[:, chosen] - low) / np.maximum(high - low, 1)
        return pa.array(hilbert_keys((share * ((1 << CURVE_BITS) - 1)).astype(np.int64)))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = components(part.column("vector"), width)
                kind = next(k for k in ("int16", "int32", "float64") if k == "float64" or np.abs(x).max(initial=0) <= np.iinfo(k).max)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shelf": part.column("shelf")[:1],
                        "low": [x.min(axis=0).tobytes()],
                        "high": [x.max(axis=0).tobytes()],
                        "ids": [part.column("id").to_numpy().tobytes()],
                        "labels": [part.column("label").to_numpy().tobytes()],
                        "kind": [kind],
                        "vectors": [x.astype(kind).tobytes()],
                    }
                )

    placed = rows.select("id", "label", "vector", place("vector").alias("place"))
    sorted_rows = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").withColumn("shelf", F.spark_partition_id())
    schema = "shelf int, low binary, high binary, ids binary, labels binary, kind string, vectors binary"
    return scratch_table(sorted_rows.mapInArrow(pack, schema), "vector-blocks", ["shelf"]), width


@dataclass
class Anchors:
    """Anchors of one pass, with the scores of their positives once these are known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray | None = None

    def reachable(self, low: np.ndarray, high: np.ndarray, mining: Mining) -> np.ndarray:
        """Anchors with a window that a block of these bounds may reach."""
        least, most = score_bounds(self.vectors, low, high)
        opened = np.where(self.scores >= 0, self.scores, np.nan)
        return ((100 * most[:, None] >= mining.low * opened) & (100 * least[:, None] <= mining.high * opened)).any(axis=1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one at a time, with their arrays read."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
            vectors = np.frombuffer(block["vectors"], block["kind"]).astype(np.float64).reshape(len(ids), -1)
            yield {"ids": ids, "labels": labels, "vectors": vectors, "low": np.frombuffer(block["low"]), "high": np.frombuffer(block["high"])}


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the smaller id first among equals."""
    return np.lexsort((ids, -scores))[:count]


class Shortlists:
    """The best partners of every anchor seen by one task, as (score, id)."""

    def __init__(self, size: int):
        self.scores = [np.zeros(0) for _ in range(size)]
        self.ids = [np.zeros(0, np.int64) for _ in range(size)]

    def batches(self) -> Iterator[pa.RecordBatch]:
        sizes = [len(s) for s in self.scores]
        if sum(sizes):
            anchor = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_pydict({"anchor": anchor, "partner": np.concatenate(self.ids), "score": np.concatenate(self.scores).astype(np.int64)})


PARTNERS = "anchor long, partner long, score long"


def _top(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "partner")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def find_positives(blocks: DataFrame, anchors: Anchors, mining: Mining) -> DataFrame:
    """Each anchor's best rows of its own label: ``anchor`` (its number), ``partner``, ``score`` and ``rank``."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        lists, floor = Shortlists(len(known.ids)), np.full(len(known.ids), -np.inf)
        for block in _blocks(batches):
            ids, labels, vectors = block["ids"], block["labels"], block["vectors"]
            possible = np.flatnonzero(score_bounds(known.vectors, block["low"], block["high"])[1] >= floor)
            for some in np.split(possible, range(ANCHORS_AT_ONCE, len(possible), ANCHORS_AT_ONCE)):
                scores = known.vectors[some] @ vectors.T
                fits = (scores >= floor[some, None]) & (known.labels[some, None] == labels) & (known.ids[some, None] != ids)
                for at in np.flatnonzero(fits.any(axis=1)).tolist():
                    a = some[at]
                    both, names = np.append(lists.scores[a], scores[at, fits[at]]), np.append(lists.ids[a], ids[fits[at]])
                    best = _best(both, names, mining.positives)
                    lists.scores[a], lists.ids[a] = both[best], names[best]
                    if len(best) == mining.positives:
                        floor[a] = both[best[-1]]
        yield from lists.batches()

    return _top(blocks.mapInArrow(search, PARTNERS), ["anchor"], mining.positives)


def find_negatives(blocks: DataFrame, anchors: Anchors, mining: Mining) -> DataFrame:
    """Rows of other labels that are among the best in one of their anchor's windows, for at least one task."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(anchors)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [shared.value.reachable(np.frombuffer(r["low"]), np.frombuffer(r["high"]), mining).any() for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pydict({"shelf": batch.column("shelf").filter(pa.array(wanted, pa.bool_()))})

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        lists = Shortlists(len(known.ids))
        with np.errstate(invalid="ignore"):
            lowest, highest = np.nanmin(known.scores, axis=1, initial=np.inf), np.nanmax(known.scores, axis=1, initial=-np.inf)
        for block in _blocks(batches):
            ids, labels, vectors = block["ids"], block["labels"], block["vectors"]
            possible = np.flatnonzero(known.reachable(block["low"], block["high"], mining))
            for some in np.split(possible, range(ANCHORS_AT_ONCE, len(possible), ANCHORS_AT_ONCE)):
                scores = known.vectors[some] @ vectors.T
                fits = (100 * scores >= mining.low * np.maximum(lowest[some, None], 0)) & (100 * scores <= mining.high * highest[some, None])
                fits &= (known.labels[some, None] != labels) & (known.ids[some, None] != ids)
                for at in np.flatnonzero(fits.any(axis=1)).tolist():
                    a = some[at]
                    both, names = np.append(lists.scores[a], scores[at, fits[at]]), np.append(lists.ids[a], ids[fits[at]])
                    order = _best(both, names, len(both))
                    kept = np.zeros(len(order), bool)
                    for positive in known.scores[a]:
                        inside = (100 * both[order] >= mining.low * positive) & (100 * both[order] <= mining.high * positive)
                        kept[np.flatnonzero(inside)[: mining.negatives]] = True
                    lists.scores[a], lists.ids[a] = both[order[kept]], names[order[kept]]
        yield from lists.batches()

    # One number per range partition of the blocks at most.
    shelves = [r.shelf for r in blocks.select("shelf", "low", "high").mapInArrow(choose, "shelf int").distinct().collect()]
    return blocks.where(F.col("shelf").isin(shelves)).mapInArrow(search, PARTNERS)


def mine(rows: DataFrame, is_anchor: Column, mining: Mining = Mining(), anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` has ``id``, ``label`` and ``vector``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    good = usable(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")))
    blocks, width = store_blocks(good)
    queries = good.where(is_anchor)
    passes = 1 + queries.count() // anchors_per_pass
    mined = []
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks().sort_by("id")
        vectors = [components(chunk, width) for chunk in part.column("vector").chunks]
        anchors = Anchors(part.column("id").to_numpy(), part.column("label").to_numpy(), np.concatenate([np.zeros((0, width)), *vectors]))
        positives = find_positives(blocks, anchors, mining).toArrow()
        anchors.scores = np.full((len(anchors.ids), mining.positives), np.nan)
        anchor, rank = positives.column("anchor").to_numpy(), positives.column("rank").to_numpy()
        anchors.scores[anchor, rank - 1] = positives.column("score").to_numpy()
        opened = pa.table(
            {"anchor": anchor, "anchor_id": anchors.ids[anchor], "positive_id": positives.column("partner"), "place": rank, "positive_score": positives.column("score")}
        )
        windows = spark.createDataFrame(opened)
        found = windows.join(find_negatives(blocks, anchors, mining), "anchor").where(
            (100 * F.col("score") >= mining.low * F.col("positive_score")) & (100 * F.col("score") <= mining.high * F.col("positive_score"))
        )
        best = _top(found, ["anchor", "place"], mining.negatives)
        mined.append(
            best.select("anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
        if passes > 1:
            mined[-1] = scratch_table(mined[-1], "hard-negatives")
    return reduce(DataFrame.unionByName, mined)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives in the embeddings table; every hundredth vector is an anchor.

    A seventh of the labels is moved on by one, so that some rows close to an anchor carry another label.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")), F.col("id") % 100 == 0)
