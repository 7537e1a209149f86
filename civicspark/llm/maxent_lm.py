"""Language-model scoring with a hashed maximum-entropy model.

A word's probability is that of its class given the context, times that of its slot in the class given the
context and the class. Classes are the most frequent words (one each), all others by their last two bytes, and
one class for words seen once or never. In a class of the second kind the most frequent words have a slot each;
the others share slots by their first bytes, and split a slot by their counts. Both softmaxes add up hashed
features of the context: the word before, the one before it as a skip feature, and both together. The table of features grows with the number of distinct words, up to ``MOST_FEATURE_BITS``.

Training is one pass over all training texts in ``ROUNDS`` parts. In each, every task runs gradient
steps on its own texts from the common weights, and the changes are averaged per feature, weighted by
how often each task met it. Word counts cover all training texts. Only the ``HEAD_WORDS`` most frequent
words travel to every task; all others are looked up by a join when texts are scored, and in training a Bloom
filter of the words seen more than once tells them from those seen once.

Defined results: a null text is an empty one and consists of the closing token alone; without training
texts all words are unknown; rows that repeat both id and text get equal scores, one row each.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.store import scratch_table

OWN_CLASSES, ENDINGS = 31, 32
RARE = OWN_CLASSES + ENDINGS
CLASSES = RARE + 1
HEAD_WORDS = 1 << 17
# Slots of words with one of their own, and slots that the other words of a class share.
OWN_SLOTS, SHARED_SLOTS = 24, 8
SLOTS = OWN_SLOTS + SHARED_SLOTS
WORDS_PER_FEATURE_ROW = 64
FEWEST_FEATURE_BITS, MOST_FEATURE_BITS = 14, 16
FILTER_BITS_PER_WORD, MOST_FILTER_BYTES, FILTER_BLOCK = 12, 1 << 24, 1 << 16
ROUNDS = 2
STEP_TOKENS = 4096
# Every task of a training round sends its own table of weights, so it learns from several input splits.
SPLITS_PER_TASK = 3
SHORT_RUN = 16
LEARNING_RATE = 0.3
COUNTED_WORDS = 400_000
END = b""
HASH_SEED = 42
# Exponentials of such weights and a prior stay within single precision when multiplied.
LARGEST_WEIGHT = 12.0


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z), then the closing token."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def beginning(word: bytes) -> int:
    return zlib.crc32(word[:3]) % SHARED_SLOTS


class Numbers(dict):
    """Head words' numbers; any other word gets a number by its ending and its beginning."""

    def __missing__(self, word: bytes) -> int:
        return HEAD_WORDS + ending(word) * SHARED_SLOTS + beginning(word)


TAIL_NUMBERS = ENDINGS * SHARED_SLOTS


@dataclass
class Vocabulary:
    """Counts of the training texts, as every task needs them.

    ``shared_mass`` has the tokens of all words seen more than once, by ending and beginning; words with a class of
    their own aren't in it.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    once: int
    twice: int
    shared_mass: np.ndarray

    def __post_init__(self) -> None:
        known = len(self.words)
        self.classes = np.concatenate([np.zeros(HEAD_WORDS, np.int64), OWN_CLASSES + np.arange(TAIL_NUMBERS) // SHARED_SLOTS])
        self.slots = np.concatenate([np.full(HEAD_WORDS, -1), OWN_SLOTS + np.arange(TAIL_NUMBERS) % SHARED_SLOTS])
        self.slot_mass = np.zeros((ENDINGS, SLOTS))
        self.slot_mass[:, OWN_SLOTS:] = self.shared_mass
        taken = [0] * ENDINGS
        for number, word in enumerate(self.words):
            if number < OWN_CLASSES:
                self.classes[number] = number
                continue
            last, first = ending(word), OWN_SLOTS + beginning(word)
            slot = taken[last] if taken[last] < OWN_SLOTS else first
            if slot < OWN_SLOTS:
                taken[last] += 1
                self.slot_mass[last, slot] = self.counts[number]
                self.slot_mass[last, first] -= self.counts[number]
            self.classes[number], self.slots[number] = OWN_CLASSES + last, slot
        self.share = np.zeros(HEAD_WORDS + TAIL_NUMBERS)
        inner = np.flatnonzero(self.slots[:known] >= 0)
        self.share[inner] = np.log10(self.counts[inner] / self.slot_mass[self.classes[inner] - OWN_CLASSES, self.slots[inner]])
        self.unseen = (self.once + 1) / (self.once + 2 * self.twice + 2)
        self.feature_bits = int(np.clip(np.ceil(np.log2(max(1, self.distinct / WORDS_PER_FEATURE_ROW))), FEWEST_FEATURE_BITS, MOST_FEATURE_BITS))

    def priors(self) -> tuple[np.ndarray, np.ndarray]:
        """Log shares without context: of the classes, and of the slots of each class by ending."""
        counts = np.zeros(CLASSES)
        counts[: min(OWN_CLASSES, len(self.words))] = self.counts[:OWN_CLASSES]
        counts[OWN_CLASSES:RARE] = self.slot_mass.sum(axis=1)
        counts[RARE] = self.once
        by_class, by_slot = counts + 0.5, self.slot_mass + 0.5
        return np.log(by_class / by_class.sum()).astype(np.float32), np.log(by_slot / by_slot.sum(axis=1, keepdims=True)).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, summed per task before the shuffle."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(tokens(text.as_py()))
                if len(held) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})

    summed = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n bigint")
    return summed.groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    head = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    words = [bytes(w) for w in head.column("word").to_pylist()]
    own = [F.lit(bytearray(w)) for w in words[:OWN_CLASSES]]
    in_ending = (F.col("n") > 1) & (~F.col("word").isin(own) if own else F.lit(True))
    by_ending, by_beginning = [F.pmod(F.crc32(F.expr(part)), F.lit(n)) for part, n in (("right(word, 2)", ENDINGS), ("left(word, 3)", SHARED_SLOTS))]
    group = F.when(in_ending, by_ending * SHARED_SLOTS + by_beginning)
    totals = counts.withColumn("e", group).groupBy("e").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).collect()
    mass = np.zeros(TAIL_NUMBERS)
    for row in totals:
        if row.e is not None:
            mass[row.e] = row.n
    add = lambda name: sum(row[name] for row in totals)
    return Vocabulary(words, np.array(head.column("n").to_pylist(), np.float64), add("n"), add("words"), add("once"), add("twice"), mass.reshape(ENDINGS, SHARED_SLOTS))


class RepeatedWords:
    """Bloom filter of words seen more than once; one hash, as its size follows the number of words."""

    def __init__(self, counts: DataFrame, distinct: int):
        size = min(MOST_FILTER_BYTES, max(FILTER_BLOCK, 1 << (distinct * FILTER_BITS_PER_WORD // 8).bit_length()))
        schema = "block int, bits binary"

        def merge(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for block, bits in blocks.items():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [bits.tobytes()]})

        def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(size, np.uint8)
            for batch in batches:
                places = batch.column(0).to_numpy().view(np.uint64) % np.uint64(8 * size)
                np.bitwise_or.at(bits, (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
            parts = bits.reshape(-1, FILTER_BLOCK)
            yield from merge({block: parts[block] for block in np.flatnonzero(parts.any(axis=1)).tolist()})

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, bits in zip(*[c.to_pylist() for c in batch.columns]):
                    held[block] = held.get(block, 0) | np.frombuffer(bits, np.uint8)
            yield from merge(held)

        self.bits = np.zeros((size // FILTER_BLOCK, FILTER_BLOCK), np.uint8)
        for row in counts.where("n > 1").select(F.xxhash64("word")).mapInArrow(mark, schema).repartition("block").mapInArrow(add_up, schema).collect():
            self.bits[row.block] = np.frombuffer(row.bits, np.uint8)

    def has(self, words: list[bytes]) -> np.ndarray:
        keys = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in words), np.uint64, len(words)) % np.uint64(8 * self.bits.size)
        return (self.bits.ravel()[(keys >> np.uint64(3)).astype(np.int64)] >> (keys & np.uint64(7)).astype(np.uint8)) & 1 > 0


def feature_keys(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the features that are active at each token, shape (tokens, 3)."""
    last = np.concatenate([np.ones(1, np.int64), numbers[:-1] + 2])
    last[starts] = 1
    skipped = np.concatenate([np.ones(1, np.int64), last[:-1]])
    skipped[starts] = 1
    keys = [last, skipped * 3 + (1 << 40), last * 1_000_003 + skipped + (9 << 40)]
    return np.stack(keys, axis=1).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def class_rows(keys: np.ndarray, bits: int) -> np.ndarray:
    """Rows of the classes' weights."""
    return (keys >> np.uint64(64 - bits)).view(np.int64)


def slot_rows(keys: np.ndarray, classes: np.ndarray, bits: int) -> np.ndarray:
    """Rows of the slots' weights, which depend on the class too."""
    mixed = (keys ^ (classes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - bits)).view(np.int64)


def split_table(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights of classes, then those of slots, as views of the table that tasks exchange."""
    rows = len(table) * SLOTS // (CLASSES + SLOTS)
    return table[: rows * CLASSES // SLOTS].reshape(rows, CLASSES), table[rows * CLASSES // SLOTS :]


def shares(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of every class, or of every slot, at each token; ``prior`` has a row per token or one for all."""
    odds = weights.take(rows[:, 0], axis=0)
    for column in range(1, rows.shape[1]):
        odds += weights.take(rows[:, column], axis=0)
    odds += prior
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds *= (1 / (odds @ np.ones(odds.shape[1], np.float32)))[:, None]
    return odds


def log_shares(factors: np.ndarray, prior: np.ndarray, rows: np.ndarray, *wanted: np.ndarray | int) -> list[np.ndarray]:
    """Log10 probabilities of the wanted columns at each token.

    ``factors`` and ``prior`` are exponentials, so a text needs no exponential of its own.
    """
    odds = factors.take(rows[:, 0], axis=0)
    for column in range(1, rows.shape[1]):
        odds *= factors.take(rows[:, column], axis=0)
    odds *= prior
    total = np.log10(odds @ np.ones(odds.shape[1], np.float32))
    return [np.log10(odds[np.arange(len(odds)), column]) - total for column in wanted]


def group_sums(values: np.ndarray, picked: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values[picked]`` over runs that start at ``first``, longest run first, and the runs' order.

    Long runs are summed one by one, short ones side by side.
    """
    size = np.diff(np.append(first, len(picked)))
    order = np.argsort(-size, kind="stable")
    size, start = size[order], first[order]
    sums = values.take(picked[start], axis=0)
    long = int(np.searchsorted(-size, -SHORT_RUN, "left"))
    for i in range(long):
        sums[i] = values.take(picked[start[i] : start[i] + size[i]], axis=0).sum(axis=0)
    for ahead in range(1, SHORT_RUN):
        until = int(np.searchsorted(-size, -ahead, "left"))
        sums[long:until] += values.take(picked[start[long:until] + ahead], axis=0)
    return order, sums


def grouped(values: np.ndarray) -> np.ndarray:
    """A stable order that puts equal values side by side, by their lower and then their upper 16 bits."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    return order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]


def gradient_steps(weights: np.ndarray, prior: np.ndarray, memory: np.ndarray, rows: np.ndarray, targets: np.ndarray, groups: np.ndarray | None = None) -> None:
    """Adaptive gradient steps over tokens, in place, ``STEP_TOKENS`` at a time.

    ``groups`` are the tokens' rows of ``prior`` if that isn't the same for all.
    """
    for at in range(0, len(rows), STEP_TOKENS):
        part, target = rows[at : at + STEP_TOKENS], targets[at : at + STEP_TOKENS]
        error = shares(weights, prior if groups is None else prior.take(groups[at : at + STEP_TOKENS], axis=0), part)
        error[np.arange(len(part)), target] -= 1
        flat = part.ravel()
        order = grouped(flat)
        in_order = flat[order]
        first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
        longest_first, slope = group_sums(error, order // part.shape[1], first)
        touched = in_order[first[longest_first]]
        squares = memory.take(touched) + np.einsum("ij,ij->i", slope, slope) / weights.shape[1]
        memory[touched] = squares
        slope *= (LEARNING_RATE / np.sqrt(squares + 1))[:, None]
        weights[touched] = weights.take(touched, axis=0) - slope


def numbered(batch: pa.RecordBatch, numbers: Numbers) -> Iterator[tuple[int, list[list[bytes]], np.ndarray, np.ndarray]]:
    """Texts of a batch in groups of some 100,000 tokens: first row, token lists, numbers and starts."""
    group: list[list[bytes]] = []
    first = size = 0
    texts = batch.column("text")
    for row in range(len(texts)):
        group.append(tokens(texts[row].as_py()))
        size += len(group[-1])
        if size > 100_000 or row == len(texts) - 1:
            lengths = np.fromiter(map(len, group), np.int64, len(group))
            codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(group)), np.int64, size)
            yield first, group, codes, np.cumsum(lengths) - lengths
            group, first, size = [], row + 1, 0


def words_at(group: list[list[bytes]], starts: np.ndarray, places: np.ndarray) -> list[bytes]:
    """The words at some places of a group of texts, which begin at ``starts``."""
    owner = np.searchsorted(starts, places, "right") - 1
    return [group[o][t] for o, t in zip(owner.tolist(), (places - starts[owner]).tolist())]


def train(docs: DataFrame, counts: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights of all features (see ``split_table``), learned from all texts of ``docs``.

    ``counts`` tells words seen once, whose class stands for unknown words.
    """
    context = docs.sparkSession.sparkContext
    table_rows = (CLASSES + SLOTS) // SLOTS << known.feature_bits
    weights = np.zeros((table_rows, SLOTS), np.float32)
    shared_words = context.broadcast((known, RepeatedWords(counts, known.distinct)))
    schema = "block int, seen binary, change binary"
    block_rows = 256

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mean change of each feature over the tasks, weighted by how often they met it."""
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, seen, change = (column[row].as_py() for column in batch.columns)
                times = np.frombuffer(seen, np.float32)
                held = sums.setdefault(block, [np.zeros(block_rows), np.zeros((block_rows, SLOTS))])
                held[0] += times
                held[1] += np.frombuffer(change, np.float16).reshape(block_rows, SLOTS) * times[:, None]
        for block, (seen, change) in sums.items():
            mean = (change / np.maximum(seen, 1)[:, None]).astype(np.float16)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "seen": [b""], "change": [mean.tobytes()]})

    for part in range(ROUNDS):
        shared = context.broadcast(weights)

        def learn(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words, repeated = shared_words.value
            numbers = Numbers((w, i) for i, w in enumerate(words.words))
            local, (class_prior, slot_priors) = shared.value.copy(), words.priors()
            of_classes, of_slots = split_table(local)
            seen, memory = [[np.zeros(len(table), np.float32) for table in (of_classes, of_slots)] for _ in range(2)]
            for batch in batches:
                for _, group, codes, starts in numbered(batch, numbers):
                    classes = words.classes[codes]
                    tail = np.flatnonzero(codes >= HEAD_WORDS)
                    classes[tail[~repeated.has(words_at(group, starts, tail))]] = RARE
                    keys = feature_keys(codes, starts)
                    inner = np.flatnonzero((classes >= OWN_CLASSES) & (classes != RARE))
                    rows = class_rows(keys, words.feature_bits)
                    seen[0] += np.bincount(rows.ravel(), minlength=len(of_classes))
                    gradient_steps(of_classes, class_prior, memory[0], rows, classes)
                    rows = slot_rows(keys[inner], classes[inner], words.feature_bits)
                    seen[1] += np.bincount(rows.ravel(), minlength=len(of_slots))
                    gradient_steps(of_slots, slot_priors, memory[1], rows, words.slots[codes[inner]], classes[inner] - OWN_CLASSES)
            times, change = np.concatenate([np.repeat(seen[0], CLASSES // SLOTS), seen[1]]), (local - shared.value).astype(np.float16)
            for block in np.flatnonzero(times.reshape(-1, block_rows).any(axis=1)).tolist():
                part = slice(block * block_rows, (block + 1) * block_rows)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "seen": [times[part].tobytes()], "change": [change[part].tobytes()]})

        texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part).select(F.col("text").cast("binary").alias("text"))
        texts = texts.coalesce(1 + texts.rdd.getNumPartitions() // SPLITS_PER_TASK)
        changes = texts.mapInArrow(learn, schema).repartition("block").mapInArrow(add_up, schema)
        weights = weights.copy()
        for row in changes.collect():
            weights[row.block * block_rows : (row.block + 1) * block_rows] += np.frombuffer(row.change, np.float16).reshape(block_rows, SLOTS)
    return weights.clip(-LARGEST_WEIGHT, LARGEST_WEIGHT)


def score(docs: DataFrame, counts: DataFrame, known: Vocabulary, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (both log10) of every document.

    ``base_score`` takes each token by its smoothed count alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, weights))
    schema = "doc_id bigint, text_key bigint, word_key bigint, rows int, n int, known int, base double, score double, rare_gain double"

    def partly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = shared.value
        numbers = Numbers((w, i) for i, w in enumerate(words.words))
        (of_classes, of_slots), (class_prior, slot_priors) = split_table(np.exp(table)), map(np.exp, words.priors())
        head_base = np.zeros(HEAD_WORDS + TAIL_NUMBERS)
        head_base[: len(words.words)] = np.log10(words.counts + 0.5)
        floor = np.log10(words.total + 0.5 * (words.distinct + 1))
        tail_mass = np.log10(np.maximum(words.slot_mass[:, OWN_SLOTS:].ravel(), 1))
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("text_key").to_numpy()
            for first, group, codes, starts in numbered(batch, numbers):
                features, classes = feature_keys(codes, starts), words.classes[codes]
                rows = class_rows(features, words.feature_bits)
                chosen, rare = np.empty(len(codes)), np.empty(len(codes))
                for at in range(0, len(codes), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    chosen[part], rare[part] = log_shares(of_classes, class_prior, rows[part], classes[part], RARE)
                inner = np.flatnonzero(classes >= OWN_CLASSES)
                rows = slot_rows(features[inner], classes[inner], words.feature_bits)
                for at in range(0, len(inner), STEP_TOKENS):
                    part = slice(at, at + STEP_TOKENS)
                    prior = slot_priors.take(classes[inner[part]] - OWN_CLASSES, axis=0)
                    chosen[inner[part]] += log_shares(of_slots, prior, rows[part], words.slots[codes[inner[part]]])[0]
                in_head = codes < HEAD_WORDS
                lengths = np.diff(np.append(starts, len(codes)))
                sums = lambda values: np.add.reduceat(np.where(in_head, values, 0.0), starts)
                tail = np.flatnonzero(~in_head)
                owner = np.repeat(np.arange(len(group)), lengths)
                tail_words = words_at(group, starts, tail)
                word_keys = np.fromiter((xxhash.xxh64_intdigest(w, HASH_SEED) for w in tail_words), np.uint64, len(tail)).view(np.int64)
                in_ending = chosen[tail] - tail_mass[codes[tail] - HEAD_WORDS]
                row = first + np.concatenate([np.arange(len(group)), owner[tail]])
                whole, each = np.ones(len(group), np.int32), np.zeros(len(tail), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row)),
                        pa.array(keys[row]),
                        pa.array(np.concatenate([keys[row[: len(group)]], word_keys])),
                        pa.array(np.concatenate([whole, each])),
                        pa.array(np.concatenate([lengths, each]).astype(np.int32)),
                        pa.array(np.concatenate([np.add.reduceat(in_head.astype(np.int64), starts), each]).astype(np.int32)),
                        pa.array(np.concatenate([sums(head_base[codes]) - floor * lengths, np.zeros(len(tail))])),
                        pa.array(np.concatenate([sums(chosen + words.share[codes]), in_ending])),
                        pa.array(np.concatenate([np.zeros(len(group)), rare[tail] - in_ending])),
                    ],
                    schema=pa.schema(
                        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("word_key", pa.int64()), ("rows", pa.int32()), ("n", pa.int32()), ("known", pa.int32()), ("base", pa.float64()), ("score", pa.float64()), ("rare_gain", pa.float64())]
                    ),
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(partly, schema)
    least = int(known.counts[-1]) if len(known.words) == HEAD_WORDS else 0
    tail = counts.where(F.col("n") <= least) if least else counts.where("n = 1")
    tail = tail.select(F.xxhash64("word").alias("word_key"), F.col("n").alias("c"))
    c = F.when(F.col("rows") == 0, F.coalesce("c", F.lit(0)))
    among_rare = F.when(c == 0, F.lit(float(np.log10(known.unseen)))).otherwise(float(np.log10((1 - known.unseen) / max(1, known.once))))
    gain = F.when(c <= 1, F.col("rare_gain") + among_rare).when(c > 1, F.log10(c))
    scored = parts.join(tail, "word_key", "left").select(
        "doc_id",
        "text_key",
        "rows",
        "n",
        (F.col("known") + F.when(c > 0, 1).otherwise(0)).alias("known"),
        (F.col("base") + F.when(F.col("rows") == 0, F.log10(c + 0.5)).otherwise(0.0)).alias("base"),
        (F.col("score") + F.coalesce(gain, F.lit(0.0))).alias("score"),
    )
    summed = scored.groupBy("doc_id", "text_key").agg(*[F.sum(x).alias(x) for x in ("rows", "n", "known", "base", "score")])
    return summed.select(
        "doc_id",
        (F.col("n") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by id, is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    training = docs.where(~held_out)
    counts = scratch_table(count_words(training), "word-counts")
    known = vocabulary(counts)
    scored = score(docs, counts, known, train(training, counts, known))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(known.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
