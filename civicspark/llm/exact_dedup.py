"""Exact deduplication by Grace hashing.

Records are partitioned by their text's digest, first over Spark's tasks and then, inside a task,
recursively over spill files, until each bucket fits an open-addressing table that compares
complete texts. The same step runs before the shuffle, on each input split, so a text copied into
a third of all rows crosses the network once per split.

Defined results: a null text equals the empty text; the largest id stays, a null id being the
smallest; rows that repeat both id and text are merged like any other copies.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_BYTES = 24 << 20
FANOUT = 16
DIGEST_NIBBLES = 64


def merge_equal(rows: pa.Table) -> pa.Table:
    """Merge rows with identical ``content``: keep the one with the largest ``rank``, add ``copies``."""
    contents = rows.column("content")  # stays in Arrow: as Python objects the texts would take their memory twice
    ranks = rows.column("rank").to_pylist()
    starts = [int.from_bytes(digest[-8:]) for digest in rows.column("digest").to_pylist()]
    mask = (1 << (2 * len(starts)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    kept: list[int] = []
    copies: list[int] = []
    for row, (start, count) in enumerate(zip(starts, rows.column("copies").to_pylist())):
        slot = start & mask
        while (entry := slots[slot]) >= 0 and (starts[kept[entry]] != start or contents[kept[entry]] != contents[row]):
            slot = (slot + 1) & mask
        if entry < 0:
            slots[slot] = len(kept)
            kept.append(row)
            copies.append(count)
            continue
        copies[entry] += count
        held = ranks[kept[entry]]
        if ranks[row] is not None and (held is None or ranks[row] > held):
            kept[entry] = row
    merged = rows.take(pa.array(kept, pa.int64()))
    return merged.set_column(merged.schema.get_field_index("copies"), "copies", pa.array(copies, pa.int64()))


def grace_merge(batches: Iterable[pa.RecordBatch], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[pa.RecordBatch]:
    """Merge equal texts of a stream of any length in tables of about ``table_bytes``.

    What doesn't fit is dealt over ``FANOUT`` spill files by the digest's next hex digit, and each
    file is merged in the same way. The files go as soon as they are read.
    """
    with ExitStack() as stack:
        held: list[pa.RecordBatch] = []
        size = 0
        folder, files = "", {}

        def spill(rows: pa.Table) -> None:
            digits = [(digest[depth // 2] >> (4 * (1 - depth % 2))) & 15 for digest in rows.column("digest").to_pylist()]
            for digit in sorted(set(digits)):
                if digit not in files:
                    sink = pa.OSFile(os.path.join(folder, str(digit)), "wb")
                    files[digit] = (sink, pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")))
                files[digit][1].write_table(rows.filter(pa.array([d == digit for d in digits])))

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size <= table_bytes:
                continue
            merged = merge_equal(pa.Table.from_batches(held))
            held, size = merged.to_batches(), merged.nbytes
            if size > table_bytes // 2 and merged.num_rows > 1 and depth < DIGEST_NIBBLES:
                folder = folder or stack.enter_context(tempfile.TemporaryDirectory(prefix="grace-"))
                spill(merged)
                held, size = [], 0
        if not files:
            if held:
                yield from merge_equal(pa.Table.from_batches(held)).to_batches()
            return
        if held:
            spill(merge_equal(pa.Table.from_batches(held)))
        for sink, writer in files.values():
            writer.close()
            sink.close()
        for digit in files:
            with pa.OSFile(os.path.join(folder, str(digit))) as source:
                yield from grace_merge(pa.ipc.open_stream(source), table_bytes, depth + 1)


def _merge_task(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """``grace_merge`` for one task; gives its memory back, which the Python worker would hold during all later tasks."""
    yield from grace_merge(batches, table_bytes)
    pa.default_memory_pool().release_unused()


def _merge_all(rows: DataFrame, table_bytes: int, keep_content: bool) -> DataFrame:
    """Merge equal texts per input split, then over all splits."""
    split_merged = rows.mapInArrow(lambda batches: _merge_task(batches, table_bytes), rows.schema)
    schema = rows.schema if keep_content else T.StructType([f for f in rows.schema if f.name != "content"])
    names = schema.fieldNames()
    return split_merged.repartition("digest").mapInArrow(
        lambda batches: (batch.select(names) for batch in _merge_task(batches, table_bytes)), schema
    )


def _records(docs: DataFrame, id_col: str, text_col: str) -> list:
    text = F.coalesce(docs[text_col], F.lit(""))
    return [
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.cast("binary").alias("content"),
        docs[id_col].alias("rank"),
        F.lit(1).cast("long").alias("copies"),
    ]


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest``, ``rank`` (the id that stays) and ``copies``."""
    return _merge_all(docs.select(*_records(docs, id_col, text_col)), table_bytes, keep_content=False)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows that stay, whole and in the input's columns: one for each distinct text."""
    others = [c for c in docs.columns if c != text_col]
    packed = docs.select(
        *_records(docs, id_col, text_col),
        docs[text_col].isNull().alias("was_null"),
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(others)]).alias("row") if others else F.lit(0).alias("row"),
    )
    kept = _merge_all(packed, table_bytes, keep_content=True)
    text = F.when(~F.col("was_null"), F.col("content").cast("string"))
    fields = {c: F.col("row")[f"c{i}"] for i, c in enumerate(others)} | {text_col: text}
    return kept.select(*[fields[c].alias(c) for c in docs.columns])


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place, and how many rows share its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    groups = text_groups(docs).select("digest", F.col("rank").alias("keep_id"), F.col("copies").alias("group_size"))
    digests = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
