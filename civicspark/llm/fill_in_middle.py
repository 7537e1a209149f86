"""Fill-in-the-middle training texts, made by rearranging piece tables.

A text is never rebuilt while it is worked on. It is a list of pieces, each a span of one of two immutable
buffers: the text itself and the marker strings. Cutting splits a piece in two, an arrangement permutes the
pieces and puts a marker before each, and its inverse brings a rearranged text back in order. Bytes are
copied once, when the output is written; digests read piece by piece.

Where a text is cut, and in which form it comes out, follows from a hash of its id, so every run gives the
same result:

* ``psm``: prefix, suffix, middle, each after its marker;
* ``spm``: suffix, prefix, middle;
* ``plain``: the text as it is, for the share that isn't rearranged, for empty texts, and for texts that
  hold a marker themselves, which could not be read back.

Defined results: a null text is empty; a null id hashes like an empty one; rows that repeat an id are cut
at the same places as far as their lines allow. Columns named like results stay, and the new ones get the next
free name (``form_2``).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.columns import free_names

PLAIN = "plain"
PREFIX, MIDDLE, SUFFIX = range(3)
# In which order each form lists the three parts.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
TEXT, MARKERS = range(2)


@dataclass(frozen=True)
class Recipe:
    """Markers of prefix, middle and suffix, percentages of rearranged texts and of ``spm`` among them, and a seed."""

    markers: tuple[bytes, bytes, bytes] = (b"<P>", b"<M>", b"<S>")
    rearranged_percent: int = 100
    spm_percent: int = 50
    seed: int = 7


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


class PieceTable:
    """Pieces of immutable buffers that make up a text in their order."""

    def __init__(self, buffers: tuple[bytes, ...], pieces: list[Piece]):
        self.buffers, self.pieces = buffers, pieces

    @classmethod
    def of(cls, text: bytes, recipe: Recipe) -> PieceTable:
        return cls((text, b"".join(recipe.markers)), [Piece(TEXT, 0, len(text))])

    def cut(self, index: int, at: int) -> None:
        """Split the piece at ``index`` before byte ``at`` of its buffer; either part may be empty."""
        buffer, start, end = self.pieces[index]
        self.pieces[index : index + 1] = [Piece(buffer, start, at), Piece(buffer, at, end)]

    def permuted(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def views(self) -> list[memoryview]:
        whole = [memoryview(buffer) for buffer in self.buffers]
        return [whole[buffer][start:end] for buffer, start, end in self.pieces]

    def joined(self) -> bytes:
        return b"".join(self.views())

    def digest(self) -> str:
        sha = hashlib.sha256()
        for view in self.views():
            sha.update(view)
        return sha.hexdigest()


def arranged(parts: PieceTable, form: str, recipe: Recipe) -> PieceTable:
    """The three parts in the order of ``form``, each behind its marker."""
    ends = np.cumsum([len(marker) for marker in recipe.markers]).tolist()
    signs = [Piece(MARKERS, end - len(marker), end) for marker, end in zip(recipe.markers, ends)]
    moved = parts.permuted(ORDERS[form])
    return PieceTable(parts.buffers, [piece for part, text in zip(ORDERS[form], moved.pieces) for piece in (signs[part], text)])


def restored(output: bytes, form: str, recipe: Recipe = Recipe()) -> PieceTable:
    """The original text as pieces of an output, found from the output and its form alone."""
    table = PieceTable.of(output, recipe)
    if form == PLAIN:
        return table
    order = ORDERS[form]
    for part in order:
        start = output.index(recipe.markers[part], table.pieces[-1].start)
        table.cut(-1 % len(table.pieces), start)
        table.cut(-1 % len(table.pieces), start + len(recipe.markers[part]))
    texts = PieceTable(table.buffers, table.pieces[2::2])
    return texts.permuted(tuple(order.index(part) for part in (PREFIX, MIDDLE, SUFFIX)))


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text[-1:] in (b"", b"\n") else np.append(ends, len(text))


def characters(text: memoryview) -> int:
    """Number of code points of UTF-8 text."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange(doc_id: int | None, text: bytes, recipe: Recipe = Recipe()) -> tuple[str, int, PieceTable, PieceTable | None]:
    """Form, number of lines, output and the parts that it was made of (none if plain) of one text."""
    seed = f"{recipe.seed}:{'' if doc_id is None else doc_id}"
    first, second, chance, kind = np.frombuffer(hashlib.sha256(seed.encode()).digest()[:16], ">u4").tolist()
    ends, table = line_ends(text), PieceTable.of(text, recipe)
    if not text or chance % 100 >= recipe.rearranged_percent or any(marker in text for marker in recipe.markers):
        return PLAIN, len(ends), table, None
    edges = [0, *ends.tolist()]
    for index, lines in enumerate(sorted((first % len(edges), second % len(edges)))):
        table.cut(index, edges[lines])
    form = "spm" if kind % 100 < recipe.spm_percent else "psm"
    return form, len(ends), arranged(table, form, recipe), table


REARRANGED = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())]
)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recipe: Recipe = Recipe()) -> DataFrame:
    """``docs`` with ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain), ``output`` and ``output_sha256``."""

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    def rearranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(ids.to_pylist(), texts):
            form, n, output, parts = rearrange(doc_id, text.as_py() or b"", recipe)
            sizes = [characters(view) for view in parts.views()[:2]] if parts else [None, None]
            rows.append((n, form, *sizes, output.joined(), output.digest()))
        columns = list(zip(*rows)) or [()] * len(REARRANGED)
        return pa.StructArray.from_arrays([pa.array(c, pa.binary() if f.name == "output" else f.type).cast(f.type) for c, f in zip(columns, REARRANGED)], fields=list(REARRANGED))

    fields = [field.name for field in REARRANGED]
    made, *names = free_names(docs.columns, "made", *fields)
    found = docs.withColumn(made, rearranged(F.col(id_col).cast("long"), F.col(text_col).cast("binary")))
    return found.select(*docs.columns, *[F.col(made)[field].alias(name) for field, name in zip(fields, names)])


def restored_digest(output, form, recipe: Recipe = Recipe()):
    """Column with the SHA-256 of the original texts, put back in order from outputs and their forms."""

    @F.arrow_udf("string")
    def digests(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restored(text.as_py(), kind, recipe).digest() for text, kind in zip(outputs, forms.to_pylist())], pa.string())

    return digests(output.cast("binary"), form)


def document_arrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut and arranged, with digests of the output and of the text read back from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored_digest(F.col("output"), F.col("form")).alias("restored_sha256")
    )
