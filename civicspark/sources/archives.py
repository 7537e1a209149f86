"""ZIP archives of bill files, read in memory inside Arrow-batched UDFs.

Archives come from the web, so they are never extracted to disk: each archive is opened from its
bytes, member sizes are checked against a cap before anything is inflated, and every XML member
is converted to JSON in the same pass.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.xmljson import xml_to_json

# Largest uncompressed member read from an archive, in bytes.
MAX_MEMBER_BYTES = 64 * 1024 * 1024

ENTRY = T.StructType([T.StructField("member", T.StringType()), T.StructField("size", T.LongType())])
_ENTRY_ARROW = pa.struct([("member", pa.string()), ("size", pa.int64())])


def list_entries(content: bytes | None) -> list[dict] | None:
    """The ZIP directory as ``[{member, size}]``; None when the bytes are not a readable archive."""
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [{"member": i.filename, "size": int(i.file_size)} for i in archive.infolist()]
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


@F.arrow_udf(T.ArrayType(ENTRY))
def _entries_udf(contents: pa.Array) -> pa.Array:
    return pa.array([list_entries(c) for c in contents.to_pylist()], type=pa.list_(_ENTRY_ARROW))


def archive_entries_col(col: Column | str) -> Column:
    """Column of ``array<struct<member, size>>``; null for archives that cannot be opened."""
    return _entries_udf(F.col(col) if isinstance(col, str) else col)


LOADED = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
_LOADED_ARROW = pa.struct([("member", pa.string()), ("json", pa.string()), ("error", pa.string())])


def load_xml_members(content: bytes | None, max_member_bytes: int = MAX_MEMBER_BYTES) -> list[dict] | None:
    """Every ``.xml`` file member of an archive converted to JSON, or rejected with a reason.

    Folder entries and other names are skipped. Returns None when the archive cannot be opened.
    """
    if content is None:
        return None
    out: list[dict] = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None
    with archive:
        for info in archive.infolist():
            if info.is_dir() or not info.filename.endswith(".xml"):
                continue
            if info.file_size > max_member_bytes:
                out.append({"member": info.filename, "json": None, "error": "too_large"})
                continue
            try:
                with archive.open(info) as fh:
                    data = fh.read(max_member_bytes + 1)
            except (zipfile.BadZipFile, OSError, ValueError, EOFError, RuntimeError):
                out.append({"member": info.filename, "json": None, "error": "unreadable"})
                continue
            if len(data) > max_member_bytes:
                out.append({"member": info.filename, "json": None, "error": "too_large"})
                continue
            js, err = xml_to_json(data)
            out.append({"member": info.filename, "json": js, "error": err})
    return out


@F.arrow_udf(T.ArrayType(LOADED))
def _load_udf(contents: pa.Array) -> pa.Array:
    return pa.array([load_xml_members(c) for c in contents.to_pylist()], type=pa.list_(_LOADED_ARROW))


def archive_xml_members_col(col: Column | str) -> Column:
    """Column of ``array<struct<member, json, error>>``; null for archives that cannot be opened."""
    return _load_udf(F.col(col) if isinstance(col, str) else col)
