"""A set of stored tables that change together, and ids that are never given out twice.

Tables are folders of Parquet files that are written once and never changed. What makes up each table is
listed in a log: every change adds one small entry that names all tables' folders, created by renaming a
finished file. A reader takes the newest entry, so it sees all tables of a change or none, and a job that
stops halfway leaves the tables as they were. Two writers can't add the same entry; the later one starts
again from the new state.

Folders that no entry lists any more stay for readers that still use them; removing them is up to whoever
runs the store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicspark.plans.store import _fs, write_table

ATTEMPTS = 20


@dataclass(frozen=True)
class Stored:
    """Folders written with one schema, and which of their columns and rows make up a table."""

    folders: list[str]
    schema: str
    columns: list[str]
    where: str = "true"

    def part(self, columns: list[str], where: str = "true") -> Stored:
        """A table that shares these folders."""
        return replace(self, columns=columns, where=where)

    def joined(self, more: Stored) -> Stored:
        return replace(more, folders=[*self.folders, *more.folders])


class TableLog:
    """The tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._entries = f"{self.root}/_log"

    def _state(self) -> tuple[int, dict]:
        fs, folder, jvm = _fs(self.spark, self._entries)
        names = [str(s.getPath().getName()) for s in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((n for n in names if n.endswith(".json") and n[0] != "."), default=None)
        if newest is None:
            return 0, {"tables": {}, "last_id": 0}
        stream = fs.open(_fs(self.spark, f"{self._entries}/{newest}")[1])
        try:
            return int(newest[:-5]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _change(self, change: Callable[[dict], None]) -> dict:
        """Add an entry that differs from the newest one by ``change``, which may run again after a conflict."""
        for _ in range(ATTEMPTS):
            number, state = self._state()
            change(state)
            fs, folder, _ = _fs(self.spark, self._entries)
            fs.mkdirs(folder)
            finished = _fs(self.spark, f"{self._entries}/.{uuid.uuid4().hex}")[1]
            entry = _fs(self.spark, f"{self._entries}/{number + 1:012d}.json")[1]
            stream = fs.create(finished, False)
            stream.write(bytearray(json.dumps(state).encode()))
            stream.close()
            if not fs.exists(entry) and fs.rename(finished, entry):
                return state
            fs.delete(finished, False)
        raise OSError(f"other writers kept changing {self.root}")

    def reserve_ids(self, count: int, above: int = 0) -> int:
        """Keep ``count`` ids for the caller and return the one before the first; all are larger than ``above``."""

        def take(state: dict) -> None:
            state["last_id"] = max(state["last_id"], above) + count

        return self._change(take)["last_id"] - count

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> Stored:
        """Write rows to a new folder. They belong to no table until they are published."""
        folder = f"{name}/{uuid.uuid4().hex}"
        write_table(df, f"{self.root}/{folder}", partition_by, mode="errorifexists")
        return Stored([folder], df.schema.json(), df.columns)

    def publish(self, replaced: dict[str, Stored] | None = None, appended: dict[str, Stored] | None = None, dropped: tuple[str, ...] = ()) -> None:
        """Replace, extend and drop tables, all at once."""

        def change(state: dict) -> None:
            tables = state["tables"]
            tables |= {name: asdict(stored) for name, stored in (replaced or {}).items()}
            for name, stored in (appended or {}).items():
                tables[name] = asdict(Stored(**tables[name]).joined(stored) if name in tables else stored)
            for name in dropped:
                tables.pop(name, None)

        self._change(change)

    def tables(self) -> dict[str, Stored]:
        """All published tables."""
        return {name: Stored(**table) for name, table in self._state()[1]["tables"].items()}

    def open(self, stored: Stored) -> DataFrame:
        """The rows of a table, or of folders that aren't published yet."""
        reader = self.spark.read.schema(T.StructType.fromJson(json.loads(stored.schema)))
        # One read per folder, because each may be partitioned by columns of its own.
        parts = [reader.parquet(f"{self.root}/{folder}").where(stored.where).select(*stored.columns) for folder in stored.folders]
        return reduce(DataFrame.unionByName, parts)

    def read(self, name: str) -> DataFrame | None:
        """A published table, or None."""
        stored = self.tables().get(name)
        return self.open(stored) if stored else None
