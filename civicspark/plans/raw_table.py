"""The raw table: bills as they were given, and bills that loads append.

Files, archives and streams all append here, each row with an id above every earlier one. A document counts as
loaded once its source, name and content are there, so a load can run again after a stop.

By default every run starts from the ``bill_raw`` table alone, so its result depends on its inputs only. With
``civicspark.raw.keep`` set to ``true`` in the session, loads stay: later loads add to them, and every job over the
bills reads them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.ids import assign_ids
from civicspark.plans.table_log import TableLog
from civicspark.schemas import RAW
from civicspark.session import store_path
from civicspark.sources.tables import read_table

KEEP_CONF = "civicspark.raw.keep"
LOAD = ["source", "raw_file", "digest"]
REJECT = ["source", "raw_file", "reason"]


class RawTable:
    """``bill_raw`` in ``tables_dir`` and the loads stored under ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.given = read_table(spark, tables_dir, "bill_raw")
        self.log = TableLog(spark, root)

    def last_given_id(self) -> int:
        """The largest id of ``bill_raw``; all loaded rows have larger ones."""
        return int(self.given.agg(F.max("raw_id")).first()[0] or 0)

    def loaded(self) -> DataFrame | None:
        return self.log.read("loads")

    def rows(self) -> DataFrame:
        """All rows: ``raw_id``, ``raw_data``, ``raw_file`` and ``raw_date``."""
        loaded = self.loaded()
        return self.given if loaded is None else self.given.unionByName(loaded.select(*RAW.names))

    def _unknown(self, rows: DataFrame, table: str, key: list[str]) -> DataFrame:
        known = self.log.read(table)
        if known is None:
            return rows
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in key]
        return rows.alias("new").join(known.select(*key).alias("known"), same, "left_anti")

    def load(self, documents: DataFrame, order: list[str]) -> DataFrame:
        """Append converted documents and return the stored rows of all that were accepted.

        ``documents`` has ``source`` (the archive, null for a file), ``raw_file``, ``raw_data``, and ``reason`` where a
        document can't be loaded; those are set aside in the table of rejects. Ids follow ``order``.
        """
        good = documents.where(F.col("reason").isNull()).withColumn("digest", F.sha2("raw_data", 256))
        new = assign_ids(self._unknown(good, "loads", LOAD), order, 0, "place")
        count = int(new.agg(F.max("place")).first()[0] or 0)
        before = self.log.reserve_ids(count, self.last_given_id())
        loaded_at = F.lit(datetime.now()).cast("timestamp_ntz")
        rows = new.select((F.col("place") + before).alias("raw_id"), "raw_data", "raw_file", loaded_at.alias("raw_date"), "source", "digest")
        rejects = documents.where(F.col("reason").isNotNull()).select(*REJECT)
        self.log.publish(
            appended={"loads": self.log.write(rows, "loads"), "rejects": self.log.write(self._unknown(rejects, "rejects", REJECT), "rejects")}
        )
        accepted = good.select(*LOAD).distinct().alias("good")
        same = [F.col(f"stored.{c}").eqNullSafe(F.col(f"good.{c}")) for c in LOAD]
        return self.loaded().alias("stored").join(accepted, same, "left_semi").select(*RAW.names)


def keeps_loads(spark: SparkSession) -> bool:
    return (spark.conf.get(KEEP_CONF, None) or "false").lower() == "true"


def open_raw(spark: SparkSession, tables_dir: str, run: str | None = None) -> RawTable:
    """The raw table to load into: the kept one, or else one that only this run uses.

    ``run`` names a folder for runs that continue after a restart.
    """
    own = run or store_path(spark, tables_dir, f"raw_runs/{uuid.uuid4().hex}")
    return RawTable(spark, tables_dir, store_path(spark, tables_dir, "raw") if keeps_loads(spark) else own)


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table as jobs over the bills read it."""
    return open_raw(spark, tables_dir).rows() if keeps_loads(spark) else read_table(spark, tables_dir, "bill_raw")
