"""Structured Streaming jobs: continuous bill loading, newest vote copies and running counts.

Each job reads its input table as a file stream, keeps its progress in a checkpoint folder under
the store (so a stopped job resumes where it stopped) and writes every micro-batch through
``foreachBatch`` into a stored table:

* loads go through the raw table, which knows what it has, so a replay never loads a row twice;
* upserts write a new version of the table per batch and publish it last, so a stop leaves the
  previous version current.

``trigger(availableNow=True)`` processes what has arrived and stops; a long-running deployment
uses a processing-time trigger with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators import bills, rollcalls
from civicspark.plans.ingest import load_files
from civicspark.plans.raw_table import open_raw
from civicspark.plans.store import current_version, publish_version, write_table
from civicspark.schemas import INPUTS, RAW
from civicspark.session import checkpoint_dir, store_path


def _stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INPUTS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A pattern, because a stream only takes single files that way; it matches a folder of files too.
    return reader.parquet(f"{tables_dir}/{name}.parque[t]")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_version(batch: DataFrame, root: str, epoch: int, keys: list[str]) -> None:
    """Write the current version of ``root`` with the rows of ``batch`` replacing equal keys."""
    spark = batch.sparkSession
    cur = current_version(spark, root)
    merged = batch
    if cur is not None:
        old = spark.read.parquet(f"{root}/{cur}")
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    version = f"e{epoch:012d}"
    write_table(merged, f"{root}/{version}")
    publish_version(spark, root, version)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    cur = current_version(spark, root)
    if cur is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root}/{cur}")


# ---------------------------------------------------------------------------------------------


def ingest_bill_stream_to(spark: SparkSession, tables_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Load bill files into the raw table as they arrive, keeping the stream's progress under ``root``.

    Files get ids in (modified_at, path) order within a batch. A batch that is replayed after a stop finds its
    files loaded and adds nothing.
    """
    raw = open_raw(spark, tables_dir, run=f"{root}/raw")

    def load(batch: DataFrame, epoch: int) -> None:
        load_files(raw, batch, order=("modified_at", "raw_file"))

    _run(_stream(spark, tables_dir, "bill_files", max_files).writeStream.foreachBatch(load), f"{root}/_checkpoint")
    return raw.loaded().where(F.col("source").isNull()).select(*RAW.names)


def ingest_bill_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bill files continuously, surviving stops and restarts without loading a file twice."""
    return ingest_bill_stream_to(spark, tables_dir, store_path(spark, tables_dir, "streams/ingest_bill_stream"))


def roll_call_stream_to(spark: SparkSession, tables_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the newest good copy of every vote document as responses stream in.

    The newest copy per (congress, session, vote_number) is a streaming ``max_by`` on
    (fetched_at, fetch_id) held in the state store, so a late row replaces the kept copy only when
    it is newer. Updated keys are upserted into the stored table each batch.
    """
    checkpoint_dir(spark)
    responses = rollcalls.classify_responses(_stream(spark, tables_dir, "vote_responses", max_files))
    good = responses.where(
        (F.col("kind") == "vote") & (F.col("method") == "GET") & (F.col("status") == 200)
    ).withColumn("c", rollcalls.xml_to_json_col("body"))
    good = good.where(F.col("c.error").isNull())
    newest = good.groupBy("congress", "session", "vote_number").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", F.col("c.json").alias("json")), F.struct("fetched_at", "fetch_id")).alias(
            "k"
        )
    )
    table = f"{root}/table"
    keys = ["congress", "session", "vote_number"]

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*keys, "k.fetch_id", "k.fetched_at", "k.json")
        upsert_version(rows, table, epoch, keys)

    _run(newest.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoint")
    return read_version(spark, table)


def roll_call_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest good copy of every roll-call vote document, kept up to date from a response stream."""
    return roll_call_stream_to(spark, tables_dir, store_path(spark, tables_dir, "streams/roll_call_stream"))


def endorsement_counts_stream_to(
    spark: SparkSession, tables_dir: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Running counts of versions per endorser as raw bill rows stream in.

    Endorsers are distinct within a version, so versions per endorser is a plain streaming count
    (state holds one number per endorser); updated counts are upserted each batch.
    """
    checkpoint_dir(spark)
    raw = _stream(spark, tables_dir, "bill_raw", max_files).select("raw_id", "raw_data")
    counts = (
        bills.endorsements(bills.with_bill_facts(raw))
        .groupBy("id_type", "id", "sponsor")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    table = f"{root}/table"

    def upsert(batch: DataFrame, epoch: int) -> None:
        upsert_version(batch, table, epoch, ["id_type", "id", "sponsor"])

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoint")
    return read_version(spark, table)


def endorsement_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of versions per endorser, maintained from a stream of raw bill rows."""
    return endorsement_counts_stream_to(
        spark, tables_dir, store_path(spark, tables_dir, "streams/endorsement_counts_stream")
    )
