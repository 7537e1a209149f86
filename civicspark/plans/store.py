"""Writing and reading stored tables.

Stored tables live under :func:`civicspark.session.store_path`. A table set that must change
together (the four bill tables) is written to a new version folder and published by replacing a
small pointer file, so that a reader sees either the old set or the new one, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicspark.session import checkpoint_dir


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_and_read(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` and return the stored rows, in the original column order."""
    columns = df.columns
    write_table(df, path, partition_by, mode)
    return read_stored(df.sparkSession, path, columns)


def scratch_table(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint storage and read it back.

    Cuts the lineage like ``checkpoint()`` but computes ``df`` once, compresses it, and lets later
    reads skip columns. The folder outlives lost executors and goes when the session ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    write_table(df, path, partition_by, mode="errorifexists")
    fs, hpath, _ = _fs(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Publish ``version`` as the current one under ``root``.

    Each publication is a new, never-overwritten marker file ``_published/<millis>_<version>``
    created by renaming a finished temporary file, so publishing is atomic and a crash leaves
    the previous version current.
    """
    marker_dir = f"{root.rstrip('/')}/_published"
    fs, hdir, jvm = _fs(spark, marker_dir)
    fs.mkdirs(hdir)
    millis = int(jvm.java.lang.System.currentTimeMillis())
    name = f"{millis:015d}_{version}"
    _, htmp, _ = _fs(spark, f"{marker_dir}/.{name}.tmp")
    fs.create(htmp, True).close()
    _, hmarker, _ = _fs(spark, f"{marker_dir}/{name}")
    if not fs.rename(htmp, hmarker):
        raise OSError(f"could not publish {version} under {root}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The most recently published version under ``root``, or None."""
    marker_dir = f"{root.rstrip('/')}/_published"
    fs, hdir, _ = _fs(spark, marker_dir)
    if not fs.exists(hdir):
        return None
    names = [str(st.getPath().getName()) for st in fs.listStatus(hdir)]
    names = sorted(n for n in names if not n.startswith("."))
    return names[-1].split("_", 1)[1] if names else None


def new_version_name() -> str:
    return "v-" + uuid.uuid4().hex[:12]
