"""Files of a folder tree as a table, whatever they are called.

Spark's file sources skip names that start with ``_`` or ``.``. Downloaded bills can have such names, so those
few files are copied to scratch storage under plain names, by the storage's own client, and read from there.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.plans.store import _fs
from civicspark.session import checkpoint_dir

FILES = "path string, modified_at timestamp_ntz, length long, content binary"
COPIES_AT_ONCE = 16
TASK_BYTES = 64 << 20


def _binary_files(spark: SparkSession, folder: str, endings: tuple[str, ...]) -> DataFrame:
    named = f"*{{{','.join(endings)}}}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", named).load(folder)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content")


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Everything below ``folder``, hidden files included. The storage's client hands over a whole level at once."""
    fs, root, jvm = _fs(spark, folder)
    hadoop = jvm.org.apache.hadoop
    level = re.sub(r"([\\*?{}\[\]])", r"\\\1", str(fs.getFileStatus(root).getPath().toString()).rstrip("/"))
    found: list[str] = []
    while len(statuses := fs.globStatus(hadoop.fs.Path(level := f"{level}/*"))):
        paths = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(statuses))
        jvm.java.lang.System.arraycopy(hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, len(statuses))
        found += str(hadoop.util.StringUtils.join("\0", jvm.java.util.Arrays.asList(paths))).split("\0")
    return found


def read_folder(spark: SparkSession, folder: str, endings: tuple[str, ...]) -> DataFrame:
    """Files below ``folder`` whose names have one of ``endings``: path below the folder, time, length and bytes.

    A folder without such files gives no rows. Contents are read only where a job selects them.
    """
    fs, root, jvm = _fs(spark, folder)
    top = str(fs.getFileStatus(root).getPath().toString()).rstrip("/")
    hidden_paths = [p for p in _listed(spark, folder) if p.endswith(endings) and any(part[0] in "_." for part in p[len(top) + 1 :].split("/"))]
    hidden = {f"f{n}{next(filter(path.endswith, endings))}": path for n, path in enumerate(hidden_paths)}
    named = _binary_files(spark, folder, endings).where(F.substring("path", 1, len(top)) == top)
    found = named.withColumn("path", F.expr(f"substring(path, {len(top) + 1})"))
    visible = ~F.arrays_overlap(F.transform(F.split("path", "/"), lambda part: F.left(part, F.lit(1))), F.array(F.lit("_"), F.lit(".")))
    # Spark deals small files to very many tasks; this many are enough for their size.
    size = int(fs.getContentSummary(root).getLength())
    found = found.where(visible).coalesce(max(4 * spark.sparkContext.defaultParallelism, size // TASK_BYTES))
    if hidden:
        scratch = f"{checkpoint_dir(spark).rstrip('/')}/files-{uuid.uuid4().hex}"
        target_fs, target, _ = _fs(spark, scratch)
        target_fs.mkdirs(target)
        target_fs.deleteOnExit(target)
        conf = spark.sparkContext._jsc.hadoopConfiguration()

        def copy(item: tuple[str, str]) -> None:
            copied = jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jvm.org.apache.hadoop.fs.Path(item[1]), target_fs, _fs(spark, f"{scratch}/{item[0]}")[1], False, conf)
            if not copied:
                raise OSError(f"could not copy {item[1]}")

        with ThreadPoolExecutor(COPIES_AT_ONCE) as pool:
            list(pool.map(copy, hidden.items()))
        names = spark.createDataFrame([(name, path[len(top) :]) for name, path in hidden.items()], "name string, path string")
        copies = _binary_files(spark, scratch, endings).withColumn("name", F.substring_index("path", "/", -1)).drop("path")
        found = found.unionByName(copies.join(names, "name").drop("name"))
    return found
