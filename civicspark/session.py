"""Session settings and shared storage locations.

Jobs never pick machine-local folders: checkpoints go to the folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext), and stored tables go under
``civicspark.store.dir``, falling back to the SQL warehouse. Both are shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORE_CONF = "civicspark.store.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "civicspark",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.cteRecursionRowLimit", "-1")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``civicspark.store.dir``, else the SQL warehouse."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = root.rstrip("/") + "/civicspark"
    return root


def store_path(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Where table ``table`` built from the inputs in ``tables_dir`` is stored."""
    folder = os.path.normpath(_strip_scheme(tables_dir))
    dataset = f"{os.path.basename(folder) or 'root'}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    return f"{store_root(spark).rstrip('/')}/{dataset}/{table}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the cluster; sets one under the store only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        named = store_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named
