"""Consecutive ids in a given order without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Instead the rows are
range-partitioned on the ordering keys and sorted within partitions, checkpointed (so that the
partitioning is fixed even if executors are lost and tasks rerun), and numbered per partition;
the per-partition counts — one small row per partition — give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicspark.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_ids(df: DataFrame, order_by: list[str], start: Column | int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_by`` (ascending)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    base = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the offsets table is bounded by the partition count.
    joined = with_part.join(F.broadcast(offsets), "_part")
    return joined.withColumn(id_col, (base + F.col("_off") + F.col("_idx") + 1).cast("long")).drop(
        "_mid", "_part", "_idx", "_off"
    )
