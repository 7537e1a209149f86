"""Validity-interval operators: as-of lookups, island merging and overlap detection.

Rosters record who held what from ``start_at`` to ``end_at`` (null end = still open). These
operators answer "which row was valid at this time" and "merge touching periods" with equi-joins,
partial aggregation and windows keyed by member, never with a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Far-future reference instant used to turn "latest start first" into an ascending number.
FAR_FUTURE = "9999-12-31 00:00:00"


def latest_first(ts: Column) -> Column:
    """A number that increases as ``ts`` gets earlier (microseconds until a far-future instant)."""
    return F.timestamp_diff("MICROSECOND", ts, F.lit(FAR_FUTURE).cast("timestamp_ntz"))


def as_of_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    at: str,
    value: str,
    out: str,
    start: str = "start_at",
    end: str = "end_at",
    end_inclusive: bool = False,
    skip_null_values: bool = False,
) -> DataFrame:
    """Add column ``out`` to every row of ``left``: ``right[value]`` of the row with an equal key
    whose period contains ``left[at]`` — latest start wins, ties go to the smallest value.

    A period is ``[start, end)`` (``[start, end]`` with ``end_inclusive``); a null end is open.
    Right rows with a null key or start never match, nor does a null ``at``; a null value wins like
    any other unless ``skip_null_values``. The
    join is an equi-join on the key (a hot member is split by adaptive skew handling) and the
    pick is a partially aggregated ``min_by`` grouped by the left row, so left rows are kept whole.
    """
    r = right.select(
        F.col(right_key).alias("_rk"), F.col(start).alias("_rs"), F.col(end).alias("_re"), F.col(value).alias("_rv")
    ).where(F.col("_rk").isNotNull() & F.col("_rs").isNotNull())
    if skip_null_values:
        r = r.where(F.col("_rv").isNotNull())
    left_cols = left.columns
    ends_after = (F.col(at) <= F.col("_re")) if end_inclusive else (F.col(at) < F.col("_re"))
    cond = (
        (F.col(left_key) == F.col("_rk"))
        & (F.col("_rs") <= F.col(at))
        & (F.col("_re").isNull() | ends_after)
    )
    joined = left.join(r, cond, "left")
    pick = F.min_by(
        "_rv",
        F.when(
            F.col("_rs").isNotNull(),
            F.struct(latest_first(F.col("_rs")).alias("k"), F.col("_rv").isNull().alias("none"), F.col("_rv").alias("v")),
        ),
    )
    return joined.groupBy(*left_cols).agg(pick.alias(out))


def range_lookup(
    left: DataFrame,
    at: str,
    ranges: DataFrame,
    value: str,
    out: str,
    start: str = "start_at",
    end: str = "end_at",
) -> DataFrame:
    """Add column ``out``: ``ranges[value]`` of the range with ``start <= at <= end`` (null end
    open), latest start first, ties to the smallest value; null when none matches.

    Ranges have no key, so each distinct date is looked up once and rows get the answer by an
    equi-join on their date.
    """
    r = ranges.select(
        F.col(start).alias("_rs"), F.col(end).alias("_re"), F.col(value).alias("_rv")
    ).where(F.col("_rs").isNotNull() & F.col("_rv").isNotNull())
    within = (F.col("_rs") <= F.col(at)) & (F.col("_re").isNull() | (F.col(at) <= F.col("_re")))
    best = F.min_by("_rv", F.struct(latest_first(F.col("_rs")).alias("k"), F.col("_rv").alias("v")))
    answers = left.select(at).distinct().join(r, within).groupBy(at).agg(best.alias(out))
    return left.join(answers, at, "left").select(*left.columns, out)


def merge_islands(periods: DataFrame, keys: list[str], start: str = "start_at", end: str = "end_at") -> DataFrame:
    """Merge periods ``[start, end)`` of the same ``keys`` that overlap or touch.

    Classic gaps-and-islands: order each key's periods by start, carry the running maximum end of
    the earlier ones, start a new island where a period begins after that end, and aggregate per
    island. A null end is open (reaches forever). Windows are partitioned by the member keys, so
    one task holds one member's periods at most.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    w = Window.partitionBy(*keys).orderBy(start, F.col(end).asc_nulls_last())
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    running_end = F.max(F.coalesce(F.col(end), far)).over(prior)
    flagged = periods.withColumn(
        "_new", F.when(running_end.isNull() | (F.col(start) > running_end), 1).otherwise(0)
    )
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy(*keys, "_island").agg(
        F.min(start).alias(start),
        F.max(F.coalesce(F.col(end), far)).alias("_end"),
    )
    return merged.select(*keys, start, F.when(F.col("_end") == far, None).otherwise(F.col("_end")).alias(end))
