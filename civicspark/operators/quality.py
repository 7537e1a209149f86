"""Integrity rules of the legislative schema as data-quality jobs.

A database enforces keys, references, NOT NULL, lengths and enums row by row and rejects a whole
load on the first violation. Here every rule is a job that returns the violations instead, so a
load never fails as a whole. Each check reads its table once: all rules of a table are evaluated
in one pass, and violating values are aggregated before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def derive_senate_keys(senate_list: DataFrame) -> DataFrame:
    """Set ``bio_sen_id`` to ``bio_id`` + ``.`` + ``senate_id`` (null if either is null).

    ``senate_id`` defaults to ``'0'`` only when the column is absent; an explicit null stays.
    """
    df = senate_list
    if "senate_id" not in df.columns:
        df = df.withColumn("senate_id", F.lit("0"))
    return df.withColumn("bio_sen_id", F.concat(F.col("bio_id"), F.lit("."), F.col("senate_id"))).select(
        "bio_sen_id", "senate_id", "bio_id", "start_at", "end_at"
    )


def derive_congress_keys(congress: DataFrame) -> DataFrame:
    """Set ``congress_id`` to meeting number + ``.`` + session number (null if either is null)."""
    key = F.concat(
        F.col("meeting_id").cast("string"), F.lit("."), F.col("session_id").cast("string")
    )
    return congress.withColumn("congress_id", key).select(
        "congress_id", "meeting_id", "session_id", "start_at", "end_at"
    )


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def primary_key_violations(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key tuples of ``df`` that have a null part (``null_key``) or occur more than once
    (``duplicate``), with the number of rows carrying them."""
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return counts.where(any_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.to_json(F.array(*[_as_text(F.col(c), types[c]) for c in key])).alias("key_value"),
        F.when(any_null, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("problem"),
        "rows",
    )


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, fk: str) -> DataFrame:
    """Distinct non-null child values with no equal parent value, with their child row counts.

    Child values are counted first, so the anti-join sees each value once.
    """
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).cast("string").alias("value")).where(
        F.col("value").isNotNull()
    ).distinct()
    return counts.join(parents, "value", "left_anti").select(F.lit(fk).alias("fk"), "value", "rows")


def rule_violations(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count violating rows per rule, all rules of the table in one pass.

    ``rules`` holds ``(column_name, rule, violated)`` where ``violated`` is a boolean Column.
    """
    hits = F.array_compact(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                for col, rule, cond in rules
            ]
        )
    )
    return (
        df.select(F.explode(hits).alias("h"))
        .groupBy("h.column_name", "h.rule")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "rows")
    )


def length_violations(df: DataFrame, table_name: str, limits: list[tuple[str, int]]) -> DataFrame:
    """Per column: rows whose value, trailing spaces removed, is longer than the limit in characters."""
    aggs = [
        F.sum(F.when(F.length(F.rtrim(F.col(col))) > limit, 1).otherwise(0)).alias(col) for col, limit in limits
    ]
    counts = df.agg(*aggs)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.lit(limit).alias("limit"),
                        F.col(col).cast("long").alias("rows"),
                    )
                    for col, limit in limits
                ]
            )
        ).alias("v")
    )
    return stacked.where(F.col("v.rows") > 0).select(
        F.lit(table_name).alias("table_name"), "v.column_name", "v.limit", "v.rows"
    )


def enum_violations(df: DataFrame, table_name: str, column: str, allowed: list[str]) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (exact, case-sensitive; null passes) with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )
