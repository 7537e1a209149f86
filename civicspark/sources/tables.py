"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions.slices import small_batches
from civicspark.schemas import DEFAULTS, INPUTS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` with its declared schema.

    Column pruning and filter pushdown still apply: only the columns a job selects are scanned. A column
    that the files lack has its default value, or null where the schema knows none. Documents in the table
    reach Python in small batches.
    """
    small_batches(spark)
    path = table_path(tables_dir, name)
    table = spark.read.schema(INPUTS[name]).parquet(path)
    if name in DEFAULTS:
        given = spark.read.parquet(path).columns
        table = table.withColumns({column: F.lit(value) for column, value in DEFAULTS[name].items() if column not in given})
    return table
