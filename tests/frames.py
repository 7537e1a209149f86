"""Rows of DataFrames and of reference SQL, in one order, so that tests can compare them."""

from __future__ import annotations

import pyarrow.parquet as pq


def rows_of(df, columns=None):
    """Rows of a DataFrame as sorted tuples (nulls sort first) for order-free comparison."""
    columns = columns or df.columns
    data = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    return sorted(data, key=lambda t: tuple((v is not None, v) for v in t))


def duckdb_rows(sql: str, tables_dir: str, tables: list[str], columns: list[str]):
    """Run reference SQL on DuckDB with each table registered as a view under its own name."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    data = [tuple(r) for r in rel.fetchall()]
    return sorted(data, key=lambda t: tuple((v is not None, v) for v in t))


def table_rows(folder: str, table: str) -> list[dict]:
    """The rows of an input table, read without Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def many(value) -> list:
    """A value as the list of its elements; None is an element, too."""
    return [x for v in value for x in many(v)] if isinstance(value, list) else [value]
