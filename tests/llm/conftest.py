"""A small table of documents with the odd rows that every operator must take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, kept string, score string"
# Columns named like results of operators, each holding its own name.
CLASHING = ["leaks", "found", "cell", "draws", "rate", "described", "host", "path", "rule", "verdict", "held", "chance"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows and clashing names."""
    long_text = " ".join(f"word{i % 977} river{i % 31}" for i in range(20_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the old river bank", "en", "a", "x", "y"),
        (2, "The quick brown fox jumps over the lazy dog near the old river bank", "en", None, None, None),
        (2, "The quick brown fox jumps over the lazy dog near the old river bank", "en", None, None, None),
        (3, None, "en", "a", None, "1"),
        (4, "", None, "b", None, None),
        (None, "ein kleiner Satz über den alten Fluss", "de", "b", "", ""),
        (5, long_text, "en", "b", None, None),
        (6, "a" * 50_000, None, None, None, None),
        (7, " \t\n ", "de", "a", None, None),
        (8, "12345 !!!", None, "a", None, None),
    ]
    return spark.createDataFrame(rows, DOCS).withColumns({name: F.lit(name) for name in CLASHING})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
