"""Spark jobs against reference SQL run on DuckDB over the same tables (regular and odd data)."""

from __future__ import annotations

import pytest

from civicspark.plans import bill_tables, ingest, quality, rollcalls, rosters
from civicspark.plans.sql import load_sql
from frames import duckdb_rows, rows_of

CASES = [
    (quality.derive_congress_keys, "congress_keys", ["congress"]),
    (quality.derive_senate_keys, "senate_keys", ["senate_list"]),
    (quality.check_required, "required_violations", ["party", "party_roster", "senate_list", "congress", "congress_roster"]),
    (quality.check_lengths, "length_violations", ["party", "party_roster", "senate_list", "congress", "congress_roster", "bill_raw"]),
    (bill_tables.duplicate_raw_loads, "repeated_raw_loads", ["bill_raw"]),
    (bill_tables.dedupe_raw_loads, "first_raw_loads", ["bill_raw"]),
    (ingest.manifest_zip_links, "manifest_zip_links", ["bulk_manifests"]),
    (rosters.party_tenure_islands, "tenure_islands", ["party_roster"]),
    (rollcalls.available_sessions, "available_sessions", ["vote_responses"]),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql, tables):
    tables_dir = request.getfixturevalue(folder)
    got = job(spark, tables_dir)
    expected = duckdb_rows(load_sql(sql), tables_dir, tables, got.columns)
    assert rows_of(got) == expected
