"""Interval, graph, similarity and sketch operators against brute-force answers on small inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from civicspark.operators import graph, intervals, rollcalls
from civicspark.plans import bill_tables, ingest, raw_table
from frames import rows_of


def ts(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day)


def test_merge_islands_touching_overlapping_open_and_repeated(spark):
    rows = [
        ("A", 1, ts(0), ts(10)),
        ("A", 1, ts(10), ts(20)),  # touches the first
        ("A", 1, ts(5), ts(8)),  # inside
        ("A", 1, ts(30), None),  # open
        ("A", 1, ts(40), ts(50)),  # inside the open one
        ("A", 2, ts(0), ts(3)),
        ("A", 2, ts(0), ts(3)),  # repeated
        ("B", 1, ts(1), ts(2)),
    ]
    df = spark.createDataFrame(rows, "bio_id string, party_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    got = rows_of(intervals.merge_islands(df, ["bio_id", "party_id"]))
    assert got == [
        ("A", 1, ts(0), ts(20)),
        ("A", 1, ts(30), None),
        ("A", 2, ts(0), ts(3)),
        ("B", 1, ts(1), ts(2)),
    ]


def test_as_of_lookup_latest_start_wins(spark):
    left = spark.createDataFrame(
        [(1, "A", ts(5)), (2, "A", ts(15)), (3, "B", ts(5)), (4, "A", None)], "raw_id long, id string, at timestamp_ntz"
    )
    right = spark.createDataFrame(
        [("A", 10, ts(0), ts(10)), ("A", 30, ts(4), None), ("A", 20, ts(4), None), ("B", 1, ts(6), None)],
        "bio_id string, party_id long, start_at timestamp_ntz, end_at timestamp_ntz",
    )
    got = rows_of(intervals.as_of_lookup(left, right, "id", "bio_id", "at", "party_id", "party"), ["raw_id", "party"])
    assert got == [(1, 20), (2, 20), (3, None), (4, None)]


def test_pagerank_matches_linear_solve(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    got = {r.id: r.rank for r in graph.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string, w double"),
    ).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    a = np.eye(n) - d * p.T - d * np.outer(np.ones(n), (out == 0).astype(float)) / n
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    for name, i in idx.items():
        assert abs(got[name] - exact[i]) <= 1e-6 * exact[i]


def test_connected_components_smallest_id(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("a", "d"), ("f", "g")], "a string, b string")
    got = dict(rows_of(graph.connected_components(nodes, edges)))
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_tree_roots_of_long_chains_and_circles(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(150)]
    nodes = spark.createDataFrame([*chain, ("a", "b"), ("b", "a"), ("c", "a"), ("d", "gone")], "id string, parent_id string")
    found = {r.id: (r.root_id, r.depth) for r in graph.tree_roots(nodes).collect()}
    assert all(found[f"n{i}"] == ("n0", i) for i in range(150))
    assert found["a"] == found["b"] == found["c"] == (None, None) and found["d"] == ("gone", 1)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(400)], "a long, b long")
    found = graph.connected_components(spark.range(402), edges).collect()
    assert {r.id: r.component for r in found} == {**dict.fromkeys(range(401), 0), 401: 401}


def test_latest_period_wins_even_without_a_value(spark):
    left = spark.createDataFrame([(1, "m", "2020-06-01")], "raw_id int, id string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    rows = [("m", "2019-01-01", None, 7), ("m", "2020-01-01", None, None)]
    right = spark.createDataFrame(rows, "bio_id string, start_at string, end_at string, party_id int")
    right = right.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start_at", "end_at")})
    look = lambda **how: intervals.as_of_lookup(left, right, "id", "bio_id", "at", "party_id", "party", **how).first().party
    assert look() is None and look(skip_null_values=True) == 7


def test_newer_empty_menu_replaces_the_older_one(spark):
    # Made-up responses of one session: first a menu with a vote, then one without.
    url = "https://x/roll_call_lists/vote_menu_117_1.xml"
    full = "<vote_summary><votes><vote><vote_number>00001</vote_number></vote></votes></vote_summary>"
    rows = [(1, 1, url, "GET", 200, "2021-01-01", full), (2, 2, url, "GET", 200, "2021-02-01", "<vote_summary><congress>117</congress></vote_summary>")]
    responses = spark.createDataFrame(rows, "fetch_id long, crawl_id long, url string, method string, status int, fetched_at string, body string")
    responses = responses.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    assert rollcalls.refetch_list(responses.where("fetch_id = 1")).count() == 1
    assert rollcalls.refetch_list(responses).count() == 0


def test_replaced_tables_are_read_anew(spark, sf, odd, tmp_path):
    raw = spark.read.parquet(f"{sf}/bill_raw.parquet")
    for part in ("raw_id % 2 = 0", "raw_id % 2 = 1"):
        raw.where(part).write.mode("overwrite").parquet(f"{tmp_path}/bill_raw.parquet")
        spark.catalog.refreshByPath(f"{tmp_path}/bill_raw.parquet")
        history = bill_tables.build_document_history(spark, str(tmp_path)).count()
        assert history + bill_tables.bill_rejects(spark, str(tmp_path)).count() == raw.where(part).count()


def test_second_load_numbers_only_what_is_new(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/bill_raw.parquet").limit(5).write.parquet(f"{tmp_path}/bill_raw.parquet")

    def load(files):
        rows = [(f"/landing/bills/117/hr/{name}.xml", dt.datetime(2021, 1, 1), text) for name, text in files.items()]
        files = spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string")
        files.write.mode("overwrite").parquet(f"{tmp_path}/bill_files.parquet")
        return {(r.raw_file[-5], r.raw_data): r.raw_id for r in ingest.ingest_bill_files(spark, str(tmp_path)).collect()}

    spark.conf.set(raw_table.KEEP_CONF, "true")
    try:
        first = load({"a": "<b>1</b>", "b": "<b>2</b>"})
        again = load({"a": "<b>1</b>", "b": "<b>3</b>", "c": "<b>4</b>"})
    finally:
        spark.conf.unset(raw_table.KEEP_CONF)
    assert again["a", '{"b": "1"}'] == first["a", '{"b": "1"}']
    assert sorted(again.values())[1:] == [max(first.values()) + 1, max(first.values()) + 2]
