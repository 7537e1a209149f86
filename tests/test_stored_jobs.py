"""Jobs that check, number or store tables, on small built inputs with planted faults."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civicspark.functions.xmljson import xml_to_json
from civicspark.operators import ids, quality
from civicspark.plans import bill_tables, network, rebuild, rollcalls
from frames import rows_of

DAY = dt.datetime(2021, 1, 1)


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.catalog.refreshByPath(f"{folder}/{name}.parquet")


def bill(number: int, people: list[str], congress: str = "117th CONGRESS") -> str:
    """Made-up bill version whose first person is its sponsor."""
    roles = ["sponsor", *["cosponsor"] * len(people)]
    named = "".join(f'<{role} name-id="{person}">x</{role}>' for role, person in zip(roles, people))
    return xml_to_json(
        f"<bill><form><congress>{congress}</congress><legis-num>H. R. {number}</legis-num><legis-type>A BILL</legis-type>"
        f'<action><action-date date="20210105">x</action-date><action-desc>{named}'
        '<committee-name committee-id="HRV00">Committee on Rivers</committee-name></action-desc></action></form></bill>'
    )[0]


def store_bills(spark, folder, docs):
    rows = [(i, doc, f"{i}.xml", DAY + dt.timedelta(days=i)) for i, doc in enumerate(docs, 1)]
    store(spark, folder, "bill_raw", rows, "raw_id long, raw_data string, raw_file string, raw_date timestamp_ntz")


def test_primary_keys_null_and_repeated(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None)], "n int, s string")
    assert rows_of(quality.primary_key_violations(rows, "t", ["n", "s"]), ["key_value", "problem", "rows"]) == [
        ('["1","a"]', "duplicate", 2),
        ('["2",null]', "null_key", 1),
        ('[null,"c"]', "null_key", 1),
    ]


def test_foreign_keys_without_parent(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "ref string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert rows_of(quality.foreign_key_orphans(child, "ref", parent, "id", "child.ref")) == [("child.ref", "b", 2)]


def test_enums_are_case_sensitive_and_pass_null(spark):
    rows = spark.createDataFrame([("sponsor",), ("Sponsor",), (None,), ("Sponsor",)], "role string")
    assert rows_of(quality.enum_violations(rows, "t", "role", ["sponsor"])) == [("t", "role", "Sponsor", 2)]


def test_ids_follow_the_order_without_gaps(spark):
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 as place")
    got = rows_of(ids.assign_ids(rows, ["place"], 50), ["place", "id"])
    assert got == [(i, 51 + i) for i in range(1000)]
    assert ids.assign_ids(rows.limit(0), ["place"], 50).count() == 0


def test_rebuild_replaces_and_a_failed_check_keeps_the_old_tables(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    store_bills(spark, folder, [bill(1, ["V000001", "M000002"]), bill(1, ["V000001"]), bill(2, ["S301"], "")])
    counts = dict(rows_of(rebuild.rebuild_bills(spark, folder)))
    assert counts == {"document": 1, "document_history": 2, "endorsement": 7, "committee": 1}
    assert dict(rows_of(rebuild.incremental_rebuild(spark, folder))) == counts
    log = bill_tables.bill_log(spark, folder)
    before = log.tables()
    monkeypatch.setitem(rebuild.ENUMS, "sponsor", ["sponsor"])
    with pytest.raises(rebuild.ValidationError, match="enums"):
        rebuild.rebuild_bills(spark, folder)
    assert log.tables() == before


def test_groups_and_shapes_of_endorsers(spark, tmp_path):
    docs = [bill(1, ["V000001", "M000002", "S301"]), bill(2, ["S301", "A000009"]), bill(3, ["Z000007"]), bill(4, ["X9"])]
    store_bills(spark, tmp_path, docs)
    groups = dict(rows_of(network.cosponsor_components(spark, str(tmp_path))))
    assert groups == {**dict.fromkeys(["A000009", "M000002", "S301", "V000001"], "A000009"), "Z000007": "Z000007"}
    shapes = {r.id: (r.shape, r.versions) for r in bill_tables.endorser_id_shapes(spark, str(tmp_path)).where("role = 'sponsor'").collect()}
    assert shapes == {"V000001": ("bio_id", 1), "S301": ("senate_id", 1), "Z000007": ("bio_id", 1), "X9": ("none", 1)}


def test_roll_calls_are_written_once_and_listed(spark, tmp_path):
    base = "https://votes.example.test/"
    menu = "<vote_summary><votes><vote><vote_number>00001</vote_number></vote><vote><vote_number>00002</vote_number></vote></votes></vote_summary>"
    fetched = [
        (1, 1, f"{base}roll_call_lists/vote_menu_116_1.xml", "HEAD", 200, DAY, None),
        (2, 1, f"{base}roll_call_lists/vote_menu_116_1.xml", "GET", 200, DAY, menu),
        (3, 1, f"{base}roll_call_votes/vote1161/vote_116_1_00001.xml", "GET", 200, DAY, "<roll_call_vote><n>1</n></roll_call_vote>"),
    ]
    schema = "fetch_id long, crawl_id long, url string, method string, status int, fetched_at timestamp_ntz, body string"
    store(spark, tmp_path, "vote_responses", fetched, schema)
    target = f"{tmp_path}/calls"
    calls = rollcalls.build_roll_calls_to(spark, str(tmp_path), target)
    assert rows_of(calls, ["vote_number", "json"]) == [("00001", '{"roll_call_vote": {"n": "1"}}'), ("00002", None)]
    with pytest.raises(Exception, match="(?i)exist"):
        rollcalls.build_roll_calls_to(spark, str(tmp_path), target)
    assert rows_of(rollcalls.vote_menu_stats(spark, str(tmp_path))) == [(1, 116, 1, 2, 1, 1)]
    lines = rollcalls.put_manifest(spark, str(tmp_path)).collect()
    assert lines and all(r.line == f"put {r.path}" and "congress=116/session=1" in r.path for r in lines)
