"""XML conversion and the deep document walkers."""

from __future__ import annotations

import json
from threading import Thread

import pyarrow as pa

from civicspark.functions.docwalk import bill_facts_col
from civicspark.functions.slices import BATCH_BYTES, BATCH_BYTES_CONF
from civicspark.functions import slices
from civicspark.functions.docwalk import bill_facts, find_keys, find_keys_col, path_profile
from civicspark.functions.xmljson import xml_to_json, xml_to_json_col
from civicspark.sources.tables import read_table


def test_xml_convention():
    xml = (
        '\ufeff<?xml version="1.0"?>\r\n<!DOCTYPE bill SYSTEM "missing.dtd">\r\n<!-- note --><?pi x?>'
        '<bill a="1"><n>00012</n><e/><m x="y">t <c>1</c> u</m><r>1</r><r>2</r></bill>'
    )
    js, err = xml_to_json(xml)
    assert err is None
    assert json.loads(js) == {"bill": {"@a": "1", "n": "00012", "e": None, "m": {"@x": "y", "c": "1", "#text": "t  u"}, "r": ["1", "2"]}}


def test_xml_rejects():
    assert xml_to_json("  \n ")[1] == "empty"
    assert xml_to_json("<bill><form></bill>")[1] == "malformed"
    assert xml_to_json("<a/>junk")[1] == "malformed"
    # entities that feed on each other (made up for this test) are an attack, not a document
    bomb = "".join(f'<!ENTITY e{i + 1} "{f"&e{i};" * 20}">' for i in range(8))
    assert xml_to_json(f'<!DOCTYPE a [<!ENTITY e0 "boom">{bomb}]><a>&e8;</a>')[1] == "malformed"


def test_any_well_formed_document_converts():
    assert xml_to_json('<!DOCTYPE a [<!ENTITY x "yyyy">]><a>&x;&x;</a>') == ('{"a": "yyyyyyyy"}', None)
    latin = '<?xml version="1.0" encoding="ISO-8859-1"?><a>café</a>'
    assert xml_to_json(latin.encode("latin-1")) == ('{"a": "café"}', None)
    assert xml_to_json('<?xml version="1.0" encoding="UTF-16"?><a>é</a>'.encode("utf-16")) == ('{"a": "é"}', None)
    deep, error = xml_to_json("<a>" * 200_000 + "x" + "</a>" * 200_000)
    assert error is None and deep.startswith('{"a": {"a": ') and deep.count("{") == 200_000


def test_odd_documents_do_not_end_a_job(spark):
    # Made-up documents: half a character, and nesting deeper than the parser can follow.
    rows = [(1, '{"bill": {"congress": "a\\ud800b"}}'), (2, '{"a":' * 200_000 + "1" + "}" * 200_000), (3, '{"congress": "x"}')]
    docs = spark.createDataFrame(rows, "id int, doc string")
    found = {r.id: [m.value for m in r.m] for r in docs.select("id", find_keys_col("doc", ["congress"]).alias("m")).collect()}
    assert found == {1: ['"a?b"'], 2: [], 3: ['"x"']}


def test_find_keys_depth_and_lists():
    doc = {"bill": {"form": [{"congress": "116th"}, None, {"x": {"congress": {"#text": "117th"}}}]}}
    got = find_keys(doc, frozenset(["congress"]))
    assert got == [
        {"key": "congress", "depth": 2, "value": '"116th"'},
        {"key": "congress", "depth": 3, "value": '{"#text": "117th"}'},
    ]


def test_path_profile_counts_list_elements():
    doc = {"a": {"b": ["x", None, {"c": "y"}], "d": []}}
    stats = {s["path"]: s for s in path_profile(doc)}
    assert stats["a/b"] == {"path": "a/b", "occurrences": 3, "objects": 1, "lists": 1, "strings": 1, "nulls": 1}
    assert stats["a/b/c"]["strings"] == 1
    assert stats["a/d"]["lists"] == 1 and stats["a/d"]["occurrences"] == 0


def test_bill_facts_first_action_only_for_dates():
    doc = {
        "bill": {
            "form": {
                "congress": "116th CONGRESS",
                "legis-num": {"@display": "yes", "#text": "S. 5"},
                "action": [
                    {"action-date": {"@date": "20200105"}, "action-desc": {"sponsor": {"@name-id": "S101"}}},
                    {"action-date": {"@date": "20200101"}, "action-desc": {"cosponsor": [{"@name-id": "A000001"}]}},
                ],
            }
        }
    }
    f = bill_facts(doc)
    assert f["congress"] == ["116th CONGRESS"] and f["legis_num"] == ["S. 5"]
    assert f["action_dates"] == ["20200105"]
    assert [(p["role"], p["id"]) for p in f["persons"]] == [("sponsor", "S101"), ("cosponsor", "A000001")]


def test_long_batches_are_converted_in_slices(spark):
    sizes = []

    def upper(texts: pa.Array) -> pa.Array:
        sizes.append(len(texts))
        return pa.array([text.upper() for text in texts.to_pylist()])

    texts = [f"a{n}" for n in range(10 * slices.SLICE_ROWS + 1)]
    found = [text for part in slices.in_slices(upper)([pa.array(texts), pa.array([], pa.string())]) for text in part.to_pylist()]
    assert found == [text.upper() for text in texts] and max(sizes) <= slices.SLICE_ROWS
    rows = spark.createDataFrame([(n, f"<a>{n}</a>") for n in range(1_000)], "n int, xml string").coalesce(1)
    assert all(r.json == f'{{"a": "{r.n}"}}' for r in rows.select("n", xml_to_json_col("xml")["json"].alias("json")).collect())


def test_documents_reach_python_in_small_batches(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    for own, expected in ((None, BATCH_BYTES), ("1m", "1m")):
        if own:
            spark.conf.set(BATCH_BYTES_CONF, own)
        bill_facts_col("data")
        assert spark.conf.get(BATCH_BYTES_CONF) == expected
    spark.conf.unset(BATCH_BYTES_CONF)


def test_tables_reach_python_in_small_batches_in_any_session_and_thread(spark, tmp_path):
    spark.createDataFrame([(1, "{}")], "raw_id bigint, raw_data string").write.parquet(f"{tmp_path}/bill_raw.parquet")
    other = spark.newSession()
    thread = Thread(target=read_table, args=(other, str(tmp_path), "bill_raw"))
    thread.start()
    thread.join()
    assert other.conf.get(BATCH_BYTES_CONF) == BATCH_BYTES
