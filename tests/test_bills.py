"""Bill rules on small hand-built versions: ids, dates, rejects, endorsers and committee names."""

from __future__ import annotations

import datetime as dt

from civicspark.functions.xmljson import xml_to_json
from civicspark.operators import bills
from frames import rows_of

# Invented bill versions for the tests.
VERSION_1 = """<bill><form>
  <congress display="yes">116th CONGRESS</congress>
  <legis-num>H. R. 7</legis-num>
  <legis-type>A BILL</legis-type>
  <action>
    <action-date date="20190110">January 10, 2019</action-date>
    <action-desc>
      <sponsor name-id="V000001">Vale</sponsor>
      <cosponsor name-id="M000002">Moss</cosponsor>
      <cosponsor name-id="M000002">Moss</cosponsor>
      <cosponsor name-id="S301">Reed</cosponsor>
      <committee-name committee-id="HRV00">Committee on Rivers</committee-name>
    </action-desc>
  </action>
  <action>
    <action-date date="20190103">January 3, 2019</action-date>
    <action-desc>
      <committee-name committee-id="HRV00">Rivers</committee-name>
      <committee-name committee-id="HRV00">Waterways</committee-name>
    </action-desc>
  </action>
</form></bill>"""

VERSION_2 = """<bill>
  <form>
    <congress>One Hundred Sixteenth Congress of the United States of America</congress>
    <legis-num display="yes">H. R. 7</legis-num>
    <legis-type>AN ACT</legis-type>
  </form>
  <attestation><attestation-group>
    <attestation-date date="20190301">March 1, 2019</attestation-date>
  </attestation-group></attestation>
</bill>"""


def raw_frame(spark, docs: dict[int, str]):
    rows = [(rid, xml_to_json(xml)[0], f"f{rid}.xml", dt.datetime(2020, 1, 1)) for rid, xml in docs.items()]
    return spark.createDataFrame(rows, "raw_id long, raw_data string, raw_file string, raw_date timestamp_ntz")


def build(spark, docs):
    facts = bills.with_bill_facts(raw_frame(spark, docs))
    versions = bills.classify_versions(facts)
    history = bills.document_history(versions)
    return facts, versions, history


def test_golden_versions(spark):
    facts, versions, history = build(spark, {1: VERSION_1, 2: VERSION_2})
    assert rows_of(history, ["raw_id", "doc_id", "doc_type", "action_date"]) == [
        (1, "116th H. R. 7", '"A BILL"', dt.datetime(2019, 1, 10)),
        (2, "116th H. R. 7", '"AN ACT"', dt.datetime(2019, 3, 1)),
    ]
    assert rows_of(bills.documents(history), ["doc_id", "action_date"]) == [("116th H. R. 7", dt.datetime(2019, 1, 10))]
    assert rows_of(bills.endorsements(facts)) == sorted(
        [
            ("bio_id", "M000002", "cosponsor", 1),
            ("bio_id", "V000001", "sponsor", 1),
            ("committee_id", "HRV00", "sponsor", 1),
            ("senate_id", "S301", "cosponsor", 1),
        ]
    )
    mentions = bills.committee_mentions(facts)
    assert rows_of(bills.committees(mentions), ["committee_id", "name"]) == [("HRV00", "Rivers")]
    ties = bills.committee_name_ties(bills.committee_name_variants(mentions))
    assert rows_of(ties) == [("HRV00", "Rivers", 2)]


def test_missing_number_rejects_but_keeps_endorsements(spark):
    doc = VERSION_1.replace("<legis-num>H. R. 7</legis-num>", "")
    facts, versions, history = build(spark, {1: doc, 2: VERSION_2})
    assert rows_of(bills.bill_rejects(versions)) == [(1, "missing_id")]
    assert rows_of(bills.documents(history), ["action_date"]) == [(dt.datetime(2019, 3, 1),)]
    assert bills.endorsements(facts).count() == 4


def test_empty_congress_and_bad_date_reject(spark):
    empty = VERSION_1.replace('<congress display="yes">116th CONGRESS</congress>', "<congress/>")
    bad = VERSION_1.replace('date="20190110"', 'date="20190230"')
    _, versions, _ = build(spark, {1: empty, 2: bad})
    assert rows_of(bills.bill_rejects(versions)) == [(1, "missing_id"), (2, "bad_date")]


def test_second_attestation_group_and_mixed_case_congress(spark):
    two = VERSION_2.replace(
        "</attestation-group></attestation>",
        '</attestation-group><attestation-group><attestation-date date="20190201">x</attestation-date>'
        "</attestation-group></attestation>",
    )
    mixed = VERSION_1.replace("116th CONGRESS", "116th Congress")
    _, _, history = build(spark, {1: mixed, 2: two})
    assert rows_of(history, ["raw_id", "doc_id", "action_date"]) == [
        (1, "116th CongressH. R. 7", dt.datetime(2019, 1, 10)),
        (2, "116th H. R. 7", dt.datetime(2019, 2, 1)),
    ]


def test_id_shapes_and_committee_without_text(spark):
    extra = VERSION_1.replace(
        '<cosponsor name-id="S301">Reed</cosponsor>',
        '<cosponsor name-id="S301">Reed</cosponsor><cosponsor name-id="S057">A</cosponsor>'
        '<cosponsor name-id="X912">B</cosponsor><cosponsor name-id="s301">C</cosponsor>',
    ).replace("<action-desc>", '<action-desc><committee-name committee-id="HAA00"/>', 1)
    facts, _, _ = build(spark, {1: extra})
    endorsed = rows_of(bills.endorsements(facts), ["id_type", "id", "sponsor"])
    assert ("bio_id", "S057", "cosponsor") in endorsed
    assert not any(e[1] in ("X912", "s301") for e in endorsed)
    assert ("committee_id", "HAA00", "sponsor") in endorsed
    mentions = bills.committee_mentions(facts)
    assert ("HAA00", None) in rows_of(mentions, ["committee_id", "committee"])
    assert "HAA00" not in [r[0] for r in rows_of(bills.committees(mentions), ["committee_id"])]


def test_empty_sibling_form_adds_nothing(spark):
    sibling = VERSION_1.replace("</form></bill>", "</form><form/></bill>")
    facts, _, history = build(spark, {1: sibling, 2: VERSION_2})
    assert history.count() == 2
    assert rows_of(bills.committee_name_variants(bills.committee_mentions(facts)), ["committee", "footprint"]) == [
        ("Rivers", 2),
        ("Waterways", 1),
    ]


def test_name_cleaning_keeps_case_and_collapses_indent(spark):
    doc = VERSION_1.replace("Committee on Rivers", "Committees on\n" + " " * 20 + "RIVERS &amp; Ports")
    facts, _, _ = build(spark, {1: doc})
    names = [r[0] for r in rows_of(bills.committee_mentions(facts), ["committee"])]
    assert "RIVERS & Ports" in names


def raw_json(spark, docs: dict[int, str]):
    return spark.createDataFrame(list(docs.items()), "raw_id long, raw_data string")


def test_nulls_beside_other_elements_add_nothing(spark):
    form = '{"bill": {"form": {"congress": %s, "legis-num": %s}}}'
    docs = {1: form % ('["116th CONGRESS", null]', '[null, "H. R. 7"]'), 2: form % ("[null, null]", '"S. 1"'), 3: form % ('["116th", {"@display": "no"}]', '"S. 1"')}
    versions = bills.classify_versions(bills.with_bill_facts(raw_json(spark, docs)))
    assert rows_of(versions, ["raw_id", "reason"]) == [(1, None), (2, "missing_id"), (3, "missing_id")]
    assert rows_of(bills.document_history(versions), ["doc_id"]) == [("116th H. R. 7",)]


def test_dates_of_actions_and_attestations_pair_by_place(spark):
    """With two dates on the first action, each takes the place of the attestation date beside it."""
    two = VERSION_1.replace("</action-date>\n    <action-desc>\n      <sponsor", '</action-date><other-date date="20190120">x</other-date><action-desc><sponsor')
    attested = "".join(f'<attestation-group><d date="{d}"/></attestation-group>' for d in ("20190101", "20190102", "20190111"))
    docs = {1: two, 2: two.replace("</form>", f"{attested}</form>"), 3: two.replace("</form>", f"{attested.replace('20190111', '20190109')}</form>")}
    _, _, history = build(spark, docs)
    assert [r[0].day for r in rows_of(history.orderBy("raw_id"), ["action_date"])] == [9, 10, 10]
