"""Loads into the raw table and rebuilds from it, on small made-up files and archives."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest

from civicspark.plans import bill_tables, ingest, raw_table, rebuild
from civicspark.plans.table_log import TableLog
from civicspark.streaming import jobs
from frames import rows_of

DAY = dt.datetime(2021, 1, 1)


def bill_xml(number: int, date: str = "20210105") -> str:
    return (
        f"<bill><form><congress>117th CONGRESS</congress><legis-num>H. R. {number}</legis-num><legis-type>A BILL</legis-type>"
        f'<action><action-date date="{date}">x</action-date><action-desc><sponsor name-id="V000001">Vale</sponsor>'
        '<committee-name committee-id="HRV00">Committee on Rivers</committee-name></action-desc></action></form></bill>'
    )


def archive(members: dict[str, str]) -> bytearray:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as out:
        for name, text in members.items():
            out.writestr(name, text)
    return bytearray(packed.getvalue())


@pytest.fixture
def landing(spark, tmp_path):
    """A raw table with ids up to 7, files, and archives; some of them can't be read."""
    tables = {
        "bill_raw": ([(3, json.dumps({"bill": {}}), "old.xml", DAY), (7, '{"bill": {"form": {"congress": "117th CONGRESS", "legis-num": "H. R. 1"}}}', "b.xml", DAY)], "raw_id long, raw_data string, raw_file string, raw_date timestamp_ntz"),
        "bill_files": ([(f"/landing/bills/117/hr/{n}.xml", DAY, c) for n, c in [("a", bill_xml(1)), ("b", bill_xml(2)), ("copy of b", bill_xml(2)), ("cut", "<bill>"), ("none", "")]], "path string, modified_at timestamp_ntz, content string"),
        "bill_archives": ([("/z/1.zip", DAY, archive({"hr/2.xml": bill_xml(2, "20210101"), "hr/x.xml": "<bill", "README.txt": ""})), ("/z/2.zip", DAY, archive({"hr/2.xml": bill_xml(2)})), ("/z/bad.zip", DAY, bytearray(b"PK"))], "path string, modified_at timestamp_ntz, content binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


REFRESHED = [("117th H. R. 1", dt.datetime(2021, 1, 5), 2, 1), ("117th H. R. 2", dt.datetime(2021, 1, 1), 4, 4)]


def test_refresh_counts_old_and_loaded_versions_and_repeats(spark, landing):
    for _ in range(2):
        assert rows_of(rebuild.refresh_bills(spark, landing)) == REFRESHED
    stored = rebuild.stored_tables(spark, landing)
    assert stored["document_history"].count() == 6 and rows_of(stored["rejects"]) == [(3, "missing_id")]
    # A single job replaces its table in the same store.
    assert rows_of(bill_tables.build_documents(spark, landing), ["doc_id"]) == [("117th H. R. 1",)]
    assert rebuild.stored_tables(spark, landing)["document"].count() == 1
    assert dict(rows_of(rebuild.rebuild_bills(spark, landing)))["document_history"] == 1


def test_loads_start_above_the_given_ids(spark, landing):
    for _ in range(2):
        assert rows_of(ingest.ingest_bill_files(spark, landing), ["raw_id", "raw_file"]) == [(8, "/landing/bills/117/hr/a.xml"), (9, "/landing/bills/117/hr/b.xml"), (10, "/landing/bills/117/hr/copy of b.xml")]
        assert rows_of(ingest.ingest_bill_archives(spark, landing), ["raw_id", "raw_file"]) == [(8, "hr/2.xml"), (9, "hr/2.xml")]


def test_kept_loads_share_one_table_that_all_jobs_read(spark, landing):
    spark.conf.set(raw_table.KEEP_CONF, "true")
    try:
        for _ in range(2):
            assert ingest.ingest_bill_files(spark, landing).count() == 3
            assert ingest.ingest_bill_archives(spark, landing).count() == 2
            assert jobs.ingest_bill_stream(spark, landing).count() == 3
            raw = raw_table.open_raw(spark, landing)
            assert rows_of(raw.rows(), ["raw_id"]) == [(i,) for i in (3, 7, 8, 9, 10, 11, 12)]
            reasons = sorted(r.reason for r in raw.log.read("rejects").collect())
            assert reasons == ["empty", "malformed", "malformed", "unreadable_archive"]
        assert rows_of(bill_tables.build_documents(spark, landing), ["doc_id"]) == [("117th H. R. 1",), ("117th H. R. 2",)]
        assert rows_of(rebuild.refresh_bills(spark, landing)) == REFRESHED
    finally:
        spark.conf.unset(raw_table.KEEP_CONF)


def test_a_stream_goes_on_after_a_restart(spark, landing, tmp_path):
    first = jobs.ingest_bill_stream_to(spark, landing, f"{tmp_path}/stream")
    before = rows_of(first, ["raw_id", "raw_file"])
    more = spark.createDataFrame([("/landing/bills/117/s/new.xml", DAY, bill_xml(9))], "path string, modified_at timestamp_ntz, content string")
    more.write.mode("append").parquet(f"{landing}/bill_files.parquet")
    after = rows_of(jobs.ingest_bill_stream_to(spark, landing, f"{tmp_path}/stream"), ["raw_id", "raw_file"])
    assert after == [*before, (11, "/landing/bills/117/s/new.xml")] and len(before) == 3


def test_log_changes_tables_together_and_never_repeats_ids(spark, tmp_path):
    log, other = TableLog(spark, f"{tmp_path}/log"), TableLog(spark, f"{tmp_path}/log")
    assert (log.reserve_ids(5, above=10), other.reserve_ids(2), log.reserve_ids(1, above=3)) == (10, 15, 17)
    one, two = (log.write(spark.createDataFrame([(i,)], "i int"), "t") for i in (1, 2))
    assert log.read("a") is None
    log.publish(replaced={"a": one, "b": two})
    other.publish(appended={"a": two}, dropped=("b",))
    assert rows_of(log.read("a")) == [(1,), (2,)] and set(log.tables()) == {"a"}
    assert log.reserve_ids(1) == 18


def test_a_real_folder_loads_whatever_its_files_are_called(spark, landing, tmp_path):
    top = tmp_path / "down loads"
    names = ["a b.xml", "100%41.xml", "_draft.xml", "für Ömer 漢.xml", ".hidden.xml", "upper.XML", "notes.txt"]
    for name in names:
        path = top / "landing/bills/117/hr" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(bill_xml(len(name)))
    latin = '<?xml version="1.0" encoding="ISO-8859-1"?><bill>Zoë</bill>'
    (top / "landing/bills/117/hr/latin.xml").write_bytes(latin.encode("latin-1"))
    (top / "landing/bills/117/hr/cut.xml").write_text("<bill>")
    (top / "landing/bills/117/hr/deeper").mkdir()
    (top / "landing/bills/117/hr/deeper/x.xml").write_text(bill_xml(1))
    (top / "_zips").mkdir()
    (top / "_zips/%20 ü.zip").write_bytes(archive({"hr/_2 %.xml": bill_xml(2), "hr/x.xml": "<"}))
    (top / "bad.zip").write_bytes(b"PK")
    raw = raw_table.open_raw(spark, landing)
    found = rows_of(ingest.load_folder(raw, str(top)))
    base = "/landing/bills/117/hr/"
    assert [f[:2] for f in found] == sorted([(base + n, None) for n in [*names[:5], "latin.xml"]] + [("/_zips/%20 ü.zip", "hr/_2 %.xml")])
    assert json.loads(next(data for path, _, data in found if path.endswith("latin.xml"))) == {"bill": "Zoë"}
    assert raw.loaded().count() == len(found) and raw.log.read("rejects").count() == 3
    (tmp_path / "empty").mkdir()
    assert ingest.load_folder(raw_table.open_raw(spark, landing), f"{tmp_path}/empty").count() == 0
