"""Member labels, directory parsing, roll-call menus and archive handling on small built inputs."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from civicspark.operators import rollcalls
from civicspark.sources.archives import list_entries, load_xml_members
from frames import rows_of

# Invented directory page for the tests.
PAGE = """<html><body><nav><table><tr><td>Home</td><td>X000001</td></tr></table></nav>
<main><table>
  <tr><th>Member</th><th>ID</th></tr>
  <tr><td> <a href="#">Vale, Robin Q.</a> (Blue - Ohio) </td><td>V000001</td></tr>
  <tr><td>Moss, Kit (Green - Utah)<td>M000002
  <tr><td>Reed, Sam T., Jr. (Green - Iowa)</td><td>R000003</td></tr>
  <tr><td>Vale, Robin (Rob) (Blue - Ohio)</td><td>V000004</td></tr>
  <tr><td>Van Dorn, Alex (Blue - Maine)</td><td>V000005</td></tr>
  <tr><td>Lane,  Jo (Blue - Ohio)</td><td>L000006</td></tr>
  <tr><td>Solo (Blue - Guam)</td><td>S000007</td></tr>
  <tr><td>No Brackets</td><td>N000008</td></tr>
  <tr><td>Empty, Id (Blue - Ohio)</td><td>&nbsp;</td></tr>
  <tr><td>Vale, Again (Blue - Ohio)</td><td>V000001</td></tr>
</table></main></body></html>"""


def test_menu_with_one_vote_keeps_zeros(spark):
    one = "<vote_summary><votes><vote><vote_number>00002</vote_number></vote></votes></vote_summary>"
    two = (
        "<vote_summary><votes><vote><vote_number>00002</vote_number></vote>"
        "<vote><vote_number> 00001 </vote_number><result>Passed</result></vote></votes></vote_summary>"
    )
    menus = spark.createDataFrame([(1, one), (2, two), (3, "<vote_summary><votes>")], "fetch_id long, body string")
    got = rows_of(rollcalls.menu_entries(menus), ["fetch_id", "position", "vote_number", "result"])
    assert got == [(1, 1, "00002", None), (2, 1, "00002", None), (2, 2, "00001", "Passed")]


def test_roll_calls_take_latest_menu_and_vote(spark):
    base = "https://votes.example.test/LIS/"
    menu = base + "roll_call_lists/vote_menu_116_1.xml"
    vote = base + "roll_call_votes/vote1161/vote_116_1_00001.xml"
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 7, menu, "HEAD", 200, t, None),
        (2, 7, menu, "GET", 200, t, "<vote_summary><votes><vote><vote_number>00001</vote_number></vote></votes></vote_summary>"),
        (3, 7, vote, "GET", 503, t, None),
        (4, 7, vote, "GET", 200, t + dt.timedelta(seconds=5), "<roll_call_vote><vote_number>00001</vote_number></roll_call_vote>"),
        (5, 8, menu, "HEAD", 404, t, None),
    ]
    responses = spark.createDataFrame(
        rows, "fetch_id long, crawl_id long, url string, method string, status int, fetched_at timestamp_ntz, body string"
    )
    grid = rollcalls.session_grid(spark, [114, 115, 116], [1, 2])
    calls = rows_of(rollcalls.roll_calls(responses, grid))
    assert calls == [(7, 116, 1, "00001", "116_1_00001", '{"roll_call_vote": {"vote_number": "00001"}}')]
    assert rows_of(rollcalls.available_sessions(responses)) == [(7, 116, 1, True), (8, 116, 1, False)]


def test_archives_in_memory():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("bills/", "")
        z.writestr("bills/a.xml", "<bill><n>1</n></bill>")
        z.writestr("bills/b.xml", "<bill><n>")
        z.writestr("bills/README.txt", "hello")
    content = buf.getvalue()
    assert [e["member"] for e in list_entries(content)] == ["bills/", "bills/a.xml", "bills/b.xml", "bills/README.txt"]
    loaded = load_xml_members(content)
    assert loaded == [
        {"member": "bills/a.xml", "json": '{"bill": {"n": "1"}}', "error": None},
        {"member": "bills/b.xml", "json": None, "error": "malformed"},
    ]
    assert list_entries(content[: len(content) // 2]) is None
    assert load_xml_members(b"not a zip") is None
