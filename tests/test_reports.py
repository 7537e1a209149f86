"""Reports over bills and rosters against plain Python over whole test tables, odd ones included."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import pytest

from civicspark.plans import bill_analytics, bill_tables, rosters
from frames import rows_of, table_rows

PERSONS = ("bio_id", "senate_id")


@pytest.fixture(scope="module", params=["sf", "odd"])
def data(request, spark) -> SimpleNamespace:
    """The bill tables of one folder as Python rows; ``linked`` pairs each endorsement with its accepted version."""
    folder = request.getfixturevalue(request.param)
    history = {r.raw_id: r for r in bill_tables.build_document_history(spark, folder).drop("data").collect()}
    endorsements = bill_tables.build_endorsements(spark, folder).collect()
    return SimpleNamespace(
        folder=folder,
        history=history,
        endorsements=endorsements,
        linked=[(e, history[e.raw_id]) for e in endorsements if e.raw_id in history],
        committees={r.committee_id: r.name for r in bill_tables.build_committees(spark, folder).collect()},
    )


def ordered(rows) -> list[tuple]:
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))


def grouped(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def valid_at(roster: list[dict], key: str, name: str, at, value: str):
    """The value of the roster row valid at a time: latest start first, then the smallest value."""
    valid = [r for r in roster if r[key] == name and at and r["start_at"] and r["start_at"] <= at and (r["end_at"] is None or at < r["end_at"])]
    newest = max((r["start_at"] for r in valid), default=None)
    return min((r[value] for r in valid if r["start_at"] == newest and r[value] is not None), default=None)


def test_versions_of_bills(spark, data):
    latest, timeline = [], []
    for doc_id, versions in grouped((r.doc_id, r) for r in data.history.values()).items():
        dates = [r.action_date for r in versions if r.action_date]
        last = max((r for r in versions if r.action_date == max(dates, default=None)), key=lambda r: r.raw_id)
        latest.append((doc_id, last.raw_id, last.doc_type, last.action_date, len(versions)))
        first, end = min(dates, default=None), max(dates, default=None)
        types = sorted({r.doc_type for r in versions} - {None})
        timeline.append((doc_id, len(versions), first, end, (end - first).days if dates else None, types))
    assert rows_of(bill_analytics.latest_bill_versions(spark, data.folder)) == ordered(latest)
    assert rows_of(bill_analytics.bill_version_timeline(spark, data.folder)) == ordered(timeline)
    years = grouped(((r.action_date and r.action_date.year, r.doc_type), r.doc_id) for r in data.history.values())
    assert rows_of(bill_analytics.versions_by_year_and_type(spark, data.folder)) == ordered((*k, len(v), len(set(v))) for k, v in years.items())


def test_activity_and_pairs_of_members(spark, data):
    people = [(e, r) for e, r in data.linked if e.id_type in PERSONS]
    activity = [
        (*key, *(len({r.doc_id for e, r in rows if e.sponsor == role}) for role in ("sponsor", "cosponsor")), len({r.raw_id for _, r in rows}))
        for key, rows in grouped(((e.id_type, e.id), (e, r)) for e, r in people).items()
    ]
    assert rows_of(bill_analytics.sponsor_activity(spark, data.folder)) == ordered(activity)
    together = defaultdict(set)
    for raw_id, ids in grouped((e.raw_id, e.id) for e, _ in people).items():
        for pair in combinations(sorted(set(ids)), 2):
            together[pair].add(data.history[raw_id].doc_id)
    assert rows_of(bill_analytics.cosponsor_pairs(spark, data.folder)) == ordered((*pair, len(bills)) for pair, bills in together.items())
    assert rows_of(bill_analytics.cosponsor_pairs(spark, data.folder, min_bills=2)) == ordered((*pair, len(bills)) for pair, bills in together.items() if len(bills) > 1)


def test_committees_by_year_and_session(spark, data):
    referrals = grouped(((e.id, r.action_date and r.action_date.year), r) for e, r in data.linked if e.id_type == "committee_id")
    expected = [(*key, data.committees.get(key[0]), len({r.doc_id for r in rows}), len({r.raw_id for r in rows})) for key, rows in referrals.items()]
    assert rows_of(bill_analytics.committee_referrals_by_year(spark, data.folder)) == ordered(expected)
    seats = [r for r in table_rows(data.folder, "congress_roster") if None not in (r["bio_id"], r["committee_id"], r["congress_id"])]
    seated = grouped(((r["congress_id"], r["committee_id"]), r["bio_id"]) for r in seats)
    expected = [(*key, data.committees.get(key[1]), len(set(ids))) for key, ids in seated.items()]
    assert rows_of(bill_analytics.committee_roster_sizes(spark, data.folder)) == ordered(expected)


def test_session_of_a_bill(spark, data):
    sessions = [r for r in table_rows(data.folder, "congress") if None not in (r["meeting_id"], r["session_id"], r["start_at"])]
    expected = []
    for r in bill_tables.build_documents(spark, data.folder).collect():
        at = r.action_date
        valid = [(s["start_at"], f"{s['meeting_id']}.{s['session_id']}") for s in sessions if at and s["start_at"] <= at and (s["end_at"] is None or at <= s["end_at"])]
        newest = max((start for start, _ in valid), default=None)
        expected.append((r.doc_id, at, min((name for start, name in valid if start == newest), default=None)))
    assert rows_of(bill_analytics.bill_session_lookup(spark, data.folder)) == ordered(expected)
