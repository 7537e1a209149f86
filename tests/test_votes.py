"""Votes, actions and text changes against plain Python over whole test tables, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from civicspark.functions.xmljson import parse_xml
from civicspark.plans import bill_tables, bill_texts, quality, votes
from frames import many, rows_of, table_rows as rows


def text_of(value) -> str | None:
    value = value.get("#text") if isinstance(value, dict) else value
    return value.strip() or None if isinstance(value, str) else None


def plain_votes(folder: str) -> dict[tuple, tuple]:
    newest: dict[tuple, tuple] = {}
    for r in rows(folder, "vote_responses"):
        named = re.search(r"roll_call_votes/vote\d+/vote_(\d+)_(\d+)_(\d+)\.xml$", r["url"])
        if named and r["method"] == "GET" and r["status"] == 200 and (doc := parse_xml(r["body"])[0]):
            key = (int(named[1]), int(named[2]), named[3])
            newest[key] = max(newest.get(key, ()), (r["fetched_at"], r["fetch_id"], json.dumps(doc)))
    found: dict[tuple, tuple] = {}
    for key, (*_, doc) in newest.items():
        root = json.loads(doc).get("roll_call_vote")
        groups = many(root.get("members")) if isinstance(root, dict) else []
        for m in [m for g in groups if isinstance(g, dict) for m in many(g.get("member"))]:
            if isinstance(m, dict) and (name := text_of(m.get("lis_member_id"))):
                found.setdefault((*key, name), tuple(text_of(m.get(f)) for f in ("party", "state", "vote_cast")))
    return found


@pytest.fixture(params=["sf", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_single_votes_and_party_unity(spark, folder):
    expected = plain_votes(folder)
    stored = votes.build_senator_votes(spark, folder)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in stored.collect()} == expected and stored.count() == len(expected)
    sides: dict[tuple, Counter] = defaultdict(Counter)
    cast = {k: v for k, v in expected.items() if v[2] in ("Yea", "Nay")}
    for key, (party, _, side) in cast.items():
        sides[*key[:3], party][side] += 1
    counts: dict[tuple, list] = defaultdict(lambda: [0, 0])
    for key, (party, _, side) in cast.items():
        both = sides[*key[:3], party]
        if party is not None and both["Yea"] != both["Nay"]:
            counts[key[0], key[3], party][0] += 1
            counts[key[0], key[3], party][1] += side == max(both, key=both.get)
    assert {tuple(r)[:3]: list(r)[3:] for r in votes.party_unity(spark, folder).collect()} == {k: [n, w, w / n] for k, (n, w) in counts.items()}


def test_pairs_and_positions_of_senators(spark, folder, monkeypatch):
    monkeypatch.setattr(votes.votes, "BLOCK_ROLL_CALLS", 3)
    calls: dict[tuple, dict] = defaultdict(dict)
    for key, value in plain_votes(folder).items():
        if value[2] in ("Yea", "Nay"):
            calls[key[:3]][key[3]] = value[2]
    shared, agreed = Counter(), Counter()
    for sides in calls.values():
        for a, b in combinations(sorted(sides), 2):
            shared[a, b] += 1
            agreed[a, b] += sides[a] == sides[b]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in votes.senator_agreement(spark, folder).collect()} == {k: (n, agreed[k], agreed[k] / n) for k, n in shared.items()}

    placed: dict[int, dict] = defaultdict(dict)
    for r in votes.senator_positions(spark, folder).collect():
        placed[r.congress][r.senate_id] = (r.votes, r.position)
    assert set(placed) == {key[0] for key in calls}
    for congress, found in placed.items():
        mine = [sides for key, sides in calls.items() if key[0] == congress]
        names = sorted({s for sides in mine for s in sides})
        assert {s: v for s, (v, _) in found.items()} == Counter(s for sides in mine for s in sides)
        table = np.zeros((len(mine), len(names)))
        for i, sides in enumerate(mine):
            value = {s: 1 if side == "Yea" else -1 for s, side in sides.items()}
            mean = sum(value.values()) / len(value)
            table[i, [names.index(s) for s in value]] = [v - mean for v in value.values()]
        position = np.array([found[s][1] for s in names])
        best = np.linalg.svd(table, compute_uv=False)[0] ** 2
        if best < 1e-9:
            assert not position.any()
            continue
        assert math.isclose((position**2).sum(), 1) and ((table @ position) ** 2).sum() >= 0.99 * best
        assert next(x for x in position if x) > 0


def plain_actions(doc) -> list[tuple]:
    out = []

    def walk(value):
        for key, child in value.items() if isinstance(value, dict) else []:
            for item in many(child):
                if key == "action" and isinstance(item, dict):
                    children = [c for v in item.values() for c in many(v)]
                    below = [g for c in children if isinstance(c, dict) for v in c.values() for g in many(v)]
                    dates = [day(c["@date"]) for c in children if isinstance(c, dict) and c.get("@date")]
                    texts = [d.get("#text") if isinstance(d, dict) else d for d in many(item.get("action-desc"))]
                    ids = {g["@committee-id"].replace('"', "") for g in below if isinstance(g, dict) and g.get("@committee-id") is not None}
                    out.append((min([d for d in dates if d], default=None), next((t for t in texts if t), None), sorted(ids)))
                walk(item)

    walk(doc)
    return out


def day(text: str) -> dt.datetime | None:
    for shape, form in ((r"\d{8}", "%Y%m%d"), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, form)
            except ValueError:
                return None
    return None


def test_actions_in_written_order(spark, folder):
    expected = {(r["raw_id"], i): a for r in rows(folder, "bill_raw") for i, a in enumerate(plain_actions(json.loads(r["raw_data"])), 1)}
    found = bill_texts.bill_actions(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def passages(value) -> set[str]:
    found = set()
    for key, child in value.items() if isinstance(value, dict) else []:
        for item in many(child):
            if key == "text" and (text := item.get("#text") if isinstance(item, dict) else item):
                found.add(" ".join(text.split()))
            found |= passages(item)
    return found - {""}


def test_text_changes_between_versions(spark, folder):
    history = defaultdict(list)
    for r in bill_tables.build_document_history(spark, folder).collect():
        history[r.doc_id].append((r.action_date is not None, r.action_date, r.raw_id, passages(json.loads(r.data))))
    expected = set()
    for doc_id, versions in history.items():
        versions.sort(key=lambda v: v[:3] if v[0] else (False, dt.datetime.min, v[2]))
        for (*_, before, old), (*_, after, new) in zip(versions, versions[1:]):
            expected |= {(doc_id, after, before, "added", p) for p in new - old} | {(doc_id, after, before, "removed", p) for p in old - new}
    found = [tuple(r) for r in bill_texts.bill_text_changes(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_votes_on_bills(spark, folder):
    menus: dict[tuple, tuple] = {}
    for r in rows(folder, "vote_responses"):
        named = re.search(r"vote_menu_(\d+)_(\d+)\.xml$", r["url"])
        if named and r["method"] == "GET" and r["status"] == 200 and "vote_summary" in (parse_xml(r["body"])[0] or {}):
            key = (int(named[1]), int(named[2]))
            menus[key] = max(menus.get(key, ()), (r["fetched_at"], r["fetch_id"], r["body"]))
    listed: dict[tuple, tuple] = {}
    for key, (*_, body) in menus.items():
        summary = parse_xml(body)[0]["vote_summary"]
        for group in many(summary.get("votes") if isinstance(summary, dict) else None):
            for v in many(group.get("vote") if isinstance(group, dict) else None):
                if isinstance(v, dict) and (number := text_of(v.get("vote_number"))):
                    listed.setdefault((*key, number), tuple(text_of(v.get(f)) for f in ("issue", "vote_date", "question", "result")))
    squeeze = lambda text: "".join(text.split())
    expected = [
        (r.doc_id, *key, *rest)
        for r in bill_tables.build_documents(spark, folder).collect()
        for key, (issue, *rest) in listed.items()
        if issue and squeeze(r.doc_id) in {f"{key[0]}{end}{squeeze(issue)}" for end in ("st", "nd", "rd", "th")}
    ]
    assert rows_of(votes.bill_roll_calls(spark, folder)) == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


def test_absent_columns_get_their_default(spark, tmp_path):
    rows = spark.createDataFrame([("A001059", None), (None, None)], "bio_id string, start_at timestamp_ntz")
    rows.write.parquet(f"{tmp_path}/senate_list.parquet")
    assert rows_of(quality.derive_senate_keys(spark, str(tmp_path)), ["bio_sen_id", "senate_id"]) == [(None, "0"), ("A001059.0", "0")]
