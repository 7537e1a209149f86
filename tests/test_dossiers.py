"""Progress, dossiers, search and reference tables against plain Python over whole test tables, odd ones included."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from civicspark.operators.progress import congress_number
from civicspark.plans import bill_tables, dossiers, search, votes
from civicspark.plans.table_log import TableLog
from frames import many


@pytest.fixture(params=["sf", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def texts_under(value, keys: set[str]) -> list[str]:
    found = []
    for key, child in value.items() if isinstance(value, dict) else []:
        for item in many(child):
            text = item.get("#text") if isinstance(item, dict) else item
            found += [text] if key in keys and isinstance(text, str) else []
            found += texts_under(item, keys)
    return found


def history_of(spark, folder) -> list:
    return [(r, json.loads(r.data)) for r in bill_tables.build_document_history(spark, folder).collect()]


def latest_versions(history) -> dict:
    latest = {}
    for r, doc in history:
        order = (r.action_date is not None, r.action_date, r.raw_id)
        if r.doc_id not in latest or order > latest[r.doc_id][0]:
            latest[r.doc_id] = (order, r, doc)
    return {doc_id: (r, doc) for doc_id, (_, r, doc) in latest.items()}


def test_number_of_a_congress(spark):
    named = {
        "118th CONGRESS": 118,
        "One Hundred Eighteenth Congress of the United States of America": 118,
        "one hundred and twenty-first congress, second session": 121,
        "2d Session, 99th Congress": 99,
        "NINETIETH CONGRESS": 90,
        "Hundredth Congress": 100,
        "117": 117,
        "Congress of the United States": None,
        "": None,
    }
    found = spark.createDataFrame([(t,) for t in named], "t string").select("t", congress_number(F.col("t"))).collect()
    assert {t: n for t, n in found} == named


def test_progress_of_bills(spark, folder):
    names = {f"{unit}th": 110 + i for i, unit in enumerate("Ten Eleven Twelf Thirteen Fourteen Fifteen Sixteen Seventeen Eighteen Nineteen".split())}
    steps = {"ih": 0, "is": 0, "rh": 1, "rs": 1, "eh": 2, "es": 2, "enr": 3}
    expected: dict[tuple, list] = {}
    for r, doc in history_of(spark, folder):
        congress = texts_under(doc, {"congress"})[0]
        digits = regex.search(r"\d+", congress)
        number = int(digits[0]) if digits else names[congress.split()[2]]
        bill = "".join(texts_under(doc, {"legis-num"})[0].split())
        row = expected.setdefault((number, bill), [0, -1, None, None, None, None])
        row[0] += 1
        step = steps.get(next(iter(doc.values())).get("@bill-stage"))
        if step is not None:
            row[1] = max(row[1], step)
            row[2 + step] = min([d for d in (row[2 + step], r.action_date) if d], default=None)
    order = ["introduced", "reported", "passed", "enrolled", None]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in dossiers.bill_progress(spark, folder).collect()}
    assert found == {k: (n, order[step], *dates) for k, (n, step, *dates) in expected.items()}


def test_search_ranks_bills(spark, folder):
    words = {
        doc_id: Counter(w.lower() for text in texts_under(doc, {"official-title", "header", "text"}) for w in regex.findall(r"[\p{L}\p{Nd}]+", text))
        for doc_id, (_, doc) in latest_versions(history_of(spark, folder)).items()
    }
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    phrases = ["library RURAL library", "Harbor safety", "no-such-word", ""]
    found = defaultdict(list)
    for r in search.search_bills(spark, folder, phrases, top=30).orderBy("phrase", "rank").collect():
        found[r.phrase].append((r["rank"], r.doc_id, r.score))
    for phrase in phrases:
        scores = Counter()
        for word in set(regex.findall(r"[\p{L}\p{Nd}]+", phrase.lower())):
            having = {doc_id: c for doc_id, c in words.items() if word in c}
            rarity = math.log(1 + (len(words) - len(having) + 0.5) / (len(having) + 0.5))
            for doc_id, c in having.items():
                scores[doc_id] += rarity * 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
        best = sorted((-round(score, 6), doc_id) for doc_id, score in scores.items())[:30]
        assert [(i, doc_id) for i, doc_id, _ in found[phrase]] == [(i, doc_id) for i, (_, doc_id) in enumerate(best, 1)]
        assert all(math.isclose(score, -expected, abs_tol=2e-6) for (*_, score), (expected, _) in zip(found[phrase], best))


def test_search_of_no_bills(spark, tmp_path):
    log = TableLog(spark, str(tmp_path / "index"))
    search.write_index(log, spark.createDataFrame([], "doc_id string, texts array<string>"))
    assert search.search(log, ["rural library"]).count() == 0
