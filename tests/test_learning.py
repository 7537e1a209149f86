"""Referral predictions and names without ids, on made-up bills whose titles tell the committee."""

from __future__ import annotations

import datetime as dt
import json
import random

from civicspark.plans import learning
from frames import rows_of

DAY = dt.datetime(2021, 1, 1)
WORDS = {"HRA00": ["river", "harbor", "canal"], "HRB00": ["school", "library", "teacher"], "HRC00": ["orchard", "soil", "seed"]}


def made_up_bill(number: int, committee: str, title: str, people: dict) -> str:
    action = {"action-date": {"@date": "20210105"}, "action-desc": {**people, "committee-name": {"@committee-id": committee, "#text": "x"}}}
    return json.dumps({"bill": {"form": {"congress": "117th CONGRESS", "legis-num": f"H. R. {number}", "official-title": title, "action": action}}})


def test_titles_predict_the_committee_better_than_the_baseline(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        committee = rng.choice(list(WORDS))
        title = " ".join(rng.choices(["to", "support", "national", "study"], k=4) + rng.choices(WORDS[committee], k=2))
        rows.append((i, made_up_bill(i, committee, title, {}), f"{i}.xml", DAY))
    spark.createDataFrame(rows, "raw_id long, raw_data string, raw_file string, raw_date timestamp_ntz").write.parquet(f"{tmp_path}/referral_bills.parquet")
    found = learning.committee_referral_model(spark, str(tmp_path), max_training_rows=250).collect()
    assert 40 < len(found) < 130
    assert sum(r.correct for r in found) > 0.95 * len(found) > 1.5 * sum(r.committee_id == r.baseline_committee_id for r in found)


def test_names_without_an_id_are_matched(spark, tmp_path):
    people = {"sponsor": {"#text": "Mr. Vale"}, "cosponsor": [{"@name-id": "m000 002", "#text": "Moss"}, {"#text": "Dr. Reed"}, {"@name-id": "V000001", "#text": "Vale"}]}
    raw = [(1, made_up_bill(1, "HRA00", "x", people), "1.xml", DAY)]
    spark.createDataFrame(raw, "raw_id long, raw_data string, raw_file string, raw_date timestamp_ntz").write.parquet(f"{tmp_path}/bill_raw.parquet")
    cells = "".join(f"<tr><td>{n} (Blue - Ohio)</td><td>{i}</td></tr>" for n, i in [("Vale, Robin", "V000001"), ("Moss, Kit", "M000002")])
    page = [(1, "u", DAY, f"<main><table><tr><th>a</th><th>b</th></tr>{cells}</table></main>")]
    spark.createDataFrame(page, "page_id long, url string, fetched_at timestamp_ntz, html string").write.parquet(f"{tmp_path}/member_pages.parquet")
    found = learning.member_identity_matching(spark, str(tmp_path))
    assert rows_of(found, ["role", "written_id", "bio_id", "method"]) == [
        ("cosponsor", None, None, "none"), ("cosponsor", "m000 002", "M000002", "normalized_id"), ("sponsor", None, "V000001", "family_name"),
    ]
