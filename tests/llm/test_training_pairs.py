"""Fill-in-the-middle texts, text quality and hard negatives: round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from civicspark.llm import fill_in_middle, hard_negatives, quality


def plain_arrangement(doc_id, text: str) -> tuple[int, str, str]:
    """Number of lines, form and output, written down directly."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arrangements_match_a_direct_version_and_read_back(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aé漢😀 \n\r <SPM>", k=rng.randrange(60))) for _ in range(300)]
    texts += ["\n", "\n\n", "x", "a\n<S>b", "P>a<\nS><\n", "<P"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for table in (docs, odd_docs):
        made = fill_in_middle.fill_in_middle(table)
        made = made.withColumn("back", fill_in_middle.restored_digest(F.col("output"), F.col("form")))
        rows = made.collect()
        assert len(rows) == table.count() and made.columns[: len(table.columns)] == table.columns
        for r in rows:
            text = r.text or ""
            assert (r.n, r.form, r.output) == plain_arrangement(r.doc_id, text)
            assert r.back == hashlib.sha256(text.encode()).hexdigest() and r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
            assert (r.prefix_chars is None) == (r.middle_chars is None) == (r.form == "plain")
            if r.form != "plain":
                parts = dict(zip(re.findall("<([PSM])>", r.output), re.split("<[PSM]>", r.output)[1:]))
                assert (r.prefix_chars, r.middle_chars) == (len(parts["P"]), len(parts["M"]))
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, recipe=fill_in_middle.Recipe(rearranged_percent=0)).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_slopes_of_the_quality_model_match_differences():
    rng = np.random.default_rng(3)
    model = quality.QualityModel.fresh(0.3)
    encoded, starts, labels = rng.random((9, quality.WIDTH)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        score = model.forward(encoded, starts)["score"]
        return float(-(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean())

    for name, slope in model.slopes(encoded, starts, labels).items():
        weights = model.weights[name]
        spot = tuple(rng.integers(0, n) for n in weights.shape)
        kept = weights[spot]
        weights[spot] = kept + 1e-5
        above = loss()
        weights[spot] = kept - 1e-5
        assert np.isclose((above - loss()) / 2e-5, slope[spot], atol=1e-7)
        weights[spot] = kept


def made_up_page(rng: random.Random, spoiled: bool) -> str:
    """Invented sentences; in a spoiled page a few hundred characters are shouted or cut up by bars."""
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 900))]
    if spoiled:
        at = rng.randrange(len(words))
        words[at : at + 60] = [rng.choice([w.upper() + "!!", w + " |"]) for w in (words * 2)[at : at + 60]]
    return " ".join(words).capitalize() + "."


def test_quality_of_held_out_pages(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, made_up_page(rng, i % 3 == 0), int(i % 3 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train(docs.where("doc_id < 900").select("doc_id", "text"), docs.select("doc_id", "quality"))
    found = quality.score_quality(docs.where("doc_id >= 900"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in found) >= 0.95 * len(found)
    # The passage with the bars gets most of the attention.
    clean, spoiled = ("lorem ipsum dolor sit amet. " * 19)[:512].encode(), ("ipsum | dolor | amet | " * 23)[:512].encode()
    attention = model.forward(quality.encode([clean] * 5 + [spoiled] + [clean] * 5), np.array([0]))["attention"]
    assert attention.argmax() == 5
    odd = quality.score_quality(odd_docs, model)
    assert odd.columns == [*odd_docs.columns, "score_2"]
    scores = {r.doc_id: r.score_2 for r in odd.collect()}
    assert scores[3] == scores[4] and all(0 <= s <= 1 for s in scores.values())
    assert quality.score_quality(no_docs, quality.train(no_docs, docs)).count() == 0
    only_good = quality.train(docs.select("doc_id", "text"), docs.where("quality = 1"))
    assert min(r.score for r in quality.score_quality(docs, only_good).collect()) > 0.99


def brute_negatives(rows, anchors) -> list[tuple]:
    """Every anchor against every row, one by one."""
    out = []
    for a_id, a_label, a_vector in anchors:
        others = sorted((-int(np.dot(a_vector, v)), i, label) for i, label, v in rows if i != a_id)
        for score, positive, _ in [o for o in others if o[2] == a_label][:5]:
            fits = [(s, i) for s, i, label in others if label != a_label and -80 * score <= -100 * s <= -100 * score]
            out += [(a_id, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[i % 6] + rng.normal(size=20) * 0.2).astype(np.float32).tolist() for i in range(700)]
    vectors[100:160] = [vectors[100]] * 60
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    odd = [(7, None, vectors[7]), (800, 1, None), (810, 1, [1.0, None]), (820, 2, [float("nan")] * 20), (830, 2, [float("inf")]), (840, 0, []), (850, 1, [2.0]), (None, 1, vectors[1])]
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<float>")
    whole = [(i, label, np.floor(256 * np.array(v + [0.0] * (20 - len(v))))) for i, label, v in [*rows, odd[5], odd[6]]]
    expected = brute_negatives(whole, [r for r in whole if r[0] % 10 == 0])
    for anchors_per_pass in (1_000, 30):
        mined = hard_negatives.mine(table, F.col("id") % 10 == 0, anchors_per_pass=anchors_per_pass)
        assert sorted(map(tuple, mined.collect())) == expected
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0


def test_curve_visits_neighbours_and_bounds_hold():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hard_negatives.hilbert_keys(grid, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
    rng = np.random.default_rng(1)
    block, anchors = rng.normal(size=(50, 7)), rng.normal(size=(9, 7))
    least, most = hard_negatives.score_bounds(anchors, block.min(axis=0), block.max(axis=0))
    scores = anchors @ block.T
    assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()
    far = hard_negatives.Anchors(np.arange(9), np.zeros(9), anchors, np.full((9, 1), 1e6))
    assert not far.reachable(block.min(axis=0), block.max(axis=0), hard_negatives.Mining()).any()
