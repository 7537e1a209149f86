"""Language, toxicity and language-model scores: held-out accuracy on small invented languages."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from civicspark.llm import language_id, maxent_lm, toxicity

SYLLABLES = {"aa": ["tha", "ing", "wor", "est"], "bb": ["que", "eau", "oir", "ment"]}


def invented(count: int, seed: int = 1) -> list[tuple[int, str, str]]:
    """Made-up texts in two made-up languages."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(40)]
        rows.append((i, " ".join(words), lang))
    return rows


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(invented(200), "doc_id bigint, text string, lang string")
    names, weights = language_id.train(docs.where("doc_id < 100"))
    found = language_id.identify(docs.where("doc_id >= 100"), names, weights).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd_docs.drop("score"), names, weights).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (3, 4, 7, 8)) and odd[5][0] in SYLLABLES
    signs = spark.createDataFrame([("½ ² 12",), ("½ a",)], "text string")
    assert [r.lang_pred == "und" for r in language_id.identify(signs, names, weights).collect()] == [True, False]
    assert language_id.train(docs, max_languages=1)[0] == [max(SYLLABLES, key=lambda x: docs.where(F.col("lang") == x).count())]
    names, weights = language_id.train(no_docs)
    assert {r.lang_pred for r in language_id.identify(docs, names, weights).collect()} == {"und"}


def test_severity_orders_grades(spark, odd_docs, no_docs):
    # The insults are made up for this test.
    rng = random.Random(2)
    rows, labels = [], []
    for i, text, _ in invented(400, seed=3):
        grade = i % 3 if i % 2 else 0
        marks = {0: [], 1: ["zonkish"], 2: ["zonkish", "grumblefoot"]}[grade]
        rows.append((i, " ".join(rng.sample([*text.split(), *marks], 40 + len(marks)))))
        labels.append((i, grade))
    docs, graded = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, grade int")
    model = toxicity.train(docs.where("doc_id < 300"), graded)
    scored = docs.withColumn("severity", toxicity.severity(spark, model, F.col("text"))).join(graded, "doc_id").where("doc_id >= 300")
    by_grade = {g: [r.severity for r in scored.collect() if r.grade == g] for g in range(3)}
    assert max(by_grade[0]) < toxicity.toxic_threshold(model) < min(by_grade[1]) and max(by_grade[1]) < min(by_grade[2])
    assert toxicity.drop_toxic(odd_docs, graded.limit(0)).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, graded).count() == 0


def test_only_near_copies_of_one_grade_are_merged(spark, monkeypatch):
    # Made-up words; all texts share those of the lowest and highest buckets.
    words = sorted(map("".join, product("abcdefgh", repeat=4)), key=lambda w: toxicity.word_buckets(w)[0])
    edges, some, others = words[:2] + words[-2:], words[100:120], words[200:220]
    texts = [(edges + some, 0), (edges + some + words[300:301], 0), (edges + others, 0), (edges + some, 1)]
    docs = spark.createDataFrame([(i, " ".join(t), g) for i, (t, g) in enumerate(texts)], "doc_id bigint, text string, grade int")
    monkeypatch.setattr(toxicity, "fit", lambda marked, grades: sorted(zip(map(len, marked), grades.tolist())))
    assert toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "grade")) == [(24, 0), (24, 0), (24, 1)]


def test_scores_add_up_and_beat_single_words(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in invented(300, seed=4)], "doc_id bigint, text string")
    training = docs.where("doc_id < 200")
    counts = maxent_lm.count_words(training).checkpoint()
    known = maxent_lm.vocabulary(counts)
    weights = maxent_lm.train(training, counts, known)
    seen = Counter(w for r in training.collect() for w in maxent_lm.tokens(r.text.encode()))
    total, distinct = sum(seen.values()), len(seen)
    assert (known.total, known.distinct) == (total, distinct)
    held_out = docs.where("doc_id >= 200")
    texts = {r.doc_id: maxent_lm.tokens(r.text.encode()) for r in held_out.collect()}
    rows = maxent_lm.score(held_out, counts, known, weights).collect()
    for r in rows:
        words = texts[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in seen for w in words))
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_shares_sum_to_one_and_match_their_logarithms():
    rng = np.random.default_rng(1)
    bits = 6
    tables = maxent_lm.split_table(rng.normal(size=(3 << bits, maxent_lm.SLOTS)).astype(np.float32))
    assert [t.shape for t in tables] == [(1 << bits, maxent_lm.CLASSES), (1 << bits, maxent_lm.SLOTS)]
    keys, classes = maxent_lm.feature_keys(np.arange(50), np.array([0, 20])), rng.integers(0, maxent_lm.CLASSES, 50)
    for weights, rows in zip(tables, (maxent_lm.class_rows(keys, bits), maxent_lm.slot_rows(keys, classes, bits))):
        width = weights.shape[1]
        prior, wanted = rng.normal(size=(50, width)).astype(np.float32), np.arange(50) % width
        found = maxent_lm.shares(weights, prior, rows)
        assert np.allclose(found.sum(axis=1), 1, atol=1e-5)
        chosen, rare = maxent_lm.log_shares(np.exp(weights), np.exp(prior), rows, wanted, width - 1)
        assert np.allclose(chosen, np.log10(found[np.arange(50), wanted]), atol=1e-4)
        assert np.allclose(rare, np.log10(found[:, width - 1]), atol=1e-4)
    assert (keys[0] == keys[20]).all()


def learned(spark, texts: list[str]):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = maxent_lm.count_words(docs).checkpoint()
    known = maxent_lm.vocabulary(counts)
    return counts, known, maxent_lm.train(docs, counts, known)


def test_probabilities_of_all_words_sum_to_one(spark):
    counts, known, weights = learned(spark, [text for _, text, _ in invented(150, seed=6)])
    words = [bytes(r.word) for r in counts.where("n > 1").collect()]
    numbers = maxent_lm.Numbers((w, i) for i, w in enumerate(known.words))
    codes = np.array([numbers[w] for w in words])
    assert (codes < maxent_lm.HEAD_WORDS).all()
    # The same two words before every word: class times slot times share, over all words and the class of rare ones.
    keys = np.repeat(maxent_lm.feature_keys(np.array([numbers[words[0]], numbers[words[1]], 0]), np.array([0]))[2:], len(words), axis=0)
    (of_classes, of_slots), (class_prior, slot_priors) = maxent_lm.split_table(weights), known.priors()
    classes = known.classes[codes]
    by_class = maxent_lm.shares(of_classes, class_prior, maxent_lm.class_rows(keys, known.feature_bits))
    chosen = by_class[np.arange(len(words)), classes] * 10 ** known.share[codes]
    inner = np.flatnonzero(classes >= maxent_lm.OWN_CLASSES)
    slots = maxent_lm.shares(of_slots, slot_priors[classes[inner] - maxent_lm.OWN_CLASSES], maxent_lm.slot_rows(keys[inner], classes[inner], known.feature_bits))
    empty = {(c, s) for c in range(maxent_lm.ENDINGS) for s in np.flatnonzero(known.slot_mass[c] == 0).tolist()}
    chosen[inner] *= slots[np.arange(len(inner)), known.slots[codes[inner]]]
    # What is missing lies on slots and classes that no word has.
    assert 0.9 < chosen.sum() + by_class[0, maxent_lm.RARE] <= 1 + 1e-4 and empty


def test_context_separates_words_of_one_class(spark):
    """Words with one ending share a class; only the word before tells which of them follows."""
    rng = random.Random(9)
    fillers = ["".join(rng.choices("bcdfgklm", k=5)) for _ in range(40)]
    pairs = {"red": "barnow", "blue": "kitow"}
    texts = []
    for _ in range(400):
        words = rng.choices(fillers, k=30)
        colour = rng.choice(list(pairs))
        words[7:9] = [colour, pairs[colour]]
        texts.append(" ".join(words))
    counts, known, weights = learned(spark, texts)
    numbers = {w: i for i, w in enumerate(known.words)}
    first, second = (numbers[w.encode()] for w in pairs.values())
    assert known.classes[first] == known.classes[second] and known.slots[first] != known.slots[second]
    asked = ["x red barnow", "x red kitow", "x blue kitow", "x blue barnow"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    right, wrong, right_too, wrong_too = (r.score for r in maxent_lm.score(docs, counts, known, weights).orderBy("doc_id").collect())
    assert right > wrong + 0.5 and right_too > wrong_too + 0.5


def test_words_seen_once_are_told_by_their_counts(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1 + i % 2) for i in range(20_000)], "word binary, n bigint")
    repeated = maxent_lm.RepeatedWords(counts, 20_000)
    found = repeated.has([f"w{i}".encode() for i in range(20_000)])
    assert found[1::2].all() and found[::2].mean() < 0.1


def test_feature_table_grows_with_the_words():
    sizes = [maxent_lm.Vocabulary([], np.zeros(0), 0, n, 0, 0, np.zeros((maxent_lm.ENDINGS, maxent_lm.SHARED_SLOTS))).feature_bits for n in (0, 10**6, 4 * 10**6, 10**9)]
    assert sizes == [14, 14, 16, 16]


def test_odd_rows_get_one_score_each(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = maxent_lm.document_scores(spark, f"{tmp_path}/odd").collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 for r in rows)
    assert next(r for r in rows if r.doc_id == 3).n_tokens == 1
    assert maxent_lm.document_scores(spark, f"{tmp_path}/none").count() == 0
