"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from civicspark.llm import exact_dedup, simhash, suffix_dedup, suffix_sort


def texts_of(df):
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text) for r in df.collect() if r.text is not None)


def test_exact_groups_keep_the_largest_id(odd_docs):
    groups = {bytes(r.digest): (r["rank"], r.copies) for r in exact_dedup.text_groups(odd_docs).collect()}
    rows = odd_docs.collect()
    for text in {r.text or "" for r in rows}:
        ids = [r.doc_id for r in rows if (r.text or "") == text]
        assert groups[hashlib.sha256(text.encode()).digest()] == (max((i for i in ids if i is not None), default=None), len(ids))
    assert len(groups) == len({r.text or "" for r in rows})


def test_exact_copies_drop_to_one_whole_row(odd_docs, no_docs):
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len(rows) == len({r.text or "" for r in odd_docs.collect()})
    assert sorted(r.doc_id for r in rows if r.text and r.text.startswith("The quick")) == [2]
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0


def test_grace_merge_spills_and_still_finds_all_copies():
    contents = [str(i % 500).encode() * 40 for i in range(3_000)]
    rows = pa.RecordBatch.from_pydict(
        {
            "digest": [hashlib.sha256(c).digest() for c in contents],
            "content": contents,
            "rank": list(range(3_000)),
            "copies": [1] * 3_000,
        }
    )
    merged = pa.Table.from_batches(exact_dedup.grace_merge([rows.slice(i, 100) for i in range(0, 3_000, 100)], table_bytes=5_000))
    assert sorted(merged.column("rank").to_pylist()) == list(range(2_500, 3_000))
    assert set(merged.column("copies").to_pylist()) == {6}


def test_merging_does_not_copy_the_texts_to_python_objects():
    contents = [str(i % 60).encode() * 50_000 for i in range(120)]
    digests = [hashlib.sha256(c).digest() for c in contents]
    rows = pa.table({"digest": digests, "content": contents, "rank": list(range(120)), "copies": [1] * 120})
    tracemalloc.start()
    merged = exact_dedup.merge_equal(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(merged.column("rank").to_pylist()) == list(range(60, 120)) and most < rows.nbytes / 10


def test_fingerprint_bits_are_majorities():
    text = b"One two  three\tfour two three four"
    shingles = [b"one two three", b"two three four", b"three four two", b"four two three", b"two three four"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint_of(text) == expected
    assert simhash.fingerprint_of(b"Two Words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint_of(b" \n") == 0


def test_close_pairs_match_brute_force(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        prints |= {value ^ (1 << rng.randrange(64)), value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ 1}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp bigint"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    pairs = [tuple(r) for r in found.distinct().collect()]
    assert set(pairs) == expected


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    groups = {r.id: r for r in simhash.near_duplicate_groups(odd_docs, "doc_id", "text").collect()}
    assert groups[3].fp == groups[4].fp == groups[7].fp == 0
    assert {groups[i].component_id for i in (3, 4, 7)} == {3} and groups[2].component_id == 1
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 3, 5, 6, 8]
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_sorted_order_and_matches_of_suffixes():
    rng = random.Random(3)
    for _ in range(200):
        base = bytes(rng.choice(b"ab") for _ in range(60))
        rights = [base[: rng.randrange(60)] + bytes(rng.choice(b"abc") for _ in range(3)) for _ in range(rng.randrange(12))]
        lefts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(6))) for _ in rights]
        assert [rights[i] for i in suffix_sort.deep_shallow_order(rights)] == sorted(rights)
        shared = suffix_sort.common_prefix
        for i, found in enumerate(suffix_sort.longest_matches(lefts, rights, 20)):
            pairs = [(shared(lefts[i], lefts[j]), shared(rights[i], rights[j])) for j in range(len(rights)) if j != i]
            long = [p for p in pairs if sum(p) >= 20]
            assert found == (max((a for a, _ in long), default=0), max((b for _, b in long), default=0))


def repeated_bytes(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of each text, by counting all its strings of ``length`` bytes."""
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        left.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return left


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(11)
    word = lambda n: bytes(rng.choice(b"abcdefgh ") for _ in range(n))
    passages = [word(n) for n in (99, 100, 101, 130, 260)]
    texts = [b"".join(rng.choice([word(rng.randrange(150)), rng.choice(passages)]) for _ in range(5)) for _ in range(60)]
    texts += [b"x" * 900, word(20) + b"ab" * 300 + word(20), b"xy " * 60, b"", texts[0][:110], word(40) + b"x" * 110]
    texts = list(dict.fromkeys(texts))
    rows = spark.createDataFrame([(t, i, t) for i, t in enumerate(map(bytearray, texts))], "key binary, rank bigint, content binary")
    cut = {bytes(r.key): bytes(r.kept) for r in suffix_dedup.cut_repeats(rows, length=100).collect()}
    for text, left in zip(texts, repeated_bytes(texts, 100)):
        assert cut.get(text, text) == left


def test_repeats_far_into_a_long_text_are_cut(spark, tmp_path):
    rng = random.Random(12)
    passage, end = rng.randbytes(900), rng.randbytes(700)
    long = rng.randbytes((1 << 24) + 5_000) + b"<" + passage + b">" + rng.randbytes(3_000) + b"<" + end
    partners = [b"(" + passage + b")", b"(" + end + b")"]
    texts = [long, *partners]
    pq.write_table(pa.table({"key": [b"0", b"1", b"2"], "rank": [0, 1, 2], "content": texts}), tmp_path / "texts.parquet")
    cut = {bytes(r.key): bytes(r.kept) for r in suffix_dedup.cut_repeats(spark.read.parquet(f"{tmp_path}/texts.parquet")).collect()}
    assert cut == {b"0": long.replace(passage, b"").replace(end, b""), b"1": b"()", b"2": b"()"}


def test_passage_report_on_odd_rows(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    rows = suffix_dedup.repeated_passage_report(spark, f"{tmp_path}/odd").collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[6].n_removed, by_id[6].n_spans) == (50_000, 1)
    assert (by_id[3].n_bytes, by_id[3].n_removed, by_id[3].kept_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert suffix_dedup.repeated_passage_report(spark, f"{tmp_path}/none").count() == 0
    report = exact_dedup.exact_duplicate_report(spark, f"{tmp_path}/odd")
    assert report.where(F.col("group_size") == 3).count() == 3


def overlapping_phrases(rng: random.Random, repeats: int) -> bytes:
    """One phrase again and again, each time starting 40 or 50 bytes after the last: it agrees with itself at both."""
    edge = (rng.randbytes(10) * 3)[:24]
    phrase = edge + rng.randbytes(16) + edge
    text = bytearray(phrase)
    for _ in range(repeats):
        text[len(text) - 64 + rng.choice((40, 50)) :] = phrase
    return bytes(text)


def test_overlapping_phrases_at_varying_distances_stay(spark):
    rng = random.Random(13)
    texts = [overlapping_phrases(rng, 40) for _ in range(40)]
    shared = rng.randbytes(450)
    texts += [overlapping_phrases(rng, 10) + shared, shared + overlapping_phrases(rng, 10)]
    rows = spark.createDataFrame([(t, i, t) for i, t in enumerate(map(bytearray, texts))], "key binary, rank bigint, content binary")
    cut = {bytes(r.key): bytes(r.kept) for r in suffix_dedup.cut_repeats(rows).collect()}
    assert [cut.get(t, t) for t in texts] == repeated_bytes(texts, 400)
    assert len(cut) < len(texts)
