"""Near duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import corpus, odd_texts, words
from dwell.llm.near_duplicates import least_matches, near_duplicates
from dwell.llm.repeated_passages import _second_pass, without_repeats
from dwell.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_components(texts):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = [new if p == old else p for p in part]
    return [(i, len(s), p, i == p) for i, (s, p) in enumerate(zip(sets, part))]


def test_near_duplicates_equal_brute_force(spark):
    chain = [" ".join(words(9, 100)[k:k + 60]) for k in range(0, 40, 5)]
    texts = odd_texts() + chain
    got = sorted(tuple(r) for r in near_duplicates(corpus(spark, texts)).collect())
    assert got == brute_components(texts)


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(corpus(spark, [])).count() == 0
    nameless = (None, "one two three four five six", None, None, 0, "", "")
    rows = near_duplicates(corpus(spark, ["one two three four five six"], [nameless])).collect()
    assert len(rows) == 2 and all(r.kept for r in rows)


def test_dropping_near_duplicates_judges_rows_that_share_an_id(spark):
    one, other, third = (" ".join(words(seed, 40)) for seed in (11, 12, 13))
    rows = [(i, text, None, None, 0, "", "") for i, text in
            [(7, one), (7, other), (3, one), (8, third), (8, third), (None, third), (None, third), (9, None)]]
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus(spark, [], rows), "")
    assert kept.columns == corpus(spark, []).columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(7, other), (3, one), (8, third), (None, third), (None, third), (9, None)], key=str)


def test_later_batches_ask_for_more():
    assert 0 < least_matches(64) < 56 and least_matches(2048) / 2048 > least_matches(64) / 64


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 40)}}


def brute_repeats(texts, length=100):
    seen, out = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            if window in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, kept, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    passage = " ".join(words(5, 30))
    texts = odd_texts() + [f"start {passage} end", f"other {passage} {passage}", "ab" * 300, "x" * 99, "x" * 99]
    got = sorted(tuple(r) for r in without_repeats(corpus(spark, texts)).collect())
    assert [(a, bytes(b), *rest) for a, b, *rest in got] == brute_repeats(texts)


def test_repeated_passages_copied_within_and_across_tasks(spark):
    passages = [" ".join(words(100 + k, 40)) for k in range(12)]
    around = [[" ".join(words(1000 + 10 * k + j, 20)) for j in range(5)] for k in range(12)]
    first = [f"{a[0]} {p} {a[0]}" for p, a in zip(passages, around)]
    later = first + [f"{a[j]} {p} {a[j]}" for p, a in zip(passages, around) for j in range(1, 5)]
    docs = corpus(spark, first + later).repartition(7, F.col("doc_id") < len(first))
    assert docs.select(F.spark_partition_id()).distinct().count() == 2
    got = sorted(tuple(r) for r in without_repeats(docs).collect())
    assert [(a, bytes(b), *rest) for a, b, *rest in got] == brute_repeats(first + later)


def test_repeated_passages_of_rows_that_share_an_id(spark):
    one, other, last = (" ".join(words(seed, n)) for seed, n in ((6, 40), (7, 90), (8, 30)))
    shared = sorted([one, one, f"{other} {one}", last])
    texts = [f"start {last}", *shared, other]
    ids = [0, 5, 5, 5, 5, 9]
    rows = [(i, text, None, None, 0, "", "") for i, text in zip(ids, texts)]
    got = sorted((r.doc_id, bytes(r.kept_text), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
                 for r in without_repeats(corpus(spark, [], rows[::-1]).repartition(3)).collect())
    assert got == sorted((ids[i], *rest) for i, *rest in brute_repeats(texts))


def test_windows_have_two_hashes():
    text = " ".join(words(5, 30))
    runs = [k * 128 + 1 for k in range(len(text) - 99)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([1, 2]), pa.array([0, 0], pa.int32()), pa.array([text, text]), pa.array([runs, runs])],
        names=["doc", "copy", "text", "runs"])
    found = next(_second_pass(iter([batch])))
    content = found.column("content").to_pylist()
    assert content[:len(runs)] == content[len(runs):] and len(set(content)) == len(runs)


def test_repeated_passages_without_rows_or_ids(spark):
    assert without_repeats(corpus(spark, [])).count() == 0
    text = " ".join(words(6, 40))
    rows = without_repeats(corpus(spark, [text], [(None, text, None, None, 0, "", "")])).collect()
    assert [r.n_removed for r in rows] == [0, 0]
