"""Infilling, filter audit and similarity join against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from itertools import permutations

import numpy as np
import pytest

from corpus_rows import corpus, odd_texts, words
from dwell.llm import filter_audit, infilling, jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def expected_infilling(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_python_and_can_be_taken_apart(spark):
    texts = [*odd_texts(), "has <M> in it", "a<", "\x00\x7f\n\r\n  ñandú 你好 😀x", "a" * 3_000_000, "é1b" * 700_000,
             *(" ".join(words(k, 30)) for k in range(60))]
    rows = infilling.fill_in_middle(corpus(spark, texts)).withColumn("text", infilling.restored()).collect()
    assert sorted(tuple(r)[:6] for r in rows) == [expected_infilling(i, t) for i, t in enumerate(texts)]
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_infilling_of_no_rows_and_of_a_row_without_an_id(spark):
    assert infilling.fill_in_middle(corpus(spark, [])).count() == 0
    nameless = (None, "one two", None, None, 0, "", "")
    row, = infilling.fill_in_middle(corpus(spark, [], [nameless])).withColumn("text", infilling.restored()).collect()
    assert row.doc_id is None and row.n == 3 and row.text == "one two"


def expected_audit(rows, good, toxic):
    """Applies the filters one by one, in every order, to rows of (id, text, part)."""
    fails = {}
    for i, text, _ in rows:
        w, chars = WORD.findall(text or ""), len(text or "")
        fails[i] = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w),
                    "C": 100 * len(re.findall("[A-Z]", text or "")) > 2 * chars,
                    "D": bool(re.search(r"[#$%&*|]", text or "")),
                    "E": any((text or "") == (t or "") and j < i for j, t, _ in rows)}
    out = []
    for part in {p or "" for _, _, p in rows}:
        ids = [i for i, _, p in rows if (p or "") == part]
        steps = {}
        for order in permutations("ABCDE"):
            left = set(ids)
            for k, f in enumerate(order):
                gone = {i for i in left if fails[i][f]}
                before = set(ids) - left
                left -= gone
                steps["".join(order), k + 1, f] = (
                    len(left), len(gone), sum(fails[i][f] for i in before),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids), len(gone & good), len(gone & toxic))
        shapley = {f: sum(v[1] for (_, _, g), v in steps.items() if g == f) for f in "ABCDE"}
        out += [(part, order, k, *v, shapley[f]) for (order, k, f), v in steps.items()]
    return sorted(out)


def test_filter_audit_equals_filters_applied_in_every_order(spark):
    many = " ".join(words(5, 250))
    texts = [*odd_texts(), many, many, many + " # ", many.upper(), " ".join(["TWO words"] * 150), "A|B", "A|B", many]
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(2, len(texts))] + [(3, None, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    from dwell.llm.queries import audited

    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    good = {i for i in range(2, len(texts)) if i % 2}
    toxic = {i for i in range(2, len(texts)) if i % 3 == 0} | {3}
    assert sorted(tuple(r) for r in audited(docs, labels).collect()) == expected_audit(rows, good, toxic)
    assert audited(corpus(spark, []), labels).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_no_copies(spark):
    rows = [(None, "same", None, None, 0, "", ""), (None, "same", None, None, 0, "", ""), (4, "same", None, None, 0, "", ""),
            (4, "same", None, None, 0, "", ""), (5, "same", None, None, 0, "", "")]
    found = filter_audit.failures(corpus(spark, [], rows)).collect()
    assert sorted((r.id or 0, r.E) for r in found) == [(0, False), (0, False), (4, False), (4, False), (5, True)]


@pytest.mark.parametrize("density", [1, 7, 400])
def test_absent_ids_equal_set_difference(density):
    random = np.random.default_rng(density)
    lists = [np.unique(random.integers(0, 3000 * d, 3000)) for d in (1, density, 50)]
    left = lists[0][filter_audit.absent(lists[0], lists[1:])]
    assert set(left) == set(lists[0]) - set(lists[1]) - set(lists[2])
    assert filter_audit.absent(lists[0], [np.zeros(0, np.int64)]).all()


def expected_join(texts):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    part, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = [new if p == old else p for p in part]
    return [(i, len(s), p, k) for i, (s, p, k) in enumerate(zip(sets, part, links))]


def variants():
    """Texts at, just above and just below the threshold, in all small sizes, and a chain of them."""
    texts = []
    for n in range(3, 60, 2):
        base = words(100 + n, n + 8)
        texts += [" ".join(base[k:n + extra]) for k, extra in ((0, 0), (1, 0), (0, 1), (2, 3), (0, 4), (1, 8))]
    long = words(7, 400)
    return texts + [" ".join(long[k:k + 300]) for k in range(0, 100, 9)] + [" ".join(long[:300])] * 2


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_jaccard_join_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    texts = odd_texts() + variants()
    got = sorted(tuple(r) for r in jaccard_join.jaccard_join(corpus(spark, texts)).collect())
    assert got == expected_join(texts)


def test_jaccard_join_of_no_rows_repeated_ids_and_rows_without_one(spark):
    assert jaccard_join.jaccard_join(corpus(spark, [])).count() == 0
    text, near = " ".join(words(3, 80)), " ".join(words(3, 82))
    rows = [(i, t, None, None, 0, "", "") for i, t in [(None, text), (8, text), (8, text), (6, near), (9, "else")]]
    got = jaccard_join.jaccard_join(corpus(spark, [], rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 6), (6, 6), (8, 6), (8, 6), (9, 9)]


def test_rows_that_can_be_linked_share_a_key():
    random = np.random.default_rng(1)
    for n in [*range(1, 40), 100, 333, 1000]:
        for _ in range(20):
            row = random.integers(0, 2**63, 2 * n, dtype=np.uint64)
            least = jaccard_join.least_overlap(n, n)
            other = np.concatenate([row[:least], row[n:2 * n - least]])
            assert least == n or set(jaccard_join.group_keys(row[:n])) & set(jaccard_join.group_keys(other))
    assert math.isclose(jaccard_join.least_overlap(19, 19), 18)
