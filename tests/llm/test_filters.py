"""Quality rules, decontamination, language, toxicity and personal data, on made-up texts."""

from __future__ import annotations

import math
import re

import numpy as np
from corpus_rows import corpus, odd_texts, words
from pyspark.sql import functions as F

from dwell.llm import decontamination, language, personal_data, quality, toxicity


def test_measures(spark):
    texts = ["a b c d e a b c d e", "x #1 x\nx #1 x\n\n", None, "Ünï cödé"]
    got = [tuple(r.measures)[:5] for r in quality.with_measures(corpus(spark, texts).drop("measures"))
           .orderBy("doc_id").collect()]
    assert got == [(10, 10, 0, 0, 10), (6, 8, 2, 1, 0), (0, 0, 0, 0, 0), (2, 7, 0, 0, 0)]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, .01), (0, 700, .01), (3, 900, .01), (7, 5000, .01)]
    for k, n, p in cases:
        want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)) if k < n * p else 1.0
        row = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p).alias("x"))
        assert math.isclose(row.first().x, want, rel_tol=1e-9)


def test_cutoffs_need_evidence_and_spare_good_documents(spark):
    good = " ".join(words(1, 20))
    junk = " ".join(w + "###" for w in words(2, 20))
    rows = [(s, t == good, t) for s, n in (("many", 4000), ("few", 30)) for t in [good] * n + [junk] * 20]
    labelled = quality.with_measures(spark.createDataFrame(rows, "stratum string, good boolean, text string"))
    cutoffs = quality.select_cutoffs(labelled)
    assert [(r.stratum, "symbols_per_word" in r.cutoffs) for r in cutoffs.collect()] == [("many", True)]
    kept = quality.judged(labelled, cutoffs, "stratum").groupBy("stratum", "good").agg(F.min("kept"), F.max("kept"))
    assert sorted(tuple(r) for r in kept.collect()) == [
        ("few", False, True, True), ("few", True, True, True),
        ("many", False, False, False), ("many", True, True, True)]


def test_benchmark_copies_survive_substitutions(spark):
    item, short = words(11, 40), ["only", "five", "words", "in", "here"]
    changed = item[:9] + ["other"] + item[10:25] + ["word"] + item[26:]
    filler = words(12, 50)
    texts = [" ".join(filler + changed + filler), " ".join(filler + short), " ".join(filler + item[:8]), None, ""]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")],
                                  "item_id int, text string")
    found = decontamination.copied_passages(corpus(spark, texts), bench)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 50, 40, 38), (1, 2, 50, 5, 5)]
    clean = decontamination.without_benchmarks(corpus(spark, texts), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4] and clean.columns == corpus(spark, []).columns
    assert decontamination.copied_passages(corpus(spark, texts), bench.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    # Two made-up languages with syllables of their own.
    rng = np.random.default_rng(3)
    sounds = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "eit", "ver"]}
    rows = [(i, " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(80)), lang)
            for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_dictionaries(docs.where("doc_id < 40"))
    found = language.predict_languages(docs.where("doc_id >= 40"), known).join(docs, "doc_id").collect()
    assert all(r.lang_pred == r.lang and r.confident and 0 <= r.score <= 1 for r in found)
    odd = language.predict_languages(corpus(spark, [None, "", "12 %", "½ ² ① Ⅷ", "kalomi"]), known).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, True, False]
    assert {r.lang_pred for r in language.predict_languages(docs, {}).collect()} == {"und"}


def test_any_number_of_languages_is_compared(monkeypatch):
    known = {f"l{k}": " ".join(words(k, 300)).encode() for k in range(7)}
    texts = [" ".join(words(k, 300)[40:90]) for k in range(7)] + [None]
    whole = language.Classifier(known).predict(texts)
    monkeypatch.setattr(language, "BLOCK_LANGUAGES", 3)
    assert language.Classifier(known).predict(texts) == whole
    assert [lang for lang, _ in whole] == [f"l{k}" for k in range(7)] + ["und"]


def test_toxicity_grades_rise_with_known_words(spark):
    # "rudeword" and "vileword" stand in for insults.
    rows, grades = [], []
    for i in range(400):
        grade = i % 4 % 3
        text = words(i, 50) + [["", "rudeword,"], ["rudeword", "vileword."]][grade // 2] * (grade > 0)
        rows.append((i, " ".join(text)))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(docs.where("doc_id < 300"), spark.createDataFrame(grades, "doc_id long, grade int"))
    found = toxicity.severity(docs.where("doc_id >= 300"), model).collect()
    assert all(r.toxic == (r.doc_id % 4 % 3 > 0) for r in found)
    assert all(abs(r.severity - r.doc_id % 4 % 3) < 0.5 for r in found)
    assert not any(r.toxic for r in toxicity.severity(corpus(spark), model).collect())
    empty = toxicity.learn(docs.limit(0), spark.createDataFrame([], "doc_id long, grade int"))
    assert toxicity.severity(docs, empty).count() == 400


def test_personal_data_formats_and_contexts(spark):
    # Made-up addresses, numbers and customer codes; 4111111111111111 is the well-known test card number.
    known = [f"my customer id is user{i}@mail.example.com today" for i in range(12)]
    texts = known + ["x@y", "a@b.co_c@d.ef", "300.1.2.3 10.0.0.1.7", "4111 1111 1111 1111", "+1 (974) 555-3436.",
                     "my customer id is KX-99812 today", "nothing 12345678 here", None, "9" * 5000]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(corpus(spark, texts)).collect()}
    spans = [rows[i].spans for i in range(12, len(texts))]
    assert spans == ["", "email:0:6,email:6:13", "ip:10:18", "card:0:19", "phone:0:17", "context:18:26", "", "", ""]
    assert personal_data.find_personal_data(corpus(spark, [])).count() == 0


def test_personal_data_of_rows_that_share_an_id(spark):
    known = [(i, f"my customer id is user{i}@mail.example.com today", None, None, 0, "", "") for i in range(12)]
    shared = [(50, text, None, None, 0, "", "") for text in ("short", "my customer id is KX-99812 today")]
    found = personal_data.find_personal_data(corpus(spark, [], known + shared)).where("doc_id = 50").collect()
    assert sorted(r.spans for r in found) == ["", "context:18:26"]


def test_filters_take_odd_rows(spark):
    docs = corpus(spark, None, [(None, None, None, None, None, None, None)])
    n = len(odd_texts()) + 1
    assert personal_data.find_personal_data(docs).count() == n
    measured = quality.with_measures(docs.select(F.struct("*").alias("doc")), "doc.text")
    assert quality.judged(measured, quality.select_cutoffs(
        measured.select(F.col("doc.lang").alias("stratum"), F.lit(None).cast("boolean").alias("good"), "measures")),
        "doc.lang").count() == n
    assert not re.search("Python|Arrow", measured._jdf.queryExecution().toString())
