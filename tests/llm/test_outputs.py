"""Mixing, token files and preference pairs, on made-up rows."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from corpus_rows import corpus, odd_texts, words
from pyspark.sql import functions as F

import corpus_pipeline
from dwell.llm import mixing, queries, token_files
from dwell.llm.preferences import preference_pairs
from dwell.sources.tables import stored

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sources_come_near_their_targets(spark):
    docs = corpus(spark, [" ".join(words(i, 5 + i * 7 % 90)) for i in range(400)])
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(sizes, shards=8).cache()
    rows = mixing.placements(sizes, plan, "id").select("doc.*", "source_size", "target", "shards").collect()
    assert len(rows) == 400 and all(len(r.shards) <= 3 for r in rows)
    taken, target, own = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r["size"] * len(r.shards)
        target[r.source], own[r.source] = r.target, r.source_size
    total = sum(own.values())
    # Weights 5, 2, 1 and, for the null source, 5 again; the first and last would exceed nothing.
    assert {s: round(t, 6) for s, t in target.items()} == {
        s: round(total * w / 13, 6) for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 5))}
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    mix = mixing.mixed(docs, plan)
    assert mix.columns == docs.columns and mix.count() == sum(len(r.shards) for r in rows)


def test_taken_words_are_counted_in_the_mix(spark):
    again = [(5, "one two three", None, None, 0, "", "")] * 2 + [(None, "four five", None, "a", 0, "", "")]
    docs = corpus(spark, [" ".join(words(i, 5 + i * 7 % 90)) for i in range(60)], again)
    sizes = mixing.document_sizes(docs)
    plan = stored(mixing.plan_mix(sizes, shards=8), "plan")
    mix = stored(mixing.mixed(docs, plan), "mix")
    rows = queries.taken_words(sizes, plan, mix).collect()
    assert len(rows) == 63
    assert sum(r.taken for r in rows) == mixing.document_sizes(mix).agg(F.sum("size")).first()[0] > 0
    assert all(r.taken == 0 for r in queries.taken_words(sizes, plan, mix.limit(0)).collect())


def test_targets_stop_at_three_times_the_source(spark):
    rows = spark.createDataFrame([("a", "a", 10), ("b", "b", 100), ("c", "c", 300)],
                                 "part string, source string, source_size long")
    got = {r.part: round(r.target, 6) for r in mixing.source_targets(rows).collect()}
    assert got == {"a": 30.0, "b": round(380 * 2 / 3, 6), "c": round(380 / 3, 6)}


def test_split_quotas_is_exact_and_even(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 37), ("c", 0)], "part string, quota long")
    dealt = mixing.split_quotas(quotas, shards=8).collect()
    by_part, by_shard = defaultdict(int), defaultdict(int)
    for r in sorted(dealt, key=lambda r: r.shard):
        assert r.start == by_part[r.part]
        by_part[r.part] += r.taken
        by_shard[r.shard] += r.taken
    assert by_part == {"a": 1000, "b": 37, "c": 0} and max(by_shard.values()) - min(by_shard.values()) <= 1


def test_hypergeometric_has_the_right_mean_and_spread(spark):
    draws = spark.range(4000).select(mixing.hypergeometric(
        F.lit(100).cast("long"), F.lit(30).cast("long"), F.lit(50).cast("long"), (F.col("id") + 0.5) / 4000).alias("x"))
    mean, spread = draws.agg(F.avg("x"), F.var_pop("x")).first()
    assert abs(mean - 15) < 0.01 and abs(spread - 100 / 99 * 50 * 0.3 * 0.7 * 0.5) < 0.02


def test_packing_round_trips_at_any_width():
    ids = np.random.default_rng(1).integers(0, 2**31, 999)
    for width in (1, 7, 8, 9, 16, 17, 31):
        own = ids % 2**width
        packed = token_files.pack(own, width)
        assert len(packed) == -(-999 * width // 8)
        assert (token_files.unpack(packed, width, 0, 999) == own).all()
        assert (token_files.unpack(packed, width, 123, 130) == own[123:130]).all()
    assert [token_files.width_of(n) for n in (1, 2, 256, 257, 50_257)] == [1, 1, 8, 9, 16]


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = odd_texts() + ["  two  spaces \n\n ends ", "it's <|endoftext|> 12,5"]
    token_files.write_tokens(corpus(spark, texts), f"{scratch_dir}/t", TOKENIZER)
    got = sorted(tuple(r) for r in token_files.token_digests(spark, f"{scratch_dir}/t").collect())
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    token_files.write_tokens(corpus(spark, []), f"{scratch_dir}/none", TOKENIZER)
    assert token_files.token_digests(spark, f"{scratch_dir}/none").count() == 0


def test_encoder_equals_the_tokenizer_on_any_text():
    """Also when most words were forgotten again."""
    random, encode = np.random.default_rng(2), token_files.Encoder(TOKENIZER, remembered=50)
    signs = [*"ab Z9 \n\t'.,-_sé½Ⅷ你\u0301\x1c\xa0 ", "'s", "'ll", "  ", "<|endoftext|>"]
    for _ in range(60):
        texts = ["".join(random.choice(signs, k)) for k in random.integers(0, 15, 50)]
        whole = encode.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [x.ids for x in whole]
    assert len(encode.words) <= 50


def test_short_texts_are_encoded_together_and_long_ones_apart():
    texts = ["short"] * 1000 + [None, "long" * 1_000_000, "", "long" * 1_000_000]
    parts = list(token_files._parts(pa.record_batch({"id": range(len(texts)), "text": texts})))
    assert [row for part in parts for row in part.column(0).to_pylist()] == list(range(len(texts)))
    assert [part.num_rows for part in parts] == [1001, 2, 1]


def test_token_files_keep_the_order_of_the_mix(spark):
    docs = corpus(spark, [" ".join(words(i, 5 + i * 7 % 90)) for i in range(400)]).withColumn("Mix_place", F.lit("own"))
    mix = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mix")
    assert mix.where("mix_place = 'own'").count() == mix.count()
    places = mix.select("doc_id", "mix_place_.shard", "mix_place_.at").collect()
    in_order = [r.doc_id for r in sorted(places, key=lambda r: (r.shard, r.at))]
    digests = corpus_pipeline.encode(spark, mix, "").orderBy("start").collect()
    assert [r.doc_id for r in digests] == in_order != sorted(in_order)
    assert [r.start for r in digests[1:]] == list(np.cumsum([r.n_tokens for r in digests[:-1]]))
    unmixed = corpus_pipeline.encode(spark, docs, "").orderBy("start").collect()
    assert [r.doc_id for r in unmixed] == sorted(r.doc_id for r in docs.collect())


def test_preference_pairs(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    common = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello")]
    chosen = spark.createDataFrame([*common, (1, 2, "user", "why?"), (1, 3, "assistant", "so"), (2, 0, None, None)],
                                   schema)
    rejected = spark.createDataFrame([*common, (1, 2, "user", "why?"), (1, 3, "assistant", "no"), (2, 0, None, None),
                                      (3, 0, "assistant", "alone")], schema)
    rows = preference_pairs(chosen, rejected).orderBy("conv_id", "part", "turn").collect()
    assert [(r.conv_id, r.part, r.turn) for r in rows] == [
        (1, "chosen", 3), (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "rejected", 3),
        (2, "prompt", 0), (3, "rejected", 0)]
    assert rows[1].rendered == "<|user|>\nhi < |end|><|end|>\n"
    assert [r.rendered[r.loss_start:r.loss_end] for r in rows] == [
        "so<|end|>", "", "", "", "no<|end|>", "", "alone<|end|>"]
    assert preference_pairs(chosen.limit(0), rejected.limit(0)).count() == 0
