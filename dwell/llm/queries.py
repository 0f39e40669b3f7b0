"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import (decontamination, filter_audit, infilling, jaccard_join, language, mixing, near_duplicates as near,
                       personal_data, quality, repeated_passages, token_files, toxicity)
from dwell.sources.tables import read_table, stored, work_dir

TOKENIZER = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate component, and whether it is the one to keep."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the mix of sources; how many words of each document are in it, counted there."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stored(mixing.document_sizes(docs), "sizes")
    plan = stored(mixing.plan_mix(sizes), "mix_plan")
    return taken_words(sizes, plan, stored(mixing.mixed(docs, plan), "mix"))


def taken_words(sizes: DataFrame, plan: DataFrame, mix: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and its words in ``mix``.

    Rows that share id and source are taken equally often, so each has its part of their count.
    """
    counts = (sizes.select("id", "source", F.lit(1).alias("given"), F.lit(0).alias("found"))
              .union(mix.select("doc_id", "source", F.lit(0), F.lit(1)))
              .groupBy(F.col("id").alias("doc_id"), F.col("source").alias("of"))
              .agg((F.sum("found") / F.sum("given")).cast("long").alias("times")))
    placed = mixing.placements(sizes, plan, "id").select("doc.*", "source_size", "target")
    return (placed.join(counts, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents to packed token files; each document's place and digest, read from them."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_files.token_digests(spark, path)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    return repeated_passages.without_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that copy passages of benchmark items."""
    return decontamination.copied_passages(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from two thirds of the documents by the checksum of their ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = language.learn_dictionaries(docs.where(~held_out))
    return language.predict_languages(docs, known).withColumn("held_out", held_out)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document: 0 clean, 1 toxic, 2 toxic and of low quality, as labelled."""
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
        .when(F.col("toxic") == 0, 0).alias("grade"))
    return toxicity.severity(docs, toxicity.learn(docs, grades))


def labelled_measures(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Stratum (language), label and measures of the labelled documents."""
    return (measured.select("doc_id", F.col("lang").alias("stratum"), "measures")
            .join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality.with_measures(docs).select("doc_id", "lang", "measures"), "measures")
    cutoffs = quality.select_cutoffs(labelled_measures(measured, read_table(spark, data_dir, "labels")))
    return quality.judged(measured, cutoffs).select(
        "doc_id", *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words")), "base_failed", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is cut for infilling, with checksums of its example and of the text restored from it."""
    return (infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(infilling.restored(), 256).alias("restored_sha256")))


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each source in every order, and how many good and toxic documents are among it.

    Several labels of one document count together.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                            F.max(F.col("toxic") == 1).alias("toxic"))
    failing = stored(filter_audit.failures(docs).join(marks, "id", "left"), "failures")
    lists = stored(filter_audit.failing_lists(failing, labels=("good", "toxic")), "failing_lists")
    return filter_audit.interactions(lists, labels=("good", "toxic"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``audited`` over the documents and labels."""
    return audited(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def ngram_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component over links of word trigram similarity, and its number of links."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))
