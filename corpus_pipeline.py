"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that its predecessor kept.  The result of every
stage is written to the shared folder and read back, so a stage can be repeated
without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.llm import decontamination, mixing, near_duplicates, quality, queries, token_files
from dwell.sources.tables import read_table, stored, work_dir

MIX_PLACE = "mix_place"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or a certified cutoff of their language."""
    measured = quality.with_measures(docs.select("doc_id", "lang", "text")).drop("text")
    labelled = queries.labelled_measures(measured, read_table(spark, data_dir, "labels"))
    cutoffs = stored(quality.select_cutoffs(labelled), "cutoffs")
    whole = quality.with_measures(docs.select(F.struct("*").alias("doc")), "doc.text")
    return quality.judged(whole, cutoffs, "doc.lang").where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, of the smallest id in it, and rows without an id.

    Ids may repeat, so rows are judged by numbers of their own, which the stored table fixes.
    """
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = stored(docs.select(F.struct("*").alias("doc"), number.alias("row")), "numbered_rows")
    texts = rows.select("row", "doc.text")
    groups = near_duplicates.near_duplicates(texts, "row").select(F.col("doc_id").alias("row"), "component_id")
    placed = stored(rows.select("row", "doc.doc_id").join(groups, "row"), "groups")
    first = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    dropped = placed.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that copy a passage of a benchmark item."""
    return decontamination.without_benchmarks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as their source's target asks for, in the random order that ``MIX_PLACE`` holds.

    If the documents have a column of that name, the new one gets underscores at its end.
    """
    place, taken = MIX_PLACE, {name.lower() for name in docs.columns}
    while place in taken:
        place += "_"
    plan = stored(mixing.plan_mix(stored(mixing.document_sizes(docs), "sizes")), "mix")
    return mixing.mixed(docs, plan, place_column=place)


def _place_column(docs: DataFrame) -> str | None:
    """The column with the order of the mix, which is the last of its name and type; None without a mix."""
    places = [field.name for field in docs.schema if field.name.rstrip("_") == MIX_PLACE
              and field.dataType.simpleString() == "struct<shard:int,at:bigint>"]
    return places[-1] if places else None


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes packed token files in the order of the mix; returns each document's place and digest, read from them.

    Documents that come from no mix are written in the order of their ids.
    """
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, path, queries.tokenizer_path(), place_column=_place_column(docs))
    return token_files.token_digests(spark, path)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
