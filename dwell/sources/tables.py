"""Reading the event tables and writing result tables.

Result tables are Parquet folders.  Jobs that need somewhere to write
(model tables, quarantines, upserted tables, stream checkpoints) take a path;
the ``*_in_work_dir`` helpers place it under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is a shared, durable location.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TABLE_FILES = {
    "atomic_events": "atomic_events.parquet",
    "enriched_lines": "enriched_lines.parquet",
    "event_json": "event_json.parquet",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the event tables (atomic_events, enriched_lines, event_json) of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, TABLE_FILES.get(name, name + ".parquet")))


def read_atomic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "atomic_events")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for ``name`` under the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: the job needs a shared folder to "
                           "write its tables to")
    return f"{root.rstrip('/')}/dwell/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The shuffle files that led to the table are removed once it is written, so
    a job of several steps needs disk for its largest step only.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        write_table(df, path, "errorifexists", partition_by)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
