"""Cluster entry point: ``spark-submit dwell/plans/submit.py --input s3://bucket/enriched/``.

Loads a folder of enriched text files (plain or gzip), builds page context,
page views and engagement over the decoded events and shows three
engagement rows.  The master is left to ``spark-submit``; nothing here sets
it.  Invalid lines are counted and kept in ``quarantine`` beside the model
tables; with ``--strict`` the first one fails the job.  An input without the ``s3://`` prefix is rejected before any work.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from dwell.plans.model import preview, run_model
from dwell.sources.lines import load_enriched_events
from dwell.sources.tables import work_dir, write_table

REQUIRED_PREFIX = "s3://"
PREFIX_MESSAGE = "Input path must start with s3:// prefix"


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="dwell-web-model")
    parser.add_argument("-i", "--input", required=True, help="folder of enriched event files")
    parser.add_argument("--output", default=None,
                        help="folder to write the model tables to; a new one in spark.checkpoint.dir if absent")
    parser.add_argument("--strict", action="store_true", help="fail on the first invalid line")
    return parser.parse_args(argv)


def check_input(path: str) -> str | None:
    """The error message for an unacceptable input path, or None."""
    return None if path.startswith(REQUIRED_PREFIX) else PREFIX_MESSAGE


def run(spark: SparkSession, input_path: str, output_dir: str | None = None,
        rows: int = 3, strict: bool = False) -> DataFrame:
    """Load the folder, write the model tables and show ``rows`` engagement rows; returns those rows."""
    output = (output_dir or work_dir(spark, "web_model")).rstrip("/")
    quarantine = None if strict else f"{output}/quarantine"
    events = load_enriched_events(spark, input_path, strict=strict, quarantine_path=quarantine)
    write_table(events, f"{output}/atomic_events")
    tables = run_model(spark, spark.read.parquet(f"{output}/atomic_events"), output)
    if quarantine:
        print(f"{spark.read.parquet(quarantine).count()} invalid lines left out, see {quarantine}")
    shown = spark.createDataFrame(preview(tables.engagement, rows).collect(), tables.engagement.schema)
    shown.show(rows, truncate=False)
    return shown


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    error = check_input(args.input)
    if error is not None:
        print(error, file=sys.stderr)
        return 0
    spark = SparkSession.builder.appName("dwell-web-model").getOrCreate()
    run(spark, args.input, args.output, strict=args.strict)
    return 0


if __name__ == "__main__":
    sys.exit(main())
