"""The model job: page context, page views and engagement over atomic events.

:func:`run_model` exposes the events to SQL, computes the three model tables,
writes each one as a Parquet table when given an output folder, registers
them as SQL views and returns the engagement table.  Each table is computed
by its own plan straight from the events (see the operators for the shuffle
plans); writing them cuts lineage, so what is read back is the stored result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dwell.operators.context import page_context
from dwell.operators.engagement import page_engagement
from dwell.operators.dimensions import page_views
from dwell.sources.tables import write_table

# SQL names under which the model exposes its input and results.
VIEW_NAMES = {
    "events": "atomic_events",
    "page_context": "scratch_web_page_context",
    "page_views": "scratch_events",
    "engagement": "scratch_web_events_time",
}


@dataclass
class ModelTables:
    page_context: DataFrame
    page_views: DataFrame
    engagement: DataFrame


def build_model(events: DataFrame, drop_missing: bool = False) -> ModelTables:
    """The three model tables as lazy DataFrames."""
    return ModelTables(
        page_context=page_context(events),
        page_views=page_views(events, drop_missing=drop_missing),
        engagement=page_engagement(events, drop_missing=drop_missing),
    )


def register_views(spark: SparkSession, events: DataFrame, tables: ModelTables,
                   names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Expose the events and model tables to SQL and return them read back by name."""
    names = {**VIEW_NAMES, **(names or {})}
    events.createOrReplaceTempView(names["events"])
    tables.page_context.createOrReplaceTempView(names["page_context"])
    tables.page_views.createOrReplaceTempView(names["page_views"])
    tables.engagement.createOrReplaceTempView(names["engagement"])
    return {key: spark.table(view) for key, view in names.items()}


def view_row_counts(spark: SparkSession, names: dict[str, str] | None = None) -> DataFrame:
    """(view, rows) for each registered model view, answered through SQL."""
    names = {**VIEW_NAMES, **(names or {})}
    parts = [f"SELECT '{view}' AS view, count(*) AS rows FROM {view}" for view in names.values()]
    return spark.sql(" UNION ALL ".join(parts))


def run_model(spark: SparkSession, events: DataFrame, output_dir: str | None = None,
              drop_missing: bool = False) -> ModelTables:
    """Run the model job and return its tables (read back from storage when written).

    Steps: register ``events`` as the ``atomic_events`` view; compute page
    context, page views and engagement from that view; write each table to
    ``output_dir/<name>`` when ``output_dir`` is given; register the three
    results as views.
    """
    events.createOrReplaceTempView(VIEW_NAMES["events"])
    source = spark.table(VIEW_NAMES["events"])
    tables = build_model(source, drop_missing=drop_missing)
    if output_dir is not None:
        stored = {}
        for name in ("page_context", "page_views", "engagement"):
            path = f"{output_dir.rstrip('/')}/{name}"
            write_table(getattr(tables, name), path)
            stored[name] = spark.read.parquet(path)
        tables = ModelTables(**stored)
    register_views(spark, source, tables)
    return tables


def preview(df: DataFrame, n: int = 3, show: bool = False) -> DataFrame:
    """``n`` rows of a result for a quick look (printed with ``show``)."""
    rows = df.limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows

