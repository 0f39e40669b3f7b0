"""Aggregate expressions of the engagement measures, for ``groupBy(...).agg(...)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell.functions.columns import HEARTBEAT_SECONDS, event_flag


def page_time_bounds(ts: str | Column = "derived_tstamp") -> list[Column]:
    """Earliest and latest event time of a group (NULLs skipped)."""
    return [F.min(ts).alias("min_tstamp"), F.max(ts).alias("max_tstamp")]


def page_event_counts(name: str | Column = "event_name") -> list[Column]:
    """Rows that are page views and rows that are page pings (repeats counted)."""
    return [F.sum(event_flag("page_view", name)).cast("bigint").alias("pv_count"),
            F.sum(event_flag("page_ping", name)).cast("bigint").alias("pp_count")]


def engaged_time(distinct_buckets: Column, heartbeat: int = HEARTBEAT_SECONDS) -> Column:
    """Engaged seconds from a count of distinct heartbeat buckets: heartbeat * n - heartbeat."""
    return (F.lit(heartbeat) * distinct_buckets - F.lit(heartbeat)).cast("bigint") \
        .alias("time_engaged_in_s")
