"""Approximate distinct counts with HyperLogLog++.

The sketch has a fixed-size aggregation buffer that merges map-side, so
it needs one shuffle of at most one sketch per group and map task, where an
exact distinct count needs an extra shuffle of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.functions import HEARTBEAT_SECONDS, utc_date
from dwell.operators.context import page_view_id_of
from dwell.operators.engagement import approx_page_engagement

DEFAULT_RSD = 0.02


def _bounded(estimate: Column, rows: Column) -> Column:
    """An estimate of a distinct count kept within [1, rows] (the exact answer always is)."""
    return F.least(F.greatest(estimate, F.lit(1)), rows).cast("bigint")


def approx_engaged_time(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                        rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per page view engagement with the distinct heartbeat-bucket count estimated."""
    return approx_page_engagement(events, heartbeat, rsd)


def approx_daily_visitors(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct visitors per (UTC day of event time, host)."""
    rows = F.count(F.lit(1))
    return (events.where(F.col("derived_tstamp").isNotNull() & F.col("domain_userid").isNotNull())
            .withColumn("day", utc_date("derived_tstamp"))
            .groupBy("day", "page_urlhost")
            .agg(rows.alias("rows"), F.approx_count_distinct("domain_userid", rsd).alias("_est"))
            .select("day", "page_urlhost", "rows",
                    _bounded(F.col("_est"), F.col("rows")).alias("visitors")))


def approx_page_view_count(events: DataFrame, rsd: float = DEFAULT_RSD,
                           web_page_column: str | None = None) -> DataFrame:
    """Estimated distinct page view ids per (UTC day of arrival, host)."""
    return (events.select(utc_date("collector_tstamp").alias("day"), "page_urlhost",
                          page_view_id_of(events, web_page_column).alias("page_view_id"))
            .where(F.col("page_view_id").isNotNull())
            .groupBy("day", "page_urlhost")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("page_view_id", rsd).alias("_est"))
            .select("day", "page_urlhost", "rows",
                    _bounded(F.col("_est"), F.col("rows")).alias("page_views")))
