"""How long was the visitor engaged with each page view?

Engaged time is measured with heartbeats: a page sends a ``page_ping`` about
every ``heartbeat`` seconds while it is in use.  Time is cut into
epoch-aligned ``heartbeat``-second buckets and

    time_engaged_in_s = heartbeat * (number of distinct buckets with an event) - heartbeat

so idle gaps add nothing, events at :09 and :10 give 10 seconds, and a page
view whose events all lack a time gives ``-heartbeat``.

Scale notes.  The distinct bucket count is computed as two plain
aggregations, first per (page view, bucket) and then per page view, each with
map-side partial aggregation.  The first shuffle is keyed by bucket as well,
so a single page view that holds a large share of all rows (a kiosk, or the
NULL page view) is spread over many tasks; the second shuffle moves at most
one row per bucket and map task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import (HEARTBEAT_SECONDS, engaged_time, heartbeat_bucket,
                             page_event_counts, page_time_bounds)
from dwell.operators.context import (EVENTS_WITH_PAGE_VIEW_CTE, KEPT_EVENTS_CTE, PAGE_VIEW_KEY,
                                     _is_unambiguous, page_view_id_from_key, page_view_id_of,
                                     with_page_view_key)
from dwell.schema import ENGAGEMENT_COLUMNS

ENGAGEMENT_EVENTS = ("page_view", "page_ping")
MEASURES = ["min_tstamp", "max_tstamp", "pv_count", "pp_count", "time_engaged_in_s"]


def engagement_events(events: DataFrame) -> DataFrame:
    """Views and pings on any platform (exact, case-sensitive names)."""
    return events.where(F.col("event_name").isin(*ENGAGEMENT_EVENTS))


def _is_engagement() -> Column:
    return F.col("event_name").isin(*ENGAGEMENT_EVENTS)


def engagement_partials(rows: DataFrame, keys: list[str], heartbeat: int) -> DataFrame:
    """Per (keys, bucket): view and ping counts and the time range of view/ping rows.

    ``rows`` holds event_name and derived_tstamp; rows that are neither a view
    nor a ping keep their key but get a NULL bucket and no counts, so that a
    caller can still judge ambiguity over them.
    """
    eng = _is_engagement()
    ts = F.col("derived_tstamp")
    return (rows.select(
                *keys,
                F.when(eng, heartbeat_bucket(ts, heartbeat)).alias("bucket"),
                "event_name",
                F.when(eng, ts).alias("_ts"),
                eng.cast("int").alias("_e"))
            .groupBy(*keys, "bucket")
            .agg(*page_event_counts("event_name"), *page_time_bounds("_ts"),
                 F.max("_e").alias("_eng")))


def roll_up(bucket_rows: DataFrame, heartbeat: int, approx_rsd: float | None = None,
            keyed: bool = False) -> DataFrame:
    """Per page view measures from per-(page view, bucket) partials.

    Grouped on the NULL-free page view key; ``keyed`` keeps its columns so the
    result can be joined to page views without another exchange.
    """
    rows = with_page_view_key(bucket_rows).drop("page_view_id")
    if approx_rsd is None:
        per_bucket = (rows.groupBy(*PAGE_VIEW_KEY, "bucket")
                      .agg(F.sum("pv_count").alias("pv_count"),
                           F.sum("pp_count").alias("pp_count"),
                           F.min("min_tstamp").alias("min_tstamp"),
                           F.max("max_tstamp").alias("max_tstamp")))
        buckets = F.count("bucket")
    else:
        per_bucket = rows
        size = max(4, min(21, math.ceil(2 * math.log2(1.04 / approx_rsd))))
        buckets = F.hll_sketch_estimate(F.hll_sketch_agg("bucket", size))
    return _per_page_view(per_bucket, buckets, heartbeat, keyed)


def _per_page_view(per_bucket: DataFrame, buckets: Column, heartbeat: int, keyed: bool) -> DataFrame:
    """Page view measures from rows that carry the NULL-free key; ``buckets`` counts the distinct ones."""
    out = (per_bucket.groupBy(*PAGE_VIEW_KEY)
           .agg(F.min("min_tstamp").alias("min_tstamp"),
                F.max("max_tstamp").alias("max_tstamp"),
                F.sum("pv_count").cast("bigint").alias("pv_count"),
                F.sum("pp_count").cast("bigint").alias("pp_count"),
                engaged_time(buckets, heartbeat))
           .withColumn("page_view_id", page_view_id_from_key()))
    return out.select(*ENGAGEMENT_COLUMNS, *(PAGE_VIEW_KEY if keyed else []))


def engagement_measures(rows: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                        keyed: bool = False) -> DataFrame:
    """Engagement per ``page_view_id`` of rows that already carry one.

    ``rows`` needs page_view_id, event_name and derived_tstamp; only views and
    pings count.  No ambiguity check happens here.
    """
    per_bucket = engagement_partials(with_page_view_key(engagement_events(rows)), PAGE_VIEW_KEY, heartbeat)
    return _per_page_view(per_bucket, F.count("bucket"), heartbeat, keyed)


def page_engagement_direct(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                           web_page_column: str | None = None, keyed: bool = False) -> DataFrame:
    """Engagement keyed on each event's own context, with no ambiguity check.

    NULL event ids and ambiguous events are included; equals
    :func:`page_engagement` when no event id is NULL or ambiguous.
    """
    rows = engagement_events(events).select(
        page_view_id_of(events, web_page_column).alias("page_view_id"),
        "event_name", "derived_tstamp")
    return engagement_measures(rows, heartbeat, keyed)


def kept_bucket_partials(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                         web_page_column: str | None = None,
                         drop_missing: bool = False) -> DataFrame:
    """Per (event, page view, bucket) partials of unambiguous events only.

    First a map-side-combined aggregation per (event_id, page_view_id, bucket)
    over *all* rows (ambiguity is judged over every event kind), which turns
    any group of copies into a handful of rows; then a window per event id
    over those compact rows keeps the events with one page view id.
    """
    rows = (events.where(F.col("event_id").isNotNull())
            .select("event_id",
                    page_view_id_of(events, web_page_column).alias("page_view_id"),
                    "event_name", "derived_tstamp"))
    fine = engagement_partials(rows, ["event_id", "page_view_id"], heartbeat)
    w = Window.partitionBy("event_id")
    pv = F.col("page_view_id")
    kept = (fine.withColumn("_pv_lo", F.min(pv).over(w))
            .withColumn("_pv_hi", F.max(pv).over(w))
            .withColumn("_pv_null", F.max(pv.isNull()).over(w))
            .where(_is_unambiguous() & (F.col("_eng") == 1)))
    if drop_missing:
        kept = kept.where(pv.isNotNull())
    return kept.select("page_view_id", "bucket", "pv_count", "pp_count", "min_tstamp",
                       "max_tstamp")


def page_engagement(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                    web_page_column: str | None = None, drop_missing: bool = False,
                    keyed: bool = False) -> DataFrame:
    """Per page view: first and last event time, view and ping counts, engaged seconds.

    Only rows of unambiguous, non-NULL event ids count; views and pings of any
    platform; redeliveries raise the counts but not the engaged time.  Events
    without a web-page context form the NULL page view unless
    ``drop_missing`` is set.
    """
    partials = kept_bucket_partials(events, heartbeat, web_page_column, drop_missing)
    return roll_up(partials, heartbeat, keyed=keyed)


def approx_page_engagement(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                           rsd: float = 0.02, web_page_column: str | None = None) -> DataFrame:
    """:func:`page_engagement` with the distinct bucket count estimated (HyperLogLog).

    Saves the per-(page view, bucket) shuffle: the sketches merge map-side.  A sketch takes
    as little room as its page view has buckets, up to a fixed size, and a task holds few at a time.
    Time bounds and counts stay exact.
    """
    partials = kept_bucket_partials(events, heartbeat, web_page_column)
    return roll_up(partials, heartbeat, approx_rsd=rsd)


def join_measures(views: DataFrame, engagement: DataFrame) -> DataFrame:
    """Page view rows with the measures of the engagement row of the same page view id.

    NULL matches NULL.  Both sides have one row per page view id, so the join
    never multiplies rows.  When both sides carry the NULL-free page view key
    (``keyed=True`` tables) the join is a plain equi-join on it, which needs
    no exchange because both are already partitioned by it; otherwise it is a
    null-safe join on page_view_id.
    """
    if all(c in views.columns and c in engagement.columns for c in PAGE_VIEW_KEY):
        eng = engagement.select(*PAGE_VIEW_KEY, *MEASURES)
        return views.join(eng, PAGE_VIEW_KEY, "left").drop(*PAGE_VIEW_KEY)
    eng = engagement.select(F.col("page_view_id").alias("_pv"), *MEASURES)
    return (views.join(eng, views["page_view_id"].eqNullSafe(eng["_pv"]), "left")
            .drop("_pv"))


# Reference SQL (DuckDB) for the tests.
_MEASURES_SELECT = """
  min(derived_tstamp) AS min_tstamp, max(derived_tstamp) AS max_tstamp,
  count(*) FILTER (WHERE event_name = 'page_view') AS pv_count,
  count(*) FILTER (WHERE event_name = 'page_ping') AS pp_count,
  10 * count(DISTINCT epoch_us(derived_tstamp) // 10000000) - 10 AS time_engaged_in_s"""

PAGE_ENGAGEMENT_SQL = "WITH" + KEPT_EVENTS_CTE + """
SELECT pvid AS page_view_id,""" + _MEASURES_SELECT + """
FROM kept WHERE event_name IN ('page_view', 'page_ping') GROUP BY pvid"""

PAGE_ENGAGEMENT_DIRECT_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT pvid AS page_view_id,""" + _MEASURES_SELECT + """
FROM ev WHERE event_name IN ('page_view', 'page_ping') GROUP BY pvid"""

PING_ONLY_PAGE_VIEWS_SQL = "SELECT * FROM (" + PAGE_ENGAGEMENT_SQL + ") WHERE pv_count = 0"
