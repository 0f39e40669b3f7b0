"""What are the dimensions of each page view?

A page view's dimensions (visitor, URL, referrer, campaign, place, device) are
those of its earliest web ``page_view`` event by device time, NULL times first,
ties broken on ``event_id``.  Rows still tied are copies of one event and
interchangeable.

Scale notes.  Page view rows are wide, so they are shuffled as little as
possible.  :func:`page_views` first reduces the events to one row per event id
(:func:`event_views`), judging ambiguity and finding the earliest copy at once;
this is combined map-side, so a hot group of copies collapses before its
shuffle.  The top-1 per page view limits map-side too (``WindowGroupLimit``), so
a page view holding many rows (or the NULL page view) ships one row per map
task.  All of this runs on ids and times; the wide rows are shuffled once, to
keep those of the chosen events.  Only tables with ``keyed`` columns, which must
end up partitioned by page view, carry their wide rows through both steps: the
earliest copy per event, joined to the verdicts, and the first per page view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import user_agent_fields
from dwell.operators.context import (EVENTS_WITH_PAGE_VIEW_CTE, KEPT_EVENTS_CTE, PAGE_VIEW_KEY,
                                     _is_unambiguous, _verdict_aggregates, event_verdicts,
                                     page_view_id_of, with_page_view_key)
from dwell.schema import (PAGE_VIEW_DIMENSIONS, PAGE_VIEW_UA_DIMENSIONS, UA_FIELDS,
                          context_column)
from dwell.sources.tables import stored


def _is_web_page_view() -> Column:
    return (F.col("platform") == "web") & (F.col("event_name") == "page_view")


def web_page_view_events(events: DataFrame) -> DataFrame:
    """Web page views only: platform 'web' and event 'page_view', exact; NULL is dropped."""
    return events.where(_is_web_page_view())


def event_views(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """The unambiguous events with a web page view: (event_id, page_view_id, dvce_created_tstamp).

    The device time is that of the earliest such row, NULL first.  The rows are judged and
    their times compared in one aggregation over all events.
    """
    pv, is_view, time = F.col("page_view_id"), F.col("_is_view"), F.col("_view_time")
    return (events.where(F.col("event_id").isNotNull())
            .select("event_id", page_view_id_of(events, web_page_column).alias("page_view_id"),
                    _is_web_page_view().alias("_is_view"),
                    F.when(_is_web_page_view(), F.col("dvce_created_tstamp")).alias("_view_time"))
            .groupBy("event_id")
            .agg(*_verdict_aggregates(pv), F.max(is_view).alias("_viewed"),
                 F.when(~F.max(is_view & time.isNull()), F.min(time)).alias("dvce_created_tstamp"))
            .where(_is_unambiguous() & F.col("_viewed"))
            .select("event_id", F.col("_pv_lo").alias("page_view_id"), "dvce_created_tstamp"))


def _device_order() -> list[Column]:
    return [F.col("dvce_created_tstamp").asc_nulls_first(), F.col("event_id").asc_nulls_first()]


def rank_page_view_events(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Number the kept web page view events of each page view by device time.

    Output: page_view_id, event_id, dvce_created_tstamp, n (1, 2, ...; NULL
    device times first, then event id).  Repeated rows are numbered too.

    No page view is numbered by a single task:

    * copies of one (page view, event, device time) key are interchangeable,
      so they are counted with a map-side-combined aggregation and expanded
      back at the end; a group of copies is one row;
    * the keys are dealt into ranges of about equal size, which cut through a
      busy page view wherever it is busy.  Keys are numbered within their
      range, and offset by the copies in the earlier ranges of their page view,
      taken from a small table with one row per page view and range.

    Range bounds come from a sample and would differ if they were drawn again, so
    the dealt keys are stored under ``spark.checkpoint.dir`` when this is called.
    """
    kept_ids = event_verdicts(events, web_page_column).where(~F.col("ambiguous")).select("event_id")
    keys = (web_page_view_events(events)
            .where(F.col("event_id").isNotNull())
            .select(page_view_id_of(events, web_page_column).alias("page_view_id"),
                    "event_id", "dvce_created_tstamp")
            .groupBy("page_view_id", "event_id", "dvce_created_tstamp")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .join(kept_ids, "event_id", "left_semi"))
    dealt = stored(keys.repartitionByRange(F.col("page_view_id").asc_nulls_first(), *_device_order())
                   .withColumn("_range", F.spark_partition_id()), "page_view_event_ranges")
    dealt = with_page_view_key(dealt)
    within = (Window.partitionBy(*PAGE_VIEW_KEY, "_range").orderBy(*_device_order())
              .rowsBetween(Window.unboundedPreceding, 0))
    earlier = (Window.partitionBy(*PAGE_VIEW_KEY).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (dealt.groupBy(*PAGE_VIEW_KEY, "_range").agg(F.sum("_copies").alias("_size"))
               .select(*PAGE_VIEW_KEY, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    last = F.col("_offset") + F.col("_upto")
    return (dealt.withColumn("_upto", F.sum("_copies").over(within)).join(offsets, [*PAGE_VIEW_KEY, "_range"])
            .select("page_view_id", "event_id", "dvce_created_tstamp",
                    F.explode(F.sequence((last - F.col("_copies") + 1).cast("int"), last.cast("int"))).alias("n")))


def _first_per(rows: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(*order)
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def page_views(events: DataFrame, web_page_column: str | None = None,
               drop_missing: bool = False, repeatable: bool = False,
               keyed: bool = False) -> DataFrame:
    """One row per page view: the dimensions of its earliest kept web page view event.

    59 columns: :data:`dwell.schema.PAGE_VIEW_DIMENSIONS` and ``n`` (always 1).
    Page views with only pings, or only non-web views, have no row.

    Rows tied on device time and event id are interchangeable.  With
    ``repeatable`` a hash of the whole row breaks such ties so reruns pick the
    same row; it reads every dimension column, so it is off by default to let
    callers that use a few columns prune the rest at the scan.  ``keyed``
    keeps the NULL-free page view key columns (see
    :func:`dwell.operators.engagement.join_measures`).
    """
    needed = [c for c in PAGE_VIEW_DIMENSIONS if c != "page_view_id"] + ["event_id"]
    views = (web_page_view_events(events)
             .where(F.col("event_id").isNotNull())
             .select(*needed, page_view_id_of(events, web_page_column).alias("page_view_id")))
    # Copies of a kept event all share one page view, so the earliest copy
    # stands for the event.
    by_time = [F.col("dvce_created_tstamp").asc_nulls_first()]
    if repeatable:
        by_time.append(F.xxhash64(*[c for c in PAGE_VIEW_DIMENSIONS if c != "page_view_id"]).asc())
    if keyed:
        kept_ids = event_verdicts(events, web_page_column).where(~F.col("ambiguous")).select("event_id")
        kept = _first_per(views, "event_id", by_time).join(kept_ids, "event_id", "left_semi")
    else:
        kept = event_views(events, web_page_column)
    if drop_missing:
        kept = kept.where(F.col("page_view_id").isNotNull())
    chosen = _first_per(with_page_view_key(kept), PAGE_VIEW_KEY, _device_order())
    if not keyed:
        chosen = _first_per(views.join(chosen.select("event_id"), "event_id", "left_semi"), "event_id", by_time)
    return chosen.select(*PAGE_VIEW_DIMENSIONS, F.lit(1).alias("n"),
                         *(PAGE_VIEW_KEY if keyed else []))


def page_views_with_user_agent(events: DataFrame, web_page_column: str | None = None,
                               ua_column: str | None = None, keyed: bool = False) -> DataFrame:
    """Earliest web page view per page view with parsed user-agent fields, no ambiguity check.

    66 columns (:data:`dwell.schema.PAGE_VIEW_UA_DIMENSIONS`): its
    ``os_family`` comes from the user-agent context, not the flat column.
    """
    ua = context_column(events, "ua_parser_context", 1, ua_column)
    ua_names = {name for _, name in UA_FIELDS}
    flat = [c for c in PAGE_VIEW_UA_DIMENSIONS if c not in ua_names and c != "page_view_id"]
    rows = web_page_view_events(events).select(
        *flat, *user_agent_fields(ua),
        page_view_id_of(events, web_page_column).alias("page_view_id"))
    chosen = _first_per(with_page_view_key(rows), PAGE_VIEW_KEY, _device_order())
    return chosen.select(*PAGE_VIEW_UA_DIMENSIONS, *(PAGE_VIEW_KEY if keyed else []))


def user_agent_columns(events: DataFrame, ua_column: str | None = None) -> DataFrame:
    """event_id and the eleven fields of each event's first parsed user-agent context."""
    ua = context_column(events, "ua_parser_context", 1, ua_column)
    return events.select("event_id", *user_agent_fields(ua))


# Reference SQL (DuckDB) for the tests.
PAGE_VIEWS_SQL = "WITH" + KEPT_EVENTS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pvid
    ORDER BY dvce_created_tstamp ASC NULLS FIRST, event_id ASC) AS rn
  FROM kept WHERE platform = 'web' AND event_name = 'page_view')
SELECT """ + ", ".join("pvid AS page_view_id" if c == "page_view_id" else c
                       for c in PAGE_VIEW_DIMENSIONS) + """, CAST(1 AS INTEGER) AS n
FROM ranked WHERE rn = 1"""

RANK_PAGE_VIEW_EVENTS_SQL = "WITH" + KEPT_EVENTS_CTE + """
SELECT pvid AS page_view_id, event_id, dvce_created_tstamp,
  CAST(row_number() OVER (PARTITION BY pvid
    ORDER BY dvce_created_tstamp ASC NULLS FIRST, event_id ASC) AS INTEGER) AS n
FROM kept WHERE platform = 'web' AND event_name = 'page_view'"""

USER_AGENT_FIELDS_SQL = "SELECT event_id, " + ", ".join(
    f"contexts_com_example_ua_parser_context_1[1].{field} AS {flat}"
    for field, flat in UA_FIELDS) + " FROM atomic_events"

PAGE_VIEWS_WITH_USER_AGENT_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pvid
    ORDER BY dvce_created_tstamp ASC NULLS FIRST, event_id ASC NULLS FIRST) AS rn
  FROM ev WHERE platform = 'web' AND event_name = 'page_view')
SELECT """ + ", ".join(
    "pvid AS page_view_id" if c == "page_view_id"
    else f"contexts_com_example_ua_parser_context_1[1].{field} AS {c}"
    if (field := dict((flat, f) for f, flat in UA_FIELDS).get(c)) else c
    for c in PAGE_VIEW_UA_DIMENSIONS) + """
FROM ranked WHERE rn = 1"""
