"""Which page view does each event belong to?

An event's page view id is the ``id`` of element 0 of its web-page context.  The
same event id can arrive several times: as exact redeliveries, with shifted
times, or with a *different* page view id.  An event id whose rows carry more
than one distinct page view id (NULL counting as a value) is *ambiguous* and
is left out of every model table.

Scale notes.  Event ids are close to unique, so every operator here shuffles
on ``event_id`` exactly once.  The verdict per event is a min/max aggregate
with map-side partial aggregation, so a group of copies of one event (however
large) collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import page_view_id
from dwell.schema import context_column


def page_view_id_of(events: DataFrame, column: str | None = None) -> Column:
    """The page view id column expression for ``events``."""
    return page_view_id(context_column(events, "web_page", 1, column))


def event_page_ids(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """(event_id, page_view_id) for every event row; repeated rows repeat."""
    return events.select("event_id", page_view_id_of(events, web_page_column).alias("page_view_id"))


def with_page_view_id(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """``events`` with a ``page_view_id`` column appended."""
    return events.withColumn("page_view_id", page_view_id_of(events, web_page_column))


# Page view tables can carry a NULL-free form of their key: the id with NULL
# replaced by '' plus a flag telling the two apart.  Grouping and windowing on
# these columns equals grouping on page_view_id with NULL as a value, and two
# tables partitioned on them can be equi-joined (NULL matching NULL) without
# another exchange, which a null-safe join on page_view_id would force.
PAGE_VIEW_KEY = ["_pv_key", "_pv_missing"]


def with_page_view_key(df: DataFrame) -> DataFrame:
    """``df`` (with page_view_id) plus the NULL-free key columns of :data:`PAGE_VIEW_KEY`."""
    pv = F.col("page_view_id")
    return df.withColumn("_pv_key", F.coalesce(pv, F.lit(""))).withColumn("_pv_missing",
                                                                          pv.isNull())


def page_view_id_from_key() -> Column:
    return F.when(F.col("_pv_missing"), F.lit(None).cast("string")).otherwise(F.col("_pv_key"))


def distinct_event_pages(pairs: DataFrame) -> DataFrame:
    """Distinct (event_id, page_view_id) pairs."""
    return pairs.select("event_id", "page_view_id").distinct()


def event_page_counts(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Number of input rows per (event_id, page_view_id) pair, NULL a value in both."""
    return event_page_ids(events, web_page_column).groupBy("event_id", "page_view_id").count()


def singleton_page_context(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """(event_id, page_view_id) pairs that occur in exactly one input row.

    Unlike :func:`page_context`, an event seen with two page views keeps both
    pairs, and an event delivered twice with the same page view keeps none.
    """
    return (event_page_counts(events, web_page_column)
            .where(F.col("count") == 1)
            .drop("count"))


def _verdict_aggregates(pv: Column) -> list[Column]:
    # min/max skip NULLs, so NULL is tracked by its own flag: an event is kept
    # when all its rows have NULL, or none has NULL and min equals max.
    return [
        F.min(pv).alias("_pv_lo"),
        F.max(pv).alias("_pv_hi"),
        F.max(pv.isNull()).alias("_pv_null"),
    ]


def _is_unambiguous() -> Column:
    lo, hi, has_null = F.col("_pv_lo"), F.col("_pv_hi"), F.col("_pv_null")
    return F.when(has_null, lo.isNull()).otherwise(lo == hi)


def event_verdicts(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """One row per non-NULL event id: (event_id, page_view_id, ambiguous).

    ``page_view_id`` is the event's single page view id when it is not
    ambiguous.  One aggregation, partial on the map side.
    """
    pv = page_view_id_of(events, web_page_column)
    return (events.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(*_verdict_aggregates(pv))
            .select("event_id",
                    F.col("_pv_lo").alias("page_view_id"),
                    (~_is_unambiguous()).alias("ambiguous")))


def ambiguous_event_ids(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Event ids (as ``root_id``) seen with more than one page view id."""
    return (event_verdicts(events, web_page_column)
            .where("ambiguous")
            .select(F.col("event_id").alias("root_id")))


def page_context(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Map each unambiguous event id to its page view id: (root_id, page_view_id).

    Rows with a NULL event id are ignored; ``root_id`` is unique; the page view
    id may be NULL (an event that never carried a web-page context).
    """
    return (event_verdicts(events, web_page_column)
            .where(~F.col("ambiguous"))
            .select(F.col("event_id").alias("root_id"), "page_view_id"))


def attach_page_view(events: DataFrame, context: DataFrame) -> DataFrame:
    """Inner join of events to a page context on ``event_id = root_id``.

    Many-to-one: ambiguous events go, repeated rows stay.  The context's page
    view id replaces any ``page_view_id`` column of ``events``.
    """
    ev = events.drop("page_view_id") if "page_view_id" in events.columns else events
    ctx = context.select(F.col("root_id").alias("event_id"), "page_view_id")
    return ev.join(ctx, "event_id", "inner")


def exclude_ambiguous(pairs: DataFrame, ambiguous_ids: DataFrame) -> DataFrame:
    """Drop pairs with a NULL event id or an event id listed in ``ambiguous_ids``."""
    ids = ambiguous_ids.select(F.col("root_id").alias("event_id"))
    return pairs.where(F.col("event_id").isNotNull()).join(ids, "event_id", "left_anti")


def kept_event_rows(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Event rows whose event id is not NULL and not ambiguous, with ``page_view_id``.

    A single window over ``event_id`` on the rows themselves: one shuffle and
    no join.  Use it on narrow projections; the page view and engagement
    operators use pre-aggregated variants that also collapse hot groups of
    copies before they shuffle.
    """
    ev = with_page_view_id(events, web_page_column).where(F.col("event_id").isNotNull())
    w = Window.partitionBy("event_id")
    pv = F.col("page_view_id")
    return (ev.withColumn("_pv_lo", F.min(pv).over(w))
            .withColumn("_pv_hi", F.max(pv).over(w))
            .withColumn("_pv_null", F.max(pv.isNull()).over(w))
            .where(_is_unambiguous())
            .drop("_pv_lo", "_pv_hi", "_pv_null"))


# Reference SQL (DuckDB) for the tests: the same results stated directly over
# the atomic_events table.  EVENTS_WITH_PAGE_VIEW_CTE and KEPT_EVENTS_CTE are
# shared by the other modules' reference SQL.
EVENTS_WITH_PAGE_VIEW_CTE = """
ev AS (SELECT *, contexts_com_example_web_page_1[1].id AS pvid FROM atomic_events)"""

KEPT_EVENTS_CTE = EVENTS_WITH_PAGE_VIEW_CTE + """,
unambiguous AS (
  SELECT event_id FROM ev WHERE event_id IS NOT NULL GROUP BY event_id
  HAVING count(DISTINCT pvid) + max(CASE WHEN pvid IS NULL THEN 1 ELSE 0 END) = 1),
kept AS (SELECT ev.* FROM ev JOIN unambiguous USING (event_id))"""

PAGE_CONTEXT_SQL = "WITH" + KEPT_EVENTS_CTE + """
SELECT event_id AS root_id, any_value(pvid) AS page_view_id FROM kept GROUP BY event_id"""

AMBIGUOUS_EVENT_IDS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT event_id AS root_id FROM ev WHERE event_id IS NOT NULL GROUP BY event_id
HAVING count(DISTINCT pvid) + max(CASE WHEN pvid IS NULL THEN 1 ELSE 0 END) > 1"""

SINGLETON_PAGE_CONTEXT_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT event_id, pvid AS page_view_id FROM ev GROUP BY event_id, pvid HAVING count(*) = 1"""

EVENT_PAGE_COUNTS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT event_id, pvid AS page_view_id, count(*) AS count FROM ev GROUP BY event_id, pvid"""

EVENT_PAGE_IDS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT event_id, pvid AS page_view_id FROM ev"""
