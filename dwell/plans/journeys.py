"""How visitors move: sessions by inactivity, page to page, back on later days, and from campaign to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import utc_date
from dwell.operators.context import PAGE_VIEW_KEY, page_view_id_of
from dwell.operators.dimensions import PAGE_VIEWS_SQL, page_views
from dwell.operators.engagement import PAGE_ENGAGEMENT_SQL, join_measures, page_engagement
from dwell.operators.ordering import with_latest, with_next

INACTIVITY_SECONDS = 30 * 60


def inactivity_sessions(events: DataFrame, seconds: int = INACTIVITY_SECONDS,
                        web_page_column: str | None = None) -> DataFrame:
    """Visitor sessions that end when no event follows for more than ``seconds``.

    Per session: domain_userid, session (1, 2, ... in order of time), session_start,
    session_end, events (rows, repeats included) and page_views (distinct ids).

    Events in one stretch of ``seconds``, aligned to the epoch, are always of one session.
    So they are summed up per stretch before anything is ordered, and even a visitor with a
    large share of all events leaves few rows for that.
    """
    gap = seconds * 1_000_000
    stretch = F.floor(F.unix_micros("derived_tstamp") / gap).alias("stretch")
    times = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")]
    fine = (events.where(F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull())
            .select("domain_userid", stretch, page_view_id_of(events, web_page_column).alias("page_view_id"), "derived_tstamp")
            .groupBy("domain_userid", "stretch", "page_view_id")
            .agg(F.min("derived_tstamp").alias("first"), F.max("derived_tstamp").alias("last"), F.count("*").alias("events")))
    stretches = fine.groupBy("domain_userid", "stretch").agg(*times)
    in_order = Window.partitionBy("domain_userid").orderBy("stretch")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = (stretches.withColumn("starts", F.coalesce((idle > gap).cast("int"), F.lit(1)))
                .withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    sessions = numbered.groupBy("domain_userid", "session").agg(*times)
    views = (fine.where("page_view_id IS NOT NULL").join(numbered.select("domain_userid", "stretch", "session"),
                                                         ["domain_userid", "stretch"])
             .select("domain_userid", "session", "page_view_id").distinct()
             .groupBy("domain_userid", "session").agg(F.count("*").alias("page_views")))
    return (sessions.join(views, ["domain_userid", "session"], "left")
            .select("domain_userid", "session", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
                    "events", F.coalesce("page_views", F.lit(0)).alias("page_views")))


def page_transitions(events: DataFrame) -> DataFrame:
    """How often a visitor went from one page straight to another within a session.

    Pages are told apart by host and path; a reload is a transition to the same page.
    Page views without an id, a visitor or a session index are left out.
    """
    views = (page_views(events).select("page_view_id", "domain_userid", "domain_sessionidx", "dvce_created_tstamp",
                                       "page_urlhost", "page_urlpath").dropna(
        subset=["page_view_id", "domain_userid", "domain_sessionidx"]))
    session = ["domain_userid", "domain_sessionidx"]
    hour = F.floor(F.unix_seconds("dvce_created_tstamp") / 3600)
    moves = (with_next(views, session, hour, ["dvce_created_tstamp", "page_view_id"], ["page_urlhost", "page_urlpath"])
             .where("next IS NOT NULL")
             .select(*session, F.col("page_urlhost").alias("from_host"), F.col("page_urlpath").alias("from_path"),
                     F.col("next.page_urlhost").alias("to_host"), F.col("next.page_urlpath").alias("to_path")))
    pages = ["from_host", "from_path", "to_host", "to_path"]
    return (moves.groupBy(*pages, *session).agg(F.count("*").alias("n"))
            .groupBy(*pages).agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions")))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many were active each number of days later.

    A visitor's active days are gathered into one set, which repeated rows leave as it is
    and which is built up before rows are shuffled; it has no more entries than there are days.
    """
    active = (events.where(F.col("domain_userid").isNotNull() & F.col("derived_tstamp").isNotNull())
              .select("domain_userid", utc_date("derived_tstamp").alias("day"))
              .groupBy("domain_userid").agg(F.collect_set("day").alias("days")))
    first = F.array_min("days").alias("first_day")
    later = F.transform("days", lambda day: F.date_diff(day, F.array_min("days")))
    counted = (active.select(first, F.explode(later).alias("days_later"))
               .groupBy("first_day", "days_later").agg(F.count("*").alias("visitors")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counted.select("first_day", "days_later", cohort.alias("cohort"), "visitors")


def transaction_last_touch(events: DataFrame) -> DataFrame:
    """For each transaction, the latest page view at or before it that a campaign brought its visitor to.

    Copies of a transaction count once, at the earliest time.  A page view is a touch if its source,
    medium or campaign is known; its time is that of its first event.
    """
    marketing = ["mkt_source", "mkt_medium", "mkt_campaign"]
    when, who = F.col("derived_tstamp"), F.col("domain_userid")
    earliest = F.min(F.struct(when.isNull(), when.alias("tstamp"), who.isNull(), who.alias("domain_userid")))
    bought = (events.where((F.col("event_name") == "transaction") & F.col("event_id").isNotNull())
              .groupBy("event_id").agg(earliest.alias("t"))
              .select("event_id", "t.domain_userid", "t.tstamp"))
    views = (page_views(events, keyed=True)
             .where(F.col("page_view_id").isNotNull() & F.coalesce(*marketing).isNotNull())
             .select("page_view_id", "domain_userid", *marketing, *PAGE_VIEW_KEY))
    touches = (join_measures(views, page_engagement(events, keyed=True))
               .groupBy("domain_userid", F.col("min_tstamp").alias("tstamp"))
               .agg(F.min(F.struct("page_view_id", F.col("min_tstamp").alias("touch_tstamp"), *marketing)).alias("mark")))
    return (with_latest(bought, touches, "domain_userid", "tstamp", utc_date("tstamp"))
            .select("event_id", "domain_userid", "tstamp", "latest.page_view_id", "latest.touch_tstamp",
                    *(f"latest.{c}" for c in marketing)))


# Reference SQL (DuckDB) for the tests.
INACTIVITY_SESSIONS_SQL = """
WITH ev AS (
  SELECT domain_userid, derived_tstamp AS t, contexts_com_example_web_page_1[1].id AS pvid
  FROM atomic_events WHERE domain_userid IS NOT NULL AND derived_tstamp IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM ev WINDOW w AS (PARTITION BY domain_userid ORDER BY t)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY domain_userid ORDER BY t RANGE UNBOUNDED PRECEDING) AS INTEGER) AS session
  FROM marked)
SELECT domain_userid, session, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
  count(DISTINCT pvid) AS page_views
FROM numbered GROUP BY domain_userid, session"""

PAGE_TRANSITIONS_SQL = "WITH pv AS (" + PAGE_VIEWS_SQL + """),
follow AS (
  SELECT domain_userid, domain_sessionidx, page_urlhost AS from_host, page_urlpath AS from_path,
    lead(page_urlhost) OVER w AS to_host, lead(page_urlpath) OVER w AS to_path, lead(page_view_id) OVER w AS next_id
  FROM pv WHERE page_view_id IS NOT NULL AND domain_userid IS NOT NULL AND domain_sessionidx IS NOT NULL
  WINDOW w AS (PARTITION BY domain_userid, domain_sessionidx ORDER BY dvce_created_tstamp ASC NULLS FIRST, page_view_id))
SELECT from_host, from_path, to_host, to_path, count(*) AS transitions,
  count(DISTINCT (domain_userid, domain_sessionidx)) AS sessions
FROM follow WHERE next_id IS NOT NULL GROUP BY ALL"""

VISITOR_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT domain_userid, CAST(derived_tstamp AS DATE) AS day
  FROM atomic_events WHERE domain_userid IS NOT NULL AND derived_tstamp IS NOT NULL),
firsts AS (SELECT domain_userid, min(day) AS first_day FROM active GROUP BY domain_userid),
sizes AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, any_value(cohort) AS cohort, count(*) AS visitors
FROM active JOIN firsts USING (domain_userid) JOIN sizes USING (first_day) GROUP BY first_day, days_later"""

TRANSACTION_LAST_TOUCH_SQL = "WITH pv AS (" + PAGE_VIEWS_SQL + "), pe AS (" + PAGE_ENGAGEMENT_SQL + """),
bought AS (
  SELECT event_id, domain_userid, derived_tstamp AS tstamp FROM atomic_events
  WHERE event_name = 'transaction' AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY derived_tstamp ASC NULLS LAST, domain_userid ASC NULLS LAST) = 1),
touches AS (
  SELECT pv.page_view_id, domain_userid, min_tstamp AS touch_tstamp, mkt_source, mkt_medium, mkt_campaign
  FROM pv JOIN pe USING (page_view_id) WHERE coalesce(mkt_source, mkt_medium, mkt_campaign) IS NOT NULL)
SELECT b.event_id, b.domain_userid, b.tstamp, t.page_view_id, touch_tstamp, mkt_source, mkt_medium, mkt_campaign
FROM bought b LEFT JOIN touches t ON t.domain_userid = b.domain_userid AND touch_tstamp <= tstamp
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY touch_tstamp DESC NULLS LAST, t.page_view_id) = 1"""
