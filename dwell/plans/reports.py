"""Business reports over the model tables.

Each report takes atomic events, builds the page views table (PV) and the
engagement table (PE) from them, and joins a PV row to the PE row with the
same page view id (NULL matching NULL).  Both tables have one row per page
view, so the join never multiplies rows; Catalyst prunes the wide PV layout
down to the few columns a report reads before anything is shuffled.

Ranked reports (first page view per visitor or session, top pages per host)
use ``row_number() == 1`` / ``<= k`` windows, which Spark plans with a
map-side ``WindowGroupLimit``: a visitor with a huge number of page views
ships at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import utc_date, utc_hour
from dwell.operators.context import EVENTS_WITH_PAGE_VIEW_CTE, PAGE_VIEW_KEY
from dwell.operators.dimensions import PAGE_VIEWS_SQL, page_views, page_views_with_user_agent
from dwell.operators.engagement import (MEASURES, PAGE_ENGAGEMENT_DIRECT_SQL, PAGE_ENGAGEMENT_SQL,
                                        join_measures, page_engagement, page_engagement_direct)


def page_views_with_engagement(events: DataFrame) -> DataFrame:
    """Final page view table: key dimensions of each page view and its engagement measures."""
    dims = ["page_view_id", "domain_userid", "domain_sessionidx", "page_urlhost", "page_urlpath",
            "page_title", "refr_medium", "mkt_campaign", "geo_country", "br_family", "dvce_type",
            "dvce_created_tstamp"]
    views = page_views(events, keyed=True).select(*dims, *PAGE_VIEW_KEY)
    return join_measures(views, page_engagement(events, keyed=True)).select(*dims, *MEASURES)


def _pv_pe(events: DataFrame, *cols: str) -> DataFrame:
    views = page_views(events, keyed=True).select("page_view_id", *PAGE_VIEW_KEY, *cols)
    return join_measures(views, page_engagement(events, keyed=True))


def _engaged() -> Column:
    return F.sum("time_engaged_in_s").cast("bigint").alias("engaged_seconds")


def _visitors() -> Column:
    return F.count_distinct("domain_userid").alias("visitors")


def _page_views() -> Column:
    return F.count(F.lit(1)).alias("page_views")


def visitor_engagement(events: DataFrame) -> DataFrame:
    """Per visitor: page views, distinct sessions, first view time, total engaged seconds."""
    t = _pv_pe(events, "domain_userid", "domain_sessionidx", "dvce_created_tstamp")
    return t.groupBy("domain_userid").agg(
        _page_views(),
        F.count_distinct("domain_sessionidx").alias("sessions"),
        F.min("dvce_created_tstamp").alias("first_view_tstamp"),
        _engaged())


def session_summary(events: DataFrame) -> DataFrame:
    """Per (visitor, session index): page views, time span and total engaged seconds."""
    t = _pv_pe(events, "domain_userid", "domain_sessionidx")
    return t.groupBy("domain_userid", "domain_sessionidx").agg(
        _page_views(),
        F.min("min_tstamp").alias("session_start"),
        F.max("max_tstamp").alias("session_end"),
        _engaged())


def single_view_sessions(events: DataFrame) -> DataFrame:
    """Sessions (visitor and index both known) with exactly one page view, and its engagement."""
    t = (_pv_pe(events, "domain_userid", "domain_sessionidx", "page_urlpath")
         .where(F.col("domain_userid").isNotNull() & F.col("domain_sessionidx").isNotNull()))
    one = F.struct("page_view_id", "page_urlpath", "time_engaged_in_s")
    return (t.groupBy("domain_userid", "domain_sessionidx")
            .agg(F.count(F.lit(1)).alias("_n"), F.max(one).alias("_pv"))
            .where(F.col("_n") == 1)
            .select("domain_userid", "domain_sessionidx", "_pv.page_view_id", "_pv.page_urlpath",
                    "_pv.time_engaged_in_s"))


def daily_page_views(events: DataFrame) -> DataFrame:
    """Per (UTC day of first event, host): page views, visitors and engaged seconds."""
    t = _pv_pe(events, "domain_userid", "page_urlhost")
    return (t.withColumn("day", utc_date("min_tstamp"))
            .groupBy("day", "page_urlhost").agg(_page_views(), _visitors(), _engaged()))


def top_pages_by_engaged_time(events: DataFrame, k: int = 10) -> DataFrame:
    """For each host, the ``k`` pages (paths) with the most total engaged seconds."""
    t = _pv_pe(events, "page_urlhost", "page_urlpath")
    per_page = t.groupBy("page_urlhost", "page_urlpath").agg(_engaged(), _page_views())
    w = Window.partitionBy("page_urlhost").orderBy(F.col("engaged_seconds").desc(),
                                                   F.col("page_urlpath").asc_nulls_last())
    return (per_page.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("page_urlhost", "rank", "page_urlpath", "engaged_seconds", "page_views"))


def referrer_engagement(events: DataFrame) -> DataFrame:
    """Page views and engagement by referrer medium and source (text compared exactly)."""
    t = _pv_pe(events, "refr_medium", "refr_source")
    return (t.groupBy("refr_medium", "refr_source").agg(_page_views(), _engaged())
            .withColumn("avg_engaged_seconds",
                        F.col("engaged_seconds").cast("double") / F.col("page_views")))


def campaign_engagement(events: DataFrame) -> DataFrame:
    """Page views, visitors and engagement per campaign (source, medium, name)."""
    t = (_pv_pe(events, "domain_userid", "mkt_source", "mkt_medium", "mkt_campaign")
         .where(F.col("mkt_source").isNotNull() | F.col("mkt_medium").isNotNull()
                | F.col("mkt_campaign").isNotNull()))
    return t.groupBy("mkt_source", "mkt_medium", "mkt_campaign").agg(
        _page_views(), _visitors(), _engaged())


def country_engagement(events: DataFrame) -> DataFrame:
    """Page views, visitors and engagement per country."""
    t = _pv_pe(events, "domain_userid", "geo_country")
    return (t.groupBy("geo_country").agg(_page_views(), _visitors(), _engaged())
            .withColumn("avg_engaged_seconds",
                        F.col("engaged_seconds").cast("double") / F.col("page_views")))


def browser_device_engagement(events: DataFrame) -> DataFrame:
    """Page views and engagement by parsed browser, OS and device family.

    Uses the page views with parsed user agent and the direct engagement (both
    without ambiguity check), so every page view row finds its measures.
    """
    ua = page_views_with_user_agent(events, keyed=True).select(
        "page_view_id", *PAGE_VIEW_KEY, "useragent_family", "os_family", "device_family")
    t = join_measures(ua, page_engagement_direct(events, keyed=True))
    return t.groupBy("useragent_family", "os_family", "device_family").agg(
        _page_views(), _engaged())


def engaged_time_bucket(seconds: Column) -> Column:
    """The engaged-time range of a page view (seconds are multiples of 10, at least -10)."""
    return (F.when(seconds < 0, "none").when(seconds == 0, "0")
            .when(seconds <= 30, "10-30").when(seconds <= 60, "40-60")
            .when(seconds <= 300, "70-300").when(seconds <= 1800, "310-1800")
            .otherwise("1810+"))


def engaged_time_histogram(events: DataFrame) -> DataFrame:
    """Page views and engaged seconds per engaged-time range."""
    pe = page_engagement(events)
    return (pe.withColumn("bucket", engaged_time_bucket(F.col("time_engaged_in_s")))
            .groupBy("bucket").agg(_page_views(), _engaged()))


def hourly_engagement(events: DataFrame) -> DataFrame:
    """Page views and engaged seconds by UTC hour of day of the first event."""
    pe = page_engagement(events)
    return (pe.withColumn("hour", utc_hour("min_tstamp"))
            .groupBy("hour").agg(_page_views(), _engaged()))


def _first_page_view(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("dvce_created_tstamp").asc_nulls_first(),
                                          F.col("page_view_id").asc_nulls_last())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


FIRST_TOUCH = ["page_view_id", "dvce_created_tstamp", "page_urlhost", "page_urlpath",
               "refr_medium", "refr_source", "mkt_source", "mkt_medium", "mkt_campaign"]


def visitor_first_touch(events: DataFrame) -> DataFrame:
    """Per known visitor: landing page, referrer and campaign of the first page view."""
    pv = (page_views(events).select("domain_userid", *FIRST_TOUCH)
          .where(F.col("domain_userid").isNotNull()))
    return _first_page_view(pv, ["domain_userid"]).select("domain_userid", *FIRST_TOUCH)


def landing_pages(events: DataFrame) -> DataFrame:
    """Sessions counted by the page (host, path) they started on, with its engaged seconds."""
    t = (_pv_pe(events, "domain_userid", "domain_sessionidx", "dvce_created_tstamp",
                "page_urlhost", "page_urlpath")
         .where(F.col("domain_userid").isNotNull() & F.col("domain_sessionidx").isNotNull()))
    first = _first_page_view(t, ["domain_userid", "domain_sessionidx"])
    return first.groupBy("page_urlhost", "page_urlpath").agg(
        F.count(F.lit(1)).alias("sessions"), _engaged())


def engagement_preview(events: DataFrame, n: int = 3) -> DataFrame:
    """A few rows of the engagement table for a quick look."""
    return page_engagement(events).limit(n)


def engaged_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: page views and estimated p50, p90, p99 of engaged seconds.

    ``percentile_approx`` (a Greenwald-Khanna sketch that merges map-side)
    returns values that occur in the group, with a rank error of at most
    ``page_views / accuracy``.
    """
    t = _pv_pe(events, "page_urlhost")
    q = F.percentile_approx("time_engaged_in_s", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("page_urlhost")
            .agg(_page_views(), q.alias("_q"))
            .select("page_urlhost", "page_views",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


# Reference SQL (DuckDB) for the tests.  PV_PE_CTE joins the page views and
# engagement tables as their own reference SQL defines them.
def _utc_date_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER))"


PV_PE_CTE = f"""
pv AS ({PAGE_VIEWS_SQL}),
pe AS ({PAGE_ENGAGEMENT_SQL}),
t AS (SELECT pv.*, pe.min_tstamp, pe.max_tstamp, pe.pv_count, pe.pp_count, pe.time_engaged_in_s
      FROM pv LEFT JOIN pe ON pv.page_view_id IS NOT DISTINCT FROM pe.page_view_id)"""

VISITOR_ENGAGEMENT_SQL = "WITH" + PV_PE_CTE + """
SELECT domain_userid, count(*) AS page_views, count(DISTINCT domain_sessionidx) AS sessions,
  min(dvce_created_tstamp) AS first_view_tstamp,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM t GROUP BY domain_userid"""

SESSION_SUMMARY_SQL = "WITH" + PV_PE_CTE + """
SELECT domain_userid, domain_sessionidx, count(*) AS page_views, min(min_tstamp) AS session_start,
  max(max_tstamp) AS session_end, CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM t GROUP BY domain_userid, domain_sessionidx"""

SINGLE_VIEW_SESSIONS_SQL = "WITH" + PV_PE_CTE + """
SELECT domain_userid, domain_sessionidx, any_value(page_view_id) AS page_view_id,
  any_value(page_urlpath) AS page_urlpath, any_value(time_engaged_in_s) AS time_engaged_in_s
FROM t WHERE domain_userid IS NOT NULL AND domain_sessionidx IS NOT NULL
GROUP BY domain_userid, domain_sessionidx HAVING count(*) = 1"""

DAILY_PAGE_VIEWS_SQL = "WITH" + PV_PE_CTE + f"""
SELECT {_utc_date_sql('min_tstamp')} AS day, page_urlhost, count(*) AS page_views,
  count(DISTINCT domain_userid) AS visitors, CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM t GROUP BY 1, 2"""

TOP_PAGES_BY_ENGAGED_TIME_SQL = "WITH" + PV_PE_CTE + """,
g AS (SELECT page_urlhost, page_urlpath, CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds,
        count(*) AS page_views FROM t GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY page_urlhost
        ORDER BY engaged_seconds DESC, page_urlpath ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT page_urlhost, rank, page_urlpath, engaged_seconds, page_views FROM r WHERE rank <= 10"""

REFERRER_ENGAGEMENT_SQL = "WITH" + PV_PE_CTE + """
SELECT refr_medium, refr_source, count(*) AS page_views,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds,
  CAST(sum(time_engaged_in_s) AS DOUBLE) / count(*) AS avg_engaged_seconds
FROM t GROUP BY 1, 2"""

CAMPAIGN_ENGAGEMENT_SQL = "WITH" + PV_PE_CTE + """
SELECT mkt_source, mkt_medium, mkt_campaign, count(*) AS page_views,
  count(DISTINCT domain_userid) AS visitors, CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM t WHERE mkt_source IS NOT NULL OR mkt_medium IS NOT NULL OR mkt_campaign IS NOT NULL
GROUP BY 1, 2, 3"""

COUNTRY_ENGAGEMENT_SQL = "WITH" + PV_PE_CTE + """
SELECT geo_country, count(*) AS page_views, count(DISTINCT domain_userid) AS visitors,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds,
  CAST(sum(time_engaged_in_s) AS DOUBLE) / count(*) AS avg_engaged_seconds
FROM t GROUP BY 1"""

BROWSER_DEVICE_ENGAGEMENT_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """,
ua AS (SELECT pvid, ua[1].useragentFamily AS useragent_family, ua[1].osFamily AS os_family,
         ua[1].deviceFamily AS device_family
       FROM (SELECT *, contexts_com_example_ua_parser_context_1 AS ua, row_number() OVER (
               PARTITION BY pvid ORDER BY dvce_created_tstamp ASC NULLS FIRST, event_id ASC) AS rn
             FROM ev WHERE platform = 'web' AND event_name = 'page_view') WHERE rn = 1),
pd AS (""" + PAGE_ENGAGEMENT_DIRECT_SQL + """)
SELECT useragent_family, os_family, device_family, count(*) AS page_views,
  CAST(sum(pd.time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM ua LEFT JOIN pd ON ua.pvid IS NOT DISTINCT FROM pd.page_view_id GROUP BY 1, 2, 3"""

ENGAGED_TIME_HISTOGRAM_SQL = "WITH pe AS (" + PAGE_ENGAGEMENT_SQL + """)
SELECT CASE WHEN time_engaged_in_s < 0 THEN 'none' WHEN time_engaged_in_s = 0 THEN '0'
            WHEN time_engaged_in_s <= 30 THEN '10-30' WHEN time_engaged_in_s <= 60 THEN '40-60'
            WHEN time_engaged_in_s <= 300 THEN '70-300' WHEN time_engaged_in_s <= 1800 THEN '310-1800'
            ELSE '1810+' END AS bucket,
  count(*) AS page_views, CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM pe GROUP BY 1"""

HOURLY_ENGAGEMENT_SQL = "WITH pe AS (" + PAGE_ENGAGEMENT_SQL + """)
SELECT CAST((epoch_us(min_tstamp) // 3600000000) % 24 AS INTEGER) AS hour, count(*) AS page_views,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM pe GROUP BY 1"""

VISITOR_FIRST_TOUCH_SQL = "WITH" + PV_PE_CTE + """
SELECT domain_userid, page_view_id, dvce_created_tstamp, page_urlhost, page_urlpath, refr_medium,
  refr_source, mkt_source, mkt_medium, mkt_campaign
FROM (SELECT *, row_number() OVER (PARTITION BY domain_userid
        ORDER BY dvce_created_tstamp ASC NULLS FIRST, page_view_id ASC NULLS LAST) AS rn
      FROM t WHERE domain_userid IS NOT NULL) WHERE rn = 1"""

LANDING_PAGES_SQL = "WITH" + PV_PE_CTE + """
SELECT page_urlhost, page_urlpath, count(*) AS sessions,
  CAST(sum(time_engaged_in_s) AS BIGINT) AS engaged_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY domain_userid, domain_sessionidx
        ORDER BY dvce_created_tstamp ASC NULLS FIRST, page_view_id ASC NULLS LAST) AS rn
      FROM t WHERE domain_userid IS NOT NULL AND domain_sessionidx IS NOT NULL)
WHERE rn = 1 GROUP BY 1, 2"""

PAGE_VIEWS_WITH_ENGAGEMENT_SQL = "WITH" + PV_PE_CTE + """
SELECT page_view_id, domain_userid, domain_sessionidx, page_urlhost, page_urlpath, page_title,
  refr_medium, mkt_campaign, geo_country, br_family, dvce_type, dvce_created_tstamp,
  min_tstamp, max_tstamp, pv_count, pp_count, time_engaged_in_s
FROM t"""
