"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the event tables as Parquet (``atomic_events.parquet``,
``enriched_lines.parquet``, ``event_json.parquet``).  Jobs that write tables
put them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import approx, context, engagement, dimensions as pv, activity as vis
from dwell.plans import concurrency, jobs, journeys, model, quality, reports, upsert
from dwell.sources import entities, json_fields
from dwell.sources import json_events as json_source
from dwell.sources import lines as line_source
from dwell.sources.tables import TABLE_FILES, read_atomic_events, read_table, work_dir
from dwell.streaming import tables as st
from dwell.streaming.web_model import read_web_model, start_web_model


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_atomic_events(spark, data_dir)


# -- model operators ---------------------------------------------------------

def page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unambiguous event id with its page view id."""
    return context.page_context(_events(spark, data_dir))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page view: dimensions of its earliest kept web page view event."""
    return pv.page_views(_events(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page view: time bounds, view and ping counts, heartbeat engaged seconds."""
    return engagement.page_engagement(_events(spark, data_dir))


def singleton_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event id, page view id) pairs that occur in exactly one row."""
    return context.singleton_page_context(_events(spark, data_dir))


def page_engagement_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement keyed on each event's own context, no ambiguity check."""
    return engagement.page_engagement_direct(_events(spark, data_dir))


def page_views_with_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest web page view per page view with parsed user-agent fields."""
    return pv.page_views_with_user_agent(_events(spark, data_dir))


def visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor, the highest session index."""
    return vis.visitors(_events(spark, data_dir))


def visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor, the highest session index and the number of event rows."""
    return vis.visitor_activity(_events(spark, data_dir))


def ambiguous_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids seen with more than one page view id."""
    return context.ambiguous_event_ids(_events(spark, data_dir))


def event_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (event id, page view id) pair."""
    return context.event_page_counts(_events(spark, data_dir))


def event_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event row's page view id."""
    return context.event_page_ids(_events(spark, data_dir))


def user_agent_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event row's first parsed user-agent context as eleven columns."""
    return pv.user_agent_columns(_events(spark, data_dir))


def rank_page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept web page view events numbered per page view by device time."""
    return pv.rank_page_view_events(_events(spark, data_dir))


def ping_only_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement rows of page views that have pings but no page_view event."""
    return engagement.page_engagement(_events(spark, data_dir)).where(F.col("pv_count") == 0)


# -- reports -----------------------------------------------------------------

def visitor_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: page views, sessions, first view time, engaged seconds."""
    return reports.visitor_engagement(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor session: page views, time span, engaged seconds."""
    return reports.session_summary(_events(spark, data_dir))


def single_view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with exactly one page view, with its engaged seconds."""
    return reports.single_view_sessions(_events(spark, data_dir))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and host: page views, visitors, engaged seconds."""
    return reports.daily_page_views(_events(spark, data_dir))


def top_pages_by_engaged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the ten paths with the most engaged seconds."""
    return reports.top_pages_by_engaged_time(_events(spark, data_dir))


def referrer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and engagement by referrer medium and source."""
    return reports.referrer_engagement(_events(spark, data_dir))


def campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and engagement per marketing campaign."""
    return reports.campaign_engagement(_events(spark, data_dir))


def country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors and engagement per country."""
    return reports.country_engagement(_events(spark, data_dir))


def browser_device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and engagement by parsed browser, OS and device family."""
    return reports.browser_device_engagement(_events(spark, data_dir))


def engaged_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and engaged seconds per engaged-time range."""
    return reports.engaged_time_histogram(_events(spark, data_dir))


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and engaged seconds by UTC hour of the first event."""
    return reports.hourly_engagement(_events(spark, data_dir))


def visitor_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor, landing page, referrer and campaign of the first page view."""
    return reports.visitor_first_touch(_events(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions counted by the page they started on."""
    return reports.landing_pages(_events(spark, data_dir))


def engaged_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, estimated p50/p90/p99 of engaged seconds."""
    return reports.engaged_time_quantiles(_events(spark, data_dir))


def engagement_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows of the engagement table for a quick look."""
    return reports.engagement_preview(_events(spark, data_dir))


def page_views_with_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the joined page view table and returns it read back."""
    path = work_dir(spark, "page_views_with_engagement")
    df = reports.page_views_with_engagement(_events(spark, data_dir))
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- journeys ----------------------------------------------------------------

def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions that end after 30 minutes without events."""
    return journeys.inactivity_sessions(_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page straight to another within a session."""
    return journeys.page_transitions(_events(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by first day and days until they were active again."""
    return journeys.visitor_retention(_events(spark, data_dir))


def transaction_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign that last brought each transaction's visitor to the site."""
    return journeys.transaction_last_touch(_events(spark, data_dir))


def peak_open_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and host, the most page views open at the same moment, and when."""
    return concurrency.peak_open_page_views(_events(spark, data_dir))


# -- data quality ------------------------------------------------------------

def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once: rows, distinct rows, page view ids."""
    return quality.redelivered_events(_events(spark, data_dir))


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events carrying more than one page view id, with the sorted ids."""
    return quality.conflicting_events(_events(spark, data_dir))


def missing_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events lacking a page view id, by app, platform, event and cause."""
    return quality.missing_page_context(_events(spark, data_dir))


def event_mix_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event volume by app, platform and event name, as arrived."""
    return quality.event_mix_by_app_day(_events(spark, data_dir))


def arrival_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, rows that arrived on a later day, largest lag."""
    return quality.arrival_lag_by_day(_events(spark, data_dir))


def top_page_views_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty page views with the most event rows."""
    return quality.top_page_views_by_events(_events(spark, data_dir))


# -- approximate -------------------------------------------------------------

def approx_engaged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement with the distinct heartbeat-bucket count estimated."""
    return approx.approx_engaged_time(_events(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per UTC day and host."""
    return approx.approx_daily_visitors(_events(spark, data_dir))


def approx_page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct page views per UTC arrival day and host."""
    return approx.approx_page_view_count(_events(spark, data_dir))


# -- whole jobs --------------------------------------------------------------

def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid enriched lines decoded to atomic events, with their file name and line number."""
    return line_source.decode_lines(read_table(spark, data_dir, "enriched_lines"),
                                    keep_position=True)


def load_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed JSON documents decoded to atomic events, with their file name."""
    return json_source.decode_json_events(read_table(spark, data_dir, "event_json"),
                                          keep=("file_name",))


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched line that cannot be decoded, with the reason."""
    return line_source.validate_lines(read_table(spark, data_dir, "enriched_lines"))


def engagement_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines to the engagement table, quarantining invalid lines."""
    return jobs.engagement_from_lines(spark, read_table(spark, data_dir, "enriched_lines"),
                                      work_dir(spark, "engagement_from_lines"))


def page_views_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines to the page views table, quarantining invalid lines."""
    return jobs.page_views_from_lines(spark, read_table(spark, data_dir, "enriched_lines"),
                                      work_dir(spark, "page_views_from_lines"))


def engagement_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON event documents to the engagement table, quarantining bad ones."""
    return jobs.engagement_from_json(spark, read_table(spark, data_dir, "event_json"),
                                     work_dir(spark, "engagement_from_json"))


def contexts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every context entity of the enriched lines, written to one table per entity type."""
    return entities.contexts_from_lines(spark, read_table(spark, data_dir, "enriched_lines"),
                                        work_dir(spark, "contexts_from_lines"))


def json_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON events loaded with every field they hold; the fields and kinds of value found."""
    return json_fields.load_json_fields(spark, read_table(spark, data_dir, "event_json"),
                                        work_dir(spark, "json_event_fields"))


def web_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job: writes page context, page views and engagement; returns engagement."""
    tables = model.run_model(spark, _events(spark, data_dir), work_dir(spark, "web_model"))
    return tables.engagement


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers events and model tables as SQL views; row counts read through SQL."""
    events = _events(spark, data_dir)
    model.register_views(spark, events, model.build_model(events))
    return model.view_row_counts(spark)


def engagement_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement kept current day by day of arrival (resumable upsert)."""
    return upsert.upsert_daily(spark, _events(spark, data_dir),
                               work_dir(spark, "engagement_daily"), "engagement")


def page_views_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views kept current day by day of arrival (resumable upsert)."""
    return upsert.upsert_daily(spark, _events(spark, data_dir),
                               work_dir(spark, "page_views_daily"), "page_views")


def engagement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each arrival day adds to, changes in and removes from the engagement table."""
    return upsert.daily_changes(spark, _events(spark, data_dir), work_dir(spark, "engagement_changes"))


# -- streaming ---------------------------------------------------------------

def _stream_table(spark: SparkSession, data_dir: str, name: str, start, read) -> DataFrame:
    root = work_dir(spark, name)
    stream = st.read_event_stream(spark, data_dir, TABLE_FILES["atomic_events"])
    st.run_to_end(start(stream, f"{root}/table", f"{root}/checkpoint", compact_every=10))
    return read(spark, f"{root}/table")


def streaming_page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct engagement maintained by a stream over the events."""
    return _stream_table(spark, data_dir, "stream_engagement", st.start_page_engagement,
                         st.read_page_engagement)


def streaming_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event to page view map maintained by a stream, retracting ambiguous ids."""
    return _stream_table(spark, data_dir, "stream_page_context", st.start_page_context,
                         st.read_page_context)


def streaming_visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor activity maintained by a stream over the events."""
    return _stream_table(spark, data_dir, "stream_visitors", st.start_visitor_activity,
                         st.read_visitor_activity)


def streaming_web_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement table of a model kept over a stream of the events, with ambiguous events taken back."""
    root = work_dir(spark, "stream_model")
    stream = st.read_event_stream(spark, data_dir, TABLE_FILES["atomic_events"])
    st.run_to_end(start_web_model(stream, f"{root}/model", f"{root}/checkpoint"))
    return read_web_model(spark, f"{root}/model")


def streaming_windowed_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per host per 10-minute event-time window, without rows that arrive behind the watermark."""
    root = work_dir(spark, "stream_windows")
    st.run_by_day(spark, _events(spark, data_dir), f"{root}/arrivals", lambda stream: st.start_windowed_page_views(
        stream, f"{root}/table", f"{root}/checkpoint", compact_every=10))
    return st.read_windowed_page_views(spark, f"{root}/table")
