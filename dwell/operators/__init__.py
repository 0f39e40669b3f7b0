"""Model operators: DataFrame in, DataFrame out, built from Spark's own operators."""

from dwell.operators.context import (
    ambiguous_event_ids,
    attach_page_view,
    distinct_event_pages,
    event_page_counts,
    event_page_ids,
    event_verdicts,
    exclude_ambiguous,
    kept_event_rows,
    page_context,
    singleton_page_context,
    with_page_view_id,
)
from dwell.operators.engagement import (
    approx_page_engagement,
    engagement_events,
    engagement_measures,
    page_engagement,
    page_engagement_direct,
)
from dwell.operators.dimensions import (
    page_views,
    page_views_with_user_agent,
    rank_page_view_events,
    user_agent_columns,
    web_page_view_events,
)
from dwell.operators.activity import attach_visitor, visitor_activity, visitors

__all__ = [
    "ambiguous_event_ids",
    "approx_page_engagement",
    "attach_page_view",
    "attach_visitor",
    "distinct_event_pages",
    "engagement_events",
    "engagement_measures",
    "event_page_counts",
    "event_page_ids",
    "event_verdicts",
    "exclude_ambiguous",
    "kept_event_rows",
    "page_context",
    "page_engagement",
    "page_engagement_direct",
    "page_views",
    "page_views_with_user_agent",
    "rank_page_view_events",
    "singleton_page_context",
    "user_agent_columns",
    "visitor_activity",
    "visitors",
    "web_page_view_events",
    "with_page_view_id",
]
