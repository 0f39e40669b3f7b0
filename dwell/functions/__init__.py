"""Column helpers: context access, event flags, epoch seconds, heartbeat buckets and the
engagement aggregates."""

from dwell.functions.aggregates import engaged_time, page_event_counts, page_time_bounds
from dwell.functions.columns import (
    HEARTBEAT_SECONDS,
    epoch_seconds,
    event_flag,
    first_context,
    heartbeat_bucket,
    one_json_value,
    page_view_id,
    user_agent_fields,
    utc_date,
    utc_hour,
)

__all__ = [
    "HEARTBEAT_SECONDS",
    "engaged_time",
    "page_event_counts",
    "page_time_bounds",
    "epoch_seconds",
    "event_flag",
    "first_context",
    "heartbeat_bucket",
    "one_json_value",
    "page_view_id",
    "user_agent_fields",
    "utc_date",
    "utc_hour",
]
