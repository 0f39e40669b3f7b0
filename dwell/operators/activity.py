"""Per-visitor activity: highest session index and event row counts.

``sessions`` is the visitor's highest ``domain_sessionidx``, not a count of
distinct sessions.  Both tables come from one aggregation per visitor with
map-side partial aggregation, so a visitor (or the NULL visitor) holding a
large share of the rows ships one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visitors(events: DataFrame) -> DataFrame:
    """(domain_userid, sessions): highest session index per visitor, NULL visitor included."""
    return events.groupBy("domain_userid").agg(F.max("domain_sessionidx").alias("sessions"))


def attach_visitor(events: DataFrame, visitor_table: DataFrame) -> DataFrame:
    """Left join adding ``sessions`` to every event; NULL visitor ids match nothing."""
    return events.join(visitor_table, events["domain_userid"] == visitor_table["domain_userid"],
                       "left").drop(visitor_table["domain_userid"])


def visitor_activity(events: DataFrame) -> DataFrame:
    """(domain_userid, sessions, count) per visitor.

    Equal to joining every event to :func:`visitors` on the visitor id and
    counting rows per (visitor, sessions): a NULL visitor id joins nothing, so
    the NULL visitor gets NULL ``sessions``.  Computed in one aggregation
    instead of a self-join.
    """
    return (events.groupBy("domain_userid")
            .agg(F.max("domain_sessionidx").alias("_max"), F.count(F.lit(1)).alias("count"))
            .select("domain_userid",
                    F.when(F.col("domain_userid").isNotNull(), F.col("_max")).alias("sessions"),
                    "count"))


# Reference SQL (DuckDB) for the tests.
VISITORS_SQL = """
SELECT domain_userid, max(domain_sessionidx) AS sessions FROM atomic_events GROUP BY domain_userid"""

VISITOR_ACTIVITY_SQL = """
SELECT domain_userid,
       CASE WHEN domain_userid IS NOT NULL THEN max(domain_sessionidx) END AS sessions,
       count(*) AS count
FROM atomic_events
GROUP BY domain_userid"""
