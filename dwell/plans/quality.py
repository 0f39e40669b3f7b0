"""Data-quality reports on delivered events: redeliveries, conflicts, gaps and lateness.

Events arrive more than once (exact redeliveries, copies with shifted times,
copies with a different page view id), without a web-page context, and late.
These reports count each kind of dirt so it can be watched over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions import utc_date
from dwell.operators.context import EVENTS_WITH_PAGE_VIEW_CTE, page_view_id_of
from dwell.schema import context_column


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 over every column: the same for two rows if all their values are equal, NULL equal to NULL.

    The values are written as JSON, which tells NULL from empty at every level.  Times go in as
    microseconds, and -0.0 as 0.0, which it equals.  JSON replaces bytes that are no valid text, so a
    hash of the raw values goes in too.
    """
    values = [F.xxhash64(*rows.columns)]
    for field in rows.schema:
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(field.dataType, T.FractionalType) and not isinstance(field.dataType, T.DecimalType):
            value = F.when(value == 0, 0.0).otherwise(value)
        values.append(value)
    written = F.to_json(F.struct(*(value.alias(str(i)) for i, value in enumerate(values))),
                        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.unhex(F.sha2(written, 256))


def redelivered_events(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Event ids delivered more than once: rows, distinct rows (all columns) and page view ids.

    Rows are compared by a digest, so that no wide row is shuffled.  Exact copies
    are collapsed map-side; the later steps see one row per distinct variant, then
    one per page view id (NULL is one too).
    """
    variants = (events.where(F.col("event_id").isNotNull())
                .select("event_id", page_view_id_of(events, web_page_column).alias("page_view_id"),
                        row_digest(events).alias("_digest"))
                .groupBy("event_id", "page_view_id", "_digest").agg(F.count(F.lit(1)).alias("rows")))
    pages = (variants.groupBy("event_id", "page_view_id")
             .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return (pages.groupBy("event_id")
            .agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("page_view_ids"))
            .where(F.col("rows") > 1))


def conflicting_events(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Events seen with more than one page view id: the sorted distinct ids (NULL first) and rows."""
    pairs = (events.where(F.col("event_id").isNotNull())
             .select("event_id", page_view_id_of(events, web_page_column).alias("page_view_id"))
             .groupBy("event_id", "page_view_id").agg(F.count(F.lit(1)).alias("_rows")))
    ids = F.transform(F.collect_list(F.struct("page_view_id")), lambda s: s["page_view_id"])
    return (pairs.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(ids).alias("page_view_ids"),
                 F.sum("_rows").cast("bigint").alias("rows"))
            .where(F.col("_n") > 1)
            .select("event_id", "page_view_ids", "rows"))


def missing_page_context(events: DataFrame, web_page_column: str | None = None) -> DataFrame:
    """Per (app, platform, event name): rows, and rows lacking a page view id by cause."""
    ctx = F.col(context_column(events, "web_page", 1, web_page_column))
    return events.groupBy("app_id", "platform", "event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ctx.isNull()).alias("null_array"),
        F.count_if(F.size(ctx) == 0).alias("empty_array"),
        F.count_if((F.size(ctx) > 0) & F.get(ctx, 0)["id"].isNull()).alias("null_id"))


def event_mix_by_app_day(events: DataFrame) -> DataFrame:
    """Daily event volume by app, platform and event name, by UTC day of arrival."""
    return (events.withColumn("day", utc_date("collector_tstamp"))
            .groupBy("day", "app_id", "platform", "event_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("event_ids")))


def arrival_lag_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: rows, rows that arrived on a later day, largest lag (s)."""
    lag = F.floor((F.unix_micros("collector_tstamp") - F.unix_micros("derived_tstamp"))
                  / F.lit(1_000_000)).cast("bigint")
    return (events.where(F.col("derived_tstamp").isNotNull())
            .select(utc_date("derived_tstamp").alias("day"),
                    utc_date("collector_tstamp").alias("_arrival_day"), lag.alias("_lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_arrival_day") > F.col("day")).alias("later_day_rows"),
                 F.max("_lag").alias("max_lag_s")))


def top_page_views_by_events(events: DataFrame, k: int = 20,
                             web_page_column: str | None = None) -> DataFrame:
    """The ``k`` page views (NULL excluded) with the most event rows, ranked 1..k."""
    counts = (events.select(page_view_id_of(events, web_page_column).alias("page_view_id"))
              .where(F.col("page_view_id").isNotNull())
              .groupBy("page_view_id").agg(F.count(F.lit(1)).alias("rows")))
    # orderBy + limit plans as TakeOrderedAndProject: a top-k per partition
    # and one merge of at most k rows per partition.
    top = counts.orderBy(F.col("rows").desc(), F.col("page_view_id").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("page_view_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "page_view_id", "rows")


# Reference SQL (DuckDB) for the tests.
def _utc_date_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER))"


REDELIVERED_EVENTS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """,
variants AS (SELECT DISTINCT * FROM atomic_events WHERE event_id IS NOT NULL),
per_event AS (SELECT event_id, count(*) AS rows,
                count(DISTINCT pvid) + max(CASE WHEN pvid IS NULL THEN 1 ELSE 0 END) AS page_view_ids
              FROM ev WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
SELECT p.event_id, p.rows, (SELECT count(*) FROM variants v WHERE v.event_id = p.event_id)
  AS distinct_rows, CAST(p.page_view_ids AS BIGINT) AS page_view_ids
FROM per_event p"""

CONFLICTING_EVENTS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT event_id, list_sort(list_distinct(list(coalesce(pvid, chr(1)))))
  .list_transform(lambda x: nullif(x, chr(1))) AS page_view_ids, count(*) AS rows
FROM ev WHERE event_id IS NOT NULL GROUP BY event_id
HAVING count(DISTINCT pvid) + max(CASE WHEN pvid IS NULL THEN 1 ELSE 0 END) > 1"""

MISSING_PAGE_CONTEXT_SQL = """
SELECT app_id, platform, event_name, count(*) AS rows,
  count(*) FILTER (WHERE contexts_com_example_web_page_1 IS NULL) AS null_array,
  count(*) FILTER (WHERE len(contexts_com_example_web_page_1) = 0) AS empty_array,
  count(*) FILTER (WHERE len(contexts_com_example_web_page_1) > 0
                   AND contexts_com_example_web_page_1[1].id IS NULL) AS null_id
FROM atomic_events GROUP BY 1, 2, 3"""

EVENT_MIX_BY_APP_DAY_SQL = f"""
SELECT {_utc_date_sql('collector_tstamp')} AS day, app_id, platform, event_name, count(*) AS rows,
  count(DISTINCT event_id) AS event_ids
FROM atomic_events GROUP BY 1, 2, 3, 4"""

ARRIVAL_LAG_BY_DAY_SQL = f"""
SELECT {_utc_date_sql('derived_tstamp')} AS day, count(*) AS rows,
  count(*) FILTER (WHERE {_utc_date_sql('collector_tstamp')} > {_utc_date_sql('derived_tstamp')})
    AS later_day_rows,
  max(CAST(floor((epoch_us(collector_tstamp) - epoch_us(derived_tstamp)) / 1000000) AS BIGINT))
    AS max_lag_s
FROM atomic_events WHERE derived_tstamp IS NOT NULL GROUP BY 1"""

TOP_PAGE_VIEWS_BY_EVENTS_SQL = "WITH" + EVENTS_WITH_PAGE_VIEW_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pvid ASC) AS INTEGER) AS rank,
  pvid AS page_view_id, count(*) AS rows
FROM ev WHERE pvid IS NOT NULL GROUP BY pvid ORDER BY rank LIMIT 20"""
