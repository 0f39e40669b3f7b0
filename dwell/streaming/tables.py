"""Continuously maintained model tables over a stream of atomic events.

Each table is a Structured Streaming stateful aggregation in ``update`` mode.
Spark keeps the running aggregates in its fault-tolerant state store; every
micro-batch emits the keys it changed, and a ``foreachBatch`` sink writes them
to ``<table>/changes/batch_id=<n>``, overwriting that folder, so a batch
replayed after a failure replaces its own output instead of adding to it.
Restarting from the checkpoint therefore neither loses nor double counts
rows.  Reading a table takes, per key, the row of the latest batch; every
``compact_every`` micro-batches the sink folds the changes into a base
snapshot, and readers scan only the newest base and the changes after it.

Engagement needs a distinct count of heartbeat buckets per page view, which
does not add up across micro-batches, so its state is kept per (page view,
bucket): this also spreads a page view with a huge number of rows over many
state partitions.  Reading rolls the buckets up per page view.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwell.functions import HEARTBEAT_SECONDS, event_flag, heartbeat_bucket, utc_date
from dwell.operators.context import page_view_id_of
from dwell.operators.engagement import ENGAGEMENT_EVENTS
from dwell.schema import ENGAGEMENT_COLUMNS, atomic_schema


def read_event_stream(spark: SparkSession, folder: str, table: str | None = None,
                      max_files_per_trigger: int | None = None, vendor: str = "com.example") -> DataFrame:
    """A stream of atomic events from Parquet files arriving in ``folder``.

    ``table`` names one table in a folder of several, be it a single file or a
    folder of part files.  ``vendor`` is the one of the events' context columns.
    """
    reader = spark.readStream.schema(atomic_schema(vendor))
    if table:
        folder = f"{folder.rstrip('/')}/{{{table}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _changes_sink(table_path: str, keys: list[str] | None = None,
                  compact_every: int = 0) -> Callable[[DataFrame, int], None]:
    changes = f"{table_path.rstrip('/')}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_path, keys, upto=batch_id)

    return write


def start_update_stream(aggregated: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True, name: str | None = None,
                        keys: list[str] | None = None, compact_every: int = 0) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changes table.

    With ``keys`` and ``compact_every`` the sink folds the changes into a base
    snapshot every ``compact_every`` micro-batches, so readers never scan more
    than one base and the changes written since.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_changes_sink(table_path, keys, compact_every)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_bases(spark: SparkSession, table_path: str) -> list[int]:
    """The batch ids of the base snapshots of a table."""
    try:
        bases = spark.read.parquet(f"{table_path.rstrip('/')}/base").select("upto").distinct().collect()
    except Exception as err:  # no base written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return [row["upto"] for row in bases]


def _newest_base(spark: SparkSession, root: str, at_most: int | None) -> int | None:
    """The newest base snapshot's batch id (not above ``at_most``), or None if there is none."""
    return max((base for base in stored_bases(spark, root) if at_most is None or base <= at_most), default=None)


def latest_rows(spark: SparkSession, table_path: str, keys: list[str],
                upto: int | None = None, renew: bool = False) -> DataFrame:
    """Per key, the row written by the latest micro-batch (up to ``upto`` if given).

    With ``renew``, a base of ``upto`` itself is left aside, as changes may have been written again since.

    A top-1 window per key over the newest base snapshot, if any, and only
    the change folders written after it (partition pruning on batch_id).
    """
    root = table_path.rstrip("/")
    changes = spark.read.parquet(f"{root}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    base_id = _newest_base(spark, root, upto - 1 if renew else upto)
    if base_id is not None:
        base = (spark.read.parquet(f"{root}/base/upto={base_id}")
                .withColumn("batch_id", F.lit(base_id).cast(changes.schema["batch_id"].dataType)))
        changes = base.unionByName(changes.where(F.col("batch_id") > base_id))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch_id")


def compact(spark: SparkSession, table_path: str, keys: list[str], upto: int) -> None:
    """Fold every change up to micro-batch ``upto`` into the snapshot ``base/upto=<upto>``.

    Idempotent: a replayed compaction rewrites the same snapshot.  Change
    folders are kept; readers skip those the newest base covers.
    """
    root = table_path.rstrip("/")
    latest_rows(spark, root, keys, upto, renew=True).write.mode("overwrite").parquet(f"{root}/base/upto={upto}")


# -- engagement per page view ------------------------------------------------

def engagement_state(events: DataFrame, heartbeat: int = HEARTBEAT_SECONDS) -> DataFrame:
    """Streaming aggregation per (page view, bucket) of views and pings, no ambiguity check."""
    ts = F.col("derived_tstamp")
    return (events.where(F.col("event_name").isin(*ENGAGEMENT_EVENTS))
            .select(page_view_id_of(events).alias("page_view_id"),
                    heartbeat_bucket(ts, heartbeat).alias("bucket"),
                    event_flag("page_view").alias("_v"), event_flag("page_ping").alias("_p"), ts)
            .groupBy("page_view_id", "bucket")
            .agg(F.sum("_v").alias("pv_count"), F.sum("_p").alias("pp_count"),
                 F.min(ts).alias("min_tstamp"), F.max(ts).alias("max_tstamp")))


def start_page_engagement(events: DataFrame, table_path: str, checkpoint: str,
                          heartbeat: int = HEARTBEAT_SECONDS, available_now: bool = True,
                          compact_every: int = 0) -> StreamingQuery:
    return start_update_stream(engagement_state(events, heartbeat), table_path, checkpoint,
                               available_now, keys=["page_view_id", "bucket"],
                               compact_every=compact_every)


def read_page_engagement(spark: SparkSession, table_path: str,
                         heartbeat: int = HEARTBEAT_SECONDS) -> DataFrame:
    """The current engagement table: buckets rolled up per page view."""
    buckets = latest_rows(spark, table_path, ["page_view_id", "bucket"])
    return (buckets.groupBy("page_view_id")
            .agg(F.min("min_tstamp").alias("min_tstamp"), F.max("max_tstamp").alias("max_tstamp"),
                 F.sum("pv_count").cast("bigint").alias("pv_count"),
                 F.sum("pp_count").cast("bigint").alias("pp_count"),
                 (F.lit(heartbeat) * F.count("bucket") - F.lit(heartbeat)).cast("bigint")
                 .alias("time_engaged_in_s"))
            .select(*ENGAGEMENT_COLUMNS))


# -- event to page view map --------------------------------------------------

def page_context_state(events: DataFrame) -> DataFrame:
    """Streaming per-event verdict state: lowest and highest page view id, and a NULL flag."""
    pv = page_view_id_of(events)
    return (events.where(F.col("event_id").isNotNull())
            .select("event_id", pv.alias("page_view_id"))
            .groupBy("event_id")
            .agg(F.min("page_view_id").alias("pv_lo"), F.max("page_view_id").alias("pv_hi"),
                 F.max(F.col("page_view_id").isNull()).alias("pv_null")))


def start_page_context(events: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True, compact_every: int = 0) -> StreamingQuery:
    return start_update_stream(page_context_state(events), table_path, checkpoint, available_now,
                               keys=["event_id"], compact_every=compact_every)


def read_page_context(spark: SparkSession, table_path: str) -> DataFrame:
    """The current map (root_id, page_view_id); events that turned ambiguous are gone."""
    state = latest_rows(spark, table_path, ["event_id"])
    kept = F.when(F.col("pv_null"), F.col("pv_lo").isNull()).otherwise(
        F.col("pv_lo") == F.col("pv_hi"))
    return state.where(kept).select(F.col("event_id").alias("root_id"),
                                    F.col("pv_lo").alias("page_view_id"))


# -- visitor activity --------------------------------------------------------

def visitor_activity_state(events: DataFrame) -> DataFrame:
    return events.groupBy("domain_userid").agg(
        F.max("domain_sessionidx").alias("max_sessionidx"), F.count(F.lit(1)).alias("count"))


def start_visitor_activity(events: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True, compact_every: int = 0) -> StreamingQuery:
    return start_update_stream(visitor_activity_state(events), table_path, checkpoint,
                               available_now, keys=["domain_userid"],
                               compact_every=compact_every)


def read_visitor_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """(domain_userid, sessions, count); the NULL visitor gets NULL sessions."""
    state = latest_rows(spark, table_path, ["domain_userid"])
    return state.select("domain_userid",
                        F.when(F.col("domain_userid").isNotNull(), F.col("max_sessionidx"))
                        .alias("sessions"),
                        F.col("count").cast("bigint").alias("count"))


# -- windowed page views -----------------------------------------------------

def windowed_page_views_state(events: DataFrame, window: str = "10 minutes",
                              watermark: str = "1 hour") -> DataFrame:
    """Page view events per host per event-time window; rows later than the watermark drop."""
    views = (events.where((F.col("event_name") == "page_view")
                          & F.col("derived_tstamp").isNotNull())
             .withWatermark("derived_tstamp", watermark))
    return (views.groupBy(F.window("derived_tstamp", window).alias("window"), "page_urlhost")
            .agg(F.count(F.lit(1)).alias("page_views")))


def start_windowed_page_views(events: DataFrame, table_path: str, checkpoint: str,
                              window: str = "10 minutes", watermark: str = "1 hour",
                              available_now: bool = True, compact_every: int = 0
                              ) -> StreamingQuery:
    return start_update_stream(windowed_page_views_state(events, window, watermark), table_path,
                               checkpoint, available_now, keys=["window", "page_urlhost"],
                               compact_every=compact_every)


def read_windowed_page_views(spark: SparkSession, table_path: str) -> DataFrame:
    """(window_start, window_end, page_urlhost, page_views) as last updated."""
    state = latest_rows(spark, table_path, ["window", "page_urlhost"])
    return state.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "page_urlhost", "page_views")


def run_by_day(spark: SparkSession, events: DataFrame, arrivals: str,
               start: Callable[[DataFrame], StreamingQuery], vendor: str = "com.example") -> None:
    """Let a stream take stored events as they arrived: one micro-batch for each UTC arrival day, in order.

    Each day's rows are written to a folder of their own below ``arrivals``, and the query that
    ``start`` gives runs to the end before the next day follows, so what is late is judged as it
    would have been.  All runs share the query's checkpoint.
    """
    day = utc_date("collector_tstamp")
    for row in events.select(day.alias("day")).distinct().where("day IS NOT NULL").orderBy("day").collect():
        events.where(day == F.lit(row.day)).write.mode("overwrite").parquet(f"{arrivals}/day-{row.day}")
        run_to_end(start(read_event_stream(spark, f"{arrivals}/*", vendor=vendor)))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; raise on failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
