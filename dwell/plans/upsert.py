"""Keep the model tables current by processing arrivals, storing only what they change.

After each arrival the tables equal the model tables over every row that has
arrived.  An arrival only *touches* some page views:

* the page views of its rows, and
* the page views of earlier rows whose event id arrived again (a conflicting
  copy makes such an event ambiguous, so its old page view loses it).

Every event counts for its page view from the arrival of its first row until a row with another
page view id arrives, if one ever does.  From these spans follows what each of any number of
arrivals changes, so a backlog of days reads and shuffles the events once, not once a day.
Page views are chosen by narrow rows (device time, event id and a hash of the dimensions); the
wide rows are shuffled once, to join those that were chosen.

Storage: each arrival is a *version* of the table with one folder of the rows that it
inserts, updates and deletes; page views that stay equal are not written.  Readers take the
latest row of each key, and every so often all changes are folded into a base
(see :mod:`dwell.streaming.tables`, which stores its tables in the same way).  A version
that is computed again replaces its own folder, so nothing is counted twice.

Daily upserts number their versions by UTC arrival day, and a ``_progress`` table records
finished days with the number of rows that had arrived on each.  :func:`upsert_daily`
finishes the days in order, and resumes at the first one that is unfinished or has received more rows since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions import HEARTBEAT_SECONDS, engaged_time, utc_date
from dwell.operators.context import (PAGE_VIEW_KEY, _is_unambiguous, page_view_id_from_key, with_page_view_id,
                                     with_page_view_key)
from dwell.operators.dimensions import web_page_view_events
from dwell.operators.engagement import MEASURES, engagement_partials
from dwell.schema import ENGAGEMENT_COLUMNS, PAGE_VIEW_DIMENSIONS, atomic_schema
from dwell.sources.tables import stored
from dwell.streaming.tables import compact, latest_rows, stored_bases

EPOCH = dt.date(1970, 1, 1)
#: Versions between two bases.
COMPACT_EVERY = 30


def arrival_days(events: DataFrame) -> list[dt.date]:
    """The UTC arrival days present in ``events``, in order (one small row per day)."""
    rows = (events.select(utc_date("collector_tstamp").alias("day")).distinct()
            .where(F.col("day").isNotNull()).orderBy("day").collect())
    return [r["day"] for r in rows]


def _arrived_by(day: dt.date) -> Column:
    """Condition for rows that arrived up to a UTC day, in a form that reaches the scan."""
    return F.col("collector_tstamp") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1))


def arrival_counts(events: DataFrame) -> dict[dt.date, int]:
    """Rows per UTC arrival day, in order."""
    rows = (events.groupBy(utc_date("collector_tstamp").alias("day")).count()
            .where(F.col("day").isNotNull()).orderBy("day").collect())
    return {r["day"]: r["count"] for r in rows}


def finished_days(spark: SparkSession, table_path: str) -> list[dt.date]:
    """Days whose changes have been committed."""
    return list(finished_counts(spark, table_path))


def finished_counts(spark: SparkSession, table_path: str) -> dict[dt.date, int]:
    """Days whose changes have been committed, with the rows that had arrived on them."""
    progress = f"{table_path.rstrip('/')}/_progress"
    try:
        rows = (spark.read.parquet(progress).groupBy("day").agg(F.max_by("n_rows", "finished").alias("n_rows"))
                .orderBy("day").collect())
    except Exception as err:  # no progress table yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {r["day"]: r["n_rows"] for r in rows}


def _touched_rows(rows: DataFrame, first: int) -> DataFrame:
    """All rows (of any page view) of the events that appear in a page view touched from version ``first`` on."""
    arrivals = rows.where(F.col("version") >= first)
    touched_ids = arrivals.select("event_id").distinct()
    touched = (arrivals.select("page_view_id")
               .unionByName(rows.join(touched_ids, "event_id", "left_semi").select("page_view_id"))
               .distinct().withColumnRenamed("page_view_id", "_pv"))
    in_touched = rows.join(touched, rows["page_view_id"].eqNullSafe(F.col("_pv")), "left_semi")
    return rows.join(in_touched.select("event_id").distinct(), "event_id", "left_semi")


def _counted(rows: DataFrame) -> DataFrame:
    """The rows that ever count for their page view, with ``gone``: the version in which their event turns ambiguous.

    ``gone`` is NULL for an event that stays unambiguous.  An ambiguous event never becomes unambiguous again.
    """
    event = Window.partitionBy("event_id")
    so_far = event.orderBy("version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pv = F.col("page_view_id")
    judged = (rows.withColumn("_pv_lo", F.min(pv).over(so_far)).withColumn("_pv_hi", F.max(pv).over(so_far))
              .withColumn("_pv_null", F.max(pv.isNull()).over(so_far))
              .withColumn("gone", F.min(F.when(~_is_unambiguous(), F.col("version"))).over(event)))
    return judged.where("gone IS NULL OR gone > version").drop("_pv_lo", "_pv_hi", "_pv_null")


def _by_step(rows: DataFrame, first: int) -> DataFrame:
    """``rows`` by ``step``: the versions in which their page view gains or loses rows.

    A row stands at the step of its ``version``.  One that goes again also stands at every later step up
    to ``gone``, and ``counts`` tells whether it still counts there.  What stays is not repeated, however
    many steps follow: it carries over (see :func:`_least`).  A page view is held together here, so
    ``rows`` should be partial results that do not grow with its events.
    """
    page_view = Window.partitionBy(*PAGE_VIEW_KEY)
    steps = F.array_union(F.collect_set("version").over(page_view), F.collect_set("gone").over(page_view))
    stays = F.col("gone").isNull()
    passed = F.filter("steps", lambda s: (s >= F.col("version")) & (s <= F.col("gone")))
    return (rows.withColumn("steps", steps).where(F.array_max("steps") >= first)
            .withColumn("step", F.explode(F.when(stays, F.array("version")).otherwise(passed)))
            .withColumn("counts", stays | (F.col("step") < F.col("gone"))))


def _so_far() -> WindowSpec:
    return Window.partitionBy(*PAGE_VIEW_KEY).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _extremes(name: str, column: str, pick: Callable[[str | Column], Column]) -> list[Column]:
    """Aggregates per step: ``pick`` (min or max) of a column over the rows that stay, and over those that go later."""
    stays = F.col("gone").isNull()
    return [pick(F.when(stays, F.col(column))).alias(f"{name}_stays"),
            pick(F.when(~stays & F.col("counts"), F.col(column))).alias(f"{name}_passes")]


def _least(name: str) -> Column:
    """The least value that counts after a step, from the ``_extremes`` of every step."""
    return F.least(F.min(f"{name}_stays").over(_so_far()), F.col(f"{name}_passes"))


def _greatest(name: str) -> Column:
    return F.greatest(F.max(f"{name}_stays").over(_so_far()), F.col(f"{name}_passes"))


def _changes(states: DataFrame, first: int) -> DataFrame:
    """``change`` (insert, update or delete) from one ``state`` of a page view to the next; NULL is no page view."""
    state, before = F.col("state"), F.col("before")
    change = (F.when(before.isNull(), F.when(state.isNotNull(), "insert")).when(state.isNull(), "delete")
              .when(~before.eqNullSafe(state), "update"))
    return (states.withColumn("before", F.lag("state").over(Window.partitionBy(*PAGE_VIEW_KEY).orderBy("step")))
            .withColumn("change", change).where(F.col("change").isNotNull() & (F.col("step") >= first)))


def engagement_changes(events: DataFrame, first: int, earlier: bool = True) -> DataFrame:
    """What each version from ``first`` on changes in the engagement table."""
    rows = events.select("event_id", "page_view_id", "event_name", "derived_tstamp", "version")
    partials = engagement_partials(_touched_rows(rows, first) if earlier else rows, ["event_id", "page_view_id", "version"],
                                   HEARTBEAT_SECONDS)
    totals = [F.sum("pv_count").alias("pv_count"), F.sum("pp_count").alias("pp_count")]
    bounds = [F.min("min_tstamp").alias("min_tstamp"), F.max("max_tstamp").alias("max_tstamp")]
    # Rows add to their page view's counts in one version, and take the same away in the one they are gone in.
    came = F.struct("version", "gone", "pv_count", "pp_count", "min_tstamp", "max_tstamp")
    went = F.struct(F.col("gone").alias("version"), F.lit(None).cast("long").alias("gone"), (-F.col("pv_count")).alias("pv_count"),
                    (-F.col("pp_count")).alias("pp_count"), F.lit(None).cast("timestamp").alias("min_tstamp"),
                    F.lit(None).cast("timestamp").alias("max_tstamp"))
    by_bucket = (with_page_view_key(_counted(partials).where("_eng = 1"))
                 .select(*PAGE_VIEW_KEY, "bucket", F.explode(F.when(F.col("gone").isNull(), F.array(came))
                                                             .otherwise(F.array(came, went))).alias("turn"))
                 .select(*PAGE_VIEW_KEY, "bucket", "turn.*")
                 .groupBy(*PAGE_VIEW_KEY, "bucket", "version", "gone").agg(*totals, *bounds))
    # A bucket adds one when it gets its first row, and takes one away when it loses its last.
    n_rows = F.col("pv_count") + F.col("pp_count")
    held = F.sum(n_rows).over(Window.partitionBy(*PAGE_VIEW_KEY, "bucket").orderBy("version", "gone")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turned = F.when(F.col("bucket").isNotNull(), (held > 0).cast("long") - (held > n_rows).cast("long")).otherwise(0)
    by_version = (by_bucket.withColumn("buckets", turned).groupBy(*PAGE_VIEW_KEY, "version", "gone")
                  .agg(*totals, F.sum("buckets").alias("buckets"), *bounds))
    is_new = F.col("step") == F.col("version")
    steps = (_by_step(by_version, first).groupBy(*PAGE_VIEW_KEY, "step")
             .agg(*(F.sum(F.when(is_new, F.col(c))).alias(c) for c in ("pv_count", "pp_count", "buckets")),
                  *_extremes("min", "min_tstamp", F.min), *_extremes("max", "max_tstamp", F.max)))
    totals_so_far = {c: F.coalesce(F.sum(c).over(_so_far()), F.lit(0)) for c in ("pv_count", "pp_count", "buckets")}
    states = (steps.select(*PAGE_VIEW_KEY, "step", _least("min").alias("min_tstamp"), _greatest("max").alias("max_tstamp"),
                           *(total.alias(c) for c, total in totals_so_far.items()))
              .withColumn("time_engaged_in_s", engaged_time(F.col("buckets"), HEARTBEAT_SECONDS))
              .select(*PAGE_VIEW_KEY, "step", F.when(F.col("pv_count") + F.col("pp_count") > 0, F.struct(*MEASURES)).alias("state")))
    return _changes(states, first).select(F.col("step").alias("version"), "change", page_view_id_from_key().alias("page_view_id"),
                                          *(F.col("state")[c].alias(c) for c in MEASURES))


def context_changes(events: DataFrame, first: int, earlier: bool = True) -> DataFrame:
    """What each version from ``first`` on changes in the page context: events that come in, or turn ambiguous."""
    rows = events.select("event_id", "page_view_id", "version")
    if earlier:
        rows = rows.join(rows.where(F.col("version") >= first).select("event_id").distinct(), "event_id", "left_semi")
    spans = _counted(rows.distinct()).groupBy("event_id", "page_view_id", "gone").agg(F.min("version").alias("version"))
    came = F.struct("version", F.lit("insert").alias("change"), "page_view_id")
    went = F.struct(F.col("gone").alias("version"), F.lit("delete").alias("change"), F.lit(None).cast("string").alias("page_view_id"))
    return (spans.select("event_id", F.explode(F.array(came, went)).alias("step")).where(F.col("step.version") >= first)
            .select("step.version", "step.change", F.col("event_id").alias("root_id"), "step.page_view_id"))


def page_view_changes(events: DataFrame, first: int, earlier: bool = True) -> DataFrame:
    """What each version from ``first`` on changes in the page views table.

    Ties between rows of one event are broken by a hash of the row, so that computing a version again gives the same rows.
    """
    dims = [c for c in PAGE_VIEW_DIMENSIONS if c != "page_view_id"]
    row_hash = F.xxhash64(*dims)
    is_view = (F.col("platform") == "web") & (F.col("event_name") == "page_view")
    rows = events.select("event_id", "page_view_id", "version", F.when(is_view, F.col("dvce_created_tstamp")).alias("time"),
                         F.when(is_view, row_hash).alias("row_hash"))
    kept = _counted((_touched_rows(rows, first) if earlier else rows).distinct()).where("row_hash IS NOT NULL")
    earliest = (with_page_view_key(kept).groupBy(*PAGE_VIEW_KEY, "version", "gone")
                .agg(F.min(F.struct("time", "event_id", "row_hash")).alias("row")))
    states = (_by_step(earliest, first).groupBy(*PAGE_VIEW_KEY, "step").agg(*_extremes("row", "row", F.min))
              .select(*PAGE_VIEW_KEY, "step", _least("row").alias("state")))
    # A deleted page view has no row to find; its own id keeps such rows from meeting in one task.
    chosen = _changes(states, first).select(F.col("step").alias("version"), "change", page_view_id_from_key().alias("page_view_id"),
                                            F.coalesce("state.event_id", "_pv_key").alias("event_id"), "state.row_hash")
    views = web_page_view_events(events).select("event_id", row_hash.alias("row_hash"), *dims)
    copies = Window.partitionBy("event_id", "row_hash", "version", "page_view_id").orderBy("change")
    return (chosen.join(views, ["event_id", "row_hash"], "left").withColumn("_n", F.row_number().over(copies)).where("_n = 1")
            .select("version", "change", *PAGE_VIEW_DIMENSIONS, F.lit(1).alias("n")))


def _page_view_schema() -> T.StructType:
    types = {field.name: field.dataType for field in atomic_schema().fields}
    dims = [T.StructField(c, types.get(c, T.StringType())) for c in PAGE_VIEW_DIMENSIONS]
    return T.StructType([*dims, T.StructField("n", T.IntegerType())])


#: Per table: how arrivals change it, its key and its columns.
MODELS = {
    "engagement": (engagement_changes, "page_view_id",
                   T.StructType().add("page_view_id", "string").add("min_tstamp", "timestamp").add("max_tstamp", "timestamp")
                   .add("pv_count", "long").add("pp_count", "long").add("time_engaged_in_s", "long")),
    "page_views": (page_view_changes, "page_view_id", _page_view_schema()),
    "page_context": (context_changes, "root_id", T.StructType().add("root_id", "string").add("page_view_id", "string")),
}


def store_versions(spark: SparkSession, table_path: str, model: str, events: DataFrame, versions: list[int],
                   earlier: bool = True, compact_every: int = COMPACT_EVERY) -> Iterator[int]:
    """Write the changes that ``versions``, the latest ones, make to the table; yields each one when it is stored.

    ``events`` holds all rows up to the last version, with the ``version`` in which they arrived.
    ``earlier`` is False if no row arrived before these versions.

    Of the bases that fall due, only the last is written, besides those that are there already and would be
    outdated: a base holds the whole table, so a long backlog must not write one every few versions.
    """
    change, key, _ = MODELS[model]
    first = versions[0]
    # What came before counts as one version.
    rows = (with_page_view_id(events).where(F.col("event_id").isNotNull())
            .withColumn("version", F.greatest(F.col("version").cast("long"), F.lit(first - 1))))
    changes = change(rows, first, earlier)
    if len(versions) > 1:
        changes = stored(changes, f"{model}_changes", partition_by=["version"])
    due = [version for version in versions if (version + 1) % compact_every == 0]
    bases = {*due[-1:], *(stored_bases(spark, table_path) if len(versions) > 1 else [])}
    for version in versions:
        (changes.where(F.col("version") == version).drop("version")
         .write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/changes/batch_id={version}"))
        if version in bases:
            compact(spark, table_path, [key], upto=version)
        yield version


def _upsert_days(spark: SparkSession, events: DataFrame, table_path: str, model: str, n_rows: dict[dt.date, int],
                 earlier: bool = True) -> None:
    days = list(n_rows)
    arrived = events.where(_arrived_by(days[-1])).withColumn("version", F.unix_date(utc_date("collector_tstamp")))
    for version in store_versions(spark, table_path, model, arrived, [(day - EPOCH).days for day in days], earlier):
        day = EPOCH + dt.timedelta(days=version)
        progress = spark.createDataFrame([(day, n_rows[day], dt.datetime.now(dt.timezone.utc))],
                                         "day date, n_rows long, finished timestamp")
        progress.coalesce(1).write.mode("append").parquet(f"{table_path.rstrip('/')}/_progress")


def upsert_day(spark: SparkSession, events: DataFrame, table_path: str, model: str, day: dt.date) -> None:
    """Write what the arrivals of ``day`` change, and note the day as finished with its number of rows."""
    n_rows = events.where(utc_date("collector_tstamp") == F.lit(day)).count()
    _upsert_days(spark, events, table_path, model, {day: n_rows})


def upsert_daily(spark: SparkSession, events: DataFrame, table_path: str,
                 model: str = "engagement", rerun: bool = False) -> DataFrame:
    """Process every arrival day in order, from the first one that is unfinished or has new rows.

    Returns the table after the last day.  With ``rerun`` every day is
    recomputed even if finished.
    """
    if model not in MODELS:
        raise ValueError(f"model must be one of {sorted(MODELS)}")
    done = {} if rerun else finished_counts(spark, table_path)
    counts = arrival_counts(events)
    days = list(counts)
    finished = next((i for i, day in enumerate(days) if done.get(day) != counts[day]), len(days))
    if finished < len(days):
        _upsert_days(spark, events, table_path, model, {day: counts[day] for day in days[finished:]}, earlier=finished > 0)
    return table_after(spark, table_path, model, days[-1] if days else EPOCH)


def table_after(spark: SparkSession, table_path: str, model: str, day: dt.date) -> DataFrame:
    """The stored table as it was after a day."""
    return table_after_version(spark, table_path, model, (day - EPOCH).days)


def table_after_version(spark: SparkSession, table_path: str, model: str, version: int | None = None) -> DataFrame:
    """The stored table after a version, by default the latest; without rows before the first version."""
    _, key, schema = MODELS[model]
    try:
        rows = latest_rows(spark, table_path, [key], version)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return rows.where("change != 'delete'").select(*schema.names)


def daily_changes(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """What each day adds to, changes in and removes from the engagement table, for copies that follow it.

    Brings the table up to date first.  Columns: day, page_view_id, change and the new measures, which are NULL
    for a deletion.
    """
    upsert_daily(spark, events, table_path)
    measures = [c for c in ENGAGEMENT_COLUMNS if c != "page_view_id"]
    return (spark.read.parquet(f"{table_path.rstrip('/')}/changes")
            .select(F.date_from_unix_date("batch_id").alias("day"), "page_view_id", "change", *measures))
