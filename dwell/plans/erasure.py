"""Erase people from the stored events and from the model tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwell.functions import utc_date
from dwell.plans.model import ModelTables, run_model
from dwell.sources.tables import write_table

VISITOR_IDS = ("domain_userid", "network_userid")


def ids_to_erase(events: DataFrame, requests: DataFrame) -> DataFrame:
    """(kind, id): the requested user ids, and the visitor ids that occur in a row with one of them.

    ``requests`` has the column user_id.  NULL asks for nothing and is no id.
    """
    asked = requests.select("user_id").where("user_id IS NOT NULL").distinct()
    theirs = events.select("user_id", *VISITOR_IDS).join(asked, "user_id", "left_semi")
    kinds = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("user_id", *VISITOR_IDS))))
    return theirs.select(kinds.alias("found")).select("found.*").where("id IS NOT NULL").distinct()


def rows_to_keep(events: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``events`` that carry none of ``ids`` (kind, id), as :func:`ids_to_erase` finds them."""
    kept = events
    for column in ("user_id", *VISITOR_IDS):
        erased = ids.where(F.col("kind") == column).select(F.col("id").alias(column))
        kept = kept.join(erased, column, "left_anti")
    return kept.select(*events.columns)


def days_to_rewrite(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Each ``arrival_day`` with rows that carry one of ``ids`` (kind, id), and ``n_kept``, the number of its other rows.

    An id that is listed twice repeats only rows that are erased anyway.
    """
    marked, found = rows.select("arrival_day", "user_id", *VISITOR_IDS), []
    for column in ("user_id", *VISITOR_IDS):
        found.append(f"{column}_found")
        erased = ids.where(F.col("kind") == column).select(F.col("id").alias(column), F.lit(True).alias(found[-1]))
        marked = marked.join(erased, column, "left")
    return (marked.select("arrival_day", F.coalesce(*found, F.lit(False)).alias("erased"))
            .groupBy("arrival_day").agg(F.max("erased").alias("changed"), F.count_if(~F.col("erased")).alias("n_kept"))
            .where("changed").select("arrival_day", "n_kept"))


class EventStore:
    """Events stored by day of arrival, with the model tables over them, from which people can be erased.

    A store starts with a copy of ``events`` in the new folder ``path`` and changes only what it wrote
    there itself; files that ``events`` came from are left to their owner.
    """

    def __init__(self, spark: SparkSession, events: DataFrame, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        day = F.coalesce(utc_date("collector_tstamp"), F.lit("1970-01-01").cast("date"))
        by_day = events.withColumn("arrival_day", day)
        self.schema = by_day.schema
        by_day.write.partitionBy("arrival_day").parquet(f"{self.path}/events")
        self.tables = self._build()

    def _by_day(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/events")

    def _build(self) -> ModelTables:
        return run_model(self.spark, self.events(), f"{self.path}/model")

    def _empty(self, folder: str, columns: StructType) -> None:
        write_table(self.spark.createDataFrame([], columns), f"{self.path}/{folder}")

    def events(self) -> DataFrame:
        """The stored events."""
        return self._by_day().drop("arrival_day")

    def erase(self, requests: DataFrame) -> ModelTables:
        """Erase every row of the people in ``requests`` (user_id), and build the model tables anew.

        A first pass over the id columns finds the days with such rows, and only those are written
        again.  The ids are found once and stored while they are in use, so that their size is
        known and a short list is broadcast instead of shuffling whole events.

        A run that was cut short between days may have erased the rows that tie a login to its
        visitor ids; it goes on with the stored list.
        """
        ids = self._listed_ids(requests)
        rows = self._by_day()
        changed = days_to_rewrite(rows, ids).collect()
        if changed:
            rest = [r.arrival_day for r in changed if r.n_kept]
            (rows_to_keep(rows.where(F.col("arrival_day").isin(rest)), ids)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("arrival_day").parquet(f"{self.path}/events"))
            for r in changed:
                if not r.n_kept:
                    self._empty(f"events/arrival_day={r.arrival_day}", self.events().schema)
            self.tables = self._build()
        self._empty("ids_to_erase", ids.schema)
        return self.tables

    def _listed_ids(self, requests: DataFrame) -> DataFrame:
        """The ids to erase, stored, together with those that an unfinished run has left."""
        write_table(ids_to_erase(self.events(), requests), f"{self.path}/ids_to_erase", "append")
        return self.spark.read.parquet(f"{self.path}/ids_to_erase")


def erase_visitors(spark: SparkSession, events: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Store ``events`` and their model at ``path``, erase the people in ``requests``; returns engagement afterwards."""
    return EventStore(spark, events, path).erase(requests).engagement
