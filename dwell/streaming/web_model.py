"""The whole model over a stream: page context, page views and engagement, current after each micro-batch.

No row is too late.  An event that turns ambiguous is taken out of its page view however
long ago it came in, which a running aggregation cannot do: minima and distinct counts do not
shrink.  So each micro-batch is stored, and what it changes is computed again from the stored
events that it touches (see :mod:`dwell.plans.upsert`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from dwell.plans.upsert import MODELS, store_versions, table_after_version


def start_web_model(events: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the three tables below ``root`` up to date with a stream of events.

    A micro-batch that is repeated after a stop writes the same folders again, so no row is
    lost or counted twice.
    """
    schema = StructType([*events.schema.fields, StructField("batch_id", LongType())])

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}")
        arrived = (spark.read.schema(schema).parquet(f"{root}/events").where(F.col("batch_id") <= batch_id)
                   .withColumnRenamed("batch_id", "version"))
        for model in MODELS:
            list(store_versions(spark, f"{root}/{model}", model, arrived, [batch_id], earlier=batch_id > 0))

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_web_model(spark: SparkSession, root: str, model: str = "engagement") -> DataFrame:
    """The current ``engagement``, ``page_views`` or ``page_context`` table."""
    return table_after_version(spark, f"{root}/{model}", model)
