"""Neighbours in time without one task per key: the row before or after, for keys of any size.

Rows of a key are cut into slices of time.  Each slice is ordered on its own, and what it
needs from its neighbours comes from a table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: list[str], right: list[str]) -> Column:
    test = F.lit(True)
    for a, b in zip(left, right):
        test = test & F.col(a).eqNullSafe(F.col(b))
    return test


def with_next(rows: DataFrame, keys: list[str], slice_by: Column, order: list[str], taken: list[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of the ``taken`` columns of the key's next row; NULL for the last.

    Rows follow each other by the ``order`` columns, NULL first, which must tell them apart.
    ``slice_by`` must not fall along that order; NULL comes first.  ``keys`` hold no NULL.
    """
    row = F.struct(*order, *(F.col(c).alias(f"t_{c}") for c in taken))
    sliced = rows.withColumn("slice", slice_by)
    within = Window.partitionBy(*keys, "slice").orderBy(*(F.col(c).asc_nulls_first() for c in order))
    led = sliced.withColumn("following", F.lead(row).over(within))
    by_slice = Window.partitionBy(*keys).orderBy(F.col("slice").asc_nulls_first())
    heads = (sliced.groupBy(*keys, "slice").agg(F.min(row).alias("head"))
             .select(*(F.col(k).alias(f"h_{k}") for k in keys), F.col("slice").alias("h_slice"),
                     F.lead("head").over(by_slice).alias("head")))
    joined = led.join(heads, _same([*keys, "slice"], [f"h_{k}" for k in [*keys, "slice"]]))
    after = F.coalesce("following", "head")
    return joined.select(*rows.columns, F.when(after.isNotNull(), F.struct(
        *(after[f"t_{c}"].alias(c) for c in taken))).alias("next"))


def with_latest(rows: DataFrame, marks: DataFrame, key: str, time: str, slice_by: Column) -> DataFrame:
    """``rows`` with ``latest``, the ``mark`` of the same key with the greatest time at or before the row's.

    ``marks`` has the key, the time and ``mark``, at most one for each key and time; ``slice_by`` is an
    expression over the time.  Each row and each mark moves once; no row meets more than one mark.
    A row with a NULL key or time gets NULL.
    """
    shape = [F.col(key), F.col(time), slice_by.alias("slice")]
    used = marks.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(*shape, F.struct(time, "mark").alias("mark"))
    known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    both = used.select("*", F.lit(None).cast(known.schema).alias("row")).unionByName(
        known.select(*shape, F.lit(None).cast(used.schema["mark"].dataType).alias("mark"), F.struct("*").alias("row")))
    within = (Window.partitionBy(key, "slice").orderBy(F.col(time), F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("latest", F.last("mark", ignorenulls=True).over(within)).where("row IS NOT NULL")
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "slice").agg(F.max("mark").alias("mark"))
               .select(key, "slice", F.last("mark", ignorenulls=True).over(earlier).alias("carried")))
    out = (found.join(carried, [key, "slice"])
           .select("row.*", F.coalesce("latest", "carried")["mark"].alias("latest")))
    unknown = rows.where(F.col(key).isNull() | F.col(time).isNull())
    return out.unionByName(unknown.withColumn("latest", F.lit(None).cast(out.schema["latest"].dataType)))
