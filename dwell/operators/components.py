"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.sources.tables import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each pass first points the larger neighbours of a node at the smallest
    id around it, then does the same for the smaller ones; the links end up as
    one star per component after a number of passes that grows with the
    logarithm of the component's width.  All steps are aggregations and joins
    with one row per link, so that no component is ever gathered anywhere.
    Links with a null end and links from a node to itself say nothing and are
    passed over.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b")).distinct())
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(root, "a").where("b != m").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b"))
        edges = stored(smaller.union(root).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
