"""Which visitor cookies belong to the same person, and what did that person do?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.operators.components import components
from dwell.operators.context import page_view_id_of
from dwell.sources.tables import write_table


def _node(kind: str, column: str) -> Column:
    return F.concat(F.lit(kind), F.col(column))


def visitor_people(events: DataFrame, logins: DataFrame) -> DataFrame:
    """(domain_userid, person) for every visitor of ``events`` and ``logins`` (domain_userid, login).

    Visitors are one person if a shared login or network_userid links them, directly or through
    others; ``person`` is the smallest domain_userid among them.  NULL links nobody.

    Visitors are linked to the logins and network ids themselves, so one that many share adds one
    link for each visitor and no pairs of visitors.
    """
    # Visitors sort before the other two kinds, so the smallest node of a component is a visitor.
    links = (events.select(_node("1", "domain_userid").alias("a"), _node("2", "network_userid").alias("b"))
             .unionByName(logins.select(_node("1", "domain_userid").alias("a"), _node("3", "login").alias("b"))))
    found = (components(links).where("id LIKE '1%'")
             .select(F.substring("id", 2, 1 << 30).alias("domain_userid"), F.substring("component", 2, 1 << 30).alias("person")))
    everyone = (events.select("domain_userid").unionByName(logins.select("domain_userid"))
                .where("domain_userid IS NOT NULL").distinct())
    return everyone.join(found, "domain_userid", "left").select(
        "domain_userid", F.coalesce("person", "domain_userid").alias("person"))


def people_from_logins(events: DataFrame, logins: DataFrame, map_path: str,
                       web_page_column: str | None = None) -> DataFrame:
    """What each person did, over all of their visitor cookies; writes :func:`visitor_people` to ``map_path``.

    Per person: visitors, events (rows, repeats included), page_views (distinct ids) and the first and
    last derived_tstamp.  Rows without a visitor count for nobody; a visitor known from ``logins``
    alone adds no events.
    """
    write_table(visitor_people(events, logins), map_path)
    people = events.sparkSession.read.parquet(map_path)
    times = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")]
    fine = (events.where("domain_userid IS NOT NULL")
            .select("domain_userid", page_view_id_of(events, web_page_column).alias("page_view_id"), "derived_tstamp")
            .groupBy("domain_userid", "page_view_id")
            .agg(F.min("derived_tstamp").alias("first"), F.max("derived_tstamp").alias("last"), F.count("*").alias("events")))
    did = (fine.join(people, "domain_userid").groupBy("person", "page_view_id").agg(*times)
           .groupBy("person").agg(*times, F.count("page_view_id").alias("page_views")))
    return (people.groupBy("person").agg(F.count("*").alias("visitors")).join(did, "person", "left")
            .select("person", "visitors", F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("page_views", F.lit(0)).alias("page_views"),
                    F.col("first").alias("first_tstamp"), F.col("last").alias("last_tstamp")))
