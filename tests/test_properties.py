"""Laws of the model operators on random small event sets (made-up rows)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwell.operators import (page_context, page_engagement, page_engagement_direct, page_views)
from fixtures import events_frame

row = st.tuples(
    st.sampled_from(["e1", "e2", "e3", "e4", "e5", None]),
    st.sampled_from(["page_view", "page_ping", "link_click", "Page_View"]),
    st.sampled_from(["web", "mob", "Web"]),
    st.sampled_from([None, [], ["A"], ["B"], ["A", "B"]]),
    st.one_of(st.none(), st.integers(0, 120)),
    st.one_of(st.none(), st.integers(0, 120)),
    st.sampled_from(["u1", "u2", None]),
    st.sampled_from([1, 2, None]),
)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=14))
def test_context_and_key_laws(spark, rows):
    ev = events_frame(spark, rows)
    ctx = page_context(ev)
    assert ctx.count() == ctx.select("root_id").distinct().count()
    views = {r.page_view_id for r in page_views(ev).select("page_view_id").collect()}
    engaged = {r.page_view_id for r in page_engagement(ev).select("page_view_id").collect()}
    assert views <= engaged


@SETTINGS
@given(st.lists(row, min_size=1, max_size=14), st.randoms(use_true_random=False))
def test_row_order_and_partitioning_change_nothing(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = events_frame(spark, rows)
    b = events_frame(spark, shuffled).repartition(3)
    for op in (page_context, page_engagement, page_engagement_direct):
        assert bag(op(a)) == bag(op(b))
    cols = ["page_view_id", "dvce_created_tstamp", "n"]
    assert bag(page_views(a).select(*cols)) == bag(page_views(b).select(*cols))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=14))
def test_engagement_equals_direct_without_null_or_ambiguous_ids(spark, rows):
    ev = events_frame(spark, rows).where(F.col("event_id").isNotNull())
    ids = ev.select("event_id", F.get("contexts_com_example_web_page_1", 0)["id"].alias("p"))
    bad = (ids.groupBy("event_id").agg(
        (F.count_distinct("p") + F.max(F.col("p").isNull().cast("int"))).alias("k"))
        .where("k > 1").select("event_id"))
    clean = ev.join(bad, "event_id", "left_anti")
    assert bag(page_engagement(clean)) == bag(page_engagement_direct(clean))
