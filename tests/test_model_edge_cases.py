"""The model operators on hand-worked edge cases: redeliveries, conflicts, NULLs, ties, buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from dwell.operators import (ambiguous_event_ids, event_page_counts, page_context, page_engagement,
                             page_engagement_direct, page_views, page_views_with_user_agent,
                             rank_page_view_events, singleton_page_context, visitor_activity,
                             visitors)
from dwell.plans.model import build_model, run_model
from dwell.plans.quality import redelivered_events
from fixtures import EDGE_CASES, at, events_frame


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_engagement_table(spark):
    got = rows(page_engagement(events_frame(spark)), "page_view_id", "min_tstamp", "max_tstamp",
               "pv_count", "pp_count", "time_engaged_in_s")
    want = sorted([
        ("A", at(0), at(300), 2, 4, 30),
        ("B", at(9), at(10), 1, 1, 10),
        ("E", at(40), at(40), 0, 1, 0),
        ("F", at(50), at(50), 1, 0, 0),
        ("G", at(80), at(85), 2, 0, 0),
        ("H", None, None, 1, 0, -10),
        ("I", at(100), at(100), 2, 0, 0),
        (None, at(60), at(75), 2, 0, 10),
    ], key=repr)
    assert got == want


def test_page_context_leaves_out_ambiguous_events(spark):
    got = {r.root_id: r.page_view_id for r in page_context(events_frame(spark)).collect()}
    ids = {r[0] for r in EDGE_CASES} - {"e08", "e19"}
    assert set(got) == ids and len(got) == 17
    assert got["e11"] is None and got["e12"] is None and got["e07"] == "B"


def test_ambiguous_ids(spark):
    assert rows(ambiguous_event_ids(events_frame(spark)), "root_id") == [("e08",), ("e19",)]


def test_page_views_pick_earliest_device_time(spark):
    got = rows(page_views(events_frame(spark)), "page_view_id", "page_title", "n")
    assert got == sorted([("A", "e01", 1), ("B", "e06", 1), ("G", "e15", 1), ("H", "e16", 1),
                          ("I", "e17", 1), (None, "e11", 1)], key=repr)


def test_page_views_judge_the_earliest_web_view_copy_of_each_event(spark, scratch_dir):
    cases = [("a1", "page_view", "web", ["A"], 0, 50, "late", 1), ("a1", "page_view", "web", ["A"], 0, None, "untimed", 1),
             ("a2", "page_view", "web", ["A"], 0, 1, "timed", 1),
             ("b1", "page_view", "web", ["B"], 0, 9, "seen", 1), ("b1", "page_ping", "web", ["B"], 0, None, "ping", 1),
             ("b2", "page_view", "web", ["B"], 0, 10, "second", 1), ("b3", "page_view", "mob", ["B"], 0, 1, "mobile", 1),
             ("c1", "page_view", None, ["C"], 0, 1, "unknown", 1), ("c2", None, "web", ["C"], 0, 1, "unknown", 1),
             ("d1", "page_view", "web", ["D"], 0, 1, "two", 1), ("d1", "page_ping", "mob", ["E"], 0, 1, "two", 1),
             (None, "page_view", "web", ["F"], 0, 1, "no id", 1), ("g1", "page_view", "web", [None], 0, 1, "no page", 1)]
    events = events_frame(spark, cases)
    expected = sorted([("A", "untimed"), ("B", "seen"), (None, "no page")], key=repr)
    assert rows(page_views(events), "page_view_id", "domain_userid") == expected
    tables = run_model(spark, events, scratch_dir)
    assert rows(tables.page_views, "page_view_id", "domain_userid") == expected
    assert rows(tables.page_context, "root_id", "page_view_id") == rows(page_context(events), "root_id", "page_view_id")
    assert rows(page_views(events.limit(0)), "page_view_id") == []


def test_redelivered_events_tell_apart_rows_that_differ_in_any_value(spark):
    pairs = {  # event id: two rows as (page ids, title, host, latitude, device time), and how many of them are distinct
        "copies": ((["A"], "t", None, 0.5, 1), (["A"], "t", None, 0.5, 1), 1),
        "zeros": ((["A"], None, None, 0.0, 1), (["A"], None, None, -0.0, 1), 1),
        "not a number": ((["A"], None, None, float("nan"), 1), (["A"], None, None, float("nan"), 1), 1),
        "other column": ((["A"], "t", None, None, 1), (["A"], None, "t", None, 1), 2),
        "empty text": ((["A"], "", None, None, 1), (["A"], None, None, None, 1), 2),
        "no array": ((None, None, None, None, 1), ([], None, None, None, 1), 2),
        "null id": (([None], None, None, None, 1), ([], None, None, None, 1), 2),
        "second id": ((["A", "B"], None, None, None, 1), (["A", "C"], None, None, None, 1), 2),
        "microsecond": ((["A"], None, None, None, 1), (["A"], None, None, None, 1.000001), 2),
        "page": ((["A"], None, None, None, 1), ([None], None, None, None, 1), 2),
        "bytes": ((["A"], "fe", None, None, 1), (["A"], "ff", None, None, 1), 2)}
    found = [(name, *row) for name, (one, other, _) in pairs.items() for row in (one, other)]
    found += [("once", ["A"], None, None, None, 1), (None, ["A"], None, None, None, 1), (None, ["A"], None, None, None, 1)]
    events = events_frame(spark, [(name, "page_view", "web", ids, 0, time, "u", 1) for name, ids, _, _, _, time in found],
                          {"page_title": [r[2] for r in found], "page_urlhost": [r[3] for r in found],
                           "geo_latitude": [r[4] for r in found]})
    # Titles that are no valid text, made up for this test.
    broken = F.when(F.col("event_id") == "bytes", F.unhex("page_title").cast("string")).otherwise(F.col("page_title"))
    got = rows(redelivered_events(events.withColumn("page_title", broken)), "event_id", "rows", "distinct_rows", "page_view_ids")
    assert got == sorted(((name, 2, n, 2 if name == "page" else 1) for name, (_, _, n) in pairs.items()), key=repr)
    assert redelivered_events(events.limit(0)).collect() == []


def test_page_views_layout(spark):
    df = page_views(events_frame(spark))
    assert len(df.columns) == 59 and df.columns[5] == "page_view_id" and df.columns[-1] == "n"
    assert "event_id" not in df.columns
    ua = page_views_with_user_agent(events_frame(spark))
    assert len(ua.columns) == 66 and ua.columns[-2:] == ["event_id", "page_view_id"]


def test_page_views_with_user_agent_skip_ambiguity_check(spark):
    got = rows(page_views_with_user_agent(events_frame(spark)), "page_view_id", "event_id")
    assert got == sorted([("A", "e01"), ("B", "e06"), ("C", "e08"), ("D", "e08"), ("G", "e15"),
                          ("H", "e16"), ("I", "e17"), ("J", "e19"), (None, "e11")], key=repr)


def test_singleton_pairs(spark):
    got = rows(singleton_page_context(events_frame(spark)), "event_id")
    assert len(got) == 20 and ("e03",) not in got
    assert got.count(("e08",)) == 2 and got.count(("e19",)) == 2


def test_direct_engagement(spark):
    got = {r.page_view_id: (r.min_tstamp, r.max_tstamp, r.pv_count, r.pp_count,
                            r.time_engaged_in_s)
           for r in page_engagement_direct(events_frame(spark)).collect()}
    assert len(got) == 11
    assert got["C"] == (at(0), at(0), 1, 0, 0) and got["D"] == (at(0), at(0), 1, 0, 0)
    assert got["J"] == (at(110), at(110), 1, 0, 0)
    assert got[None] == (at(60), at(110), 3, 0, 20)


def test_visitors_and_activity(spark):
    ev = events_frame(spark)
    assert rows(visitors(ev), "domain_userid", "sessions") == sorted(
        [("u1", 2), ("u2", 3), ("u3", 1), ("u4", 1), (None, 5)], key=repr)
    assert rows(visitor_activity(ev), "domain_userid", "sessions", "count") == sorted(
        [("u1", 2, 9), ("u2", 3, 3), ("u3", 1, 4), ("u4", 1, 4), (None, None, 2)], key=repr)


def test_drop_missing_removes_the_null_page_view(spark):
    tables = build_model(events_frame(spark), drop_missing=True)
    assert tables.page_views.count() == 5
    assert tables.engagement.count() == 7
    assert tables.engagement.where(F.col("page_view_id") == "J").count() == 0


def test_null_event_ids_change_nothing(spark):
    extra = EDGE_CASES + [(None, "page_view", "web", ["X"], 5, 5, "u9", 1),
                          (None, "page_view", "web", ["Y"], 6, 6, "u9", 1)]
    base, more = events_frame(spark), events_frame(spark, extra)
    for op in (page_context, page_views, page_engagement):
        assert sorted(map(repr, op(base).collect())) == sorted(map(repr, op(more).collect()))


def test_null_id_in_context_equals_missing_context(spark):
    changed = [r if r[0] != "e11" else r[:3] + ([None],) + r[4:] for r in EDGE_CASES]
    ev = events_frame(spark, changed)
    ev = ev.withColumn("contexts_com_example_web_page_1", F.when(
        F.col("event_id") == "e11", F.array(F.struct(F.lit(None).cast("string").alias("id"))))
        .otherwise(F.col("contexts_com_example_web_page_1")))
    base = events_frame(spark)
    for op in (page_context, page_views, page_engagement):
        assert sorted(map(repr, op(base).collect())) == sorted(map(repr, op(ev).collect()))


def test_link_click_with_other_page_view_makes_event_ambiguous(spark):
    ev = events_frame(spark, EDGE_CASES + [("e06", "link_click", "web", ["Y"], 9, 9, "u1", 2)])
    assert page_views(ev).where(F.col("page_view_id") == "B").count() == 0
    b = page_engagement(ev).where(F.col("page_view_id") == "B").first()
    assert (b.min_tstamp, b.max_tstamp, b.pv_count, b.pp_count, b.time_engaged_in_s) == (
        at(10), at(10), 0, 1, 0)


def test_ranking_numbers_every_kept_view(spark):
    got = rows(rank_page_view_events(events_frame(spark)), "page_view_id", "event_id", "n")
    assert ("G", "e15", 1) in got and ("G", "e14", 2) in got
    assert ("I", "e17", 1) in got and ("I", "e18", 2) in got
    assert all(r[1] not in ("e08", "e19") for r in got)


def test_event_page_counts_sum_to_rows(spark):
    ev = events_frame(spark)
    total = event_page_counts(ev).agg(F.sum("count")).first()[0]
    assert total == ev.count()


def test_empty_input_keeps_schemas(spark):
    ev = events_frame(spark).limit(0)
    for op in (page_context, page_views, page_engagement, page_engagement_direct, visitors):
        df = op(ev)
        assert df.count() == 0 and len(df.columns) > 0


def test_doubling_rows_doubles_counts_only(spark):
    ev = events_frame(spark)
    twice = ev.unionByName(ev)
    one = {r.page_view_id: r for r in page_engagement(ev).collect()}
    two = {r.page_view_id: r for r in page_engagement(twice).collect()}
    assert one.keys() == two.keys()
    for k in one:
        assert two[k].pv_count == 2 * one[k].pv_count and two[k].pp_count == 2 * one[k].pp_count
        assert two[k].time_engaged_in_s == one[k].time_engaged_in_s
    assert sorted(map(repr, page_context(ev).collect())) == sorted(
        map(repr, page_context(twice).collect()))
    assert singleton_page_context(twice).count() == 0


def test_ranking_matches_brute_force_across_slices(spark):
    # One page view with events over many hours, repeated copies, equal device
    # times and NULL device times (made-up rows).
    rows = []
    for i in range(40):
        device = None if i % 7 == 0 else (i % 13) * 1800 + (i % 3)
        copies = 1 + i % 3
        for _ in range(copies):
            rows.append((f"k{i:03d}", "page_view", "web", ["K"], 0, device, "u", 1))
    ev = events_frame(spark, rows)
    got = sorted((r.event_id, r.n) for r in rank_page_view_events(ev).collect())
    keyed = sorted(rows, key=lambda r: (r[5] is not None, r[5] or 0, r[0]))
    want = sorted((r[0], i + 1) for i, r in enumerate(keyed))
    assert got == want


def test_join_and_window_forms_of_kept_rows_agree(spark):
    from dwell.operators import attach_page_view, kept_event_rows

    ev = events_frame(spark)
    joined = attach_page_view(ev, page_context(ev))
    assert joined.count() == 18
    assert joined.where(F.col("event_id") == "e03").count() == 2
    window = kept_event_rows(ev)
    assert rows(joined, "event_id", "page_view_id") == rows(window, "event_id", "page_view_id")


def test_distinct_pairs_minus_ambiguous_ids_is_the_page_context(spark):
    from dwell.operators import distinct_event_pages, event_page_ids, exclude_ambiguous

    ev = events_frame(spark)
    pairs = exclude_ambiguous(distinct_event_pages(event_page_ids(ev)), ambiguous_event_ids(ev))
    assert rows(pairs, "event_id", "page_view_id") == rows(
        page_context(ev).withColumnRenamed("root_id", "event_id"), "event_id", "page_view_id")


def test_visitor_activity_equals_joining_events_to_visitors(spark):
    from dwell.operators import attach_visitor

    ev = events_frame(spark)
    joined = attach_visitor(ev, visitors(ev))
    counted = joined.groupBy("domain_userid", "sessions").agg(F.count(F.lit(1)).alias("count"))
    assert rows(counted, "domain_userid", "sessions", "count") == rows(
        visitor_activity(ev), "domain_userid", "sessions", "count")


def test_one_busy_hour_is_numbered_in_several_ranges(spark):
    rows = [(f"e{i % 450:03}", "page_view", "web", None if i % 9 == 0 else ["A"], 0, None if i % 450 < 200 else i % 450 % 60, "u", 1)
            for i in range(900)]
    got = rank_page_view_events(events_frame(spark, rows).repartition(4))
    for missing in (True, False):
        own = sorted((r for r in rows if (r[3] is None) == missing), key=lambda r: (r[5] is not None, r[5] or 0, r[0]))
        numbered = got.where(F.col("page_view_id").isNull() == F.lit(missing)).orderBy("n").collect()
        assert [(r.n, r.event_id, r.dvce_created_tstamp) for r in numbered] == [
            (n, r[0], at(r[5])) for n, r in enumerate(own, 1)]
