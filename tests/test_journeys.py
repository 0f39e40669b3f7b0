"""Sessions, transitions, retention and last touch on hand-worked rows; neighbours in time against brute force."""

from __future__ import annotations

import datetime as dt
import random

from fixtures import at, events_frame
from pyspark.sql import functions as F

from dwell.operators.ordering import with_latest, with_next
from dwell.plans import journeys

MINUTE = 60
DAY = 86_400


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_sessions_end_after_more_than_thirty_minutes(spark):
    times = [0, 29 * MINUTE, 59 * MINUTE, 89 * MINUTE + 1, 89 * MINUTE + 1, 200 * MINUTE]
    events = events_frame(spark, [(f"e{i}", "page_ping", "mob", ["A" if i < 4 else "B"], t, None, "u", 7)
                                  for i, t in enumerate(times)]
                          + [("x", "page_view", "web", None, 5, 5, "v", 1), ("y", "page_view", "web", ["C"], None, 5, "u", 1),
                             ("z", "page_view", "web", ["C"], 5, 5, None, 1)])
    expected = [("u", 1, at(0), at(59 * MINUTE), 3, 1), ("u", 2, at(89 * MINUTE + 1), at(89 * MINUTE + 1), 2, 2),
                ("u", 3, at(200 * MINUTE), at(200 * MINUTE), 1, 1), ("v", 1, at(5), at(5), 1, 0)]
    assert rows(journeys.inactivity_sessions(events)) == expected
    twice = rows(journeys.inactivity_sessions(events.union(events)))
    assert twice == [(*r[:4], 2 * r[4], r[5]) for r in expected]


def test_transitions_follow_device_time_and_count_reloads(spark):
    # Visits in order: an unknown time first, then home, a reload of home, shop; another session sees home alone.
    views = [("a", 0, "/home"), ("b", 10, "/home"), ("c", 4000, "/shop"), ("d", None, "/news")]
    events = events_frame(spark, [(e, "page_view", "web", [e.upper()], 0, device, "u", 1) for e, device, _ in views]
                          + [("e", "page_view", "web", ["E"], 0, 5, "u", 2), ("f", "page_view", "web", ["F"], 0, 6, None, 1)],
                          {"page_urlhost": ["h"] * 4 + [None, "h"], "page_urlpath": [p for *_, p in views] + ["/home"] * 2})
    assert rows(journeys.page_transitions(events)) == [
        ("h", "/home", "h", "/home", 1, 1), ("h", "/home", "h", "/shop", 1, 1), ("h", "/news", "h", "/home", 1, 1)]


def test_retention_counts_each_visitor_once_a_day(spark):
    events = events_frame(spark, [(f"e{i}", "x", "web", None, t, None, who, 1) for i, (who, t) in enumerate(
        [("a", 0), ("a", 5), ("a", 3 * DAY), ("b", DAY - 1), ("b", DAY), ("c", 2 * DAY), ("c", None), (None, 0)])])
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    expected = [(first, 0, 2, 2), (first, 1, 2, 1), (first, 3, 2, 1), (third, 0, 1, 1)]
    assert rows(journeys.visitor_retention(events)) == rows(journeys.visitor_retention(events.union(events))) == expected


def test_last_touch_is_the_latest_campaign_view_before_the_purchase(spark):
    events = events_frame(
        spark,
        [("v1", "page_view", "web", ["A"], 0, 0, "u", 1), ("v2", "page_view", "web", ["C"], 3 * DAY, 0, "u", 1),
         ("v3", "page_view", "web", ["B"], 3 * DAY, 0, "u", 1), ("v4", "page_view", "web", ["D"], 3 * DAY + 1, 0, "u", 1),
         ("t0", "transaction", "web", None, -1, 0, "u", 1), ("t1", "transaction", "srv", None, 2 * DAY, 0, "u", 1),
         ("t2", "transaction", "web", None, 3 * DAY, 0, "u", 1), ("t2", "transaction", "web", None, 9 * DAY, 0, "a", 1),
         ("t3", "transaction", "web", None, 9 * DAY, 0, None, 1), ("t4", "transaction", "web", None, None, 0, "u", 1)],
        {"mkt_source": ["mail", None, None, None] + ["ignored"] * 6, "mkt_campaign": [None, "c", "b", None] + [None] * 6})
    none = (None,) * 5
    assert rows(journeys.transaction_last_touch(events), "event_id") == [
        ("t0", "u", at(-1), *none), ("t1", "u", at(2 * DAY), "A", at(0), "mail", None, None),
        ("t2", "u", at(3 * DAY), "B", at(3 * DAY), None, None, "b"), ("t3", None, at(9 * DAY), *none),
        ("t4", "u", None, *none)]


def test_neighbours_equal_brute_force_for_a_busy_key(spark):
    rng = random.Random(4)
    times = [(rng.choice("aaaaab"), rng.choice([None, *range(60)]), i) for i in range(300)]
    df = spark.createDataFrame(times, "k string, t long, i long")
    got = {r.i: r.next and r.next.i for r in with_next(df, ["k"], F.floor(F.col("t") / 10), ["t", "i"], ["i"]).collect()}
    ordered = sorted(times, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
    assert got == {a[2]: b[2] if a[0] == b[0] else None for a, b in zip(ordered, [*ordered[1:], (None,) * 3])}

    marks = {(k, t): i for k, t, i in times[:60]}
    marked = spark.createDataFrame([(k, t, i) for (k, t), i in marks.items()], "k string, t long, mark long")
    latest = with_latest(df, marked, "k", "t", F.floor(F.col("t") / 10)).collect()
    assert len(latest) == 300
    for r in latest:
        earlier = [(t, i) for (k, t), i in marks.items() if k == r.k and None not in (t, r.t) and t <= r.t]
        assert r.latest == (max(earlier)[1] if earlier else None)
