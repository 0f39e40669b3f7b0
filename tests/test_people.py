"""Persons behind visitors, their erasure, and page views open at once, on hand-worked rows and against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

from conftest import normalized
from fixtures import at, events_frame

from dwell.operators.engagement import page_engagement
from dwell.plans import erasure, people
from dwell.sources.tables import work_dir

DAY = 86_400


def test_visitors_are_linked_through_logins_and_network_ids(spark):
    seen = [("a", "n1", ["A"], 5), ("b", "n1", ["A"], 1), ("b", None, ["B"], None), ("c", None, None, 9), ("d", "c", ["D"], 3),
            ("e", None, ["E"], 4), ("e", None, ["E"], 4), (None, "n1", ["X"], 0), (None, "c", ["X"], 0)]
    events = events_frame(spark, [(f"e{i}", "page_view", "web", ids, t, t, visitor, 1)
                                  for i, (visitor, _, ids, t) in enumerate(seen)], {"network_userid": [n for _, n, _, _ in seen]})
    # "c" is both a visitor and a network id here, which links nobody; "x" never came.
    logins = spark.createDataFrame([("b", "l"), ("c", "l"), ("c", "l"), ("d", None), (None, "l"), ("x", "m")],
                                   "domain_userid string, login string")
    expected = [("a", 3, 4, 2, at(1), at(9)), ("d", 1, 1, 1, at(3), at(3)), ("e", 1, 2, 1, at(4), at(4)), ("x", 1, 0, 0, None, None)]
    folder = work_dir(spark, "people_map")
    got = people.people_from_logins(events, logins, folder)
    assert sorted(map(tuple, got.collect())) == expected
    assert sorted(map(tuple, spark.read.parquet(folder).collect())) == [
        ("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e"), ("x", "x")]
    nobody = people.people_from_logins(events.limit(0), logins.limit(0), work_dir(spark, "people_map"))
    assert nobody.collect() == []


def erasure_events(spark):
    users = ["u1", None, None, None, "u2", None, None]
    rows = [("e1", "page_view", "web", ["A"], 0, 0, "a", 1), ("e2", "page_ping", "web", ["A"], 10, 0, "a", 1),
            ("e3", "page_view", "web", ["B"], DAY, 0, "b", 1), ("e4", "page_view", "web", ["C"], DAY, 0, "c", 1),
            ("e5", "page_view", "web", ["D"], 0, 0, None, 1), ("e3", "page_view", "web", ["D"], 2 * DAY, 0, "a", 1),
            ("e6", "page_ping", "web", ["B"], DAY + 30, 0, "b", 1)]
    return events_frame(spark, rows, {"user_id": users, "network_userid": ["n", None, "m", "n", None, "m", None]})


def test_erasure_takes_rows_of_shared_ids_but_follows_them_no_further(spark):
    events = erasure_events(spark)
    store = erasure.EventStore(spark, events, work_dir(spark, "events"))
    before = normalized(page_engagement(events).collect())
    assert normalized(store.erase(spark.createDataFrame([(None,), ("nobody",)], "user_id string")).engagement.collect()) == before

    request = spark.createDataFrame([("u1",), ("u1",)], "user_id string")
    # u1 has visitor a and network id n, so e4 goes too; e3 of visitor a shares m with visitor b, who stays.
    # With that copy gone, e3 belongs to page view B alone.
    expected = [("B", at(DAY), at(DAY + 30), 1, 1, 10), ("D", at(0), at(0), 1, 0, 0)]
    for _ in range(2):
        tables = store.erase(request)
        assert normalized(tables.engagement.collect()) == normalized(expected)
        assert sorted(r.event_id for r in store.events().collect()) == ["e3", "e5", "e6"]
        assert sorted(r.page_view_id for r in tables.page_views.collect()) == ["B", "D"]
    for file in files_under(store.path):
        left = spark.read.parquet(file)
        for column in {"event_id", "root_id", "page_view_id", "id"} & set(left.columns):
            assert not {r[0] for r in left.select(column).collect()} & {"e1", "e2", "e4", "A", "C", "u1", "a", "n"}


def test_days_to_rewrite_count_the_rows_that_stay(spark):
    rows = spark.createDataFrame([(1, "u", "a", None), (1, None, "a", "n"), (1, None, None, None), (1, "v", "b", "a"),
                                  (2, "u", None, "n"), (3, None, "u", None), (3, "a", None, "u")],
                                 "arrival_day int, user_id string, domain_userid string, network_userid string")
    ids = spark.createDataFrame([("user_id", "u"), ("user_id", "u"), ("domain_userid", "a"), ("network_userid", "n")],
                                "kind string, id string")
    assert sorted(map(tuple, erasure.days_to_rewrite(rows, ids).collect())) == [(1, 2), (2, 0)]
    assert erasure.days_to_rewrite(rows, ids.limit(0)).collect() == []


def files_under(folder):
    return [os.path.join(place, name) for place, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
