"""Small hand-made event tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dwell.schema import atomic_schema

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float | None) -> dt.datetime | None:
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


# (event_id, event_name, platform, page view ids in the context (None: NULL array),
#  derived seconds, device seconds, domain_userid, domain_sessionidx)
EDGE_CASES = [
    ("e01", "page_view", "web", ["A"], 0, 0, "u1", 1),
    ("e02", "page_ping", "web", ["A"], 10, 10, "u1", 1),
    ("e03", "page_ping", "web", ["A"], 20, 20, "u1", 1),
    ("e03", "page_ping", "web", ["A"], 20, 20, "u1", 1),
    ("e04", "page_view", "web", ["A"], 25, 25, "u1", 1),
    ("e05", "page_ping", "web", ["A"], 300, 300, "u1", 1),
    ("e06", "page_view", "web", ["B"], 9, 9, "u1", 2),
    ("e07", "page_ping", "web", ["B", "Z"], 10, 10, "u1", 2),
    ("e08", "page_view", "web", ["C"], 0, 0, "u2", 1),
    ("e08", "page_view", "web", ["D"], 0, 0, "u2", 1),
    ("e09", "page_ping", "web", ["E"], 40, 40, "u2", 3),
    ("e10", "page_view", "mob", ["F"], 50, 50, "u3", 1),
    ("e11", "page_view", "web", None, 60, 60, None, 5),
    ("e12", "page_view", "web", [], 75, 75, None, None),
    ("e13", "link_click", "web", ["A"], 500, 500, "u1", 1),
    ("e14", "page_view", "web", ["G"], 80, 80, "u3", 1),
    ("e15", "page_view", "web", ["G"], 85, None, "u3", 1),
    ("e16", "page_view", "web", ["H"], None, 90, "u3", None),
    ("e17", "page_view", "web", ["I"], 100, 100, "u4", 1),
    ("e18", "page_view", "web", ["I"], 100, 100, "u4", 1),
    ("e19", "page_view", "web", ["J"], 110, 110, "u4", 1),
    ("e19", "page_view", "web", None, 110, 110, "u4", 1),
]


def events_frame(spark: SparkSession, rows=EDGE_CASES, extra=None) -> DataFrame:
    """Atomic events from (event_id, name, platform, ids, derived, device, visitor, session) rows.

    ``extra`` maps column names to per-row values for other columns.
    """
    schema = atomic_schema()
    names = schema.fieldNames()
    out = []
    for i, (eid, name, platform, ids, derived, device, uid, sidx) in enumerate(rows):
        rec = dict.fromkeys(names)
        rec.update(event_id=eid, event_name=name, platform=platform,
                   derived_tstamp=at(derived), dvce_created_tstamp=at(device),
                   collector_tstamp=at(derived if derived is not None else 0),
                   domain_userid=uid, domain_sessionidx=sidx,
                   page_title=eid)
        rec["contexts_com_example_web_page_1"] = (None if ids is None
                                                  else [{"id": x} for x in ids])
        for col, values in (extra or {}).items():
            rec[col] = values[i]
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, schema)
