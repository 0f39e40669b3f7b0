"""Streaming tables and daily upserts end at the same result as one batch over all rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dwell.operators import page_context, page_engagement, page_engagement_direct, page_views
from dwell.operators.activity import visitor_activity
from dwell.plans import table_jobs, upsert
from dwell.streaming import tables as st
from dwell.streaming.tables import run_to_end
from dwell.streaming.web_model import read_web_model, start_web_model
from fixtures import EDGE_CASES, events_frame


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def write_batches(spark, folder, parts, first=0):
    """One Parquet folder per part; file times increase with the part, fixing arrival order."""
    for i, rows in enumerate(parts, start=first):
        out = os.path.join(folder, f"batch{i:02d}")
        events_frame(spark, rows).coalesce(1).write.parquet(out)
        stamp = 1_700_000_000 + 10 * i
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (stamp, stamp))


def stream_folder(spark, folder):
    return st.read_event_stream(spark, folder + "/*", max_files_per_trigger=1)


def test_streams_match_batch_over_all_rows(spark, scratch_dir):
    # Reversed arrival order, one file per micro-batch.
    parts = [EDGE_CASES[i:i + 5] for i in range(0, len(EDGE_CASES), 5)][::-1]
    src = os.path.join(scratch_dir, "src")
    write_batches(spark, src, parts)
    everything = events_frame(spark)
    cases = [
        (st.start_page_engagement, st.read_page_engagement, page_engagement_direct(everything)),
        (st.start_page_context, st.read_page_context, page_context(everything)),
        (st.start_visitor_activity, st.read_visitor_activity, visitor_activity(everything)),
    ]
    for i, (start, read, expected) in enumerate(cases):
        table, ckpt = f"{scratch_dir}/t{i}", f"{scratch_dir}/c{i}"
        st.run_to_end(start(stream_folder(spark, src), table, ckpt))
        assert same(read(spark, table), expected)


def test_restart_from_checkpoint_neither_loses_nor_double_counts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    first, second = EDGE_CASES[:12], EDGE_CASES[12:]
    write_batches(spark, src, [first])
    table, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/c"
    st.run_to_end(st.start_page_engagement(stream_folder(spark, src), table, ckpt))
    write_batches(spark, src, [second], first=1)
    st.run_to_end(st.start_page_engagement(stream_folder(spark, src), table, ckpt))
    st.run_to_end(st.start_page_engagement(stream_folder(spark, src), table, ckpt))
    assert same(st.read_page_engagement(spark, table), page_engagement_direct(events_frame(spark)))


def test_event_turning_ambiguous_is_retracted(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_batches(spark, src, [[("x1", "page_view", "web", ["P"], 0, 0, "u", 1)],
                               [("x1", "page_ping", "web", ["Q"], 5, 5, "u", 1)]])
    table, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/c"
    st.run_to_end(st.start_page_context(stream_folder(spark, src), table, ckpt))
    assert st.read_page_context(spark, table).count() == 0


def test_windowed_page_views_drop_rows_behind_the_watermark(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    hour = 3600
    write_batches(spark, src, [
        [("w1", "page_view", "web", ["P1"], 0, 0, "u", 1),
         ("w2", "page_view", "web", ["P2"], 60, 60, "u", 1)],
        [("w3", "page_view", "web", ["P3"], 5 * hour, 5 * hour, "u", 1)],
        [("w5", "page_view", "web", ["P5"], 5 * hour + 60, 5 * hour + 60, "u", 1)],
        # Hours late.  Lateness is judged against the watermark as of the end of
        # the previous micro-batch, so this row (one batch after the watermark
        # moved past its window) is dropped.
        [("w4", "page_view", "web", ["P4"], 30, 30, "u", 1)],
    ])
    table, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/c"
    st.run_to_end(st.start_windowed_page_views(stream_folder(spark, src), table, ckpt))
    got = sorted((r.window_start.hour, r.page_views)
                 for r in st.read_windowed_page_views(spark, table).collect())
    assert got == [(0, 2), (5, 2)]


def dated(rows_by_day):
    """Edge-case-style rows with collector times on given days."""
    out = []
    for day, rows in rows_by_day:
        for r in rows:
            out.append((r, dt.datetime(2024, 1, day, 12)))
    return out


def upsert_events(spark):
    plan = dated([
        (1, [("a1", "page_view", "web", ["P"], 0, 0, "u1", 1),
             ("a2", "page_ping", "web", ["P"], 10, 10, "u1", 1),
             ("b1", "page_view", "web", ["Q"], 20, 20, "u2", 1),
             ("v1", "page_view", "web", ["T"], 50, 50, "u4", 1),
             ("v2", "page_view", "web", ["T"], 55, 55, "u4", 1)]),
        (2, [("a3", "page_ping", "web", ["P"], 30, 30, "u1", 1),
             ("a2", "page_ping", "web", ["R"], 10, 10, "u1", 1),   # a2 turns ambiguous
             ("c1", "page_view", "web", ["S"], 40, 40, "u3", 1),
             # v1, the chosen view of T, turns ambiguous: v2 (from day 1) takes over.
             ("v1", "page_ping", "web", ["U"], 51, 51, "u4", 1)]),
        (3, [("b1", "page_view", "web", ["Q"], 15, 15, "u2", 1),   # earlier copy of b1
             ("b0", "page_view", "web", ["Q"], 18, 12, "u2", 1)]),
    ])
    rows = [r for r, _ in plan]
    collectors = [c for _, c in plan]
    return events_frame(spark, rows, extra={"collector_tstamp": collectors})


def test_daily_upsert_matches_batch_and_resumes(spark, scratch_dir):
    ev = upsert_events(spark)
    for model, build in (("engagement", page_engagement), ("page_views", page_views)):
        path = f"{scratch_dir}/{model}"
        days = upsert.arrival_days(ev)
        upsert.upsert_day(spark, ev, path, model, days[0])             # then "stopped"
        assert upsert.finished_days(spark, path) == days[:1]
        final = upsert.upsert_daily(spark, ev, path, model)            # resumes at day 2
        assert upsert.finished_days(spark, path) == days
        assert same(final, build(ev))
        before = sorted(map(repr, final.collect()))
        upsert.upsert_day(spark, ev, path, model, days[-1])
        assert sorted(map(repr, upsert.table_after(spark, path, model, days[-1]).collect())) == before


def test_a_day_writes_only_what_it_changes(spark, scratch_dir):
    ev = upsert_events(spark)
    changes = upsert.daily_changes(spark, ev, f"{scratch_dir}/t")
    assert changes.columns == ["day", "page_view_id", "change", "min_tstamp", "max_tstamp", "pv_count", "pp_count",
                               "time_engaged_in_s"]
    assert sorted((r.day.day, r.page_view_id, r.change, r.pv_count) for r in changes.collect()) == [
        (1, "P", "insert", 1), (1, "Q", "insert", 1), (1, "T", "insert", 2), (2, "P", "update", 1), (2, "S", "insert", 1),
        (2, "T", "update", 1), (3, "Q", "update", 3)]
    again = upsert.daily_changes(spark, ev, f"{scratch_dir}/t")
    assert same(changes, again)


def rows_read_for_days(spark, path, n_days, update):
    """How many event rows are read to bring a table up to date with 12 rows that arrived on ``n_days`` days."""
    seen = spark.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    rows = [(f"e{i}", "page_view", "web", [f"P{i % 5}"], i, i, "u", 1) for i in range(12)]
    days = [dt.datetime(2024, 1, 1 + i % n_days, 12) for i in range(12)]
    counted = F.udf(count, "boolean").asNondeterministic()
    update(spark, events_frame(spark, rows, {"collector_tstamp": days}).where(counted("event_id")), path)
    return seen.value


def test_a_backlog_of_page_view_days_reads_the_events_as_often_as_one_day(spark, scratch_dir):
    def update(spark, events, path):
        upsert.upsert_daily(spark, events, path, "page_views")
    assert rows_read_for_days(spark, f"{scratch_dir}/a", 4, update) == rows_read_for_days(spark, f"{scratch_dir}/b", 1, update)


def test_a_backlog_of_published_changes_reads_the_events_as_often_as_one_day(spark, scratch_dir):
    assert (rows_read_for_days(spark, f"{scratch_dir}/a", 4, upsert.daily_changes)
            == rows_read_for_days(spark, f"{scratch_dir}/b", 1, upsert.daily_changes))


def test_a_backlog_of_engagement_days_reads_the_events_as_often_as_one_day(spark, scratch_dir):
    assert (rows_read_for_days(spark, f"{scratch_dir}/a", 4, upsert.upsert_daily)
            == rows_read_for_days(spark, f"{scratch_dir}/b", 1, upsert.upsert_daily))


def test_rows_that_stay_are_not_repeated_for_every_later_day(spark):
    # One page view with a new heartbeat bucket on each of 40 days; the events of day 5 are gone on day 8.
    rows = (spark.range(40).selectExpr("'P' AS _pv_key", "false AS _pv_missing", "id AS version", "if(id = 5, 8L, NULL) AS gone"))
    found = [(r.step, r.version, r.counts) for r in upsert._by_step(rows, 0).collect()]
    assert sorted(found) == sorted([(day, day, True) for day in range(40)] + [(6, 5, True), (7, 5, True), (8, 5, False)])


def test_a_page_view_open_for_many_days_has_the_batch_measures_after_each(spark, scratch_dir):
    # A kiosk page view: two buckets a day, the first and the last of them lost to a later conflicting copy.
    rows, days = [], []
    for day in range(1, 11):
        for k in (0, 1):
            at = 86400 * (day if day % 4 else 20 - day) + 10 * k
            rows.append((f"e{day}-{k}", "page_ping", "web", ["K"], at, at, "u", 1))
            days.append(dt.datetime(2024, 1, day, 12))
    for event, day in (("e1-0", 3), ("e4-1", 7), ("e8-0", 9), ("e10-1", 11)):
        rows.append((event, "page_ping", "web", ["other"], 0, 0, "u", 1))
        days.append(dt.datetime(2024, 1, day, 18))
    ev = events_frame(spark, rows, {"collector_tstamp": days})
    upsert.upsert_daily(spark, ev, f"{scratch_dir}/t")
    for day in (1, 3, 6, 7, 9, 11):
        so_far = ev.where(F.to_date("collector_tstamp") <= F.lit(dt.date(2024, 1, day)))
        assert same(upsert.table_after(spark, f"{scratch_dir}/t", "engagement", dt.date(2024, 1, day)), page_engagement(so_far)), day


def test_a_backlog_writes_one_base_and_renews_those_that_are_there(spark, scratch_dir):
    def events(n):
        rows = [(f"e{i}", "page_view", "web", ["P"], i, i, "u", 1) for i in range(n)]
        return events_frame(spark, rows).withColumn("version", F.expr("int(substr(event_id, 2)) % 8"))

    def bases(path):
        return sorted(os.listdir(f"{path}/base"))

    list(upsert.store_versions(spark, f"{scratch_dir}/t", "engagement", events(8), list(range(8)), False, compact_every=2))
    assert bases(f"{scratch_dir}/t") == ["upto=7"]
    for version in range(4):
        list(upsert.store_versions(spark, f"{scratch_dir}/u", "engagement", events(8).where(F.col("version") <= version), [version],
                                   version == 0, compact_every=2))
    assert bases(f"{scratch_dir}/u") == ["upto=1", "upto=3"]
    list(upsert.store_versions(spark, f"{scratch_dir}/u", "engagement", events(16), list(range(8)), False, compact_every=2))
    assert bases(f"{scratch_dir}/u") == ["upto=1", "upto=3", "upto=7"]
    assert [upsert.table_after_version(spark, f"{scratch_dir}/u", "engagement", v).first().pv_count for v in (1, 3, 7)] == [4, 8, 16]


def test_page_view_that_loses_its_events_is_deleted_and_returns(spark, scratch_dir):
    rows = [("a", "page_view", "web", ["P"], 0, 0, "u", 1), ("a", "page_view", "web", ["Q"], 0, 0, "u", 1),
            ("b", "page_view", "web", ["P"], 0, 0, "u", 1)]
    ev = events_frame(spark, rows, {"collector_tstamp": [dt.datetime(2024, 1, d, 12) for d in (1, 2, 3)]})
    found = upsert.daily_changes(spark, ev, f"{scratch_dir}/t").orderBy("day").collect()
    assert [(r.day.day, r.page_view_id, r.change, r.pv_count) for r in found] == [
        (1, "P", "insert", 1), (2, "P", "delete", None), (3, "P", "insert", 1)]


def test_model_over_a_stream_equals_the_batch_model_in_any_order(spark, scratch_dir):
    everything = events_frame(spark)
    parts = [EDGE_CASES[1::2][::-1], EDGE_CASES[:12:2], EDGE_CASES[12::2]]
    src, root, ckpt = (f"{scratch_dir}/{name}" for name in ("src", "model", "ckpt"))
    write_batches(spark, src, parts[:2])
    run_to_end(start_web_model(stream_folder(spark, src), root, ckpt))
    write_batches(spark, src, parts[2:], first=2)
    run_to_end(start_web_model(stream_folder(spark, src), root, ckpt))  # goes on from the checkpoint
    for model, build in (("engagement", page_engagement), ("page_views", page_views), ("page_context", page_context)):
        assert same(read_web_model(spark, root, model), build(everything)), model


def test_first_micro_batch_of_the_model_is_stored_once(spark, scratch_dir):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/model"
    write_batches(spark, src, [EDGE_CASES])
    run_to_end(start_web_model(stream_folder(spark, src), root, f"{scratch_dir}/ckpt"))
    assert [os.listdir(f"{root}/{model}") for model in upsert.MODELS] == [["changes"]] * 3


def test_upsert_after_each_day_equals_batch_so_far(spark, scratch_dir):
    ev = upsert_events(spark)
    for model, build in (("engagement", page_engagement), ("page_views", page_views)):
        path = f"{scratch_dir}/{model}"
        upsert.upsert_daily(spark, ev, path, model)
        for day in upsert.arrival_days(ev):
            so_far = ev.where(F.to_date("collector_tstamp") <= F.lit(day))
            assert same(upsert.table_after(spark, path, model, day), build(so_far)), (model, day)


def test_compacted_stream_reads_the_same(spark, scratch_dir):
    parts = [EDGE_CASES[i:i + 3] for i in range(0, len(EDGE_CASES), 3)]
    src = os.path.join(scratch_dir, "src")
    write_batches(spark, src, parts)
    table, ckpt = f"{scratch_dir}/t", f"{scratch_dir}/c"
    st.run_to_end(st.start_page_engagement(stream_folder(spark, src), table, ckpt,
                                           compact_every=3))
    assert os.path.isdir(os.path.join(table, "base"))
    assert same(st.read_page_engagement(spark, table), page_engagement_direct(events_frame(spark)))
    ctx_table, ctx_ckpt = f"{scratch_dir}/t2", f"{scratch_dir}/c2"
    st.run_to_end(st.start_page_context(stream_folder(spark, src), ctx_table, ctx_ckpt,
                                        compact_every=2))
    assert same(st.read_page_context(spark, ctx_table), page_context(events_frame(spark)))


def test_rows_that_arrive_late_on_a_finished_day_are_counted(spark, scratch_dir):
    late = [("a1", "page_view", "web", ["P"], 0, 0, "u1", 1), ("b1", "page_view", "web", ["P"], 9, 9, "u1", 1)]
    days = [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 18)]
    for model, build in (("engagement", page_engagement), ("page_views", page_views)):
        path = f"{scratch_dir}/{model}"
        first = events_frame(spark, late[:1], extra={"collector_tstamp": days[:1]})
        every = events_frame(spark, late, extra={"collector_tstamp": days})
        assert same(upsert.upsert_daily(spark, first, path, model), build(first))
        assert same(upsert.upsert_daily(spark, every, path, model), build(every))


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    folder = f"{scratch_dir}/data"
    events_frame(spark).repartition(3).write.parquet(f"{folder}/atomic_events.parquet")
    spark.range(3).write.parquet(f"{folder}/other.parquet")
    assert same(table_jobs.streaming_page_engagement(spark, folder), page_engagement_direct(events_frame(spark)))
    assert same(table_jobs.streaming_page_context(spark, folder), page_context(events_frame(spark)))
    assert same(table_jobs.streaming_visitor_activity(spark, folder), visitor_activity(events_frame(spark)))
    assert table_jobs.streaming_windowed_page_views(spark, folder).count() > 0
