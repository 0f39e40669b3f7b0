"""Queries without an exact SQL statement, checked against exact answers or their laws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import at, events_frame
from dwell.operators import approx, page_engagement
from dwell.plans import model, reports
from dwell.plans import table_jobs as jobs
from dwell.sources.tables import read_atomic_events


def within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact


def test_approx_engaged_time_is_close_and_exact_at_zero(spark):
    ev = read_atomic_events(spark, data_dir("sf0.01"))
    exact = {r.page_view_id: r for r in page_engagement(ev).collect()}
    est = {r.page_view_id: r for r in approx.approx_engaged_time(ev).collect()}
    assert exact.keys() == est.keys()
    ok = 0
    for k, e in exact.items():
        a = est[k]
        assert (a.min_tstamp, a.max_tstamp, a.pv_count, a.pp_count) == (
            e.min_tstamp, e.max_tstamp, e.pv_count, e.pp_count)
        d, d_est = (e.time_engaged_in_s + 10) // 10, (a.time_engaged_in_s + 10) // 10
        assert (d == 0) == (d_est == 0)
        ok += within(d_est, d)
    assert ok >= 0.95 * len(exact)


def test_engaged_time_sketches_are_small_for_short_page_views(spark):
    rows = [(f"e{i}", "page_ping", "web", ["P"], 10 * i, 10 * i, "u", 1) for i in range(5)]
    plan = approx.approx_engaged_time(events_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    # Sketches of a fixed size would take 3 KB for every page view that a task holds.
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
    assert approx.approx_engaged_time(events_frame(spark, rows)).first().time_engaged_in_s == 40


def test_approx_daily_visitors(spark):
    ev = read_atomic_events(spark, data_dir("sf0.01"))
    base = (ev.where(F.col("derived_tstamp").isNotNull() & F.col("domain_userid").isNotNull())
            .withColumn("day", F.to_date("derived_tstamp")))
    exact = {(r.day, r.page_urlhost): (r.rows, r.v) for r in base.groupBy("day", "page_urlhost")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("domain_userid").alias("v"))
             .collect()}
    got = {(r.day, r.page_urlhost): (r.rows, r.visitors)
           for r in approx.approx_daily_visitors(ev).collect()}
    assert exact.keys() == got.keys()
    assert all(got[k][0] == exact[k][0] and 1 <= got[k][1] <= got[k][0] for k in got)
    assert sum(within(got[k][1], exact[k][1]) for k in got) >= 0.95 * len(got)


def test_approx_page_view_count(spark):
    ev = read_atomic_events(spark, data_dir("sf0.01"))
    pv = F.get("contexts_com_example_web_page_1", 0)["id"]
    base = ev.withColumn("pv", pv).where(F.col("pv").isNotNull()).withColumn(
        "day", F.to_date("collector_tstamp"))
    exact = {(r.day, r.page_urlhost): (r.rows, r.v) for r in base.groupBy("day", "page_urlhost")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pv").alias("v")).collect()}
    got = {(r.day, r.page_urlhost): (r.rows, r.page_views)
           for r in approx.approx_page_view_count(ev).collect()}
    assert exact.keys() == got.keys()
    assert all(got[k][0] == exact[k][0] and 1 <= got[k][1] <= got[k][0] for k in got)
    assert sum(within(got[k][1], exact[k][1]) for k in got) >= 0.95 * len(got)


def test_quantiles_are_values_of_the_right_rank(spark):
    ev = read_atomic_events(spark, data_dir("sf0.01"))
    pv = model.build_model(ev)
    t = reports.join_measures(pv.page_views.select("page_view_id", "page_urlhost"),
                              pv.engagement)
    values: dict = {}
    for r in t.select("page_urlhost", "time_engaged_in_s").collect():
        values.setdefault(r.page_urlhost, []).append(r.time_engaged_in_s)
    for r in reports.engaged_time_quantiles(ev).collect():
        xs = sorted(values[r.page_urlhost])
        n = len(xs)
        assert r.page_views == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_preview_rows_belong_to_the_engagement_table(spark):
    folder = data_dir("sf0.01")
    shown = jobs.engagement_preview(spark, folder).collect()
    full = {r.page_view_id: r for r in page_engagement(read_atomic_events(spark, folder)).collect()}
    assert len(shown) == min(3, len(full))
    assert len({r.page_view_id for r in shown}) == len(shown)
    assert all(full[r.page_view_id] == r for r in shown)


def test_registered_views_answer_sql(spark):
    got = {r.view: r.rows for r in jobs.register_views(spark, data_dir("sf0.001")).collect()}
    ev = read_atomic_events(spark, data_dir("sf0.001"))
    assert got["atomic_events"] == ev.count()
    assert got["scratch_web_events_time"] == page_engagement(ev).count()
    cols = spark.sql("SELECT * FROM scratch_events").columns
    assert cols[-1] == "n" and "page_view_id" in cols


def test_windowed_page_views_drop_what_arrives_behind_the_watermark(spark, scratch_dir):
    """Rows are judged against the watermark that earlier arrival days have left."""
    day = 86_400
    # (arrival day, event time): in time; in time, and moving the watermark on; an hour behind; two days behind.
    arrived = [(1, 0), (1, 60), (2, day), (3, 2 * day), (4, 2 * day - 1800), (4, 30), (4, 3 * day), (4, None)]
    events = events_frame(spark, [(f"e{i}", "page_view", "web", ["P"], t, 0, "u", 1) for i, (_, t) in enumerate(arrived)],
                          {"collector_tstamp": [dt.datetime(2024, 1, d, 12) for d, _ in arrived]})
    events.write.parquet(f"{scratch_dir}/atomic_events.parquet")
    df = jobs.streaming_windowed_page_views(spark, scratch_dir)
    assert df.columns == ["window_start", "window_end", "page_urlhost", "page_views"]
    rows = df.orderBy("window_start").collect()
    assert [(r.window_start, r.page_views) for r in rows] == [
        (at(0), 2), (at(day), 1), (at(2 * day - 1800), 1), (at(2 * day), 1), (at(3 * day), 1)]
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=10) for r in rows)


def test_page_views_from_lines_equal_operators_over_decoded_lines(spark):
    from dwell.operators import page_views
    from dwell.sources.lines import decode_lines
    from dwell.sources.tables import read_table
    folder = data_dir("sf0.01")
    job = jobs.page_views_from_lines(spark, folder)
    direct = page_views(decode_lines(read_table(spark, folder, "enriched_lines")))
    assert sorted(map(repr, job.collect())) == sorted(map(repr, direct.collect()))
