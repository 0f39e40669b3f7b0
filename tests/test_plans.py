"""Physical plan shape: JVM-only execution, pruned scans, pushed filters, no pair explosion."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dwell.operators import (page_context, page_engagement, page_engagement_direct, page_views,
                             visitor_activity)
from dwell.plans import erasure, quality, reports
from dwell.sources.lines import decode_lines
from dwell.sources.tables import read_atomic_events, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


OPERATORS = {
    "page_context": page_context,
    "page_views": page_views,
    "page_engagement": page_engagement,
    "page_engagement_direct": page_engagement_direct,
    "visitor_activity": visitor_activity,
    "visitor_engagement": reports.visitor_engagement,
    "landing_pages": reports.landing_pages,
    "conflicting_events": quality.conflicting_events,
    "top_page_views_by_events": quality.top_page_views_by_events,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_no_python_and_no_pair_explosion(spark, name):
    df = OPERATORS[name](read_atomic_events(spark, data_dir("sf0.001")))
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad} in plan"


def test_engagement_scans_events_once_with_four_narrow_columns(spark):
    df = page_engagement(read_atomic_events(spark, data_dir("sf0.001")))
    text = plan_text(df)
    assert text.count("FileScan") == 1
    assert "ReadSchema: struct<event_id:string,derived_tstamp:timestamp,event_name:string," \
           "contexts_com_example_web_page_1" in text
    assert "page_title" not in text


def test_page_views_filter_reaches_the_scan(spark):
    df = page_views(read_atomic_events(spark, data_dir("sf0.001")))
    text = plan_text(df)
    assert "EqualTo(platform,web)" in text and "EqualTo(event_name,page_view)" in text


def test_page_views_limit_each_group_before_shuffling(spark):
    df = page_views(read_atomic_events(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in optimized_text(df) or "WindowGroupLimit" in plan_text(df)


def test_page_views_shuffle_their_wide_rows_once(spark):
    df = page_views(read_atomic_events(spark, data_dir("sf0.001")))
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    columns = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text)]
    assert len([n for n in columns if n > 50]) == 1


def test_page_views_scan_events_for_the_verdicts_and_for_the_wide_rows_only(spark):
    assert plan_text(page_views(read_atomic_events(spark, data_dir("sf0.001")))).count("FileScan") == 2


def test_report_prunes_wide_page_view_columns(spark):
    df = reports.country_engagement(read_atomic_events(spark, data_dir("sf0.001")))
    text = plan_text(df)
    assert "page_urlquery" not in text and "useragent" not in text


def test_days_with_erased_rows_are_found_in_one_scan_of_the_events(spark):
    events = read_atomic_events(spark, data_dir("sf0.001")).withColumn("arrival_day", F.to_date("collector_tstamp"))
    ids = spark.createDataFrame([("user_id", "u")], "kind string, id string")
    assert plan_text(erasure.days_to_rewrite(events, ids)).count("FileScan") == 1


def test_redelivered_events_shuffle_no_wide_rows(spark):
    df = quality.redelivered_events(read_atomic_events(spark, data_dir("sf0.001")))
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    columns = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", text)]
    assert columns and max(columns) <= 5


def test_decode_only_reads_the_line(spark):
    lines = read_table(spark, data_dir("sf0.001"), "enriched_lines")
    text = plan_text(decode_lines(lines).select("event_id"))
    assert "ReadSchema: struct<line:string>" in text


def test_direct_engagement_shuffles_by_bucket_then_by_page_view(spark):
    text = plan_text(page_engagement_direct(read_atomic_events(spark, data_dir("sf0.001"))))
    assert text.count("Exchange hashpartitioning") == 2
