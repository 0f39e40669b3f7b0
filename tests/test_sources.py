"""Enriched-line and JSON sources: validation, decoding, file scanning and line numbers.

All lines and documents here are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from dwell.sources.json_events import decode_json_events, malformed_json_events
from dwell.plans import reports
from dwell.plans.model import run_model
from dwell.schema import UA_CONTEXT_TYPE, WEB_PAGE_CONTEXT_TYPE
from dwell.sources.lines import (ENRICHED_LAYOUT, LISTING_TASKS, MOST_LISTING_TASKS, ContextType, decode_lines,
                                 load_enriched_events, read_lines, validate_lines)

WEB_PAGE = "registry:com.example/web_page/jsonschema/{v}"
UA = "registry:com.example/ua_parser_context/jsonschema/1-0-0"


def envelope(*entities) -> str:
    return json.dumps({"schema": "registry:com.example/contexts/jsonschema/1-0-1",
                       "data": [{"schema": s, "data": d} for s, d in entities]})


def line(**fields) -> str:
    values = {name: "" for name, _ in ENRICHED_LAYOUT}
    values.update(app_id="shop", platform="web", collector_tstamp="2024-01-01 00:00:10.000",
                  dvce_created_tstamp="2024-01-01 00:00:09.000",
                  derived_tstamp="2024-01-01 00:00:09.500", event_name="page_view",
                  event_id="e01", domain_sessionidx="1", dvce_ismobile="0",
                  contexts=envelope((WEB_PAGE.format(v="1-0-0"), {"id": "A"})))
    values.update(fields)
    return "\t".join(values[name] for name, _ in ENRICHED_LAYOUT)


def lines_frame(spark, texts):
    return spark.createDataFrame([("f.tsv", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no bigint, line string")


def test_valid_line_decodes(spark):
    ev = decode_lines(lines_frame(spark, [line()])).first()
    assert ev.event_id == "e01" and ev.dvce_ismobile is False and ev.domain_sessionidx == 1
    assert [c.id for c in ev.contexts_com_example_web_page_1] == ["A"]
    assert ev.contexts_com_example_ua_parser_context_1 is None
    assert ev.page_title is None and ev.geo_country is None


def test_iso_time_is_the_same_instant(spark):
    a = decode_lines(lines_frame(spark, [line()])).first().derived_tstamp
    b = decode_lines(lines_frame(spark, [line(derived_tstamp="2024-01-01T00:00:09.500Z")])
                     ).first().derived_tstamp
    assert a == b


def test_time_zone_of_session_does_not_matter(spark):
    before = decode_lines(lines_frame(spark, [line()])).first().derived_tstamp
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ev = decode_lines(lines_frame(spark, [line()])).select(
            F.unix_micros("derived_tstamp").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ev.us == 1704067209500000 and before.hour == 0


def test_titles_and_empty_fields_kept(spark):
    ev = decode_lines(lines_frame(spark, [line(page_title='say "hi" é漢', contexts="")])
                      ).first()
    assert ev.page_title == 'say "hi" é漢'
    assert ev.contexts_com_example_web_page_1 is None


def test_context_versions_split_by_major(spark):
    ctx = envelope((WEB_PAGE.format(v="1-0-0"), {"id": "A"}), (UA, {"osFamily": "W"}),
                   (WEB_PAGE.format(v="1-0-2"), {"id": "B"}),
                   (WEB_PAGE.format(v="2-0-0"), {"id": "C"}))
    ev = decode_lines(lines_frame(spark, [line(contexts=ctx)])).first()
    assert [c.id for c in ev.contexts_com_example_web_page_1] == ["A", "B"]
    assert ev.contexts_com_example_ua_parser_context_1[0].osFamily == "W"


@pytest.mark.parametrize("text, problem", [
    ("\t".join(["x"] * 24), "field_count"),
    ("\t".join(["x"] * 26), "field_count"),
    ("", "field_count"),
    (line(domain_sessionidx="x"), "bad_value"),
    (line(derived_tstamp="2024-13-45 99:00:00"), "bad_value"),
    (line(derived_tstamp="2024-02-30 00:00:00"), "bad_value"),
    (line(dvce_ismobile="yes"), "bad_value"),
    (line(page_urlport="99999999999999999999"), "bad_value"),
    (line(contexts='{"schema":"x","data":[{"schema":"registry:com.ex'), "bad_contexts"),
    (line(contexts='{"schema":"x","data":[{"schema":5,"data":{}}]}'), "bad_contexts"),
    (line(contexts='{"schema":"x","data":[{"schema":"s","data":"no"}]}'), "bad_contexts"),
    (line(contexts='[1, 2]'), "bad_contexts"),
])
def test_invalid_lines_are_named(spark, text, problem):
    got = validate_lines(lines_frame(spark, [line(), text])).collect()
    assert [(r.line_no, r.problem) for r in got] == [(2, problem)]
    assert decode_lines(lines_frame(spark, [line(), text])).count() == 1


def test_empty_entity_list_is_valid(spark):
    ctx = '{"schema":"registry:com.example/contexts/jsonschema/1-0-1","data":[]}'
    assert validate_lines(lines_frame(spark, [line(contexts=ctx)])).count() == 0


def test_strict_mode_fails_naming_the_line(spark):
    df = decode_lines(lines_frame(spark, [line(), line(domain_sessionidx="x")]), strict=True)
    with pytest.raises(Exception, match="f.tsv:2"):
        df.count()


def write_files(folder: str, texts: list[str]) -> None:
    os.makedirs(os.path.join(folder, "run=1"), exist_ok=True)
    with gzip.open(os.path.join(folder, "run=1", "part-0.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write("".join(t + "\n" for t in texts[:3]))
    with open(os.path.join(folder, "part-1.tsv"), "w", encoding="utf-8") as f:
        f.write("".join(t + "\n" for t in texts[3:]))


def test_read_lines_plain_and_gzip(spark, scratch_dir):
    texts = [line(event_id=f"e{i}") for i in range(5)] + [""]
    write_files(scratch_dir, texts)
    got = sorted(r.line for r in read_lines(spark, scratch_dir).collect())
    assert got == sorted(texts)


def test_a_tree_of_many_folders_is_listed_by_few_tasks(spark, scratch_dir):
    for i in range(400):
        os.mkdir(os.path.join(scratch_dir, f"run={i}"))
        with open(os.path.join(scratch_dir, f"run={i}", "part-0.tsv"), "w", encoding="utf-8") as f:
            f.write(f"line {i}\n")
    before, context = spark.conf.get(LISTING_TASKS), spark.sparkContext
    context.setJobGroup(scratch_dir, "listing")
    try:
        df = read_lines(spark, scratch_dir)
    finally:
        context.setJobGroup("", "")
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(scratch_dir) for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= MOST_LISTING_TASKS
    assert spark.conf.get(LISTING_TASKS) == before
    assert sorted(r.line for r in df.collect()) == sorted(f"line {i}" for i in range(400))


def test_line_numbers_are_exact_across_splits(spark, scratch_dir):
    texts = [f"line {i:05d} " + "x" * 50 for i in range(3000)]
    path = os.path.join(scratch_dir, "big.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(t + "\n" for t in texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_lines(spark, path, positions=True)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, t) for i, t in enumerate(texts)]


def test_load_events_from_files(spark, scratch_dir):
    texts = [line(event_id=f"e{i}") for i in range(4)] + [line(domain_sessionidx="x")]
    write_files(scratch_dir, texts)
    assert load_enriched_events(spark, scratch_dir).count() == 4
    quarantine = os.path.join(scratch_dir + "-q")
    load_enriched_events(spark, scratch_dir, quarantine_path=quarantine).count()
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.line_no, r.problem) for r in bad] == [(2, "bad_value")]
    with pytest.raises(Exception, match="invalid enriched line"):
        load_enriched_events(spark, scratch_dir, strict=True).count()


def test_json_documents(spark):
    good = {"event_id": "e1", "event_name": "page_view", "platform": "web",
            "derived_tstamp": "2024-01-01T00:00:09.500Z", "domain_sessionidx": "4",
            "page_title": "café", "dvce_ismobile": True, "geo_latitude": 1.5,
            "contexts_com_example_web_page_1": [{"id": "A"}]}
    docs = spark.createDataFrame(
        [("a.json", json.dumps(good)), ("a.json", json.dumps(good, ensure_ascii=False)),
         ("b.json", json.dumps({"event_id": "e2"})), ("b.json", '{"event_id": "e3", "pla'),
         ("c.json", "[1, 2]")], "file_name string, doc string")
    ev = decode_json_events(docs)
    got = {r.event_id: r for r in ev.collect()}
    assert set(got) == {"e1", "e2"}
    e1 = got["e1"]
    assert e1.domain_sessionidx == 4 and e1.page_title == "café" and e1.dvce_ismobile
    assert e1.contexts_com_example_web_page_1[0].id == "A" and e1.derived_tstamp.second == 9
    assert got["e2"].platform is None
    assert ev.count() == 3
    bad = sorted((r.file_name, r.problem) for r in malformed_json_events(docs).collect())
    assert bad == [("b.json", "not_json"), ("c.json", "not_object")]


# Deliberately corrupted values and documents, made up for the test.
@pytest.mark.parametrize("fields, problem", [
    ({"domain_sessionidx": "4\r"}, "bad_value"),
    ({"derived_tstamp": "2024-01-01 00:00:00\r"}, "bad_value"),
    ({"contexts": '{"data":[]} x'}, "bad_contexts"),
    ({"contexts": '{"data":[]}{"data":[]}'}, "bad_contexts"),
    ({"contexts": '{"data":[]}],[{"data":[]}'}, "bad_contexts"),
    ({"contexts": '{"data":[],"data":[]}'}, "bad_contexts"),
])
def test_text_after_a_value_makes_it_invalid(spark, fields, problem):
    lines = lines_frame(spark, [line(**fields)])
    assert [r.problem for r in validate_lines(lines).collect()] == [problem]
    assert decode_lines(lines).count() == 0


def test_json_documents_hold_exactly_one_object(spark):
    # Made-up documents: one good, the others with something after or inside the object.
    docs = ['{"event_id":"a"}', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} x',
            '{"event_id":"a"}],[1', '{"event_id":"a","event_id":"b"}']
    frame = spark.createDataFrame([("f", d) for d in docs], "file_name string, doc string")
    assert [r.event_id for r in decode_json_events(frame).collect()] == ["a"]
    assert sorted(r.doc for r in malformed_json_events(frame).collect()) == sorted(docs[1:])


def test_another_vendor_over_two_context_fields(spark, scratch_dir):
    # A made-up line layout with contexts of another vendor in two fields.
    layout = [("event_id", "string"), ("event_name", "string"), ("platform", "string"),
              ("derived_tstamp", "timestamp"), ("contexts", "contexts"), ("derived_contexts", "contexts")]
    wanted = [ContextType("org.acme", "web_page", 1, WEB_PAGE_CONTEXT_TYPE.elementType),
              ContextType("org.acme", "ua_parser_context", 1, UA_CONTEXT_TYPE.elementType)]

    def entity(name, data):
        return '{"data":[{"schema":"r:org.acme/%s/jsonschema/1-0-0","data":%s}]}' % (name, data)

    text = "\t".join(["e1", "page_view", "web", "2024-01-01 00:00:00", entity("web_page", '{"id":"P"}'),
                      entity("ua_parser_context", '{"osFamily":"Os"}')])
    events = decode_lines(lines_frame(spark, [text]), layout, wanted)
    row = events.first()
    assert row.contexts_org_acme_web_page_1[0].id == "P"
    assert row.contexts_org_acme_ua_parser_context_1[0].osFamily == "Os"
    tables = run_model(spark, events, scratch_dir)
    assert [(r.page_view_id, r.pv_count) for r in tables.engagement.collect()] == [("P", 1)]
    assert [r.page_view_id for r in tables.page_views.collect()] == ["P"]
    assert [r[0] for r in tables.page_context.collect()] == ["e1"]
    assert [r.os_family for r in reports.browser_device_engagement(events).collect()] == ["Os"]
