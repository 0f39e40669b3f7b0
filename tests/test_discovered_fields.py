"""Entity types and JSON fields that nobody named in advance, on made-up lines and documents."""

from __future__ import annotations

import json
import os

import pytest
from conftest import data_dir, duckdb_rows
from pyspark.sql import functions as F

from dwell.operators import page_context
from dwell.plans import table_jobs as jobs
from dwell.sources import entities, json_fields
from dwell.sources.json_events import decode_json_events
from dwell.sources.lines import decode_lines, validate_lines
from dwell.sources.tables import read_table


def line(*found, event_id="e"):
    fields = [""] * 25
    fields[6] = event_id
    if found:
        fields[24] = json.dumps({"schema": "s", "data": [{"schema": schema, "data": data} for schema, data in found]})
    return "\t".join(fields)


def test_each_entity_type_gets_its_table(spark, scratch_dir):
    web, new = "registry:com.example/web_page/jsonschema/1-0-0", "registry:org.New/thing/avro/12-3"
    texts = [line((web, {"id": "A"}), (new, {"x": [1, {"y": None}], "z": 1.5})), line((web, {"id": "B"}), event_id=""),
             line(("other:form", {})), line(), "not a line", line((new, {"x": 2}), ("registry:org.New/thing/avro/2", {}))]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    got = entities.contexts_from_lines(spark, lines, scratch_dir).orderBy("line_no", "position").collect()
    assert [(r.line_no, r.position, r.root_id, r.vendor, r.name, r.version, json.loads(r.data)) for r in got] == [
        (0, 1, "e", "com.example", "web_page", "1-0-0", {"id": "A"}),
        (0, 2, "e", "org.New", "thing", "12-3", {"x": [1, {"y": None}], "z": 1.5}),
        (1, 1, None, "com.example", "web_page", "1-0-0", {"id": "B"}), (2, 1, "e", None, None, None, {}),
        (5, 1, "e", "org.New", "thing", "12-3", {"x": 2}), (5, 2, "e", "org.New", "thing", "2", {})]
    table = os.path.join(scratch_dir, "contexts/entity_vendor=org.New/entity_name=thing/entity_major=12")
    assert spark.read.parquet(table).count() == 2


def test_lines_are_split_and_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, line())], "file_name string, line_no long, line string")
    for df in (entities.context_entities(lines), validate_lines(lines), decode_lines(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("split(line#") == plan.count("parseJson(") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entities_equal_reference_sql(spark, folder):
    def by_value(found):
        return sorted(((*r[:7], json.dumps(json.loads(r[7]), sort_keys=True)) for r in found), key=repr)

    folder = data_dir(folder)
    got = jobs.contexts_from_lines(spark, folder).collect()
    assert got and by_value(got) == by_value(duckdb_rows(folder, entities.CONTEXTS_FROM_LINES_SQL)[1])


def test_every_json_field_gets_its_column(spark, scratch_dir):
    docs = ['{"a": 1, "A": "x", "file_name": "mine", "b c": null, "e": {}, "": true}',
            '{"a": 2.5, "list": [{"id": "1"}, {"id": null, "n": 3}], "m": 1}', '{"m": "text", "a": null}', '{"a": 1', "[1]", ""]
    table = spark.createDataFrame([("f", d) for d in docs], "file_name string, doc string")
    kinds = json_fields.load_json_fields(spark, table, scratch_dir)
    assert {(r.field, r.type): r.docs for r in kinds.collect()} == {
        ("a", "number"): 2, ("a", "null"): 1, ("A", "string"): 1, ("file_name", "string"): 1, ("b c", "null"): 1,
        ("e", "object"): 1, ("", "boolean"): 1, ("list", "array"): 1, ("m", "number"): 1, ("m", "string"): 1}
    assert sorted(r.doc for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()) == ["", "[1]", '{"a": 1']
    events = spark.read.parquet(f"{scratch_dir}/events")
    assert set(events.columns) == {"file_name", "file_name_2", "_", "A", "a_2", "b c", "e", "list", "m"}
    rows = events.select("A", "a_2", "file_name_2", "_", F.to_json("m").alias("m"), "list").orderBy("a_2").collect()
    assert [(r.A, r.a_2 and float(r.a_2), r.file_name_2, r["_"], r.m) for r in rows] == [
        (None, None, None, None, '"text"'), ("x", 1.0, "mine", True, None), (None, 2.5, None, None, "1")]
    assert [e.asDict() for e in rows[2]["list"]] == [{"id": "1", "n": None}, {"id": None, "n": 3}]


def test_no_documents_give_no_fields(spark, scratch_dir):
    none = spark.createDataFrame([], "file_name string, doc string")
    assert json_fields.load_json_fields(spark, none, scratch_dir).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/events").columns == ["file_name"]


def test_the_model_runs_on_discovered_columns(spark, scratch_dir):
    docs = read_table(spark, data_dir("sf0.001"), "event_json")
    json_fields.load_json_fields(spark, docs, scratch_dir)
    found = page_context(spark.read.parquet(f"{scratch_dir}/events"))
    assert sorted(found.collect(), key=str) == sorted(page_context(decode_json_events(docs)).collect(), key=str)
