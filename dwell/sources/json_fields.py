"""JSON events with all their fields: what is in the documents decides the columns.

``decode_json_events`` reads the fields of the model.  Here no field is named in
advance: each document is parsed once and kept as a map of its fields; the
fields' names and kinds are gathered over all documents, and the events are then written
with a column for each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.functions import one_json_value
from dwell.sources.tables import write_table

#: A table with more columns could not be read; documents with so many names use them as data.
MOST_FIELDS = 20_000


def parsed_documents(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """``docs`` with ``fields``, a map from field name to value; NULL unless the document is one JSON object."""
    return docs.withColumn("fields", F.try_variant_get(one_json_value(F.col(doc_column)), "$", "map<string,variant>"))


def _kind(schema: Column) -> Column:
    """JSON's name for the kind of a value whose SQL type is given."""
    return (F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null").otherwise("number"))


def field_kinds(parsed: DataFrame) -> DataFrame:
    """Per field name and kind of value: field, type, docs (documents that have it) and schema.

    ``schema`` is the narrowest SQL type that holds all values of that kind.  Names are
    compared exactly.  One aggregation, combined before it is shuffled.
    """
    values = parsed.select(F.explode("fields").alias("field", "value"))
    return (values.groupBy("field", _kind(F.schema_of_variant("value")).alias("type"))
            .agg(F.count("*").alias("docs"), F.schema_of_variant_agg("value").alias("schema")))


def _column_type(schemas: dict[str, str]) -> str:
    """Column type for a field from the schema of each kind of value that it has."""
    real = [schema for kind, schema in schemas.items() if kind != "null"]
    if len(real) != 1:
        return "variant" if real else "string"
    if "OBJECT<>" in real[0]:
        return "variant"  # an object that is always empty has no column form
    return re.sub(r"(`[^`]*`)|\bVOID\b(?!:)|\bOBJECT<", lambda m: m[1] or {"VOID": "STRING"}.get(m[0], "STRUCT<"), real[0])


def _column_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each field; one that differs from an earlier name only in case gets a number."""
    used, names = {name.lower() for name in taken}, {}
    for field in fields:
        name, n = field or "_", 1
        while name.lower() in used:
            n += 1
            name = f"{field or '_'}_{n}"
        used.add(name.lower())
        names[field] = name
    return names


def events_with_fields(parsed: DataFrame, kinds: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """The well-formed documents with a column for every field of ``kinds``, after the ``keep`` columns.

    A field whose values are of one kind gets its SQL type (arrays and objects with all
    their parts), one with several kinds is a VARIANT, and one that is always null a string.
    """
    rows = kinds.select("field", "type", "schema").limit(3 * MOST_FIELDS).collect()
    schemas: dict[str, dict[str, str]] = {}
    for row in sorted(rows):
        schemas.setdefault(row.field, {})[row.type] = row.schema
    if len(schemas) > MOST_FIELDS:
        raise ValueError(f"more than {MOST_FIELDS} field names, the first being {list(schemas)[:5]}")
    names = _column_names(list(schemas), list(keep))
    columns = [F.try_variant_get(F.element_at("fields", F.lit(field)), "$", _column_type(kinds_of)).alias(names[field])
               for field, kinds_of in schemas.items()]
    return parsed.where("fields IS NOT NULL").select(*keep, *columns)


def load_json_fields(spark: SparkSession, docs: DataFrame, output_dir: str) -> DataFrame:
    """JSON events to a table with every field they hold; returns the fields and kinds found: field, type, docs.

    Writes below ``output_dir``: ``parsed`` (the documents as maps), ``quarantine``
    (documents that are no JSON object), ``fields`` and ``events``.
    """
    out = output_dir.rstrip("/")
    write_table(parsed_documents(docs), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_table(parsed.where("fields IS NULL").drop("fields"), f"{out}/quarantine")
    write_table(field_kinds(parsed), f"{out}/fields")
    kinds = spark.read.parquet(f"{out}/fields")
    write_table(events_with_fields(parsed, kinds), f"{out}/events")
    return kinds.select("field", "type", "docs")


# Reference SQL (DuckDB) for the tests.
JSON_FIELDS_SQL = """
WITH docs AS (SELECT doc FROM event_json WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
named AS (SELECT doc, unnest(json_keys(doc)) AS field FROM docs)
SELECT field, CASE json_type(doc, '$."' || field || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type, count(*) AS docs
FROM named GROUP BY ALL"""
