"""JSON-encoded events: one JSON object per event, keys named as the atomic columns.

Each document is parsed once into a Spark VARIANT and every atomic column is
read from it with a typed ``try_variant_get``; absent keys give NULL.  A
number written as text (``"domain_sessionidx": "4"``) is read as the number;
a value that cannot be read as its column's type is NULL.  A document that is
not exactly one JSON object (truncated, broken quoting, text or a second object
after it, a repeated key) is *malformed*: it is
left out of the events and can be listed with :func:`malformed_json_events`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.functions import one_json_value
from dwell.schema import atomic_schema


def _parsed(doc: Column) -> Column:
    return one_json_value(doc)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def json_problem(doc: str | Column = "doc") -> Column:
    """'not_json' or 'not_object' for a malformed document, NULL for a usable one."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    v = _parsed(doc)
    return F.when(v.isNull(), F.lit("not_json")).when(~_is_object(v), F.lit("not_object"))


def decode_json_events(docs: DataFrame, doc_column: str = "doc", vendor: str = "com.example",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed JSON documents to atomic events (malformed ones are skipped).

    ``keep`` names input columns (such as ``file_name``) to carry along.  A
    usable document becomes one row through a generator rather than a
    filter, so the parse in the projection below runs once per document (a
    filter would be pushed below that projection and parse again).
    """
    schema = atomic_schema(vendor)
    parsed = docs.select(*keep, _parsed(F.col(doc_column)).alias("_v"))
    v = F.col("_v")
    row = F.struct(*[F.try_variant_get(v, "$." + f.name, f.dataType.simpleString()).alias(f.name)
                     for f in schema.fields])
    return parsed.select(*keep, F.inline(F.when(_is_object(v), F.array(row))))


def malformed_json_events(docs: DataFrame, doc_column: str = "doc",
                          keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Quarantine rows for malformed documents: the kept columns, problem and the document."""
    keep = tuple(k for k in keep if k in docs.columns)
    return (docs.select(*keep, json_problem(doc_column).alias("problem"),
                        F.col(doc_column).alias("doc"))
            .where(F.col("problem").isNotNull()))


def read_json_events(spark: SparkSession, path: str | list[str], vendor: str = "com.example"
                     ) -> DataFrame:
    """Files of JSON lines (one event per line, plain or gzip) to atomic events."""
    paths = [path] if isinstance(path, str) else list(path)
    docs = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
            .select(F.col("value").alias("doc")))
    return decode_json_events(docs, vendor=vendor)


# Reference SQL (DuckDB) for the tests: the atomic columns of well-formed documents.
def _json_column_sql(field) -> str:
    from dwell.schema import UA_FIELDS

    path = f"'$.{field.name}'"
    kind = field.dataType.simpleString()
    if kind.startswith("array"):
        names = ["id"] if field.name.endswith("web_page_1") else [f for f, _ in UA_FIELDS]
        pack = ", ".join(f"{n} := e ->> '$.{n}'" for n in names)
        return (f"CASE WHEN json_type(doc, {path}) = 'ARRAY' THEN list_transform("
                f"json_extract(doc, '$.{field.name}[*]'), lambda e: struct_pack({pack})) END")
    text = f"json_extract_string(doc, {path})"
    if kind == "timestamp":
        return f"TRY_CAST(replace(replace({text}, 'T', ' '), 'Z', '') AS TIMESTAMP)"
    duck = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}
    return f"TRY_CAST({text} AS {duck[kind]})"


LOAD_JSON_EVENTS_SQL = """
SELECT file_name,
  """ + ",\n  ".join(f"{_json_column_sql(f)} AS {f.name}" for f in atomic_schema().fields) + """
FROM event_json WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'"""
