"""Every context entity of enriched lines, whatever its type, in one table per type.

``decode_lines`` takes entities of types that are named in advance.  Here the types are
those that the lines hold: an entity of a vendor, name or version never seen
before gets its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.sources.lines import _ENTITIES, ENRICHED_LAYOUT, LINE_FIELDS_CTE, _problem_of_parsed, _split_and_parse

_SCHEMA = r"^registry:([^/]+)/([^/]+)/[^/]+/([^/]+)\z"
ENTITY_COLUMNS = ["file_name", "line_no", "position", "root_id", "vendor", "name", "version", "data"]
TYPE_COLUMNS = ["entity_vendor", "entity_name", "entity_major"]


def context_entities(lines: DataFrame, layout: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per entity of each valid line: its place, the line's event id, its type and its data as JSON text.

    ``position`` counts from 1 through the line's context fields, in field order.
    ``vendor``, ``name`` and ``version`` are NULL for a schema that is not written
    ``registry:VENDOR/NAME/FORMAT/VERSION``.  Invalid lines and lines without entities
    give no rows.  Each line is split and each envelope parsed once.
    """
    layout = layout or ENRICHED_LAYOUT
    names = [name for name, _ in layout]
    none = F.array().cast(_ENTITIES)
    found = [F.coalesce(F.try_variant_get(F.col(f"_env{i}"), "$.data", _ENTITIES), none)
             for i, (_, kind) in enumerate(layout) if kind == "contexts"]
    event_id = F.nullif(F.get("_parts", names.index("event_id")), F.lit(""))
    # The condition stays inside the generator; as a filter it would repeat the split and the parse.
    entities = (_split_and_parse(lines, layout, ("file_name", "line_no"))
                .select("file_name", "line_no", event_id.alias("root_id"),
                        F.posexplode(F.when(_problem_of_parsed(layout).isNull(), F.concat(*found)))
                        .alias("place", "entity")))
    schema = F.col("entity.schema")
    part = {name: F.when(schema.rlike(_SCHEMA), F.regexp_extract(schema, _SCHEMA, k + 1)).alias(name)
            for k, name in enumerate(("vendor", "name", "version"))}
    return entities.select("file_name", "line_no", (F.col("place") + 1).alias("position"), "root_id", *part.values(),
                           F.to_json("entity.data").alias("data"))


def write_entity_tables(entities: DataFrame, path: str) -> None:
    """Write ``context_entities`` rows to one table per vendor, name and major version, in one pass.

    The tables are the folders ``entity_vendor=V/entity_name=N/entity_major=M`` of
    ``path``.  Rows are first dealt out by type, so that a type seen in every part of the
    input does not get a file from each task; Spark cuts common types into several
    files and puts rare ones together in a task.
    """
    typed = entities.select("*", F.col("vendor").alias("entity_vendor"), F.col("name").alias("entity_name"),
                            F.substring_index("version", "-", 1).alias("entity_major"))
    typed.hint("rebalance", *TYPE_COLUMNS).write.mode("overwrite").partitionBy(*TYPE_COLUMNS).parquet(path)


def contexts_from_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables of all entities in ``lines`` to ``output_dir/contexts``; returns the rows of all of them."""
    path = f"{output_dir.rstrip('/')}/contexts"
    entities = context_entities(lines)
    write_entity_tables(entities, path)
    types = ", ".join(f"{name} string" for name in TYPE_COLUMNS)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entities.schema.fields)
    return spark.read.schema(f"{columns}, {types}").parquet(path).select(*ENTITY_COLUMNS)


# Reference SQL (DuckDB) for the tests.  The JSON text is DuckDB's own, so compare it by value.
CONTEXTS_FROM_LINES_SQL = "WITH" + LINE_FIELDS_CTE + r""",
listed AS (
  SELECT file_name, line_no, nullif(p[7], '') AS root_id, json_extract(p[25], '$.data[*]') AS entities
  FROM judged WHERE problem IS NULL AND p[25] <> ''),
single AS (
  SELECT file_name, line_no, root_id, unnest(entities) AS entity,
    CAST(generate_subscripts(entities, 1) AS INTEGER) AS position FROM listed),
typed AS (SELECT *, regexp_extract(entity ->> '$.schema', '^registry:([^/]+)/([^/]+)/[^/]+/([^/]+)$',
  ['vendor', 'name', 'version']) AS t FROM single)
SELECT file_name, line_no, position, root_id, nullif(t.vendor, '') AS vendor, nullif(t.name, '') AS name,
  nullif(t.version, '') AS version, CAST(json_extract(entity, '$.data') AS VARCHAR) AS data
FROM typed"""
