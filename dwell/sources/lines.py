"""Enriched event lines: scan text files, validate each line, decode it to typed events.

An enriched line is one event written as tab-separated fields.  Field kinds:

* ``string``    - text as is; an empty field is NULL
* ``timestamp`` - ``YYYY-MM-DD HH:MM:SS[.f]`` or ``YYYY-MM-DDTHH:MM:SS[.f][Z]``, UTC
* ``bigint``    - a 64-bit integer
* ``boolean``   - ``0`` or ``1``
* ``contexts``  - a JSON envelope ``{"schema": ..., "data": [{"schema": URI, "data": {...}}, ...]}``
  whose entities become one array column per wanted type, named
  ``contexts_<vendor>_<name>_<major>``; URIs look like
  ``<registry>:<vendor>/<name>/jsonschema/<major>-<minor>-<patch>``.

Everything is a column expression (``split``, ``try_cast``, ``try_parse_json``,
``variant_get``), so decoding runs inside Spark's JVM, one pass per line, and
the verdict on a line depends on that line alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions import one_json_value
from dwell.schema import UA_CONTEXT_TYPE, WEB_PAGE_CONTEXT_TYPE, atomic_schema

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MOST_LISTING_TASKS = 256

# The enriched line layout, field by field, in line order.
ENRICHED_LAYOUT: list[tuple[str, str]] = [
    ("app_id", "string"),
    ("platform", "string"),
    ("collector_tstamp", "timestamp"),
    ("dvce_created_tstamp", "timestamp"),
    ("derived_tstamp", "timestamp"),
    ("event_name", "string"),
    ("event_id", "string"),
    ("name_tracker", "string"),
    ("user_id", "string"),
    ("user_ipaddress", "string"),
    ("domain_userid", "string"),
    ("domain_sessionidx", "bigint"),
    ("network_userid", "string"),
    ("domain_sessionid", "string"),
    ("page_title", "string"),
    ("page_urlscheme", "string"),
    ("page_urlhost", "string"),
    ("page_urlport", "bigint"),
    ("page_urlpath", "string"),
    ("page_urlquery", "string"),
    ("refr_urlhost", "string"),
    ("refr_medium", "string"),
    ("useragent", "string"),
    ("dvce_ismobile", "boolean"),
    ("contexts", "contexts"),
]


@dataclass(frozen=True)
class ContextType:
    """A context entity type to extract from an envelope."""

    vendor: str
    name: str
    major: int
    element_type: T.StructType

    @property
    def column(self) -> str:
        return f"contexts_{self.vendor.replace('.', '_')}_{self.name}_{self.major}"


DEFAULT_CONTEXTS = [
    ContextType("com.example", "web_page", 1, WEB_PAGE_CONTEXT_TYPE.elementType),
    ContextType("com.example", "ua_parser_context", 1, UA_CONTEXT_TYPE.elementType),
]

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)\z"
_INT_TEXT = r"^-?\d+\z"


def parse_utc_timestamp(text: Column) -> Column:
    """A timestamp written with a space or 'T', optional fraction and optional 'Z', read as UTC.

    NULL if it is not a real time.  The zone is written out before the cast,
    so the session time zone does not matter.
    """
    iso = F.regexp_replace(F.regexp_replace(text, " ", "T"), r"Z\z", "")
    return F.when(text.rlike(_TIME_TEXT), F.concat(iso, F.lit("Z")).try_cast("timestamp"))


def _field_ok(kind: str, text: Column, parsed: Column | None = None) -> Column:
    """True when a non-empty field of the given kind holds a valid value."""
    if kind == "timestamp":
        return parse_utc_timestamp(text).isNotNull()
    if kind == "bigint":
        return text.rlike(_INT_TEXT) & text.try_cast("bigint").isNotNull()
    if kind == "boolean":
        return text.isin("0", "1")
    if kind == "contexts":
        return envelope_ok(one_json_value(text) if parsed is None else parsed)
    return F.lit(True)


def envelope_ok(parsed: Column) -> Column:
    """A parsed JSON object whose 'data' is an array of objects, each with a string 'schema'
    and an object 'data'.  ``parsed`` is the result of ``one_json_value`` (NULL if not JSON)."""
    entities = F.try_variant_get(parsed, "$.data", "array<variant>")
    each_ok = F.forall(entities, lambda e: F.coalesce(
        (F.schema_of_variant(F.variant_get(e, "$.schema", "variant")) == "STRING")
        & F.try_variant_get(e, "$.data", "map<string,variant>").isNotNull(),
        F.lit(False)))
    return F.coalesce(entities.isNotNull() & each_ok, F.lit(False))


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _problem(parts: Column, parsed: dict[int, Column], layout: list[tuple[str, str]]) -> Column:
    bad_value = F.lit(False)
    bad_contexts = F.lit(False)
    for i, (_, kind) in enumerate(layout):
        if kind == "string":
            continue
        text = F.get(parts, i)
        bad = (text != "") & ~_field_ok(kind, text, parsed.get(i))
        if kind == "contexts":
            bad_contexts = bad_contexts | bad
        else:
            bad_value = bad_value | bad
    return (F.when(F.size(parts) != len(layout), F.lit("field_count"))
            .when(bad_value, F.lit("bad_value"))
            .when(bad_contexts, F.lit("bad_contexts")))


def line_problem(line: str | Column = "line", layout: list[tuple[str, str]] | None = None) -> Column:
    """Why a line cannot be decoded: 'field_count', 'bad_value', 'bad_contexts', or NULL if valid."""
    layout = layout or ENRICHED_LAYOUT
    line = F.col(line) if isinstance(line, str) else line
    return _problem(_fields(line), {}, layout)


def validate_lines(lines: DataFrame, layout: list[tuple[str, str]] | None = None,
                   keep_line: bool = False) -> DataFrame:
    """(file_name, line_no, problem) for every line that cannot be decoded; ``keep_line`` adds the line.

    Valid lines are dropped by a generator: a filter would be pushed below the
    split and repeat it for every field.
    """
    layout = layout or ENRICHED_LAYOUT
    return (_split_and_parse(lines, layout, ("file_name", "line_no"))
            .select("file_name", "line_no", F.explode(F.array_compact(F.array(_problem_of_parsed(layout)))).alias("problem"),
                    *(["line"] if keep_line else [])))


def _split_and_parse(lines: DataFrame, layout: list[tuple[str, str]],
                     keep: tuple[str, ...]) -> DataFrame:
    """Split each line once and parse each context envelope once (as VARIANT).

    The split stands in a generator of one row; in a projection it would be
    written out again wherever a field is used.
    """
    text = {i: F.get("_parts", i) for i, (_, kind) in enumerate(layout) if kind == "contexts"}
    envelopes = [F.when(field != "", one_json_value(field)).alias(f"_env{i}") for i, field in text.items()]
    cols = [c for c in keep if c in lines.columns]
    split = lines.select(*cols, "line", F.explode(F.array(_fields(F.col("line")))).alias("_parts"))
    return split.select(*cols, "line", "_parts", *envelopes)


def _problem_of_parsed(layout: list[tuple[str, str]]) -> Column:
    parsed = {i: F.col(f"_env{i}") for i, (_, kind) in enumerate(layout) if kind == "contexts"}
    return _problem(F.col("_parts"), parsed, layout)


def require_valid(lines: DataFrame, layout: list[tuple[str, str]] | None = None) -> DataFrame:
    """Fail the job, naming the line, as soon as an invalid line is read.

    The guard sits in a filter, so Catalyst cannot prune it away even when no
    column of the result is used (``count()`` still fails).
    """
    return _guarded(_split_and_parse(lines, layout or ENRICHED_LAYOUT,
                                     ("file_name", "line_no")), layout or ENRICHED_LAYOUT)


def _invalid_line_error(parsed: DataFrame, problem: Column) -> Column:
    """An error naming the file and line number (when known), the problem and the line."""
    where = (F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
             if "file_name" in parsed.columns else F.lit("?"))
    return F.raise_error(F.concat(F.lit("invalid enriched line "), where, F.lit(" ("), problem,
                                  F.lit("): "), F.col("line")))


def _guarded(parsed: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    problem = _problem_of_parsed(layout)
    guard = F.when(problem.isNull(), F.lit(True)).otherwise(_invalid_line_error(parsed, problem))
    return parsed.where(guard)


_ENTITIES = "array<struct<schema:string,data:variant>>"


def _entities_of(ct: ContextType, entities: Column) -> Column:
    """The typed ``data`` of the entities of one context type, in envelope order; NULL if none."""
    prefix = f"{ct.vendor}/{ct.name}/jsonschema/{ct.major}-"
    kept = F.filter(entities, lambda e: F.substring_index(e["schema"], ":", -1).startswith(prefix))
    typed = F.transform(kept, lambda e: F.try_variant_get(e["data"], "$",
                                                          ct.element_type.simpleString()))
    return F.when(F.size(kept) > 0, typed)


def decode_lines(lines: DataFrame, layout: list[tuple[str, str]] | None = None,
                 contexts: list[ContextType] | None = None, strict: bool = False,
                 keep_position: bool = False, spread: int | None = None) -> DataFrame:
    """Decode enriched lines into atomic events (valid lines only).

    Each line is split once and each context envelope parsed once; validity
    is a filter over those columns and decoding a projection after it.
    Columns the layout lacks are NULL; the result has the flat atomic event
    columns and one array column per entry of ``contexts`` (plus file_name and
    line_no with ``keep_position``).  Entities may be spread over several
    context fields; they are taken in field order.  ``strict`` fails the
    job on the first invalid line instead of skipping it.  ``spread``
    round-robins the lines over that many partitions first, for inputs with
    few large unsplittable (gzip) files.
    """
    layout = layout or ENRICHED_LAYOUT
    contexts = DEFAULT_CONTEXTS if contexts is None else contexts
    if spread:
        lines = lines.repartition(spread)
    keep = ("file_name", "line_no") if (strict or keep_position) else ()
    parsed = _split_and_parse(lines, layout, keep)
    parts = F.col("_parts")
    cols: list[Column] = []
    fields: list[Column] = []
    for i, (name, kind) in enumerate(layout):
        text = F.nullif(F.get(parts, i), F.lit(""))
        if kind == "string":
            cols.append(text.alias(name))
        elif kind == "timestamp":
            cols.append(parse_utc_timestamp(text).alias(name))
        elif kind == "bigint":
            cols.append(text.try_cast("bigint").alias(name))
        elif kind == "boolean":
            cols.append((text == "1").alias(name))
        elif kind == "contexts":
            fields.append(F.try_variant_get(F.col(f"_env{i}"), "$.data", _ENTITIES))
    none = F.array().cast(_ENTITIES)
    entities = fields[0] if len(fields) == 1 else F.concat(none, *(F.coalesce(f, none) for f in fields))
    cols.extend(_entities_of(ct, entities).alias(ct.column) for ct in contexts)
    # A valid line becomes one decoded row and an invalid one none (or an
    # error in strict mode).  Using a generator rather than a filter keeps the
    # split and the envelope parse in the projection below it, so each runs
    # once per line; a filter would be pushed below that projection and
    # repeat both.
    problem = _problem_of_parsed(layout)
    one = F.array(F.struct(*cols))
    rows = F.when(problem.isNull(), one)
    if strict:
        rows = rows.otherwise(_invalid_line_error(parsed, problem))
    position = [c for c in ("file_name", "line_no") if keep_position and c in lines.columns]
    decoded = parsed.select(*position, F.inline(rows))
    flat = [_conformed(decoded, f) for f in atomic_schema().fields if not f.name.startswith("contexts_")]
    return decoded.select(*position, *flat, *(ct.column for ct in contexts))


def _conformed(df: DataFrame, field: T.StructField) -> Column:
    c = F.col(field.name) if field.name in df.columns else F.lit(None)
    return c.cast(field.dataType).alias(field.name)


def read_lines(spark: SparkSession, path: str | list[str], positions: bool = False) -> DataFrame:
    """Scan a file or folder tree of text files, plain or gzip, into one row per line.

    Lines end at ``\\n``; a blank line gives an empty string.  Any path Spark's
    Hadoop file systems can read works (local, HDFS, object stores).

    With ``positions``, also returns ``file_name`` and the 1-based ``line_no``
    within the file.  Line numbers are exact for split files too: rows of a
    split keep their read order, and per-split line counts (one small row per
    split) are summed over the earlier splits of the same file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    # By default each folder of a large tree is listed by a task of its own, which takes longer to start than to run.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), MOST_LISTING_TASKS))
    try:
        raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
               .text(paths))
    finally:
        spark.conf.set(LISTING_TASKS, before)
    if not positions:
        return raw.select(F.col("value").alias("line"))
    rows = raw.select(F.col("value").alias("line"),
                      F.col("_metadata.file_path").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_seq"))
    splits = rows.groupBy("file_name", "_block").agg(F.min("_seq").alias("_first"),
                                                      F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (rows.join(offsets, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def load_enriched_events(spark: SparkSession, path: str | list[str], strict: bool = False,
                         quarantine_path: str | None = None,
                         layout: list[tuple[str, str]] | None = None,
                         contexts: list[ContextType] | None = None) -> DataFrame:
    """Path of enriched text files to atomic events in one call.

    Invalid lines are left out; with ``quarantine_path`` they are written there
    first as (file_name, line_no, problem, line).  ``strict`` instead fails the
    job, naming the first invalid line.
    """
    lines = read_lines(spark, path, positions=strict or quarantine_path is not None)
    if quarantine_path is not None and not strict:
        validate_lines(lines, layout, keep_line=True).write.mode("overwrite").parquet(quarantine_path)
    return decode_lines(lines, layout, contexts, strict=strict)


# Reference SQL (DuckDB) for the tests: validity and decoding of the enriched
# line layout stated over the enriched_lines table.
_TIME_SQL = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?|T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)\z"


def _time_ok_sql(f: str) -> str:
    return (f"({f} = '' OR (regexp_full_match({f}, '{_TIME_SQL}') AND "
            f"try_cast(replace(replace({f}, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL))")


def _int_ok_sql(f: str) -> str:
    return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND try_cast({f} AS BIGINT) IS NOT NULL))"


LINE_FIELDS_CTE = """
f AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS p FROM enriched_lines),
judged AS (
  SELECT *, CASE
    WHEN len(p) <> 25 THEN 'field_count'
    WHEN NOT (""" + " AND ".join(
    [_time_ok_sql(f"p[{i}]") for i in (3, 4, 5)] + [_int_ok_sql(f"p[{i}]") for i in (12, 18)]
    + ["p[24] IN ('', '0', '1')"]) + """) THEN 'bad_value'
    WHEN p[25] <> '' AND NOT coalesce(CASE WHEN json_valid(p[25]) THEN
      json_type(p[25]) = 'OBJECT' AND json_type(p[25], '$.data') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(p[25], '$.data[*]'), lambda e:
            json_type(e) = 'OBJECT' AND json_type(e, '$.schema') = 'VARCHAR'
            AND json_type(e, '$.data') = 'OBJECT')), true) END, false) THEN 'bad_contexts'
  END AS problem
  FROM f)"""

VALIDATE_LINES_SQL = "WITH" + LINE_FIELDS_CTE + """
SELECT file_name, line_no, problem FROM judged WHERE problem IS NOT NULL"""


def _ts_sql(f: str) -> str:
    return f"CAST(replace(replace(nullif({f}, ''), 'T', ' '), 'Z', '') AS TIMESTAMP)"


def _first_entity_sql(name: str) -> str:
    return (f"list_filter(CASE WHEN p[25] = '' THEN NULL ELSE json_extract(p[25], '$.data[*]') END, "
            f"lambda e: split_part(e ->> '$.schema', ':', -1) LIKE 'com.example/{name}/jsonschema/1-%')[1]")


# Decoded events as the model reads them (timestamps as UTC wall time).
DECODED_LINES_CTE = LINE_FIELDS_CTE + """,
decoded AS (
  SELECT nullif(p[7], '') AS event_id, nullif(p[2], '') AS platform,
    nullif(p[6], '') AS event_name, """ + _ts_sql("p[5]") + """ AS derived_tstamp,
    """ + _ts_sql("p[4]") + """ AS dvce_created_tstamp,
    """ + _first_entity_sql("web_page") + """ ->> '$.data.id' AS pvid
  FROM judged WHERE problem IS NULL)"""


def _decoded_field_sql(i: int, kind: str) -> str:
    text = f"nullif(p[{i + 1}], '')"
    if kind == "timestamp":
        return _ts_sql(f"p[{i + 1}]")
    if kind == "bigint":
        return f"CAST({text} AS BIGINT)"
    if kind == "boolean":
        return f"({text} = '1')"
    return text


def _entity_list_sql(name: str, fields: list[str]) -> str:
    entities = (f"list_filter(CASE WHEN p[25] = '' THEN NULL ELSE json_extract(p[25], '$.data[*]') "
                f"END, lambda e: split_part(e ->> '$.schema', ':', -1) "
                f"LIKE 'com.example/{name}/jsonschema/1-%')")
    pack = ", ".join(f"{f} := e ->> '$.data.{f}'" for f in fields)
    return (f"CASE WHEN len({entities}) > 0 THEN "
            f"list_transform({entities}, lambda e: struct_pack({pack})) END")


def _decoded_columns_sql() -> str:
    from dwell.schema import UA_FIELDS

    by_name = {name: _decoded_field_sql(i, kind) for i, (name, kind) in enumerate(ENRICHED_LAYOUT)}
    by_name["contexts_com_example_web_page_1"] = _entity_list_sql("web_page", ["id"])
    by_name["contexts_com_example_ua_parser_context_1"] = _entity_list_sql(
        "ua_parser_context", [f for f, _ in UA_FIELDS])
    cols = []
    for field in atomic_schema().fields:
        expr = by_name.get(field.name)
        if expr is None:
            expr = f"CAST(NULL AS {_duck_type(field.dataType)})"
        cols.append(f"{expr} AS {field.name}")
    return ",\n  ".join(cols)


def _duck_type(dtype: T.DataType) -> str:
    return {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN",
            "timestamp": "TIMESTAMP"}[dtype.simpleString()]


# All 64 atomic columns of the valid lines, with file name and line number.
DECODE_EVENTS_SQL = "WITH" + LINE_FIELDS_CTE + """
SELECT file_name, line_no,
  """ + _decoded_columns_sql() + """
FROM judged WHERE problem IS NULL"""

# Every line of the table once per row it has: what reading the files written
# from it must return.
READ_LINES_SQL = "SELECT line FROM enriched_lines"
