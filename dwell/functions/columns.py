"""Column expressions shared by the model operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell.schema import UA_FIELDS

HEARTBEAT_SECONDS = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_context(array_col: str | Column, field: str | None = None) -> Column:
    """Element 0 of a context array, or one field of it.

    NULL when the array is NULL or empty (``get`` never raises, unlike ``[0]``
    under ANSI mode).
    """
    first = F.get(_col(array_col), 0)
    return first if field is None else first.getField(field)


def page_view_id(web_page_col: str | Column) -> Column:
    """The page view id of an event: the ``id`` of its first web-page context."""
    return first_context(web_page_col, "id")


def one_json_value(text: Column) -> Column:
    """``text`` parsed as VARIANT if it is exactly one JSON value, else NULL.

    The parser stops after the first value, so the text is read as the first
    element of an array that ends in the text's own length; anything more in
    the text changes that array.  Objects that repeat a key are not valid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))
    return F.transform(F.array(F.try_variant_get(listed, "$", "array<variant>")), lambda found: F.when(
        (F.size(found) == 2) & (F.try_variant_get(F.get(found, 1), "$", "int") == F.length(text)),
        F.get(found, 0)))[0]


def event_flag(event_name: str, col: str | Column = "event_name") -> Column:
    """1 if the event has the given (exact, case-sensitive) name, else 0, also for NULL."""
    return F.when(_col(col) == F.lit(event_name), 1).otherwise(0)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down (independent of the session time zone)."""
    return F.unix_seconds(_col(ts))


def heartbeat_bucket(ts: str | Column, heartbeat: int = HEARTBEAT_SECONDS) -> Column:
    """Number of the epoch-aligned ``heartbeat``-second bucket of a timestamp; NULL for NULL."""
    return F.floor(epoch_seconds(ts) / F.lit(heartbeat)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def user_agent_fields(ua_col: str | Column) -> list[Column]:
    """The eleven fields of the first parsed user-agent context as flat columns."""
    return [first_context(ua_col, field).alias(flat) for field, flat in UA_FIELDS]
