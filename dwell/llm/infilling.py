"""Fill-in-the-middle examples: texts cut in three at random units and rearranged.

A unit is a run of ASCII letters or any other single character, so no word is
cut.  Work runs on columns of Arrow arrays: texts are split into lists of units,
the units flattened with the number of the list each came from, numbered, and
filtered by the part of the text that they fall in; each part's lists are
built anew and joined to text.  Long texts go through this in pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
FIM_PERCENT = 90
SPM_PERCENT = 20
PIECE_BYTES = 1 << 20

#: One unit in UTF-8 bytes: letters, or a character of one or more bytes.
_UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xff]|[\x80-\xff][\x80-\xbf]*)"
#: Where a unit other than letters starts.
_UNIT_START = re.compile(rb"[^A-Za-z\x80-\xbf]")
#: Never part of UTF-8 text.
_BREAK = b"\xff"
_NOTHING = pa.scalar(b"", pa.large_binary())


def _draw(key: Column, number: int) -> Column:
    """One of the eight 32-bit numbers in the hash of ``key``."""
    return F.conv(F.substring(key, 8 * number + 1, 8), 16, 10).cast("long")


def _pieces(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Texts cut between units into pieces of about a megabyte, with the number of the text that each is from."""
    pieces, parents = [], []
    for number, text in enumerate(texts):
        data, at = memoryview(text.as_buffer()).cast("B"), 0
        while len(data) - at > PIECE_BYTES and (unit := _UNIT_START.search(data, at + PIECE_BYTES)):
            pieces.append(data[at:unit.start()])
            parents.append(number)
            at = unit.start()
        pieces.append(data[at:])
        parents.append(number)
    return pa.array(pieces, pa.large_binary()), pa.array(parents, pa.int64())


def _starts(counts: pa.Array) -> pa.Array:
    """Sum of the counts before each one, and of all."""
    return pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts.cast(pa.int64()))])


def _joined(values: pa.Array, counts: pa.Array) -> pa.Array:
    """Successive runs of ``values``, of the given lengths, each joined to one value."""
    return pc.binary_join(pa.ListArray.from_arrays(_starts(counts).cast(pa.int32()), values), _NOTHING)


def _per_text(numbers: pa.Array, parents: pa.Array) -> pa.Array:
    """Sum of the numbers of each text's pieces; every text has a piece."""
    return (pa.table([parents, numbers], ["text", "n"]).group_by("text", use_threads=False)
            .aggregate([("n", "sum")]).sort_by("text")["n_sum"].combine_chunks())


def cut_in_three(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Units in each text, and its prefix, middle and suffix.

    ``first`` and ``second`` are random numbers; their remainders by the number
    of places to cut at are the places.
    """
    pieces, parents = _pieces(texts)
    marked = pc.replace_substring_regex(pieces, _UNIT, rb"\1" + _BREAK)
    units = pc.split_pattern(marked, _BREAK)
    counts = pc.subtract(pc.list_value_length(units), 1)  # nothing follows the last break
    total = _per_text(counts, parents)
    places = pc.add(total, 1)
    cuts = [pc.subtract(x, pc.multiply(pc.divide(x, places), places)) for x in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    of_piece = pc.list_parent_indices(units)
    units = pc.list_flatten(units)
    real = pc.not_equal(units, b"")
    of_piece, units = pc.filter(of_piece, real), pc.filter(units, real)
    before = _starts(total)
    of_text = pc.take(parents, of_piece)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(before, of_text))
    after_low = pc.greater_equal(ordinal, pc.take(low, of_text))
    after_high = pc.greater_equal(ordinal, pc.take(high, of_text))
    roles = [(pc.invert(after_low), low), (pc.and_not(after_low, after_high), pc.subtract(high, low)),
             (after_high, pc.subtract(total, high))]
    return total, [_joined(pc.filter(units, role), lengths) for role, lengths in roles]


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            size = n = 0
            while at + n < batch.num_rows and (n == 0 or size < PIECE_BYTES):
                size += len(batch.column("text")[at + n].as_buffer())
                n += 1
            yield _examples(batch.slice(at, n))
            at += n


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    total, parts = cut_in_three(texts, batch.column("first"), batch.column("second"))
    prefix, middle, suffix = parts
    mark = {name: pa.scalar(name.encode(), pa.large_binary()) for name in (PREFIX, SUFFIX, MIDDLE, "")}
    psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
    spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
    form = batch.column("form")
    plain = pc.or_(pc.equal(form, "plain"), pc.match_substring_regex(texts, MARKS))
    plain = pc.or_(plain, pc.equal(pc.binary_length(texts), 0))
    form = pc.if_else(plain, "plain", form)
    output = pc.case_when(pc.make_struct(plain, pc.equal(form, "psm")), texts.cast(pa.large_binary()), psm, spm)
    chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(p.cast(pa.large_string())).cast(pa.int64()))
             for p in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), total, form, *chars, output.cast(pa.string())],
                                      names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, the text as it is.  ``fim_percent`` of the documents
    are rearranged, of these ``spm_percent`` in the second form.  All choices hang
    on the seed and the document's id alone, so reruns agree and equal texts of
    different documents are cut differently.

    An empty or null text is plain and gives an empty output, and so is a text
    that holds one of the three marks, which could not be taken apart again.  Rows that share an
    id are cut at the same draws; a row without an id draws as if it were empty.
    """
    row = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    form = (F.when(_draw(F.col("key"), 2) % 100 >= fim_percent, "plain")
            .when(_draw(F.col("key"), 3) % 100 < spm_percent, "spm").otherwise("psm"))
    drawn = row.withColumn("key", key).select("doc_id", "text", _draw(F.col("key"), 0).alias("first"),
                                              _draw(F.col("key"), 1).alias("second"), form.alias("form"))
    return drawn.mapInArrow(_rearranged, "doc_id long, n long, form string, prefix_chars long, "
                                         "middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged ``output`` was made from."""
    parts = F.split(F.col(output), MARKS, -1)
    first, second, middle = parts[1], parts[2], parts[3]
    return (F.when(F.col(form) == "psm", F.concat(first, middle, second))
            .when(F.col(form) == "spm", F.concat(second, middle, first)).otherwise(F.col(output)))
