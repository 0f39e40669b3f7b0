"""Removal of repeated passages by a depth-limited radix sort of suffixes.

Suffixes matter only through their first 100 bytes, so two suffixes that agree
there belong to one group, and all but the first member of a group start a
repeated window.  Sorting runs by most significant digit first, and each pass
keeps only groups with more than one member:

1. The first digit is the window's minimizer, the smallest hash among its
   32-byte strings.  Neighbouring windows share it, so a run of about 35 windows
   is one row.  Runs whose minimizer occurs once are unique and end here; runs
   that equal an earlier run as a whole are repeated as a whole.
2. The second digit is the hash of the whole window, for what is still open.
   32 bits of an independent hash go with it: windows that differ would agree in
   both once in about 2**95 pairs, and a terabyte has about 2**72 pairs.

Rows of documents that share an id are told apart by a copy number.

Before each shuffle, tasks settle what repeats among their own rows, which
leaves a few rows per task of even the most frequent passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.text_hashes import CHECK_VALUES, mixed, prefix_hashes, span_hashes
from dwell.sources.tables import stored

LENGTH = 100
DIGIT = 32
STEP = 1 << 15
_SPAN = 128

OPEN, REPEATED, UNDECIDED = 2, 1, 0


def _runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share a minimizer: digit, hash of all their bytes, first window, windows."""
    for begin in range(0, len(text) - LENGTH + 1, STEP):
        data = np.frombuffer(text, np.uint8, min(STEP + LENGTH - 1, len(text) - begin), begin)
        sums = prefix_hashes(data)
        starts = np.arange(len(data) - DIGIT + 1)
        digits = span_hashes(sums, starts, starts + DIGIT)
        least, where, width = digits, starts.astype(np.int32), 1
        covered = LENGTH - DIGIT + 1
        while width < covered:
            shift = min(width, covered - width)
            right = least[shift:] < least[:-shift]
            where = np.where(right, where[shift:], where[:-shift])
            least = np.minimum(least[shift:], least[:-shift])
            width += shift
        first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
        count = np.diff(np.append(first, len(where)))
        whole = span_hashes(sums, first, first + count + LENGTH - 1)
        yield digits[where[first]], whole + (where[first] - first).astype(np.uint64), first + begin, count


def _settle(digit: np.ndarray, content: np.ndarray, doc: np.ndarray, copy: np.ndarray, at: np.ndarray) -> tuple:
    """Decide those of a task's rows that need no other task; they get keys of their own.

    Rows keep the order of the texts, in which neighbours compress well.
    """
    order = np.lexsort((at, copy, doc, content, digit))
    digit, content, doc, copy, at = (column[order] for column in (digit, content, doc, copy, at))
    new_digit = np.concatenate([[True], digit[1:] != digit[:-1]])
    new_content = new_digit | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_digit) - 1
    crowded = (np.bincount(group, new_content) > 2)[group]
    state = np.where(~new_content, REPEATED, np.where(crowded, OPEN, UNDECIDED)).astype(np.int32)
    alone = ~new_digit & (state != UNDECIDED)
    own = mixed(mixed(doc.view(np.uint64) + copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
                + at.view(np.uint64))
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return tuple(column[back] for column in (np.where(alone, own, digit).view(np.int64), content.view(np.int64),
                                             doc, copy, at, state))


_ROW = "digit long, content long, doc long, copy int, at long, state int"
_TYPES = (np.uint64, np.uint64, np.int64, np.int32, np.int64)


def _settled(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate([np.zeros(0, kind), *(f[k] for f in found)]) for k, kind in enumerate(_TYPES)]
    digit, content, *place = columns
    settled = _settle(*columns) if len(digit) else (
        digit.view(np.int64), content.view(np.int64), *place, np.zeros(0, np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in settled],
                                      names=["digit", "content", "doc", "copy", "at", "state"])


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, copy, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            for digit, whole, first, count in _runs((text.as_py() or "").encode()):
                found.append((digit, whole, np.full(len(first), doc, np.int64), np.full(len(first), copy, np.int32),
                              first * _SPAN + count))
        yield _settled(found)


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, copy, text, runs in zip(*(batch.column(k) for k in range(4))):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            sums, runs = prefix_hashes(data), runs.values.to_numpy()
            first, count = runs // _SPAN, runs % _SPAN
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            whole = span_hashes(sums, at, at + LENGTH)
            check = span_hashes(prefix_hashes(data, CHECK_VALUES), at, at + LENGTH) >> np.uint64(32)
            found.append((whole, check, np.full(len(at), doc.as_py(), np.int64),
                          np.full(len(at), copy.as_py(), np.int32), at * _SPAN + 1))
        yield _settled(found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_bytes, removed, spans, digests = [], [], [], [], []
        for text, runs in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                found = runs.values.to_numpy()
                first = found // _SPAN
                np.add.at(edges, first, 1)
                np.add.at(edges, first + found % _SPAN + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            texts.append(kept)
            n_bytes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(n_bytes, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _sorted_groups(rows: DataFrame) -> DataFrame:
    """Rows with ``state`` decided: repeated, open, or undecided where the digit is unique.

    A task that found a digit open sends on only one of its rows, which opens the digit for all tasks.
    """
    by_content = Window.partitionBy("digit", "content").orderBy("doc", "copy", "at")
    by_digit = Window.partitionBy("digit")
    state = (F.when((F.col("state") == REPEATED) | (F.col("turn") > 1), REPEATED)
             .when((F.col("crowded") == OPEN) | (F.col("lo") != F.col("hi")), OPEN).otherwise(UNDECIDED))
    return (rows.withColumn("turn", F.row_number().over(by_content))
            .withColumn("lo", F.min("content").over(by_digit)).withColumn("hi", F.max("content").over(by_digit))
            .withColumn("crowded", F.max("state").over(by_digit))
            .select("doc", "copy", "at", state.alias("state")))


def _runs_by_document(rows: DataFrame, state: int) -> DataFrame:
    return rows.where(F.col("state") == state).groupBy("doc", "copy").agg(F.collect_list("at").alias("runs"))


def _numbered(texts: DataFrame) -> DataFrame:
    """``texts`` with ``copy``: 0, or the row's number in text order where rows share an id.

    Only rows of repeated ids move.  Rows with equal numbers in two evaluations
    have equal texts, so the numbers can be joined on.
    """
    repeated = stored(texts.where("doc is not null").groupBy("doc").count().where("count > 1").select("doc"),
                      "repeated_ids")
    in_order = Window.partitionBy("doc").orderBy("text")
    return (texts.join(repeated, "doc", "left_anti").select("doc", F.lit(0).alias("copy"), "text")
            .union(texts.join(repeated, "doc", "left_semi")
                   .select("doc", F.row_number().over(in_order).alias("copy"), "text")))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the bytes of any 100-byte string that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Rows that share an id are documents of their own, in text order.
    Columns: doc_id, kept_text (binary: a cut may split a character), n_bytes,
    n_removed, n_spans (removed runs) and kept_sha256.  Null texts are empty.
    Rows without an id are left whole.
    """
    texts = _numbered(docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")))
    named = texts.where("doc is not null and octet_length(text) >= 100")
    runs = stored(_sorted_groups(named.mapInArrow(_first_pass, _ROW)).where(F.col("state") != UNDECIDED), "runs")
    unsettled = named.join(_runs_by_document(runs, OPEN), ["doc", "copy"]).select("doc", "copy", "text", "runs")
    windows = stored(_sorted_groups(unsettled.mapInArrow(_second_pass, _ROW)).where(F.col("state") == REPEATED),
                     "windows")
    repeated = _runs_by_document(runs.union(windows), REPEATED)
    return texts.join(repeated, ["doc", "copy"], "left").select("doc", "text", "runs").mapInArrow(
        _cut, "doc_id long, kept_text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
