"""How filters of a corpus overlap: what each removes after others, in every order.

Each filter's failing documents are kept as sorted lists of ids, one list per
part of the corpus and id range.  What a filter removes after others is its list
without theirs; these differences are taken by galloping merges, range by range,
and only their sizes are added up over the corpus.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.text_hashes import pieces
from dwell.sources.tables import stored

FILTERS = "ABCDE"
LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
#: Ids that are looked up in one stretch of another list.
STRETCH = 256

_ALL = bytes(range(256))
_NOT_CAPITAL = bytes(set(_ALL) - set(range(65, 91)))
_NOT_SYMBOL = bytes(set(_ALL) - set(SYMBOLS))
_CONTINUATION = bytes(range(128, 192))


def _fails(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Few words, few distinct ones, many capitals, any symbol."""
    n_words, words = 0, set()
    for piece in pieces(text):
        found = piece.split()
        n_words += len(found)
        words.update(found)
    chars = len(text.translate(None, _CONTINUATION))
    return (n_words < LEAST_WORDS, 100 * len(words) < DISTINCT_PERCENT * n_words,
            100 * len(text.translate(None, _NOT_CAPITAL)) > CAPITALS_PERCENT * chars,
            bool(text.translate(None, _NOT_SYMBOL)))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_buffer().to_pybytes() for x in batch.column("text")]
        fails = np.array([_fails(text) for text in texts], bool).reshape(-1, 4)
        digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), *(pa.array(column) for column in fails.T), pa.array(digests, pa.binary())],
            names=["id", "part", *FILTERS[:4], "digest"])


def failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             part_column: str = "source") -> DataFrame:
    """Per document: id, part, and whether it fails each of five filters.

    A: under 200 words.  B: less than half of the words distinct.  C: more than
    two per cent capitals.  D: a symbol of ``#$%&*|``.  E: the text of a document with a
    smaller id.  A null text counts as empty, a null part as an empty name.  Rows
    that share an id and a text are not copies of each other; a row without an
    id is no copy.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    judged = stored(texts.mapInArrow(_judged, "id long, part string, A boolean, B boolean, C boolean, D boolean, "
                                              "digest binary"), "judged")
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return (judged.join(firsts, ["id", "digest"], "left")
            .select("id", "part", *FILTERS[:4],
                    (F.col("id").isNotNull() & F.col("first").isNull()).alias("E")))


def _lists(filters: str, others: list[str]):
    """Turns rows sorted by part and id into one row per part, with a list of ids for each flag."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            part = batch.column("part").dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            lists = []
            for name in [*filters, *others]:
                flag = batch.column(name).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(flag)])[np.append(starts, len(ids))]
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[flag])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").take(pa.array(starts)), pa.array(np.diff(starts, append=len(ids)), pa.int64()), *lists],
                names=["part", "n_docs", *filters, *others])
    return run


def failing_lists(failing: DataFrame, filters: str = FILTERS, labels: tuple[str, ...] = ()) -> DataFrame:
    """Per part and id range: n_docs, and for each filter and label the sorted ids of the documents that have it.

    ``failing`` has id, part and one boolean column per filter and label.  The
    ranges are as long as an Arrow batch.  A row without an id stands at the start.
    """
    numbered = failing.select(F.coalesce("id", F.lit(-2**63)).alias("id"), "part",
                              *(F.coalesce(c, F.lit(False)).alias(c) for c in (*filters, *labels)))
    ranged = numbered.repartitionByRange("id").sortWithinPartitions("part", "id")
    lists = ", ".join(f"{c} array<long>" for c in (*filters, *labels))
    return ranged.mapInArrow(_lists(filters, list(labels)), f"part string, n_docs long, {lists}")


def _gallop(ids: np.ndarray, start: int, wanted: int) -> int:
    """First place from ``start`` on whose id is not below ``wanted``: steps double until they pass it."""
    step = 1
    while start + step <= len(ids) and ids[start + step - 1] < wanted:
        start, step = start + step, 2 * step
    return start + int(np.searchsorted(ids[start:start + step], wanted))


def absent(ids: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the sorted ``ids`` are in none of the other sorted lists.

    All lists are walked forward together: for each stretch of ids, each other
    list gallops to the stretch's range, and only what lies there is compared.
    """
    out = np.ones(len(ids), bool)
    at = [0] * len(others)
    for low in range(0, len(ids), STRETCH):
        stretch = ids[low:low + STRETCH]
        for k, other in enumerate(others):
            start = _gallop(other, at[k], stretch[0])
            at[k] = _gallop(other, start, stretch[-1])
            near = other[start:at[k] + 1]
            if len(near):
                place = np.searchsorted(near, stretch)
                out[low:low + STRETCH] &= near[np.minimum(place, len(near) - 1)] != stretch
    return out


def _sizes(filters: str, labels: list[str]):
    """Sizes of all differences between the lists of each part, for every filter and set of earlier ones."""
    n = len(filters)
    weight = [math.factorial(k) * math.factorial(n - 1 - k) for k in range(n)]
    names = ["part", "filter", "before", "n_docs", "failing", "gone", "removed", "unique_fails",
             *(f"{x}_lost" for x in labels), "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            part = parts.indices.to_numpy()
            rows = len(parts.dictionary)
            keys, parents = {}, {}
            lists = {c: batch.column(c) for c in (*filters, *labels)}
            known = np.unique(np.concatenate([x.flatten().to_numpy() for x in lists.values()]))
            for name, ids in lists.items():  # a row's ids follow those of the row before
                row = ids.value_parent_indices().to_numpy()
                keys[name] = row * len(known) + np.searchsorted(known, ids.flatten().to_numpy())
                parents[name] = part[row]
            marked = {(f, x): ~absent(keys[f], [keys[x]]) for f in filters for x in labels}
            count = lambda f, which: np.bincount(parents[f][which], minlength=rows)
            removed = {}
            for f in filters:
                rest = [g for g in filters if g != f]
                for size in range(n):
                    for before in combinations(rest, size):
                        left = absent(keys[f], [keys[g] for g in before])
                        removed[f, before] = [count(f, left), *(count(f, left & marked[f, x]) for x in labels)]
            gone = {(): np.zeros(rows, np.int64)}
            for size in range(1, n + 1):
                for some in combinations(filters, size):
                    gone[some] = gone[some[:-1]] + removed[some[-1], some[:-1]][0]
            n_docs = np.bincount(part, batch.column("n_docs").to_numpy(), minlength=rows)
            columns = []
            for f in filters:
                rest = tuple(g for g in filters if g != f)
                shapley = sum(weight[len(b)] * removed[g, b][0] for g, b in removed if g == f)
                for (g, before), (size, *lost) in removed.items():
                    if g == f:
                        together = tuple(sorted((*before, f), key=filters.index))
                        columns.append([parts.dictionary, pa.array([f] * rows), pa.array(["".join(before)] * rows),
                                        *(pa.array(x.astype(np.int64)) for x in (
                                            n_docs, removed[f, ()][0], gone[together], size, removed[f, rest][0], *lost,
                                            shapley))])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(*columns)], names=names)
    return run, ("part string, filter string, before string, "
                 + ", ".join(f"{c} long" for c in names[3:]))


def interactions(lists: DataFrame, filters: str = FILTERS, labels: tuple[str, ...] = ()) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``kept`` documents are left after the step, which has ``removed`` some;
    ``redundant`` ones fail its filter but were removed before.  ``unique_fails``
    fail this filter alone.  For each label, ``<label>_lost`` of the removed ones have it.
    ``shapley`` is the sum of the filter's ``removed`` over all orders, wherever it
    stands.  A table without rows gives none.
    """
    run, schema = _sizes(filters, list(labels))
    sums = (lists.mapInArrow(run, schema).groupBy("part", "filter", "before")
            .agg(*(F.sum(c).alias(c) for c in ("n_docs", "failing", "gone", "removed", "unique_fails",
                                               *(f"{x}_lost" for x in labels), "shapley"))))
    steps = [("".join(order), k + 1, f, "".join(sorted(order[:k], key=filters.index)))
             for order in permutations(filters) for k, f in enumerate(order)]
    steps = lists.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    lost: list[Column | str] = [f"{x}_lost" for x in labels]
    return (sums.join(F.broadcast(steps), ["filter", "before"])
            .select("part", "filter_order", "step", (F.col("n_docs") - F.col("gone")).alias("kept"), "removed",
                    (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley"))
