"""Benchmark decontamination by spaced-seed hashing.

A spaced seed is a window of words of which fixed positions are ignored, so
that a changed word does not hide a copied passage.  Seeds of the benchmark
items are looked up in every document; around each hit, item and document are
aligned word by word, and the best-matching stretch decides.  A stretch gains
one point per equal word and loses four per changed one, so about a fifth of
its words may differ.

The benchmark is a query set: it is sent to the executors in blocks of at most
``BLOCK_WORDS`` words, one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text_hashes import ORDER_FACTORS, mixed, word_hashes

SEEDS = ("11101101", "11011011", "10110111")
LEAST_WORDS = 13
SHARE = 0.8
PENALTY = 4
BLOCK_WORDS = 4_000_000


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    n = len(words) - len(seed) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, int(seed, 2), np.uint64)
    for k, used in enumerate(seed):
        if used == "1":
            total += words[k:k + n] * ORDER_FACTORS[k]
    return mixed(total)


class Items:
    """A block of benchmark items, ready for lookups."""

    def __init__(self, ids: list, words: list[np.ndarray]):
        self.ids, self.words = ids, words
        shorter = sorted({len(w) for w in words if 0 < len(w) < len(SEEDS[0])})
        self.seeds = [*SEEDS, *("1" * n for n in shorter)]
        self.tables = []
        for seed in self.seeds:
            whole = seed not in SEEDS
            found = [(_seed_hashes(w, seed), i) for i, w in enumerate(words)
                     if (len(w) == len(seed) if whole else len(w) >= len(seed))]
            hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
            item = np.repeat([i for _, i in found], [len(h) for h, _ in found]).astype(np.int64)
            at = np.concatenate([np.arange(len(h)) for h, _ in found] or [np.zeros(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[hashes >> np.uint64(44)] = True
            self.tables.append((seen, hashes[order], item[order], at[order]))

    def matches(self, text: str | None) -> Iterator[tuple]:
        """(item id, first word, words, equal words) of the best copied stretch of each item in ``text``."""
        words = word_hashes(text)
        aligned = set()
        for seed, (seen, hashes, item, at) in zip(self.seeds, self.tables):
            own = _seed_hashes(words, seed)
            likely = np.flatnonzero(seen[own >> np.uint64(44)])
            low = np.searchsorted(hashes, own[likely], "left")
            count = np.searchsorted(hashes, own[likely], "right") - low
            for where, a, n in zip(likely[count > 0], low[count > 0], count[count > 0]):
                aligned.update(zip(item[a:a + n].tolist(), (where - at[a:a + n]).tolist()))
        best: dict[int, tuple] = {}
        for item, offset in sorted(aligned):
            passage = self.words[item]
            start, end = max(0, -offset), min(len(passage), len(words) - offset)
            equal = passage[start:end] == words[offset + start:offset + end]
            score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -PENALTY))])
            lowest = np.minimum.accumulate(score)
            last = int(np.argmax(score - lowest))
            first = int(np.argmax(score[:last + 1] == lowest[last]))
            n = int(equal[first:last].sum())
            if n >= min(LEAST_WORDS, SHARE * len(passage)) and n > best.get(item, (0, 0, 0))[2]:
                best[item] = offset + start + first, last - first, n
        for item, found in best.items():
            yield self.ids[item], *found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Items]:
    ids, words, total = [], [], 0
    rows = benchmark.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("string"), text_column)
    for item, text in rows.toLocalIterator():
        ids.append(item)
        words.append(word_hashes(text))
        total += len(words[-1])
        if total >= BLOCK_WORDS:
            yield Items(ids, words)
            ids, words, total = [], [], 0
    if ids:
        yield Items(ids, words)


def _listed(items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": doc, "item": item, "first_word": first, "n_words": n, "n_equal": equal}
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, first, n, equal in items.value.matches(text.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND_TYPES)
    return run


def _clean(items, text_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            yield batch.filter(pa.array([next(items.value.matches(t.as_py()), None) is None for t in texts],
                                        pa.bool_()))
    return run


_FOUND = "doc_id long, item string, first_word long, n_words long, n_equal long"
_FOUND_TYPES = pa.schema([("doc_id", pa.int64()), ("item", pa.string()), ("first_word", pa.int64()),
                          ("n_words", pa.int64()), ("n_equal", pa.int64())])


def copied_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item it copies: doc_id, item, where and how much.

    A passage counts from 13 equal words on; for shorter items, from four
    fifths of the item.  Null and empty texts hold and match nothing; an empty
    benchmark finds nothing.  Repeated items are reported each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    found = spark.createDataFrame([], _FOUND)
    for items in _blocks(benchmark, item_column, "text"):
        found = found.union(texts.mapInArrow(_listed(spark.sparkContext.broadcast(items)), _FOUND))
    kind = benchmark.schema[item_column].dataType
    return found.select("doc_id", F.col("item").cast(kind).alias(item_column), "first_word", "n_words", "n_equal")


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       item_column: str = "item_id") -> DataFrame:
    """``docs`` without the rows that copy a benchmark passage; all else stays as it is."""
    for items in _blocks(benchmark, item_column, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        docs = docs.mapInArrow(_clean(shared, text_column), docs.schema)
    return docs
