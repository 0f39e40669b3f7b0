"""Exact similarity join of documents on their word n-grams, as a blocked sparse matrix product.

Documents are the rows of a matrix and n-grams its columns; the product of the
matrix with itself holds the overlap of each pair.  Most of it is never computed:

* Equal rows become one.
* Two sets that are similar enough differ in few columns.  If the columns are dealt
  to more groups than may differ, one group at least is equal in both rows, so only rows
  that agree in a whole group of columns can be linked.  Rows joined by such
  agreement form a *family*.
* The rows of a family are multiplied with each other in blocks of bounded size.  Overlaps
  are counted on the rarest columns first; pairs that cannot reach the bound which their
  sizes set are dropped before the rest is counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text_hashes import mixed, shingles, word_hashes
from dwell.operators.components import components
from dwell.sources.tables import stored

SHINGLE_WORDS = 3
PERCENT = 90
#: Most rows and entries of a block, but for a single row that has more entries.
BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 21
_BATCH_ENTRIES = 1 << 18


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), SHINGLE_WORDS))


def least_overlap(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray | int:
    """Fewest common columns of linked rows with ``n`` and ``m`` entries: o / (n + m - o) >= PERCENT / 100."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def size_classes(largest: int) -> list[int]:
    """First size of each class; linked rows are in the same class or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(100 * firsts[-1] // PERCENT + 1)
    return firsts + [100 * firsts[-1] // PERCENT + 1]


def group_keys(entries: np.ndarray) -> np.ndarray:
    """Hashes of the row's column groups; rows that can be linked, but are not equal, have one in common.

    Each size class has its number of groups, and a row has keys for its own class
    and the next.  A group without entries says too little, so there is one
    group more than needed, and rows with two empty groups have a key for each such pair.
    """
    n = len(entries)
    firsts = size_classes(n)
    own = int(np.searchsorted(firsts, n, "right")) - 1
    keys = [np.zeros(0, np.uint64)]
    for size_class in (own, own + 1):
        largest = 100 * firsts[size_class] // PERCENT
        may_differ = 2 * largest * (100 - PERCENT) // (100 + PERCENT)
        if may_differ == 0:
            continue
        groups = may_differ + 2
        group = ((entries >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        sums = np.zeros(groups, np.uint64)
        np.add.at(sums, group, mixed(entries))
        empty = np.bincount(group, minlength=groups) == 0
        names = np.arange(groups, dtype=np.uint64) + np.uint64(size_class << 32)
        keys.append(mixed(sums + mixed(names))[~empty])
        if empty.sum() > 1:
            first, second = np.triu_indices(int(empty.sum()), 1)
            keys.append(mixed(mixed(names[empty][first]) * np.uint64(3) + names[empty][second]))
    return np.concatenate(keys).view(np.int64)


def _digest(entries: np.ndarray) -> bytes:
    return hashlib.blake2b(entries.tobytes(), digest_size=16).digest()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = [group_keys(s) for s in sets]
        ends = np.cumsum([0] + [len(k) for k in keys])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(map(_digest, sets), pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
            names=["id", "n", "digest", "keys"])

    for batch in batches:
        ids, sets, total = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            sets.append(shingle_set(text.as_py()))
            total += len(sets[-1])
            if total >= _BATCH_ENTRIES:
                yield rows(ids, sets)
                ids, sets, total = [], [], 0
        if ids:
            yield rows(ids, sets)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each row, and their digest."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            sets = [shingle_set(text.as_py()).view(np.int64) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(map(_digest, sets), pa.binary()),
                                              pa.array(sets, pa.list_(pa.int64()))], names=["id", "digest", "entries"])


class _Block:
    """Rows of the matrix, sparse by row and by column; columns are numbered from the rarest on."""

    def __init__(self, columns: np.ndarray, ends: np.ndarray):
        self.starts, self.sizes = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
        row = np.repeat(np.arange(len(ends)), self.sizes)
        order = np.lexsort((columns, row))
        self.columns = columns[order]
        by_column = np.argsort(columns, kind="stable")
        self.rows = row[by_column]
        self.sorted_columns = columns[by_column]


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def linked_rows(left: _Block, right: _Block) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``, the rows of ``right`` whose overlap reaches the bound."""
    for row, (start, n) in enumerate(zip(left.starts, left.sizes)):
        own = left.columns[start:start + n]
        least = least_overlap(n, -(-PERCENT * n // 100))  # with the smallest row that may be linked
        rare = own[:n - least + 1]  # a linked row has at least one of these
        first, last = (np.searchsorted(right.sorted_columns, rare, side) for side in ("left", "right"))
        overlap = np.bincount(right.rows[_runs(first, last - first)], minlength=len(right.sizes))
        bound = least_overlap(n, right.sizes)
        live = np.flatnonzero((overlap > 0) & (np.minimum(n, right.sizes) >= bound)
                              & (overlap + n - len(rare) >= bound))
        if len(live):
            columns = right.columns[_runs(right.starts[live], right.sizes[live])]
            of = np.repeat(np.arange(len(live)), right.sizes[live])
            place = np.minimum(np.searchsorted(own, columns), n - 1)
            total = np.bincount(of[own[place] == columns], minlength=len(live))
            yield row, live[total >= bound[live]]


def _product(table: pa.Table) -> pa.Table:
    """Links between the rows of two blocks, or within one: each row's number of links, and the smallest id that it reaches."""
    table = table.combine_chunks()
    entries = table["entries"].combine_chunks()
    values, ends = entries.flatten().to_numpy(), np.cumsum(entries.value_lengths().to_numpy(zero_copy_only=False))
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    columns = rank[column]
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    second = table["block"].to_numpy() == table["y"][0].as_py()
    within = table["x"][0] == table["y"][0]

    def part(rows: np.ndarray) -> _Block:
        lengths = np.diff(ends, prepend=0)[rows]
        return _Block(columns[_runs((ends - np.diff(ends, prepend=0))[rows], lengths)], np.cumsum(lengths))

    lefts = np.arange(len(ids)) if within else np.flatnonzero(~second)
    rights = lefts if within else np.flatnonzero(second)
    least, links = ids.copy(), np.zeros(len(ids), np.int64)
    left = part(lefts)
    for row, found in linked_rows(left, left if within else part(rights)):
        a, b = lefts[row], rights[found]
        b = b[b != a]
        links[a] += copies[b].sum()
        if not within:
            links[b] += copies[a]
        joined = np.unique(least[np.append(b, a)])
        if len(joined) > 1:
            least[np.isin(least, joined)] = joined[0]
    return pa.table({"id": ids, "least": least, "links": links})


def jaccard_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and n_links.

    Documents are linked if their sets of three-word shingles have a similarity
    of at least 0.9; ``n_links`` counts the others that a document is linked with, and
    ``component_id`` is the smallest id that it reaches over links.  A text with fewer than three words
    has its whole word sequence as its only shingle; null and blank texts have
    none and are linked with nothing.  Ids should be unique: rows that share one
    are compared each by its own text, but share their links to other texts.  A row
    without an id gives no component to others.  An empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signed, "id long, n long, digest binary, keys array<long>"), "signed")
    rows = stored(signed.where("n > 0").groupBy("digest")
                  .agg(F.min("id").alias("id"), F.max("n").alias("n"), F.count("*").alias("copies")), "distinct_rows")
    keyed = (signed.join(rows.select("id", "digest"), ["id", "digest"], "left_semi")
             .select("id", F.explode("keys").alias("key")))
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last").drop("last")
    families = components(keyed.join(shared, "key").select(F.col("id").alias("a"), "b").distinct())

    members = stored(families.withColumnRenamed("component", "family").join(rows, "id"), "family_members")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_ENTRIES)).alias("blocks")
    placed = members.join(members.groupBy("family").agg(blocks), "family").withColumn(
        "block", F.pmod(F.xxhash64("digest"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = placed.select("id", "digest", "family", "block", "copies", other).select(
        "id", "digest", "family", "block", "copies", F.least("block", "other").alias("x"),
        F.greatest("block", "other").alias("y"))
    sets = (texts.join(members.select("id"), "id", "left_semi")
            .mapInArrow(_entries, "id long, digest binary, entries array<long>").dropDuplicates(["id", "digest"]))
    products = stored(paired.join(sets, ["id", "digest"]).groupBy("family", "x", "y")
                      .applyInArrow(_product, "id long, least long, links long"), "links")

    joined = components(products.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (rows.join(products.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(joined, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (signed.select("id", "n", "digest").join(stored(found, "components"), "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links")))
