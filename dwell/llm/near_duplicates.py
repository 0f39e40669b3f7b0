"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

Documents are compared as sets of five-word shingles.  Documents whose MinHash
values agree in a whole band are candidates; their signatures are compared
batch by batch, and a pair is dropped as soon as the posterior probability that
its similarity reaches the threshold falls below the chosen miss probability.
What survives is verified on the full shingle sets.

Equal sets collapse to one representative first.  Candidates are then linked in
two steps that keep large groups linear: each document is verified against its
most similar bucket leader, and only documents that are still in different
components are compared pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.text_hashes import ORDER_FACTORS, mixed, shingles, word_hashes
from dwell.llm.words import WORD
from dwell.operators.components import components
from dwell.sources.tables import stored

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 40, 5
BATCHES = 4
BATCH_BITS = 64
LATER_BATCHES = 4
LATER_BITS = 512
MISS_PROBABILITY = 1e-6

_HASHES = BATCHES * BATCH_BITS
_LATER = LATER_BATCHES * LATER_BITS
_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 2**31, _HASHES + _LATER, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, _HASHES + _LATER, dtype=np.uint32)
_GROUP = 1 << 18
SKETCH = [f"s{k}" for k in range(BATCHES)]


def least_matches(bits: int, percent: int = PERCENT, miss: float = MISS_PROBABILITY) -> int:
    """Fewest equal signature bits out of ``bits`` at which a pair is still worth comparing.

    A bit of two MinHash values is equal with probability (1 + similarity) / 2.
    Under a uniform prior, the posterior mass at or above the threshold must
    not be below ``miss``.
    """
    p = np.linspace(0.5, 1, 20001)[1:-1]
    high = p >= (1 + percent / 100) / 2
    for equal in range(bits + 1):
        logs = equal * np.log(p) + (bits - equal) * np.log1p(-p)
        weights = np.exp(logs - logs.max())
        if weights[high].sum() >= miss * weights.sum():
            return equal
    return bits


def still_similar(left: str, right: str, later: bool = False) -> Column:
    """Sequential comparison of two signatures: each batch may end it; sizes must allow the overlap.

    ``later`` goes on with the longer batches that candidates have.
    """
    a, b = (lambda name: F.col(f"{left}{name}")), (lambda name: F.col(f"{right}{name}"))
    test = (100 * F.least(a("n"), b("n")) >= PERCENT * F.greatest(a("n"), b("n")))
    differing, bits = F.lit(0), 0
    for column in SKETCH:
        differing, bits = differing + F.bit_count(a(column).bitwiseXOR(b(column))), bits + BATCH_BITS
        test = test & (differing <= bits - least_matches(bits))
    if later:
        words = LATER_BITS // 64
        for batch in range(LATER_BATCHES):
            for k in range(batch * words, (batch + 1) * words):
                differing = differing + F.bit_count(a("more")[k].bitwiseXOR(b("more")[k]))
            bits += LATER_BITS
            test = test & (differing <= bits - least_matches(bits))
    return test


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), SHINGLE_WORDS))


def _signatures(sets: list[np.ndarray], hashes: range = range(_HASHES)) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    folded = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(hashes), len(sets)), np.uint32)
    for row, k in enumerate(hashes):
        least[row] = np.minimum.reduceat(folded * _FACTORS[k] + _OFFSETS[k], starts)
    return least.T


def _band_keys(values: np.ndarray) -> np.ndarray:
    grouped = values[:, :BANDS * ROWS].reshape(len(values), BANDS, ROWS).astype(np.uint64)
    keys = (grouped * ORDER_FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return mixed(keys).view(np.int64)


def _bits(values: np.ndarray) -> np.ndarray:
    """One bit of each value, 64 to a number."""
    bits = (mixed(values.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        bands = np.zeros((len(sets), BANDS), np.int64)
        sketch = np.zeros((len(sets), BATCHES), np.int64)
        if full:
            values = _signatures(full)
            where = np.flatnonzero([len(s) > 0 for s in sets])
            bands[where] = _band_keys(values)
            sketch[where] = _bits(values)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array(list(bands), pa.list_(pa.int64())),
             *(pa.array(sketch[:, k]) for k in range(BATCHES))],
            names=["id", "n", "digest", "bands", *SKETCH])

    for batch in batches:
        ids, sets, total = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            sets.append(shingle_set(text.as_py()))
            total += len(sets[-1])
            if total >= _GROUP:
                yield rows(ids, sets)
                ids, sets, total = [], [], 0
        if ids:
            yield rows(ids, sets)


def _detailed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What only candidates need: the shingles, all band keys and the later signature batches."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            sets = [shingle_set(text.as_py()) for text in part.column(1)]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.view(np.int64) for s in sets], longs),
                 pa.array(list(_band_keys(_signatures(sets))), longs),
                 pa.array(list(_bits(_signatures(sets, range(_HASHES, _HASHES + _LATER)))), longs)],
                names=["id", "shingles", "bands", "more"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(second, "b").join(first, "a")
            .withColumn("common", common)
            .where(100 * F.col("common") >= PERCENT * (F.size("sa") + F.size("sb") - F.col("common")))
            .select("a", "b"))


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("key", *(F.col(c).alias(prefix + c) for c in df.columns if c != "key"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id reachable over links between documents
    whose shingle sets have a similarity of at least 0.75; ``kept`` marks the
    document that bears it.  A text with fewer than five words has its whole
    word sequence as its only shingle; null or blank texts have none and are
    linked with nothing.  Rows that share an id get the same component.  A row
    without an id is kept and linked with nothing.  An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = ("id long, n long, digest binary, bands array<long>, "
              + ", ".join(f"{c} long" for c in SKETCH))
    signed = stored(texts.mapInArrow(_signed, schema), "signatures")
    equal = signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    copies = signed.where("n > 0").select("id", "digest").join(equal, "digest").select("id", "first")

    firsts = signed.where("n > 0 and id is not null").join(
        equal.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi")
    banded = firsts.select(F.explode("bands").alias("key"), "id", "n", *SKETCH)
    alike = (F.col("x.key") == F.col("y.key")) & (F.col("a_id") != F.col("b_id")) & still_similar("a_", "b_")
    candidates = stored(
        _prefixed(banded, "a_").alias("x").join(_prefixed(banded, "b_").alias("y"), alike, "left_semi")
        .select("key", *(F.col(f"a_{c}").alias(c) for c in ("id", "n", *SKETCH))), "candidates")
    sets = stored(texts.join(candidates.select("id").distinct(), "id", "left_semi")
                  .where(F.col("text").rlike(WORD))
                  .mapInArrow(_detailed, "id long, shingles array<long>, bands array<long>, more array<long>"),
                  "shingle_sets")

    leader = Window.partitionBy("key")
    own = F.struct("id", "n", *SKETCH)
    led = candidates.withColumn("l", F.min(own).over(leader)).select(
        "*", *(F.col(f"l.{c}").alias(f"l_{c}") for c in ("id", "n", *SKETCH)))
    distance = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"l_{c}"))) for c in SKETCH), F.lit(0))
    nearest = (led.select("l_id", "l_n", *(f"l_{c}" for c in SKETCH),
                          *(F.col(c).alias(f"o_{c}") for c in ("id", "n", *SKETCH)),
                          distance.alias("distance"))
               .where((F.col("l_id") != F.col("o_id")) & still_similar("l_", "o_"))
               .groupBy(F.col("o_id").alias("b")).agg(F.min(F.struct("distance", "l_id")).alias("best"))
               .select(F.col("best.l_id").alias("a"), "b"))
    links = stored(_verified(nearest, sets), "links")

    parts = components(links)
    placed = (candidates.join(parts, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                 .where("lo != hi").select("key"))
    unsettled = placed.join(open_keys, "key", "left_semi")
    unsettled = unsettled.join(sets.select("id", "bands", "more"), "id")
    shared = F.zip_with("a_bands", "b_bands", lambda x, y: F.when(x == y, x))
    first_shared = F.filter(shared, lambda x: x.isNotNull())[0]
    apart = (_prefixed(unsettled, "a_").join(_prefixed(unsettled, "b_"), "key")
             .where((F.col("a_component") < F.col("b_component")) & still_similar("a_", "b_", later=True)
                    & (first_shared == F.col("key")))
             .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())
    final = components(links.union(_verified(apart, sets)))

    component = F.coalesce("component", "first", "id")
    of_copy = copies.groupBy("id").agg(F.min("first").alias("first")).join(final.withColumnRenamed("id", "first"), "first", "left")
    return (signed.select("id", "n").join(of_copy, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
