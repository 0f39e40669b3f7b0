"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

P(grade > k) is the logistic function of the text's score minus threshold k.
The score sums one weight per distinct known word, and all thresholds share the
weights.  The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text_hashes import IS_SEPARATOR, word_hashes

SAMPLE_DOCUMENTS = 10_000
LEAST_DOCUMENTS = 3
LEAST_Z = 3.0
PENALTY = 0.02
STEPS = 400


def _words(text: str | None) -> np.ndarray:
    return np.unique(word_hashes(text, breaks=IS_SEPARATOR))


@dataclass
class Model:
    """Sorted word hashes with their weights, and the ascending thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k."""
        score = 0.0
        if len(self.words):
            own = _words(text)
            at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
            score = self.weights[at[self.words[at] == own]].sum()
        return _logistic(score - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_words(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.int64()))],
                                         names=["grade", "words"])


def learn(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Fit on ``grades`` (id, grade from 0 up): at most ``SAMPLE_DOCUMENTS`` of them, chosen by the id's hash."""
    sample = (grades.where(F.col("grade").isNotNull()).select(F.col(id_column), F.col("grade").cast("int"))
              .orderBy(F.xxhash64(id_column), id_column, "grade").limit(SAMPLE_DOCUMENTS))
    rows = (docs.select(id_column, text_column).join(F.broadcast(sample), id_column).select("grade", text_column)
            .mapInArrow(_features, "grade int, words array<long>").toArrow())
    grade = rows.column("grade").to_numpy()
    lists = rows.column("words").combine_chunks()
    lengths = lists.value_lengths().to_numpy() if len(grade) else np.zeros(0, np.int64)
    return fit(grade, np.repeat(np.arange(len(grade)), lengths), lists.flatten().to_numpy().view(np.uint64))


def fit(grade: np.ndarray, doc: np.ndarray, word: np.ndarray) -> Model:
    """From one grade per document and (document, word) pairs, by gradient steps on the penalised likelihood.

    Words count if they stand in ``LEAST_DOCUMENTS`` documents or more, and clearly more often in severe ones.
    """
    top = int(grade.max(initial=1))
    known, index = np.unique(word, return_inverse=True)
    severe = grade > 0
    total = np.bincount(index, minlength=len(known))
    hits = np.bincount(index, severe[doc], minlength=len(known))
    rate = severe.mean() if len(severe) else 0.0
    z = (hits - total * rate) / np.sqrt(np.maximum(total * rate * (1 - rate), 1e-9))
    telling = np.flatnonzero((total >= LEAST_DOCUMENTS) & (z >= LEAST_Z))
    place = np.full(len(known), -1)
    place[telling] = np.arange(len(telling))
    used = place[index] >= 0
    doc, column = doc[used], place[index][used]

    share = np.array([(np.sum(grade > k) + 0.5) / (len(grade) + 1) for k in range(top)])
    thresholds, weights = np.log((1 - share) / share), np.zeros(len(telling))
    sums = [np.zeros(len(weights) + top), np.zeros(len(weights) + top)]
    n = max(len(grade), 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(doc, weights[column], minlength=len(grade))
        above = np.ones((len(grade), top + 2))
        above[:, 1:-1] = _logistic(score[:, None] - thresholds)
        above[:, -1] = 0
        at = np.arange(len(grade))
        upper, lower = above[at, grade], above[at, grade + 1]
        chance = np.maximum(upper - lower, 1e-12)
        slope = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = slope[0] - slope[1]
        to_thresholds = [-(slope[0][grade == k + 1].sum() - slope[1][grade == k].sum()) for k in range(top)]
        gradient = np.concatenate([np.bincount(column, by_score[doc], minlength=len(weights)), to_thresholds]) / n
        gradient[:len(weights)] -= PENALTY / n * weights
        sums = [0.9 * sums[0] + 0.1 * gradient, 0.99 * sums[1] + 0.01 * gradient**2]
        move = 0.1 * (sums[0] / (1 - 0.9**step)) / (np.sqrt(sums[1] / (1 - 0.99**step)) + 1e-8)
        weights = weights + move[:len(weights)]
        thresholds = np.maximum.accumulate(thresholds + move[len(weights):])
    return Model(known[telling], weights, thresholds)


def _graded(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.exceeds(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(p.sum()) for p in found], pa.float64()),
                 pa.array([bool(p[0] >= 0.5) for p in found], pa.bool_())],
                names=["doc_id", "severity", "toxic"])
    return run


def severity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, severity (expected grade) and toxic (a grade above 0 is likelier than not).

    Null and empty texts get what a text without any known word gets.
    """
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        _graded(model), "doc_id long, severity double, toxic boolean")
