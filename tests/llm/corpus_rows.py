"""Small corpora for the tests.  All texts, addresses and numbers are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, measures string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(4)) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, blank, short, repeated and very long texts."""
    base = words(1, 60)
    near = base[:30] + ["changed"] + base[31:]
    far = base[:20] + words(2, 40)
    return [None, "", " \n\t ", "one two", "one two", "One TWO", " ".join(base), " ".join(near), " ".join(far),
            " ".join(base), "\n".join(["same line of words here"] * 5), " ".join(words(3, 30_000)),
            "é" * 70 + " ü" * 70, "é" * 70 + " ü" * 70]


def corpus(spark, texts=None, extra=()):
    """Documents numbered from 0, with columns whose names clash with internal ones."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)
