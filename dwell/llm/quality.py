"""Rule-based quality filtering with risk-controlled cutoffs.

Each rule compares one rate of a document with a cutoff.  Labelled documents
decide the cutoff in each stratum: going from the laxest cutoff to the
strictest, one is certified while the exact binomial bound shows that it
rejects at most a small share of good documents.  The error level is divided by
the number of strata and rules, so that all certificates hold together.  Of the
certified cutoffs, the laxest one that rejects the most bad documents is used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.words import WORD

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_FALSE_REJECTIONS = 0.01
ERROR_LEVEL = 0.05

CUTOFFS = {
    "symbols_per_word": (4.0, 2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
    "capitals_per_character": (0.95, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_line_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.19, 0.15, 0.1, 0.05),
    "characters_per_word": (100.0, 50.0, 25.0, 20.0, 15.0, 12.0),
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of five words that occur twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW))))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda e, i: F.coalesce(F.get(ordered, i - 1).hash == e.hash, F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1).hash == e.hash, F.lit(False)))
        starts = F.sort_array(F.transform(twice, lambda e: e.at))
        zero = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda s, at: F.struct(
            (s.sum + at + WINDOW - F.greatest(at, s.end)).alias("sum"), (at + WINDOW).alias("end")),
            lambda s: s.sum)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(F.sort_array(placed), covered))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_let(windows, count))


def with_measures(docs: DataFrame, text_column: str = "text", name: str = "measures") -> DataFrame:
    """``docs`` with a struct column of counts over the whole text; a null text counts as empty."""
    def measure(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return _let(lines, lambda full: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(full).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))

    rows = F.transform(F.array(F.coalesce(F.col(text_column), F.lit(""))), lambda text: _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: measure(text, words)))
    return docs.select("*", F.explode(rows).alias(name))


def base_failed(m: Column) -> Column:
    """Too short, or too many words in repeated passages."""
    return (m.n_words < FEWEST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED_PERCENT * m.n_words)


def rates(m: Column) -> dict[str, Column]:
    words, chars, lines = (F.greatest(m[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {"symbols_per_word": m.n_symbols / words, "capitals_per_character": m.n_capitals / chars,
            "repeated_line_share": m.n_dup_lines / lines, "repeated_word_share": m.n_repeat_words / words,
            "characters_per_word": m.word_chars / words}


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 8, where it is exact to double precision."""
    x = n + 8.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return series - sum((F.log(n + float(k)) for k in range(1, 8)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` of ``n``) at chance ``p``; 1 where k is not below the mean."""
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.sequence(F.lit(0).cast("long"), F.least(k, (12 * F.sqrt(n)).cast("long") + 40))
    start = F.struct(top.alias("term"), F.lit(0.0).alias("sum"))
    tail = F.aggregate(steps, start, lambda s, j: F.struct(
        (s.term * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term"), (s.sum + s.term).alias("sum")),
        lambda s: s.sum)
    return F.when(k >= n * p, F.lit(1.0)).otherwise(tail)


def select_cutoffs(labelled: DataFrame, most_false_rejections: float = MOST_FALSE_REJECTIONS,
                   error_level: float = ERROR_LEVEL) -> DataFrame:
    """Per stratum, the certified cutoffs as a map: from (stratum, good boolean, measures).

    A rule without a certified cutoff, or whose certified cutoffs reject no bad
    document, is left out.  Documents that fail the base rules do not count.
    A document goes if any rule rejects it, so each rule gets an equal part of the false
    rejections that are allowed in all.
    """
    rate = rates(F.col("measures"))
    counted = [F.struct(F.lit(rule).alias("rule"), F.lit(float(cutoff)).alias("cutoff"),
                        F.count_if(F.col("good") & (rate[rule] > cutoff)).alias("lost"),
                        F.count_if(~F.col("good") & (rate[rule] > cutoff)).alias("caught"))
               for rule, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    tests = (labelled.where(F.col("good").isNotNull() & ~base_failed(F.col("measures")))
             .groupBy("stratum").agg(F.count_if("good").alias("n"), F.array(*counted).alias("tests"))
             .withColumn("share", F.lit(error_level) / len(CUTOFFS) / F.count("*").over(Window.partitionBy()))
             .select("stratum", "n", "share", F.inline("tests")))
    fails = (binomial_tail(F.col("lost"), F.col("n"), most_false_rejections / len(CUTOFFS)) > F.col("share")).cast("int")
    laxer = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    chosen = (tests.withColumn("fails", fails).withColumn("failed", F.max("fails").over(laxer))
              .where("failed = 0 and caught > 0")
              .groupBy("stratum", "rule").agg(F.max(F.struct("caught", "cutoff")).alias("best")))
    return chosen.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs"))


def judged(measured: DataFrame, cutoffs: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """``measured`` with base_failed and kept; strata without cutoffs use the base rules alone."""
    m = F.col("measures")
    known = cutoffs.select(F.coalesce("stratum", F.lit("")).alias("_name"), F.col("stratum").isNull().alias("_none"),
                           F.col("cutoffs").alias("_cutoffs"))
    same = ((F.coalesce(F.col(stratum_column), F.lit("")) == F.col("_name"))
            & (F.col(stratum_column).isNull() == F.col("_none")))
    broken = F.lit(False)
    for rule, rate in rates(m).items():
        broken = broken | F.coalesce(rate > F.try_element_at("_cutoffs", F.lit(rule)), F.lit(False))
    return (measured.join(known, same, "left").withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & ~broken).drop("_name", "_none", "_cutoffs"))
