"""Personal data: fixed formats, and identifiers found by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers are recognised by form.
They and key-like hexadecimal strings seed a search for other identifiers: the
words before a seed are a pattern, and a pattern that mostly precedes known
identifiers makes its other followers likely identifiers too.  Scores pass back
and forth between patterns and strings; followers of trusted patterns are
reported as kind ``context``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.sources.tables import stored

KINDS = ("email", "ip", "card", "phone")
PATTERN_WORDS = 3
PATTERN_CHARACTERS = 64
SHORTEST = 6
ROUNDS = 3
LEAST_SUPPORT = 5.0
LEAST_CONFIDENCE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_AROUND = "\"'.,;:()[]{}<>!?*#$%&|="
_KEY = re.compile(r"[0-9a-f]{32,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local@domain.name, found from the @ signs so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all fixed formats, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Strings with a digit, and known data, with the words before them."""
    def row(start: int, end: int, seed: bool, fixed: bool) -> dict:
        before = text[max(0, start - PATTERN_CHARACTERS):start].lower().split()[-PATTERN_WORDS:]
        return {"pattern": " ".join(before), "string": hashlib.blake2b(text[start:end].encode(), digest_size=8)
                .hexdigest(), "start": start, "end": end, "seed": seed, "fixed": fixed}

    spans = sorted((start, end) for _, start, end in known)
    yield from (row(start, end, True, True) for start, end in spans)
    k = 0
    for m in _WORD.finditer(text):
        core = m[0].strip(_AROUND)
        if len(core) < SHORTEST or not any("0" <= c <= "9" for c in core):
            continue
        start = m.start() + m[0].index(core)
        end = start + len(core)
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        if k == len(spans) or spans[k][0] >= end:
            yield row(start, end, bool(_KEY.fullmatch(core)), False)


_FOUND = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base", pa.string()),
    ("candidates", pa.list_(pa.struct([("pattern", pa.string()), ("string", pa.string()), ("start", pa.int64()),
                                       ("end", pa.int64()), ("seed", pa.bool_()), ("fixed", pa.bool_())])))])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digit = re.compile("[0-9]")
    for batch in batches:
        rows = []
        for row, doc, text in zip(batch.column(2).to_pylist(), batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            found = find_formats(text) if "@" in text or digit.search(text) else []
            counts = {f"n_{kind}": sum(f[0] == kind for f in found) for kind in KINDS}
            rows.append({"row": row, "doc_id": doc, **counts, "base": ",".join(f"{k}:{a}:{b}" for k, a, b in found),
                         "candidates": list(_candidates(text, found)) if found or digit.search(text) else []})
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def trusted_patterns(occurrences: DataFrame) -> DataFrame:
    """Patterns that mostly precede identifiers, from (pattern, string, seed) rows.

    Each distinct pair counts once, however often it is copied.  A pattern's
    confidence is the mean score of its strings, with one unknown string added;
    a string's score is the chance that at least one of its patterns is right.
    """
    pairs = stored(occurrences.groupBy("pattern", "string").agg(F.max("seed").alias("seed")), "contexts")
    scores = pairs.groupBy("string").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = stored(pairs.join(scores, "string").groupBy("pattern").agg(
            F.sum("score").alias("support"), (F.sum("score") / (F.count("*") + 1)).alias("confidence")), "patterns")
        missed = F.exp(F.sum(F.log(1 - F.when(F.col("support") >= LEAST_SUPPORT, F.col("confidence")).otherwise(0))))
        scores = pairs.join(patterns, "pattern").groupBy("string").agg(
            F.greatest(F.max("seed").cast("double"), 1 - missed).alias("score"))
    return patterns.where((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= LEAST_CONFIDENCE)
                          ).select("pattern")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    ``spans`` lists kind:start:end in characters, end exclusive: the fixed
    formats by kind and start, then ``context`` finds, which never overlap
    them.  Contexts find only single words of at least six characters with a
    digit; names such as ``johnsmith`` and shorter codes are not found, nor do
    they count in a pattern's confidence.  ``base_sha256`` is the digest of the
    fixed part.  Null texts are empty.  Rows are judged each by its own text, also if they
    share an id or have none.
    """
    numbered = docs.select(F.col(id_column).cast("long"), text_column, F.monotonically_increasing_id().alias("row"))
    found = stored(numbered.mapInArrow(
        _scanned, "row long, doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, candidates "
                  "array<struct<pattern:string,string:string,start:long,end:long,seed:boolean,fixed:boolean>>"),
        "personal_data")
    occurrences = found.select("row", F.inline("candidates")).where("pattern != ''")
    more = (occurrences.where("not fixed").join(trusted_patterns(occurrences), "pattern", "left_semi")
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("more")))
    texts = F.transform("more", lambda s: F.concat(F.lit("context:"), s.start, F.lit(":"), s.end))
    return (found.drop("candidates").join(more, "row", "left")
            .select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"),
                    F.array_join(F.concat(F.when(F.col("base") != "", F.array("base"))
                                          .otherwise(F.array().cast("array<string>")),
                                          F.coalesce(texts, F.array().cast("array<string>"))), ",").alias("spans")))
