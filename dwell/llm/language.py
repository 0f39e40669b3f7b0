"""Language identification by compression.

For each language, a zstandard raw-content dictionary is filled with sample
texts.  A text is compressed once with each dictionary, and the language of the
smallest result wins.  The margin to the runner-up is the score; narrow margins
are marked as not confident.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DICTIONARY_BYTES = 1 << 16
SAMPLE_TEXTS = 256
#: Languages whose compressors are held at a time; each takes about a megabyte.
BLOCK_LANGUAGES = 200
PIECE_CHARACTERS = 4096
NARROW_MARGIN = 0.02
SHORTEST_MATCH = 4
UNKNOWN = "und"


def learn_dictionaries(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """Language to dictionary content, from ``docs`` with a known language.

    Each language is learnt from at most ``SAMPLE_TEXTS`` texts, chosen by the
    hash of their id, and ``DICTIONARY_BYTES`` bytes.
    """
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select("id", "lang").withColumn("turn", F.row_number().over(by_hash))
              .where(F.col("turn") <= SAMPLE_TEXTS))
    texts = known.join(chosen, ["id", "lang"]).select(
        "lang", "turn", F.lower(F.substring("text", 1, DICTIONARY_BYTES)).alias("text"))
    filled = texts.groupBy("lang").applyInArrow(_dictionary, "lang string, content binary")
    return {row.lang: bytes(row.content) for row in filled.collect()}


def _dictionary(samples: pa.Table) -> pa.Table:
    texts = [row["text"].encode() for row in sorted(samples.to_pylist(), key=lambda row: (row["turn"], row["text"]))]
    return pa.table({"lang": samples["lang"][:1], "content": pa.array([_filled(texts, DICTIONARY_BYTES // SAMPLE_TEXTS)],
                                                                      pa.binary())})


def _filled(texts: list[bytes], share: int) -> bytes:
    """An even share of each text, then more of each until the dictionary is full."""
    content, at = b"", 0
    while len(content) < DICTIONARY_BYTES and any(len(t) > at for t in texts):
        content += b"".join(t[at:at + share] for t in texts)
        at += share
    return content[:DICTIONARY_BYTES]


class Classifier:
    """One compressor per language, set to find matches as short as a syllable in its dictionary.

    With more languages than a block holds, texts are compressed block by block, and each
    block's compressors are made anew for every batch of texts.
    """

    def __init__(self, dictionaries: dict[str, bytes]):
        langs = sorted(dictionaries.items())
        self.blocks = [langs[k:k + BLOCK_LANGUAGES] for k in range(0, len(langs), BLOCK_LANGUAGES)]
        self.held = self._compressors(self.blocks[0]) if len(self.blocks) == 1 else None

    def _compressors(self, block: list[tuple[str, bytes]]) -> list:
        import zstandard

        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=17, hash_log=17, search_log=4, min_match=SHORTEST_MATCH, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)
        found = []
        for lang, content in block:
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            found.append((lang, zstandard.ZstdCompressor(dict_data=data, compression_params=settings)))
        return found

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text, the language and the margin by which it won, 0 to 1."""
        lettered = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        best: dict[int, list[tuple[int, str]]] = {k: [] for k in lettered}
        for block in self.blocks:
            compressors = self.held or self._compressors(block)
            for k in lettered:
                text = texts[k].lower()
                pieces = [text[at:at + PIECE_CHARACTERS].encode() for at in range(0, len(text), PIECE_CHARACTERS)]
                sizes = [(sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors]
                best[k] = sorted(best[k] + sizes)[:2]
        found = [(UNKNOWN, 0.0)] * len(texts)
        for k, sizes in best.items():
            if sizes:
                found[k] = sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return found


def _predicted(dictionaries: dict[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = classifier.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Per row: doc_id, lang_pred, score (margin, 0 to 1) and confident.

    Texts that are null or have no letter, and all texts when nothing was
    learnt, are ``und`` with score 0.  On a tie, the first language by name is
    named, with score 0.
    """
    return (docs.select(F.col(id_column).cast("long"), text_column)
            .mapInArrow(_predicted(dictionaries), "doc_id long, lang_pred string, score double")
            .withColumn("confident", F.col("score") >= NARROW_MARGIN))
