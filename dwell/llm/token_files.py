"""Token ids in packed binary files.

Documents are encoded in ascending id order, or in the shards and order of a mix.  Ids are stored at the fixed width
that the vocabulary needs, least significant bit first, in blocks of whole
documents.  A file row is one block: its place (``shard``, ``first``: ids of the
shard before it), its documents with the end offset of each, the width and the
packed ids.  Id number i of a block starts at bit i * width, so any span can be
unpacked alone.  The files are Parquet with one binary cell per block: Spark
commits them whole, also when a task is repeated on another executor.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
BLOCK_IDS = 1 << 16
CACHED_WORDS = 1_000_000
#: Text that is encoded together.  Each time, the remembered words are copied once.
PART_BYTES = 1 << 21
#: Words that are encoded together; longer texts take longer a word.
LINES = 64
FILE_SCHEMA = ("shard int, first long, doc_ids array<long>, ends array<long>, n_ids long, "
               "width int, packed binary")

_encoders: dict[str, Encoder] = {}


def width_of(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a block, reading only the bytes that hold them."""
    low = start * width // 8
    data = np.frombuffer(packed, np.uint8)[low:-(-end * width // 8)]
    if width in (8, 16, 32):
        return data.view(f"<u{width // 8}").astype("<u4")
    bits = np.unpackbits(data, bitorder="little")[start * width - 8 * low:end * width - 8 * low]
    return (bits.reshape(-1, width).astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


class _Numbers(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts to little-endian 32-bit ids word by word, and remembers the words.

    The tokenizer cuts before a space, unless more white space stands on both
    sides of it; texts with such a space or with a special token are encoded whole.
    A word is what stands between two spaces.  The space before it belongs to it; the
    first word of a text has none and is kept under its name with a space in front.
    """

    def __init__(self, path: str, remembered: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self._whole(["\n"])[0]
        self.words = _Numbers()
        self.ids = np.zeros(0, "<u4")
        #: Per word: where its ids start, how many it has, and whether it starts and ends with white space.
        self.starts, self.lengths, self.blank = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), bool)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember new words.  Those without other white space are lines of one text: an end of line is a token."""
        simple = np.array([word.split() == [word] for word in words])
        lines = [f" {word}\n" for word, one in zip(words, simple) if one]
        joined = np.concatenate([self.ids[:0], *self._whole(["".join(lines[k:k + LINES]) for k in range(0, len(lines), LINES)])])
        is_end = joined == self.line_end
        others = [word for word, one in zip(words, simple) if not one]
        found = self._whole([word[1:] if word[:1] == " " else " " + word for word in others])
        lengths = np.concatenate([np.diff(np.flatnonzero(is_end), prepend=-1) - 1,
                                  np.array([len(ids) for ids in found], np.int64)])
        place = np.argsort(np.argsort(~simple, kind="stable"), kind="stable")
        self.starts = np.append(self.starts, (len(self.ids) + np.cumsum(lengths) - lengths)[place])
        self.lengths = np.append(self.lengths, lengths[place])
        self.ids = np.concatenate([self.ids, joined[~is_end], *found])
        blank = np.zeros((len(words), 2), bool)
        blank[~simple] = [(word == "" or word[0] != " " and word[0].isspace(),
                           word == "" or word != " " and word[-1].isspace()) for word in others] or np.zeros((0, 2), bool)
        self.blank = np.concatenate([self.blank, blank])

    def _forget(self, known: int) -> None:
        """Drop the latest words, so that the first ``known`` are left."""
        for word in list(islice(reversed(self.words), len(self.words) - known)):
            del self.words[word]
        self.starts, self.lengths, self.blank = self.starts[:known], self.lengths[:known], self.blank[:known]
        self.ids = self.ids[:int((self.starts + self.lengths).max(initial=0))]

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, numbers = len(self.words), []
        for text in texts:
            first, *rest = text.split(" ")
            words = [" " + first, *rest]
            numbers.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if len(self.words) > known:
            self._learn(list(islice(reversed(self.words), len(self.words) - known))[::-1])
        out = []
        for text, words in zip(texts, numbers):
            blank = self.blank[words]
            if (blank[:-1, 1] & blank[1:, 0]).any() or any(token in text for token in self.special):
                out.append(self._whole([text])[0].tobytes())
                continue
            starts, lengths = self.starts[words], self.lengths[words]
            before = np.cumsum(lengths) - lengths
            out.append(self.ids[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)].tobytes())
        if len(self.words) > self.remembered:
            self._forget(min(known, self.remembered))
        return out


def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows with about ``PART_BYTES`` of text (the second column) at a time, or with one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def _packed(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        width, shard, first = width_of(encode.tokenizer.get_vocab_size()), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        docs: list = []
        held: list[bytes] = []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in held])
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {"shard": shard, "first": first, "doc_ids": list(docs), "ends": ends.tolist(),
                   "n_ids": len(ids), "width": width, "packed": pack(ids, width)}
            docs.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_FILE_TYPES)

        size = 0
        for batch in batches:
            for part in _parts(batch):
                texts = [text or "" for text in part.column(1).to_pylist()]
                shards = part.column(2).to_pylist() if part.num_columns > 2 else [shard] * len(texts)
                for doc, ids, own in zip(part.column(0).to_pylist(), encode(texts), shards):
                    if own != shard:
                        if docs:
                            yield block()
                        shard, first, size = own, 0, 0
                    docs.append(doc)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block()
                        first, size = first + size, 0
        if docs:
            yield block()
    return run


_FILE_TYPES = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("ends", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("width", pa.int32()),
                         ("packed", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", place_column: str | None = None) -> None:
    """Encode ``docs`` into packed files at ``path``, in ascending id order, each with an end id.

    With ``place_column``, a struct of ``shard`` and ``at`` as ``mixing.mixed``
    adds it, the files have those shards instead, each in the order of ``at``.

    Null texts count as empty.  Rows without an id come first; rows that share
    an id stand next to each other in text order.  An empty table gives files
    without blocks.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")]
    if place_column is None:
        ordered = docs.select(*columns).repartitionByRange("id").sortWithinPartitions("id", "text")
    else:
        ordered = (docs.select(*columns, F.col(place_column).alias("place"))
                   .select("id", "text", "place.shard", "place.at")
                   .repartitionByRange("shard").sortWithinPartitions("shard", "at", "id", "text")
                   .select("id", "text", "shard"))
    (ordered.mapInArrow(_packed(tokenizer_path), FILE_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = memoryview(unpack(row["packed"], row["width"], 0, row["n_ids"]).tobytes())
            ends = np.array(row["ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["first"] + starts), pa.array(ends - starts),
                 pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset")))
    found = blocks.mapInArrow(_digests, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                                              "n_tokens", "ids_crc32")
