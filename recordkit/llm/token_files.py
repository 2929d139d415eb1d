"""Token ids in binary files, each id in the fewest bits that hold the vocabulary.

A file is a row of records, each followed by a line feed.  A record holds whole
documents and can be read alone::

    magic 'IDS1' | bits u32 | ids per block u32 | documents u64 | ids u64 | part u64
    doc ids i64[documents] | missing-id flags u8[documents] | ids of each document u64[documents]
    block offsets u64[blocks + 1] | packed blocks

All numbers are little-endian.  The ids of all documents follow each other in
blocks of ``BLOCK`` ids; a block starts at a whole byte, given by its offset, so
numpy unpacks any stretch without reading what comes before it.

Spark's text writer puts the records into the files, so they land on any file
system that Spark knows, and a task that fails leaves none behind.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4096
_HEAD = "<4sIIQQQ"
_MAGIC = b"IDS1"
OTHER = "\0"
#: Widths of whole bytes, which need no work on bits.
_WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}

def pack(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits of each id, the lowest first."""
    if bits in _WHOLE:
        return ids.astype(_WHOLE[bits]).tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes | memoryview, bits: int, first: int, count: int) -> np.ndarray:
    """Ids first..first+count-1 of what ``pack`` returned."""
    if bits in _WHOLE:
        return np.frombuffer(data, _WHOLE[bits], count, first * bits // 8).astype("<u4")
    start, end = first * bits, (first + count) * bits
    near = np.frombuffer(data, np.uint8, -(-end // 8) - start // 8, start // 8)
    spread = np.zeros((count, 32), dtype=np.uint8)
    spread[:, :bits] = np.unpackbits(near, bitorder="little")[start % 8 :][: count * bits].reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


def write_record(doc_ids: list[int | None], ids: list[np.ndarray], bits: int, part: int) -> bytes:
    """One record of the file format; ``part`` gives its file's place among all files."""
    joined = np.concatenate(ids) if ids else np.zeros(0, dtype="<u4")
    blocks = [pack(joined[i : i + BLOCK], bits) for i in range(0, len(joined), BLOCK)]
    return b"".join([
        struct.pack(_HEAD, _MAGIC, bits, BLOCK, len(ids), len(joined), part),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
        np.array([d is None for d in doc_ids], dtype=np.uint8).tobytes(),
        np.array([len(x) for x in ids], dtype="<u8").tobytes(),
        np.cumsum([0, *map(len, blocks)], dtype="<u8").tobytes(),
        *blocks,
    ])


@dataclass
class Record:
    """A record of a token file, read in place."""

    part: int
    doc_ids: list[int | None]
    lengths: np.ndarray
    bits: int
    block: int
    offsets: np.ndarray
    data: memoryview
    size: int

    @staticmethod
    def at(data: memoryview) -> Record:
        magic, bits, block, docs, total, part = struct.unpack_from(_HEAD, data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(_HEAD)
        doc_ids = np.frombuffer(data, "<i8", docs, at)
        missing = np.frombuffer(data, np.uint8, docs, at + 8 * docs)
        lengths = np.frombuffer(data, "<u8", docs, at + 9 * docs).astype(np.int64)
        at += 17 * docs
        offsets = np.frombuffer(data, "<u8", -(-total // block) + 1, at).astype(np.int64)
        at += 8 * len(offsets)
        end = at + int(offsets[-1])
        named = [None if gone else int(d) for d, gone in zip(doc_ids, missing)]
        return Record(part, named, lengths, bits, block, offsets, data[at:end], end)

    def ids(self, first: int, count: int) -> np.ndarray:
        """Any stretch of the ids, unpacked from the blocks that hold it."""
        found = []
        while count > 0:
            k, inside = divmod(first, self.block)
            n = min(count, self.block - inside)
            found.append(unpack(self.data[self.offsets[k] : self.offsets[k + 1]], self.bits, inside, n))
            first, count = first + n, count - n
        return np.concatenate(found) if found else np.zeros(0, dtype="<u4")


def records(content: bytes) -> Iterator[Record]:
    """The records of a whole file."""
    data = memoryview(content)
    while len(data):
        record = Record.at(data)
        yield record
        data = data[record.size + 1 :]


class WordEncoder:
    """Ids of whole texts, exactly as the tokenizer gives them, with each different word encoded once.

    For tokenizers that drop white space, part letters from other characters
    and normalise composed letters one by one.  A word of letters then goes
    straight to the tokenizer's model.  ``most`` words are remembered at a time.
    """

    def __init__(self, tokenizer_file: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if token.special]
        self.model = self.tokenizer.model
        self.letters = _Letters(self.tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.most = most

    def _of_text(self, text: str) -> bytes:
        if text.isalpha() and is_normalized("NFC", text) and OTHER not in (spelled := text.translate(self.letters)):
            return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        # Looking for special tokens takes time, so it is left out for texts that name none.
        self.tokenizer.encode_special_tokens = not any(name in text for name in self.names)
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        if (core := text.rstrip(".,;:!?")) != text and core.isalpha():
            marks = text[len(core) :]
            if marks not in self.marks:
                self.marks[marks] = self._of_text(marks)
            return self._of_text(core) + self.marks[marks]
        return self._of_text(text)

    def __call__(self, text: str) -> np.ndarray:
        if len(self.known) > self.most:
            self.known.clear()
            self.marks.clear()
        words = text.encode("utf-8", "surrogatepass").split()
        new = {word: self._learn(word) for word in set(words).difference(self.known)}
        self.known.update(new)
        found = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > 64:
                del self.known[word]
        return np.frombuffer(found, dtype="<u4")


class _Letters(dict):
    """Code points to what the model spells them as, or to ``OTHER`` if normalising leaves more than letters."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(letter))
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if plain.isalpha() else []
        self[letter] = "".join(part for part, _ in parts) or OTHER
        return self[letter]


def write_tokens(
    documents: DataFrame, path: str, encoder: Callable[[], Callable[[str], np.ndarray]], vocabulary: int, end_id: int,
    record_ids: int = 1 << 20,
) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``encoder`` makes, in each task, a function from a text to its ids, all
    below ``vocabulary``.  NULL texts are empty; NULL ids come first; of equal
    ids the smaller text comes first.  A record ends once it has
    ``record_ids`` ids.  ``path`` must not exist.
    """
    bits = max(1, int(vocabulary - 1).bit_length())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(), TaskContext.get().partitionId()
        doc_ids, ids, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids.append(doc_id)
                ids.append(np.append(encode(text or ""), np.uint32(end_id)))
                total += len(ids[-1])
                if total >= record_ids:
                    yield pa.RecordBatch.from_pydict({"record": [write_record(doc_ids, ids, bits, part)]})
                    doc_ids, ids, total = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict({"record": [write_record(doc_ids, ids, bits, part)]})

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encoded, "record binary").select(F.col("record").cast("string")).write.text(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it.  The checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    schema = "part long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                start = 0
                for record in records(content):
                    ends = np.cumsum(record.lengths)
                    ids = [record.ids(int(e - n), int(n)) for e, n in zip(ends, record.lengths)]
                    out = pd.DataFrame({
                        "part": record.part, "doc_id": pd.array(record.doc_ids, dtype="Int64"),
                        "start": start + ends - record.lengths, "n_tokens": record.lengths,
                        "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids],
                    })
                    yield out.assign(ids=ids) if with_ids else out
                    start += int(ends[-1])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many ids each file holds, from the heads of its records."""
        for batch in batches:
            for content in batch["content"]:
                heads = [(record.part, int(record.lengths.sum())) for record in records(content)]
                yield pd.DataFrame(heads, columns=["part", "n"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInPandas(parsed, schema)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    offsets = files.mapInPandas(counted, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return found.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
