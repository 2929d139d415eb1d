"""Packs documents into training sequences of equal length by multiway number partitioning.

A task gathers documents until they fill ``group`` sequences.  A document that
is longer than a sequence gives whole sequences first.  Of what is left, the
longest pieces are set aside, and Karmarkar-Karp differencing deals the others
to the sequences: it starts with one partial partition for each piece, and
always merges the two most uneven ones so that the full places of one meet the
empty places of the other.  The sums come out nearly equal, a little below the
capacity; should one exceed it, there is a sequence more, and if that would
happen too often, the longest pieces are halved first.  The pieces set aside
are then cut to fill the gaps.  What remains at the end of a task's rows is cut
at powers of two, lengths that need no padding.

Nothing is shuffled: each task packs the rows that it reads.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a group's ids that is set aside to fill gaps: 1 / GAPS.
GAPS = 16


@dataclass
class Piece:
    """A stretch of a document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens), rest


def spread_evenly(sizes: list[int], bins: int) -> np.ndarray:
    """The bin of each size, with nearly equal sums, by Karmarkar-Karp differencing.

    A partial partition is the sums of its ``bins`` places in ascending order,
    less the smallest.  Each merge notes where the places went; followed back
    from the last merge, the notes lead from bins to sizes.
    """
    uneven = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(uneven)
    partial: dict[int, np.ndarray] = {}
    merges = []

    def places(i: int) -> np.ndarray:
        if i >= len(sizes):
            return partial.pop(i)
        return np.append(np.zeros(bins - 1, dtype=np.int64), sizes[i])

    while len(uneven) > 1:
        (_, a), (_, b) = heapq.heappop(uneven), heapq.heappop(uneven)
        sums = places(a) + places(b)[::-1]
        order = np.argsort(sums, kind="stable")
        made = len(sizes) + len(merges)
        partial[made] = sums[order] - sums[order[0]]
        merges.append((a, b, order))
        heapq.heappush(uneven, (-int(partial[made][-1]), made))

    bin_of = np.zeros(len(sizes), dtype=np.int64)
    held = {len(sizes) + len(merges) - 1: np.arange(bins)}
    for made in reversed(range(len(merges))):
        a, b, order = merges[made]
        of_a = np.empty(bins, dtype=np.int64)
        of_a[order] = held.pop(len(sizes) + made)
        held[a], held[b] = of_a, of_a[::-1]
    for i, bins_of_places in held.items():
        if 0 <= i < len(sizes):
            bin_of[i] = bins_of_places[-1]
    return bin_of


def pack(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of at most ``capacity`` ids that hold every id of ``pieces`` once."""
    short = []
    for piece in pieces:
        while len(piece.ids) >= capacity:
            whole, piece = piece.cut(capacity)
            yield [whole]
        if len(piece.ids):
            short.append(piece)
    short.sort(key=lambda piece: len(piece.ids))
    count, over = divmod(sum(len(piece.ids) for piece in short), capacity)
    wanted, aside = over + count * capacity // GAPS, []
    while wanted > 0:
        aside.append(short.pop())
        wanted -= len(aside[-1].ids)

    least = count
    while True:
        sizes = [len(piece.ids) for piece in short]
        bins = spread_evenly(sizes, count) if sizes else np.zeros(0, dtype=np.int64)
        sums = np.bincount(bins, weights=sizes, minlength=count)
        if not sizes or sums.max() <= capacity:
            break
        count += 1
        if count > least + 1 + least // 100:  # the pieces are too long to come out even
            short = [part for piece in short for part in (piece.cut(len(piece.ids) // 2) if 2 * len(piece.ids) > max(sizes) > 1 else [piece])]
            count = least

    sequences: list[list[Piece]] = [[] for _ in range(count)]
    for piece, k in zip(short, bins):
        sequences[k].append(piece)

    def filler(length: int) -> list[Piece]:
        """Up to ``length`` ids from the pieces set aside."""
        taken = []
        while length > 0 and aside:
            piece = aside.pop()
            if len(piece.ids) > length:
                piece, rest = piece.cut(length)
                aside.append(rest)
            taken.append(piece)
            length -= len(piece.ids)
        return taken

    for k in np.argsort(-sums, kind="stable"):
        yield sequences[k] + filler(capacity - int(sums[k]))
    left = sum(len(piece.ids) for piece in aside)
    while left:
        length = min(capacity, 1 << (left.bit_length() - 1))
        yield filler(length)
        left -= length


def _groups(documents: Iterator[Piece], size: int) -> Iterator[list[Piece]]:
    """Pieces of ``size`` ids in all; the last group may have fewer."""
    group, room = [], size
    for piece in documents:
        while len(piece.ids) >= room:
            first, piece = piece.cut(room)
            yield [*group, first]
            group, room = [], size
        if len(piece.ids):
            group.append(piece)
            room -= len(piece.ids)
    if group:
        yield group


def pack_documents(
    documents: DataFrame, encoder: Callable[[], Callable[[str], np.ndarray]], end_id: int, capacity: int = 2048, group: int = 512
) -> DataFrame:
    """(sequence_id, offset, doc_id, start, doc_tokens, ids) of every piece of every document.

    ``encoder`` makes, in each task, a function from a text to its ids;
    ``end_id`` follows each document.  ``offset`` is the piece's place in its
    sequence, ``start`` its place in its document of ``doc_tokens`` ids, and
    ``ids`` holds little-endian unsigned 32-bit integers.

    A NULL text is empty and gives its end alone.  Rows are packed one by one,
    so repeated rows, repeated ids and NULL ids all keep their pieces.  Other
    columns are left out.  An empty table has no sequences.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence_id = encoder(), TaskContext.get().partitionId() << 33

        def encoded() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                    yield Piece(doc_id, 0, ids, len(ids))

        for pieces in _groups(encoded(), capacity * group):
            rows = []
            for sequence in pack(pieces, capacity):
                offset = 0
                for piece in sequence:
                    rows.append((sequence_id, offset, piece.doc_id, piece.start, piece.doc_tokens, piece.ids.tobytes()))
                    offset += len(piece.ids)
                sequence_id += 1
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"])

    schema = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)
