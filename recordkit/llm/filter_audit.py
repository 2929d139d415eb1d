"""Shows how filters on documents interact: what each removes in every order of application.

Every document gets a mask of the filters that it fails.  All but one filter
look at a text alone.  The last one removes copies: texts that stand under a
smaller id anywhere in the table.  Copies are found in radix tries:

1. Each task puts the texts that it reads into tries and keeps one row of each
   different text, so a text with many copies is sent on once by each task.
2. The rest is dealt out by ranges of text prefixes.  The ranges follow from a
   sample of the prefixes, so they are narrow where many texts begin alike;
   where a prefix alone would fill a range, a hash of the text divides it.
3. Each range goes into tries again.  The end of a text holds the smallest id
   with that text; a walk over all ends marks the rows that come later.

Masks are counted by part and label, and the few counts of a part are enough
for every order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.workspace import new_location

#: Bytes of text that a trie holds before it is emptied, and characters of the prefixes that part the texts.
TRIE_BYTES, PREFIX = 32 << 20, 64

#: A row without its text: id, part, mask of failed filters.
Row = tuple[int | None, str, int]

_CAPITALS = bytes(range(65, 91))
#: Bytes of UTF-8 that start no character.
_INNER_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = re.compile(rb"[#$%&*|]")


def _repeats_words(text: bytes) -> bool:
    words = text.split()
    return 100 * len(set(words)) < 65 * len(words)


def _shouts(text: bytes) -> bool:
    characters = len(text.translate(None, _INNER_BYTES))
    return 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * characters


#: Filters on single texts, given as UTF-8: true for a text that fails.
TEXT_FILTERS: dict[str, Callable[[bytes], bool]] = {
    "A": lambda text: len(text.split()) < 50,
    "B": _repeats_words,
    "C": _shouts,
    "D": lambda text: _SYMBOLS.search(text) is not None,
}
COPIES = "E"


class Trie:
    """A compressed trie: an edge carries as many bytes as all texts below it share."""

    __slots__ = ("edge", "below", "least", "rows", "text")

    def __init__(self, edge: bytes = b""):
        self.edge = edge
        self.below: dict[int, Trie] = {}
        self.least: int | None = None
        self.rows: Counter[Row] = Counter()
        self.text: bytes | None = None

    def end_of(self, text: bytes) -> Trie:
        """The node where ``text`` ends, made if there is none."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Trie(text[at:])
            elif not text.startswith(child.edge, at):
                shared = _shared(child.edge, text, at)
                fork = node.below[text[at]] = Trie(child.edge[:shared])
                child.edge = child.edge[shared:]
                fork.below[child.edge[0]] = child
                child = fork
            node, at = child, at + len(child.edge)
        return node

    def add(self, text: bytes, row: Row, count: int) -> None:
        end = self.end_of(text)
        end.text = text
        end.rows[row] += count
        if row[0] is not None and (end.least is None or row[0] < end.least):
            end.least = row[0]

    def ends(self) -> Iterator[Trie]:
        """All nodes where texts end."""
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.rows:
                yield node
            waiting.extend(node.below.values())


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes ``edge`` and ``text`` from ``at`` have in common; they differ before the edge ends."""
    low, step = 0, 1
    while edge[low : low + step] == text[at + low : at + low + step]:
        low, step = low + step, 2 * step
    while step > 1:
        step //= 2
        if edge[low : low + step] == text[at + low : at + low + step]:
            low += step
    return low


_FOUND = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("n", pa.int64()), ("text", pa.binary())])


def _marked(trie: Trie, copy_bit: int, keep_texts: bool) -> Iterator[pa.RecordBatch]:
    """The rows of a trie, later copies marked; with ``keep_texts`` those of the least ids carry their text."""
    found, size = [], 0
    for end in trie.ends():
        for (doc_id, part, mask), n in end.rows.items():
            later = doc_id is not None and doc_id > end.least
            text = end.text if keep_texts and doc_id is not None and not later else None
            found.append((doc_id, part, mask | copy_bit * later, n, text))
            size += len(text or b"") + 64
        if size > TRIE_BYTES // 4:
            yield _batch(found)
            found, size = [], 0
    if found:
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _FOUND)], schema=_FOUND)


def failed_filters(documents: DataFrame, text_filters: dict[str, Callable[[bytes], bool]] = TEXT_FILTERS) -> DataFrame:
    """(doc_id, part, mask, n): how many rows of an id and part fail which filters.

    Bit i of ``mask`` stands for the i-th text filter and the next bit for
    copies.  ``part`` is the source, empty for NULL.  A NULL text is empty.  A
    NULL id is no smaller than others, and none is smaller than it.
    """
    checks, copy_bit = list(text_filters.values()), 1 << len(text_filters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = Trie(), 0
        for batch in batches:
            for doc_id, part, text in zip(*(column.to_pylist() for column in batch.columns)):
                mask = sum(check(text) << i for i, check in enumerate(checks))
                trie.add(text, (doc_id, part, mask), 1)
                held += len(text)
                if held > TRIE_BYTES:
                    yield from _marked(trie, copy_bit, True)
                    trie, held = Trie(), 0
        yield from _marked(trie, copy_bit, True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, last = Trie(), 0, None
        for batch in batches:
            for doc_id, part, mask, n, text, key in zip(*(column.to_pylist() for column in batch.columns)):
                if held > TRIE_BYTES and key != last:  # equal texts have equal keys
                    yield from _marked(trie, copy_bit, False)
                    trie, held = Trie(), 0
                trie.add(text, (doc_id, part, mask), n)
                held, last = held + len(text), key
        yield from _marked(trie, copy_bit, False)

    schema = "doc_id long, part string, mask int, n long, text binary"
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    # Written once: ranges are cut from a sample, which would read and check all texts again.
    path = new_location(documents.sparkSession, "different-texts")
    texts.mapInArrow(read, schema).write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)
    prefix, key = F.substring("text", 1, PREFIX), F.xxhash64("text")
    ranges = (
        rows.filter("text IS NOT NULL")
        .repartitionByRange(prefix, key)
        .sortWithinPartitions(prefix, key)
        .select("*", key.alias("key"))
    )
    return rows.filter("text IS NULL").drop("text").unionByName(ranges.mapInArrow(compare, schema).drop("text"))


def order_report(counts: pd.DataFrame, letters: str) -> pd.DataFrame:
    """What each step of each order of filters does, from a part's counts by mask."""
    masks = counts["mask"].to_numpy()
    n, good, toxic = (counts[c].to_numpy() for c in ("n", "good", "toxic"))
    failed = np.array([int(m).bit_count() for m in masks])
    orders = factorial(len(letters))
    rows = []
    for order in permutations(letters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            fails, gone = masks & bit > 0, masks & earlier > 0
            here = fails & ~gone
            rows.append((
                "".join(order), step, n[masks & (earlier | bit) == 0].sum(), n[here].sum(), n[fails & gone].sum(), n[masks == bit].sum(),
                good[here].sum(), toxic[here].sum(),
                # Each of the filters that a document fails comes first equally often.
                (n[fails] * (orders // failed[fails])).sum(),
            ))
            earlier |= bit
    return pd.DataFrame(
        rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    )


def audit_filters(
    documents: DataFrame, labels: DataFrame, text_filters: dict[str, Callable[[bytes], bool]] = TEXT_FILTERS, copies: str = COPIES
) -> DataFrame:
    """One row for each part, order of the filters and step, with what the filter at that step does there.

    ``kept`` pass all filters so far, ``removed`` fail this one first,
    ``redundant`` fail it but were removed before, ``unique_fails`` fail no
    other.  ``good_lost`` and ``toxic_lost`` are removed here and labelled so.
    ``shapley`` sums what the filter removes over all orders.

    Repeated rows count each time and are no copies of each other, as their ids
    are equal.  An id labelled more than once counts as good or toxic if any of
    its labels says so.  An empty table has no parts.
    """
    letters = "".join(text_filters) + copies
    known = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    # Rows of one id, all those without one included, meet as a single row.
    rows = failed_filters(documents, text_filters).groupBy("doc_id", "part", "mask").agg(F.sum("n").alias("n"))
    counts = rows.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    )

    def report(part: pd.DataFrame) -> pd.DataFrame:
        return order_report(part, letters).assign(part=part["part"].iloc[0])

    # A part has at most one row for each mask.
    return counts.groupBy("part").applyInPandas(
        report,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
