"""A Bloom filter in plain columns: which rows can a set of keys concern?

Joins that only look for a few keys still shuffle the whole table.  A filter of
bounded size tells most rows apart without one: it never misses a key, and lets
a small share of the others through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.workspace import materialize

#: Bits held for each key, and the most bits of a filter (4 MB).
BITS_PER_KEY, MOST_BITS = 16, 1 << 25


@dataclass(frozen=True)
class BloomFilter:
    """A filter of 64-bit hashes; ``words`` is a single row with its bits as an array of longs."""

    words: DataFrame
    bits: int

    @staticmethod
    def of(keys: DataFrame, column: str, count: int) -> "BloomFilter":
        """The filter of about ``count`` hashes; beyond the most bits it only lets more rows through."""
        bits = min(MOST_BITS, max(1 << 12, 1 << (BITS_PER_KEY * count).bit_length()))
        places = keys.select(F.explode(F.array(*_places(F.col(column), bits))).alias("place"))
        held = places.select(F.expr("place div 64").alias("id"), F.expr("shiftleft(1L, cast(place % 64 AS int))").alias("set"))
        empty = keys.sparkSession.range(bits // 64).select("id", F.lit(0).cast("long").alias("set"))
        words = held.unionByName(empty).groupBy("id").agg(F.bit_or("set").alias("set"))
        return BloomFilter(materialize(words.agg(F.sort_array(F.collect_list(F.struct("id", "set"))).alias("w")).select("w.set")), bits)

    def may_hold(self, key: Column) -> Column:
        """False only for hashes that are not in the set; the filter goes to the tasks as a constant."""
        words, found = self.words.scalar(), F.lit(True)
        for place in _places(key, self.bits):
            found = found & (F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1)
        return found


def _places(key: Column, bits: int) -> list[Column]:
    """Two bits for each key, taken from either half of its hash."""
    return [half.bitwiseAND(bits - 1) for half in (key, F.shiftrightunsigned(key, 32))]
