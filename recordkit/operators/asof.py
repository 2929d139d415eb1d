"""Forward as-of lookup: for each row, the next event of the same key.

``next_after`` answers "the smallest event seq strictly after this row's seq,
among events with the same key".  A plain window partitioned by the key puts
every row of a hot key (one e-mail address held by a third of the table, say)
into one task.  Here the seq axis is cut into buckets: a window partitioned by
(key, bucket) answers within a bucket, and a second window over the
pre-aggregated per-(key, bucket) minimums, a table with at most one row per
bucket and key, answers across buckets.  No task sees more than one bucket of
one key, and no pairs of rows are formed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.operators.skew import balanced_join, split_keys


#: The most ranges that a seq axis is cut into, and how many cuts are searched at once.
MOST_BUCKETS, CUTS_AT_ONCE = 4096, 64


@dataclass(frozen=True)
class SeqBuckets:
    """Cuts of the seq axis into ranges of about equal row counts.

    A seq from ``origin`` on falls in the bucket numbered by how many ``cuts``
    lie at or below it, one below the origin in bucket -1 and a NULL seq in
    bucket -2, so bucket order follows seq order with NULL first.
    """

    origin: int
    cuts: tuple[int, ...] = ()

    @staticmethod
    def of(df: DataFrame, seq: str) -> "SeqBuckets":
        """About sqrt(rows) buckets, cut at quantiles from a sketch.

        Quantiles follow the rows, so gaps, clusters and stray values don't
        crowd a bucket.
        """
        origin, rows = df.agg(F.min(seq), F.count(seq)).first()
        if origin is None:
            return SeqBuckets(0)
        buckets = min(MOST_BUCKETS, max(1, int(rows**0.5)))
        shares = [i / buckets for i in range(1, buckets)]
        cuts = df.approxQuantile(seq, shares, 0.25 / buckets) if shares else []
        return SeqBuckets(int(origin), tuple(sorted({int(cut) for cut in cuts if cut > origin})))

    def bucket(self, seq: str) -> Column:
        """The bucket of a seq column, found by a search in two steps."""
        cuts = [self.origin, *self.cuts]
        groups = [cuts[i : i + CUTS_AT_ONCE] for i in range(0, len(cuts), CUTS_AT_ONCE)]

        def passed(array: str) -> str:
            return f"size(filter({array}, cut -> cut <= `{seq}`))"

        def array(numbers: list[int]) -> str:
            return f"array({', '.join(f'{n}L' for n in numbers)})"

        group = f"{passed(array([g[0] for g in groups]))} - 1"
        inside = passed(f"get(array({', '.join(map(array, groups))}), {group})")
        found = F.expr(f"({group}) * {CUTS_AT_ONCE} + {inside} - 1")
        s = F.col(seq)
        return F.when(s.isNull(), F.lit(-2)).when(s < F.lit(self.origin), F.lit(-1)).otherwise(found).cast("long")


_B = "_na_b"
_RS = "_na_rs"
_BMIN = "_na_bmin"
_LATER = "_na_later"
_HAS_LEFT = "_na_left"
_TAG = "_na_tag"
_S = "_na_s"
_NEXT = "_na_next"


def next_after(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_seq: str,
    right_seq: str,
    out: str,
    buckets: SeqBuckets,
    salt_hot_keys: bool = False,
) -> DataFrame:
    """Add ``out`` to ``left``: the least ``right_seq`` > ``left_seq`` with equal keys.

    Rows whose keys hold NULL get NULL.  Events are expected at or after
    ``buckets.origin``; left rows before it (rows that existed before the
    log) only look across buckets, so a hot key's old rows never meet in one
    window.  They do meet in the final join, one bucket per key; set
    ``salt_hot_keys`` when many left rows before the origin can share a key
    (an e-mail address held by many profiles), so that join is salted.
    """
    lb = left.withColumn(_B, buckets.bucket(left_seq))
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    r = right.select(*keys, F.col(right_seq).alias(_RS)).filter(known).withColumn(_B, buckets.bucket(_RS))
    jk = keys + [_B]

    # Across buckets: the least event of every strictly later bucket.
    r_min = r.groupBy(*jk).agg(F.min(_RS).alias(_BMIN)).withColumn(_HAS_LEFT, F.lit(False))
    left_marks = lb.select(*jk).withColumn(_BMIN, F.lit(None).cast("long")).withColumn(_HAS_LEFT, F.lit(True))
    per_bucket = left_marks.unionByName(r_min).groupBy(*jk).agg(
        F.min(_BMIN).alias(_BMIN), F.max(_HAS_LEFT).alias(_HAS_LEFT)
    )
    # What follows a row comes before it in descending order, where the minimum only has to be carried along.
    later_w = Window.partitionBy(*keys).orderBy(F.desc(_B)).rowsBetween(Window.unboundedPreceding, -1)
    later = (
        per_bucket.withColumn(_LATER, F.min(_BMIN).over(later_w)).filter(F.col(_HAS_LEFT)).select(*jk, _LATER)
    )

    # Within a bucket: events sort before left rows of equal seq (strictly after).
    inside = lb.filter(F.col(_B) >= 0).withColumn(_S, F.col(left_seq)).withColumn(_TAG, F.lit(1))
    events = r.filter(F.col(_B) >= 0).select(*jk, F.col(_RS).alias(_S), F.col(_RS).alias(_NEXT), F.lit(0).alias(_TAG))
    within_w = Window.partitionBy(*jk).orderBy(F.desc(_S), F.desc(_TAG)).rowsBetween(Window.unboundedPreceding, -1)
    answered = (
        inside.withColumn(_NEXT, F.lit(None).cast("long"))
        .unionByName(events, allowMissingColumns=True)
        .withColumn(_NEXT, F.min(_NEXT).over(within_w))
        .filter(F.col(_TAG) == 1)
        .drop(_S, _TAG)
    )
    before = lb.filter(F.col(_B) < 0).withColumn(_NEXT, F.lit(None).cast("long"))
    # Rows from before the log share one bucket per key, so a hot key's old
    # rows are salted here; ``later`` has one row per (key, bucket).
    rows = answered.unionByName(before)
    later_keyed = later.select(F.struct(*jk).alias("_na_jk"), _LATER)
    if salt_hot_keys:
        spread = F.xxhash64(*[F.col(c) for c in left.columns])
        # Hot (key, bucket) pairs are counted on the input, not on the windowed rows.
        key_hashes = lb.select(F.xxhash64(F.struct(*jk)).alias("_na_h"))
        split = split_keys(key_hashes, key_hashes, "left")
    else:
        spread, split = None, ([], [])
    return (
        balanced_join(rows, later_keyed, F.struct(*jk), F.col("_na_jk"), "left", left_spread=spread, split=split)
        .withColumn(out, F.coalesce(F.col(_NEXT), F.col(_LATER)))
        .drop(_B, _NEXT, _LATER, "_na_jk")
    )
