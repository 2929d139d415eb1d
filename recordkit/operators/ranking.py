"""Row numbering in a total order without funnelling rows through one task.

A window ``row_number()`` with no partition sorts the whole table in a single
task.  Instead the rows are range-partitioned on the sort order, sorted within
each partition, and numbered locally; each partition's first number comes from
a running sum over the per-partition counts, a table with one row per
partition, so its size is known before it is broadcast.

Range bounds come from a sample seeded by the RDD id, so two evaluations of
the same plan may cut the rows differently.  The locally numbered rows are
therefore checkpointed once, and both the counts and the final numbers are
read from that single copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.workspace import materialize

_PID = "_rk_pid"
_MID = "_rk_mid"
_CNT = "_rk_cnt"
_OFF = "_rk_off"
_FIRST = "_rk_first"


def number_rows(
    df: DataFrame,
    order: list[Column],
    out: str = "position",
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  With
    ``group``, numbering restarts at 1 for every value of that column, as a
    ``row_number()`` partitioned by it would, but a group with most of the
    rows is still spread over many tasks.
    """
    sort_cols = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    # Without an explicit count the range exchange starts from the configured
    # shuffle partitions and adaptive execution may coalesce small ones; a
    # coalesced task still holds one contiguous, sorted range.
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    ranked = materialize(
        ranged
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    # One row per partition: a bounded table, safe to broadcast.
    counts = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = ranked.join(F.broadcast(offsets), _PID).withColumn(out, F.col(_OFF) + local + F.lit(1))
    numbered = numbered.drop(_PID, _MID, _OFF)
    if group is None:
        return numbered
    firsts = numbered.groupBy(group).agg(F.min(out).alias(_FIRST))
    return (
        numbered.join(firsts, numbered[group].eqNullSafe(firsts[group]))
        .drop(firsts[group])
        .withColumn(out, F.col(out) - F.col(_FIRST) + F.lit(1))
        .drop(_FIRST)
    )


def number_by_buckets(
    df: DataFrame,
    order: list[Column],
    bucket_source: Column,
    out: str = "position",
    buckets=None,
) -> DataFrame:
    """1-based position in ``order`` when ``order`` starts with a numeric key.

    ``bucket_source`` is that key as a number that few rows share, such as a
    seq; use ``number_rows`` where many may be equal, as with time stamps.  Rows are cut into about sqrt(n) ranges of it; each range
    is numbered by a window of its own, and each range's first number comes
    from a running sum over the per-range counts, a table with one row per
    range, so its size is known before it is broadcast.  Everything is
    deterministic, so nothing needs to be materialized first.
    """
    from recordkit.operators.asof import SeqBuckets

    src = df.withColumn("_ob_v", bucket_source)
    if buckets is None:
        buckets = SeqBuckets.of(src, "_ob_v")
    bucketed = src.withColumn("_ob_b", buckets.bucket("_ob_v"))
    counts = bucketed.groupBy("_ob_b").agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy("_ob_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_ob_b", F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    inside = Window.partitionBy("_ob_b").orderBy(*order)
    return (
        bucketed.join(F.broadcast(offsets), "_ob_b")
        .withColumn(out, F.col(_OFF) + F.row_number().over(inside))
        .drop("_ob_v", "_ob_b", _OFF)
    )
