"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge or hash join sends every row of a key to one task.  When one
e-mail address is held by a third of all profiles, that task does a third
of the work.  ``balanced_join`` finds such keys with a pre-aggregated count
(map-side combined, so the count itself is cheap and balanced), then spreads
the hot key's rows on its larger side over several salts and copies the
other side's rows of that key to every salt.  Keys that are not hot join as
usual.  The hot-key list is bounded: a key is hot only if it alone holds at
least one partition's fair share, so there are at most as many hot keys as
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "_bj_key"
_HASH = "_bj_hash"
_SALT = "_bj_salt"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(keys: DataFrame, column: str, partitions: int) -> dict:
    """Key values holding at least two rows and 1/partitions of all rows, with counts."""
    total = keys.count()
    counts = keys.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(column).isNotNull())
    threshold = max(2, -(-total // max(1, partitions)))
    return {r[column]: r["_n"] for r in counts.filter(F.col("_n") >= threshold).collect()}


def split_keys(left_keys: DataFrame, right_keys: DataFrame, how: str = "inner") -> tuple[list, list]:
    """Hot keys to split on the left and on the right (single-column key frames)."""
    column = left_keys.columns[0]
    parts = _partitions(left_keys)
    hot_left = hot_keys(left_keys, column, parts)
    hot_right = hot_keys(right_keys.toDF(column), column, parts) if how == "inner" else {}
    split_left, split_right = [], []
    for k in set(hot_left) | set(hot_right):
        (split_left if hot_left.get(k, 0) >= hot_right.get(k, 0) else split_right).append(k)
    return split_left, split_right


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    how: str = "inner",
    left_spread: Column | None = None,
    right_spread: Column | None = None,
    salts: int | None = None,
    split: tuple[list, list] | None = None,
) -> DataFrame:
    """Equi-join on ``left_key == right_key`` with hot keys split over salts.

    ``left_spread`` / ``right_spread`` are columns that vary within a key
    (a row id) and decide which salt a split row goes to.  Supported joins:
    inner, left, left_semi and left_anti; for the last three only the right
    side's rows are ever copied, so each left row is answered exactly once.
    ``split`` passes hot key hashes found earlier (see ``split_keys`` over
    ``xxhash64`` of the key) so a join repeated in a loop counts them once.
    """
    salts = salts or _partitions(left)
    # Hot keys are found and tested by a 64-bit hash of the key, which works
    # for any key type; a colliding key is merely salted too, which is harmless.
    lk = left.withColumn(_KEY, left_key).withColumn(_HASH, F.xxhash64(_KEY))
    rk = right.withColumn(_KEY, right_key).withColumn(_HASH, F.xxhash64(_KEY))
    split_left, split_right = split if split is not None else split_keys(lk.select(_HASH), rk.select(_HASH), how)
    if not split_left and not split_right:
        return lk.drop(_HASH).join(rk.drop(_HASH), _KEY, how).drop(_KEY)
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))

    def salted(df: DataFrame, split: list, copy: list, spread: Column | None) -> DataFrame:
        # Deterministic, so a retried task sends every row to the same salt.
        spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in df.columns if c not in (_KEY, _HASH)])
        one = F.pmod(F.xxhash64(spread), F.lit(salts))
        choice = F.array(F.lit(0))
        if copy:
            choice = F.when(F.col(_HASH).isin(copy), every_salt).otherwise(choice)
        if split:
            choice = F.when(F.col(_HASH).isin(split), F.array(one)).otherwise(choice)
        return df.withColumn(_SALT, F.explode(choice)).drop(_HASH)

    ls = salted(lk, split_left, split_right, left_spread)
    rs = salted(rk, split_right, split_left, right_spread)
    return ls.join(rs, [_KEY, _SALT], how).drop(_KEY, _SALT)
