"""Ordered replay of a write log as set operations, without a row loop.

Applying a log one change at a time in seq order is inherently sequential, but
its result is not: keys are never reused, so every row's life is a birth, a
chain of versions and at most one death, and each of those can be found with
joins, aggregates and forward as-of lookups (see ``asof.next_after``).

1. A row is born when it already exists (before the log) or when an accepted
   insert gives it key ``high_water + k`` (k-th accepted insert in seq order).
2. Its versions are its birth and every accepted update of its key after the
   birth; each version lasts until the next one.
3. It dies at the first ``delete_id`` of its key after its birth, or at the
   first ``delete_email`` whose e-mail matches a version's e-mail while that
   version is current, whichever comes first.
4. Versions starting before the death were applied; the live table is the
   last version of every row that never died.

All of this is found on keys, seqs and e-mails alone; the text columns join
once, at the end.  Profiles that no update or delete can concern take no part:
a Bloom filter of the log's keys and addresses lets them pass by, so they are
neither shuffled nor checkpointed, however few rows a log has.

The input log is normalised: ``seq`` (unique order), ``op`` (one of insert,
update, delete_id, delete_email), ``accepted``, ``target_id`` (update and
delete_id), ``match_email`` (delete_email) and the 16 payload columns holding
exactly the values an insert or update stores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.text import email_key
from recordkit.operators.asof import SeqBuckets, next_after
from recordkit.operators.bloom import BloomFilter
from recordkit.operators.ranking import number_by_buckets
from recordkit.operators.skew import balanced_join, split_keys
from recordkit.schemas import PROFILE_KEY, PROFILE_TEXT_COLUMNS
from recordkit.workspace import materialize

# Birth seq of rows that existed before the log; shown as -1 in version history.
BEFORE_LOG = -(2**63)

KEY = PROFILE_KEY
TEXT = PROFILE_TEXT_COLUMNS


@dataclass
class Replay:
    """Lazy results of one replay; nothing runs until a result is used."""

    table: DataFrame
    """One row per live profile: employee_id and the 16 text columns."""
    outcomes: DataFrame
    """One row per log entry: seq, status, ok, rows_affected."""
    versions: DataFrame
    """Every applied version: employee_id, from_seq, to_seq, removed, 16 columns."""
    high_water: int
    """Key high-water mark the inserts counted from."""
    inserted: DataFrame
    """Keys given to accepted inserts (every accepted insert is applied)."""
    live: DataFrame
    """Keys of the live profiles."""
    before: DataFrame
    """The stored profiles that the log may change; all others stay as they are."""
    after: DataFrame
    """What the log leaves of them and adds."""

    def net_changes(self) -> DataFrame:
        """What turns the stored table into the replayed one: employee_id, action, 16 columns.

        One row for each key that differs: ``insert``, ``update`` with all new
        values, or ``delete`` with none.  Only rows that the log may change are
        compared.
        """
        old = self.before.select(F.col(KEY).alias("_old_key"), F.struct(*TEXT).alias("_old"))
        new = self.after.select(F.col(KEY).alias("_new_key"), F.struct(*TEXT).alias("_new"))
        joined = old.join(new, F.col("_old_key") == F.col("_new_key"), "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
        action = F.when(F.col("_old_key").isNull(), "insert").when(F.col("_new_key").isNull(), "delete").otherwise("update")
        return joined.select(F.coalesce("_new_key", "_old_key").alias(KEY), action.alias("action"), "_new.*")

    def summary(self) -> DataFrame:
        """One row: high_water, inserts_applied, next_high_water, live_rows."""
        inserted = self.inserted.select(F.lit(1).alias("_i"), F.lit(0).alias("_l"))
        live = self.live.select(F.lit(0).alias("_i"), F.lit(1).alias("_l"))
        counts = inserted.unionByName(live).agg(
            F.coalesce(F.sum("_i"), F.lit(0)).cast("long").alias("inserts_applied"),
            F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("live_rows"),
        )
        hw = F.lit(self.high_water).cast("long")
        return counts.select(
            hw.alias("high_water"),
            "inserts_applied",
            (hw + F.col("inserts_applied")).alias("next_high_water"),
            "live_rows",
        )


def default_high_water(profiles: DataFrame) -> int:
    """The largest existing key, 0 for an empty table (one small aggregate)."""
    value = profiles.agg(F.max(KEY)).first()[0]
    return int(value) if value is not None else 0


def _key_mark(key) -> Column:
    return F.xxhash64(F.lit("key"), F.col(key).cast("long"))


def _email_mark(email) -> Column:
    return F.xxhash64(F.lit("e-mail"), email)


def replay(
    profiles: DataFrame,
    log: DataFrame,
    high_water: int,
    buckets: SeqBuckets | None = None,
    carry: tuple[str, ...] = ("op",),
) -> Replay:
    """Apply a normalised write log to a profile table, as if one change at a time.

    ``carry`` names log columns copied into the outcome rows.
    """
    # The log is read once per operation below; computing it once keeps the
    # later plans small and lets a lost executor resume from here.
    log = materialize(log.select("seq", "op", "accepted", "target_id", "match_email", *TEXT, *[c for c in carry if c != "op"]))
    if buckets is None:
        buckets = SeqBuckets.of(log, "seq")
    acc = log.filter(F.col("accepted")).select(
        "seq", "op", F.col("target_id").alias(KEY), email_key("match_email").alias("_match"), email_key("employee_email").alias("_ek")
    )

    # Profiles that the log may change, and those that it leaves as they are.
    by_key = acc.filter(F.col("op").isin("update", "delete_id")).select(_key_mark(KEY).alias("_mark"))
    by_email = acc.filter((F.col("op") == "delete_email") & F.col("_match").isNotNull()).select(_email_mark("_match").alias("_mark"))
    asked_for = BloomFilter.of(by_key.unionByName(by_email), "_mark", log.count())
    near = asked_for.may_hold(_key_mark(KEY)) | asked_for.may_hold(_email_mark(email_key("employee_email")))
    concerned = profiles.filter(near).select(KEY, *TEXT)
    others = profiles.filter(~near).select(KEY, *TEXT)

    # 1. Births: existing rows, then accepted inserts numbered in seq order.
    inserts = number_by_buckets(
        acc.filter(F.col("op") == "insert").select("seq", "_ek"), [F.col("seq").asc()], F.col("seq"), "_k", buckets
    )
    born_new = inserts.select(
        (F.lit(high_water).cast("long") + F.col("_k")).alias(KEY), F.col("seq").alias("from_seq"), F.col("seq").alias("birth"), "_ek"
    )
    born_old = concerned.select(
        KEY, F.lit(BEFORE_LOG).alias("from_seq"), F.lit(BEFORE_LOG).alias("birth"), email_key("employee_email").alias("_ek")
    )
    births = materialize(born_old.unionByName(born_new))
    birth_of = births.select(F.col(KEY).alias("_bk"), "birth")

    # One key may draw a large share of all requests; such keys are found once and salted in every join below.
    targets = acc.filter(F.col(KEY).isNotNull()).select(F.xxhash64(KEY).alias("_h"))
    crowded = split_keys(targets, targets, "left")

    # 2. Versions: births plus updates of a key after its birth.
    asked = acc.filter(F.col("op") == "update").select(KEY, F.col("seq").alias("from_seq"), "_ek")
    updates = (
        balanced_join(asked, birth_of, F.col(KEY), F.col("_bk"), "left", left_spread=F.col("from_seq"), split=crowded)
        .drop("_bk")
        .filter(F.col("from_seq") > F.col("birth"))
    )
    versions = materialize(births.unionByName(updates))
    # Only keys that a request names can have a later version, and nothing is followed by a row from before the log.
    named = asked_for.may_hold(_key_mark(KEY))
    later = versions.filter(named & (F.col("from_seq") != F.lit(BEFORE_LOG))).select(KEY, F.col("from_seq").alias("_vs"))
    followed = next_after(versions.filter(named), later, [KEY], "from_seq", "_vs", "next_from", buckets)
    versions = materialize(followed.unionByName(versions.filter(~named).withColumn("next_from", F.lit(None).cast("long"))))

    # 3. Deaths: first delete_id after birth; first matching delete_email in a version's lifetime.
    delete_ids = acc.filter(F.col("op") == "delete_id").select(KEY, F.col("seq").alias("_ds"))
    # Births have one row per key, so the first delete_id after a birth is a join, a filter and a minimum.
    death_by_id = (
        balanced_join(delete_ids, birth_of, F.col(KEY), F.col("_bk"), "left", left_spread=F.col("_ds"), split=crowded)
        .filter(F.col("_ds") > F.col("birth"))
        .groupBy(KEY)
        .agg(F.min("_ds").alias("death"))
    )
    delete_emails = acc.filter((F.col("op") == "delete_email") & F.col("_match").isNotNull()).select(
        F.col("_match").alias("_ek"), F.col("seq").alias("_ds")
    )
    # Versions whose address no request deletes take no part.
    version_emails = versions.select(KEY, "from_seq", "next_from", "_ek").filter(
        F.col("_ek").isNotNull() & asked_for.may_hold(_email_mark(F.col("_ek")))
    )
    death_by_email = (
        next_after(version_emails, delete_emails, ["_ek"], "from_seq", "_ds", "death", buckets, salt_hot_keys=True)
        .filter(F.col("death").isNotNull() & (F.col("next_from").isNull() | (F.col("death") < F.col("next_from"))))
        .groupBy(KEY)
        .agg(F.min("death").alias("death"))
    )
    deaths = materialize(death_by_id.unionByName(death_by_email).groupBy(KEY).agg(F.min("death").alias("death")))

    # 4. Applied versions and their end.
    applied = balanced_join(
        versions.drop("_ek"), deaths.withColumnRenamed(KEY, "_dk"), F.col(KEY), F.col("_dk"), "left",
        left_spread=F.col("from_seq"), split=crowded,
    ).drop("_dk")
    applied = applied.filter(F.col("death").isNull() | (F.col("from_seq") < F.col("death")))
    ends_by_next = F.col("next_from").isNotNull() & (F.col("death").isNull() | (F.col("next_from") < F.col("death")))
    applied = applied.withColumn("to_seq", F.when(ends_by_next, F.col("next_from")).otherwise(F.col("death")))
    applied = applied.withColumn("removed", F.coalesce(F.col("to_seq") == F.col("death"), F.lit(False)))

    def with_texts(rows: DataFrame) -> DataFrame:
        """The text columns of each version, from the table or from the request that stored them."""
        stored = rows.filter(F.col("from_seq") == F.lit(BEFORE_LOG)).join(concerned, KEY)
        requested = log.select(F.col("seq").alias("from_seq"), *TEXT)
        return stored.unionByName(rows.filter(F.col("from_seq") != F.lit(BEFORE_LOG)).join(requested, "from_seq"))

    current = applied.filter(F.col("to_seq").isNull())
    after = with_texts(current.select(KEY, "from_seq")).select(KEY, *TEXT)
    unchanged = others.select(
        KEY, F.lit(BEFORE_LOG).alias("from_seq"), F.lit(None).cast("long").alias("to_seq"), F.lit(False).alias("removed"), *TEXT
    )
    history = with_texts(applied.select(KEY, "from_seq", "to_seq", "removed")).unionByName(unchanged)
    versions_out = history.select(
        KEY,
        F.when(F.col("from_seq") == F.lit(BEFORE_LOG), F.lit(-1)).otherwise(F.col("from_seq")).cast("long").alias("from_seq"),
        F.col("to_seq").cast("long"),
        "removed",
        *TEXT,
    )

    # Outcomes: rows each seq touched (inserts and updates 1, deletes their kills).
    touched = (
        applied.filter(F.col("from_seq") != F.lit(BEFORE_LOG))
        .select(F.col("from_seq").alias("seq"), F.lit(1).cast("long").alias("_n"))
        .unionByName(deaths.groupBy(F.col("death").alias("seq")).agg(F.count(F.lit(1)).alias("_n")))
    )
    outcomes = (
        log.select("seq", *carry, "accepted")
        .join(touched, "seq", "left")
        .select(
            "seq",
            *carry,
            F.when(~F.col("accepted"), "rejected")
            .when(F.coalesce(F.col("_n"), F.lit(0)) > 0, "applied")
            .otherwise("not_found")
            .alias("status"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("_n"),
        )
        .select(
            "seq",
            *carry,
            "status",
            (F.col("status") == "applied").alias("ok"),
            F.when(F.col("status") == "applied", F.col("_n")).otherwise(F.lit(0)).cast("long").alias("rows_affected"),
        )
    )
    return Replay(
        table=after.unionByName(others),
        outcomes=outcomes,
        versions=versions_out,
        high_water=high_water,
        inserted=births.filter(F.col("birth") != F.lit(BEFORE_LOG)).select(KEY),
        live=current.select(KEY).unionByName(others.select(KEY)),
        before=concerned,
        after=after,
    )
