"""Bulk table mutations: keys for new rows, insert, update, delete and edit.

Each takes a table and returns a new DataFrame; nothing changes in place.
Request tables are pre-aggregated to one row per key before they meet the
table, so a hot key costs one row in the join, not one per request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.text import email_key, too_long
from recordkit.operators.ranking import number_by_buckets, number_rows
from recordkit.operators.skew import balanced_join
from recordkit.schemas import MAX_TEXT_LENGTH, PROFILE_COLUMNS, PROFILE_KEY, PROFILE_TEXT_COLUMNS

KEY = PROFILE_KEY
TEXT = PROFILE_TEXT_COLUMNS


def assign_ids(
    rows: DataFrame,
    high_water: int,
    order: list[Column] | None = None,
    key: str = KEY,
) -> DataFrame:
    """Give rows keys high_water+1, high_water+2, ... in ``order`` (default seq).

    A seq is unique, so rows are numbered by ranges of it, which needs no
    checkpoint; any other order is numbered by rank.
    """
    base = rows.drop(key) if key in rows.columns else rows
    if order is None:
        numbered = number_by_buckets(base, [F.col("seq").asc()], F.col("seq"), out="_k")
    else:
        numbered = number_rows(base, order, out="_k")
    return numbered.withColumn(key, F.lit(high_water).cast("long") + F.col("_k")).drop("_k")


def insert_profiles(table: DataFrame, rows: DataFrame, high_water: int, order: list[Column] | None = None) -> DataFrame:
    """Append rows under new keys, with no duplicate check; a supplied key is ignored."""
    new = assign_ids(rows, high_water, order).select(*PROFILE_COLUMNS)
    return table.select(*PROFILE_COLUMNS).unionByName(new)


def latest_per_key(requests: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the request that is last in ``order``.

    ``max`` over a struct led by the order columns is a partial aggregate, so
    a key with millions of requests is combined map-side before the shuffle.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])).alias("_latest")
    return requests.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def replace_rows(table: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace whole rows by key; replacement NULLs are stored as NULL."""
    marked = replacements.select(KEY, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in TEXT])
    joined = table.join(marked, KEY, "left")
    return joined.select(
        KEY, *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in TEXT]
    )


def update_profiles(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace whole rows by key; the highest seq wins; ``key_email`` overrides the body e-mail.

    ``updates`` has seq, employee_id, key_email and the 16 text columns.  An
    unknown key inserts nothing.
    """
    body = updates.withColumn("employee_email", F.col("key_email"))
    latest = latest_per_key(body.filter(F.col(KEY).isNotNull()), KEY, ["seq"], TEXT)
    return replace_rows(table, latest)


def delete_by_id(table: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """Remove rows whose key is among ``ids``; unknown keys remove nothing."""
    wanted = ids.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_anti")


def delete_by_email(table: DataFrame, emails: DataFrame, column: str = "key_email", case_sensitive: bool = False) -> DataFrame:
    """Remove every row whose e-mail equals one of ``emails``; NULL matches nothing."""
    norm = (lambda c: F.col(c)) if case_sensitive else email_key
    wanted = emails.select(norm(column).alias("_ek2")).filter(F.col("_ek2").isNotNull()).distinct()
    keyed = table.withColumn("_ek", norm("employee_email"))
    # A shared address may hold a large share of the table: split it over salts.
    kept = balanced_join(keyed, wanted, F.col("_ek"), F.col("_ek2"), "left_anti", left_spread=F.col(KEY))
    return kept.drop("_ek")


def rows_per_email(table: DataFrame, requests: DataFrame, column: str, id_column: str) -> DataFrame:
    """For each request, how many table rows its e-mail matches (lower-cased)."""
    counts = (
        table.select(email_key("employee_email").alias("_ek"))
        .filter(F.col("_ek").isNotNull())
        .groupBy("_ek")
        .agg(F.count(F.lit(1)).alias("rows_removed"))
    )
    return (
        requests.select(id_column, email_key(column).alias("_ek"))
        .join(counts, "_ek", "left")
        .select(id_column, F.coalesce(F.col("rows_removed"), F.lit(0)).cast("long").alias("rows_removed"))
    )


@dataclass
class EditResult:
    table: DataFrame
    """All profiles with the edits applied."""
    outcomes: DataFrame
    """One row per edit: seq, status, employee_id."""


def edit_by_email(table: DataFrame, edits: DataFrame, case_sensitive: bool = False) -> EditResult:
    """Apply field edits addressed by e-mail: change the named fields, keep the rest.

    Each edit targets the profile with the highest key among those whose
    e-mail matches.  An edit with a value over the column width is rejected.
    Patch names other than the 16 text columns are ignored.  Per profile and
    column the highest-seq accepted edit naming the column wins; a NULL value
    clears the field.
    """
    norm = (lambda c: F.col(c)) if case_sensitive else email_key
    # One row per e-mail: the key an edit of that e-mail changes.
    targets = (
        table.select(norm("employee_email").alias("_ek"), KEY)
        .filter(F.col("_ek").isNotNull())
        .groupBy("_ek")
        .agg(F.max(KEY).alias("_target"))
    )
    rejected = F.exists(F.map_values(F.col("patch")), lambda v: too_long(v, MAX_TEXT_LENGTH))
    asked = edits.select("seq", "patch", norm("key_email").alias("_ek"), F.coalesce(rejected, F.lit(False)).alias("_rejected"))
    # Many edits may address one shared inbox: split it over salts.
    resolved = balanced_join(
        asked, targets.withColumnRenamed("_ek", "_ek2"), F.col("_ek"), F.col("_ek2"), "left", left_spread=F.col("seq")
    ).drop("_ek2")
    outcomes = resolved.select(
        "seq",
        F.when(F.col("_rejected"), "rejected").when(F.col("_target").isNull(), "not_found").otherwise("applied").alias("status"),
        F.when(~F.col("_rejected"), F.col("_target")).cast("long").alias(KEY),
    )
    known = F.array(*[F.lit(c) for c in TEXT])
    entries = (
        resolved.filter(~F.col("_rejected") & F.col("_target").isNotNull())
        .select("seq", F.col("_target").alias(KEY), F.explode(F.map_entries("patch")).alias("_e"))
        .select("seq", KEY, F.col("_e.key").alias("_name"), F.col("_e.value").alias("_value"))
        .filter(F.array_contains(known, F.col("_name")))
    )
    # Highest seq per (profile, column); a partial aggregate, so hot profiles combine map-side.
    winners = entries.groupBy(KEY, "_name").agg(F.max(F.struct("seq", "_value")).alias("_w"))
    patches = winners.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("_name", F.col("_w._value")))).alias("_patch")
    )
    joined = table.join(patches, KEY, "left")
    edited = joined.select(
        KEY,
        *[
            F.when(F.coalesce(F.map_contains_key("_patch", c), F.lit(False)), F.col("_patch")[c]).otherwise(F.col(c)).alias(c)
            for c in TEXT
        ],
    )
    return EditResult(table=edited, outcomes=outcomes)
