"""E-mail lookups: one address, a table of requests, misses, and shared addresses.

E-mails match when equal after lower-casing both sides (unless the caller
asks for case-sensitive matching); spaces and accents count, the empty string
matches itself and NULL matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.functions.text import email_key
from recordkit.operators.skew import balanced_join
from recordkit.schemas import PROFILE_KEY


def _norm(case_sensitive: bool):
    return (lambda c: F.col(c)) if case_sensitive else email_key


def lookup_by_email(table: DataFrame, email: str | None, case_sensitive: bool = False) -> DataFrame:
    """Every profile with that e-mail: none, one or many, all columns unchanged."""
    if email is None:
        return table.limit(0)
    if case_sensitive:
        # Exact equality reaches the Parquet scan as a pushed filter.
        return table.filter(F.col("employee_email") == F.lit(email))
    return table.filter(F.col("employee_email").isNotNull() & (email_key("employee_email") == F.lower(F.lit(email))))


def lookup_many(table: DataFrame, lookups: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """One row per request and matching profile: request_id, employee_id."""
    norm = _norm(case_sensitive)
    asked = lookups.select("request_id", norm("key_email").alias("_ek")).filter(F.col("_ek").isNotNull())
    held = table.select(PROFILE_KEY, norm("employee_email").alias("_ek2")).filter(F.col("_ek2").isNotNull())
    joined = balanced_join(
        asked, held, F.col("_ek"), F.col("_ek2"), "inner", left_spread=F.col("request_id"), right_spread=F.col(PROFILE_KEY)
    )
    return joined.select("request_id", PROFILE_KEY)


def lookup_misses(table: DataFrame, lookups: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Lookup requests that find no profile (NULL e-mails included)."""
    norm = _norm(case_sensitive)
    # One row per held address: a hot address costs one row here.
    held = table.select(norm("employee_email").alias("_ek2")).filter(F.col("_ek2").isNotNull()).distinct()
    asked = lookups.select("request_id", "key_email", norm("key_email").alias("_ek"))
    return balanced_join(asked, held, F.col("_ek"), F.col("_ek2"), "left_anti", left_spread=F.col("request_id")).select(
        "request_id", "key_email"
    )


def shared_emails(table: DataFrame) -> DataFrame:
    """Addresses held by two or more profiles, with their count and key range."""
    return (
        table.select(email_key("employee_email").alias("email_key"), PROFILE_KEY)
        .filter(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(
            F.count(F.lit(1)).alias("profile_count"),
            F.min(PROFILE_KEY).alias("min_employee_id"),
            F.max(PROFILE_KEY).alias("max_employee_id"),
        )
        .filter(F.col("profile_count") >= 2)
    )
