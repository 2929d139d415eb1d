"""Payload checks: over-long values are errors, an off-list marital status warns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordkit.functions.text import too_long
from recordkit.schemas import MARITAL_STATUSES, MAX_TEXT_LENGTH, PROFILE_TEXT_COLUMNS


def length_errors(columns: list[str] = PROFILE_TEXT_COLUMNS, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Names of the columns whose value is longer than the limit, in column order."""
    return F.array_compact(F.array(*[F.when(too_long(c, limit), F.lit(c)) for c in columns]))


def marital_warnings(column: str = "employee_maritalStatus") -> Column:
    """[column] when a non-NULL status is not exactly one of the form's options."""
    off_list = F.col(column).isNotNull() & ~F.col(column).isin(*MARITAL_STATUSES)
    return F.when(off_list, F.array(F.lit(column))).otherwise(F.array().cast("array<string>"))


def check_profiles(df):
    """Add ``errors`` (over-long columns) and ``warnings`` (off-list marital status)."""
    return df.withColumn("errors", length_errors()).withColumn("warnings", marital_warnings())
