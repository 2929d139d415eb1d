"""E-mail lookup jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordkit.operators import lookup as LK
from recordkit.sources.tables import load

# Address looked up when the single-lookup job is run without one.
DEFAULT_LOOKUP_EMAIL = "talent.desk@example.com"


def email_lookup_single(
    spark: SparkSession, tables_dir: str, email: str | None = DEFAULT_LOOKUP_EMAIL, case_sensitive: bool = False
) -> DataFrame:
    """Every profile with the given e-mail."""
    return LK.lookup_by_email(load(spark, tables_dir, "profiles"), email, case_sensitive)


def email_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile each lookup request's e-mail finds."""
    return LK.lookup_many(load(spark, tables_dir, "profiles"), load(spark, tables_dir, "lookups"))


def email_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests that find no profile."""
    return LK.lookup_misses(load(spark, tables_dir, "profiles"), load(spark, tables_dir, "lookups"))


def shared_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses held by more than one profile."""
    return LK.shared_emails(load(spark, tables_dir, "profiles"))


# Reference SQL over the tables registered as views; used by the tests.

EMAIL_LOOKUP_SINGLE_SQL = f"""SELECT * FROM profiles WHERE lower(employee_email) = lower('{DEFAULT_LOOKUP_EMAIL}')"""

EMAIL_LOOKUP_REQUESTS_SQL = """SELECT l.request_id, p.employee_id
FROM lookups l JOIN profiles p ON lower(l.key_email) = lower(p.employee_email)"""

EMAIL_LOOKUP_MISSES_SQL = """SELECT request_id, key_email FROM lookups l
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE lower(p.employee_email) = lower(l.key_email))"""

SHARED_EMAIL_REPORT_SQL = """SELECT lower(employee_email) AS email_key, count(*) AS profile_count,
  min(employee_id) AS min_employee_id, max(employee_id) AS max_employee_id
FROM profiles WHERE employee_email IS NOT NULL GROUP BY lower(employee_email) HAVING count(*) >= 2"""
