"""Data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordkit.operators import quality as Q
from recordkit.operators.merging import workflow_steps
from recordkit.sources.tables import load


def distinct_email_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct e-mails and exact row count of the profile table."""
    return Q.distinct_email_estimate(load(spark, tables_dir, "profiles"))


def hot_email_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses drawing at least 1% of write requests, with counts."""
    return Q.hot_emails(load(spark, tables_dir, "changes"))


def profile_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's cluster: the least key among profiles linked by e-mail or PAN."""
    return Q.identity_clusters(load(spark, tables_dir, "profiles"))


def near_duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of profiles whose name and address are nearly the same."""
    return Q.near_duplicates(load(spark, tables_dir, "profiles"))


def job_workflow_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one status follows another for the same job, and where jobs stand now."""
    return workflow_steps(load(spark, tables_dir, "jobs"))


# Reference SQL over the tables registered as views; used by the tests.
# (The exact counts; the job's counts are exact as well.)

HOT_EMAIL_ESTIMATE_SQL = """SELECT lower(key_email) AS email_key, CAST(count(*) AS DOUBLE) AS est_requests
FROM changes WHERE key_email IS NOT NULL GROUP BY lower(key_email)
HAVING count(*) >= 0.01 * (SELECT count(*) FROM changes)"""

JOB_WORKFLOW_STEPS_SQL = r"""WITH steps AS (
  SELECT trim(job_id, E' \t\r\n') AS job, id, lower(trim(coalesce(job_status, ''), E' \t\r\n')) AS status
  FROM jobs WHERE trim(job_id, E' \t\r\n') != '')
SELECT status, next_status, count(*) AS step_count
FROM (SELECT status, lead(status) OVER (PARTITION BY job ORDER BY id, status) AS next_status FROM steps) s
GROUP BY status, next_status"""
