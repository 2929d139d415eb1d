"""Parquet table access with the fixed schemas.

Tables live in one folder as ``<name>.parquet``.  They are read with their
explicit schema so no job pays for, or depends on, schema inference, and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordkit.schemas import JOB_SCHEMA, PROFILE_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table under an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table of a table folder under its fixed schema."""
    return read_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def scan_profiles(spark: SparkSession, path: str) -> DataFrame:
    """All profiles, all 17 columns, unordered."""
    return read_table(spark, path, PROFILE_SCHEMA)


def scan_jobs(spark: SparkSession, path: str) -> DataFrame:
    """All job-status rows, all 5 columns, unordered."""
    return read_table(spark, path, JOB_SCHEMA)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table to a new folder; refuses an existing one by default."""
    df.write.mode(mode).parquet(path)
    return path
