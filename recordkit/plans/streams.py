"""Streaming jobs over a folder of tables, run until the input is consumed.

Each job reads its input table as a stream of files (``availableNow``), so
the same code serves a continuous deployment with a processing-time trigger.
Outputs and checkpoints go to a fresh folder under the shared work root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordkit.operators.replay import default_high_water
from recordkit.schemas import CHANGE_SCHEMA, LOOKUP_SCHEMA, OUTCOME_SCHEMA, PROFILE_SCHEMA, REQUEST_BODY_SCHEMA
from recordkit.sources.tables import load
from recordkit.streaming.changes import stream_changes, streamed_outcomes, streamed_table
from recordkit.streaming.lookups import stream_lookups
from recordkit.streaming.saves import stream_save_requests
from recordkit.streaming.sources import read_stream
from recordkit.streaming.versions import VersionedTable
from recordkit.workspace import new_location


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    # A glob that only the table's own name matches: it may be one file or a folder of part files.
    return read_stream(spark, f"{tables_dir}/{name}.parque[t]", schema, max_files_per_trigger=max_files)


def run_change_stream(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> str:
    """Stream the whole change log through the replay; returns the output folder."""
    profiles = load(spark, tables_dir, "profiles")
    hw = default_high_water(profiles) if high_water is None else int(high_water)
    root = new_location(spark, "change-stream")
    query = stream_changes(
        _table_stream(spark, tables_dir, "changes", CHANGE_SCHEMA),
        profiles,
        hw,
        os.path.join(root, "versions"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return os.path.join(root, "versions")


def change_log_stream(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """The profile table once the change stream has consumed the whole log."""
    out = run_change_stream(spark, tables_dir, high_water)
    table = streamed_table(spark, out)
    return table if table is not None else load(spark, tables_dir, "profiles")


def change_log_stream_outcomes(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """Every outcome row the change stream committed, one per change."""
    out = run_change_stream(spark, tables_dir, high_water)
    outcomes = streamed_outcomes(spark, out)
    return outcomes if outcomes is not None else spark.createDataFrame([], OUTCOME_SCHEMA)


def email_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All answers written once the lookup stream has consumed the whole table."""
    root = new_location(spark, "lookup-stream")
    query = stream_lookups(
        _table_stream(spark, tables_dir, "lookups", LOOKUP_SCHEMA),
        load(spark, tables_dir, "profiles"),
        os.path.join(root, "answers"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return spark.read.schema("request_id bigint, employee_id bigint").parquet(os.path.join(root, "answers"))


def save_request_stream(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """The profile table once the save-request stream has consumed the whole log."""
    profiles = load(spark, tables_dir, "profiles")
    hw = default_high_water(profiles) if high_water is None else int(high_water)
    root = new_location(spark, "save-stream")
    query = stream_save_requests(
        _table_stream(spark, tables_dir, "request_bodies", REQUEST_BODY_SCHEMA),
        profiles,
        hw,
        os.path.join(root, "versions"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    table = VersionedTable(spark, os.path.join(root, "versions")).table(PROFILE_SCHEMA)
    return table if table is not None else profiles
