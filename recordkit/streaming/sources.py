"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_stream(
    spark: SparkSession,
    directory: str,
    schema,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files in ``directory`` (optionally only names matching a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)
