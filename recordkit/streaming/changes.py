"""Keep the profile table current while change-log rows arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordkit.operators.changes import normalise_changes
from recordkit.operators.replay import replay
from recordkit.schemas import OUTCOME_SCHEMA, PROFILE_COLUMNS, PROFILE_KEY, PROFILE_SCHEMA
from recordkit.streaming.versions import VersionedTable


def stream_changes(
    changes: DataFrame,
    profiles: DataFrame,
    high_water: int,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    range_keys: int = 1 << 20,
) -> StreamingQuery:
    """Apply each micro-batch of changes, in seq order, to the latest table version.

    Every change applies exactly once: the stream's checkpoint records which
    files were consumed, and each batch's table, outcomes and high-water mark
    are committed under its batch id (see ``VersionedTable``).  There is no
    watermark: a change arriving after a higher seq applies when it arrives.
    A batch writes only the key ranges in which it changed a row.
    """
    spark = changes.sparkSession
    versions = VersionedTable(spark, out_dir, range_keys=range_keys)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        last = versions.latest_before(batch_id)
        if last is None:
            table, hw = profiles, high_water
        else:
            table, hw = versions.table_of(last, PROFILE_SCHEMA), int(last["high_water"])
        result = replay(table, normalise_changes(batch), hw)
        inserted = result.inserted.count()
        changed = result.net_changes().select(PROFILE_KEY)
        versions.commit(batch_id, result.table.select(*PROFILE_COLUMNS), result.outcomes, hw + inserted, changed)

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def streamed_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The latest committed table version of a change stream."""
    return VersionedTable(spark, out_dir).table(PROFILE_SCHEMA)


def streamed_outcomes(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every committed outcome row of a change stream, one per change."""
    return VersionedTable(spark, out_dir).outcomes(OUTCOME_SCHEMA)
