"""Create profiles from logged save requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordkit.operators.changes import any_too_long
from recordkit.operators.mutations import assign_ids
from recordkit.schemas import PROFILE_COLUMNS, PROFILE_KEY, PROFILE_SCHEMA, PROFILE_TEXT_COLUMNS
from recordkit.sources.json_records import decode_profiles_json
from recordkit.streaming.versions import VersionedTable
from recordkit.workspace import materialize

TEXT = PROFILE_TEXT_COLUMNS

REFUSED_SCHEMA = "body_id long, received_at timestamp, body string, reason string"


def stream_save_requests(
    bodies: DataFrame,
    profiles: DataFrame,
    high_water: int,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append accepted save bodies under new keys; quarantine the rest.

    Repeated log lines share a body_id; streaming de-duplication on body_id
    keeps the first and skips every later copy, even in a later batch.
    Within a batch, bodies take keys in (received_at, body_id) order; the key
    mark carries from batch to batch.  Malformed and over-long bodies are
    written, with their reason, as the outcomes of their batch:
    ``VersionedTable(spark, out_dir).outcomes(REFUSED_SCHEMA)`` reads each once.
    """
    spark = bodies.sparkSession
    versions = VersionedTable(spark, out_dir)
    saves = bodies.filter(F.col("endpoint") == "save-profile").dropDuplicates(["body_id"])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        last = versions.latest_before(batch_id)
        if last is None:
            table, hw = profiles, high_water
        else:
            table, hw = versions.table_of(last, PROFILE_SCHEMA), int(last["high_water"])
        # Decoded once per batch, so filters on the result do not parse bodies again.
        decoded = materialize(decode_profiles_json(batch).drop(PROFILE_KEY))
        reason = F.when(F.col("malformed"), F.lit("malformed")).when(any_too_long(TEXT), F.lit("too_long"))
        checked = decoded.withColumn("reason", reason)
        refused = checked.filter(F.col("reason").isNotNull()).select("body_id", "received_at", "body", "reason")
        accepted = assign_ids(
            checked.filter(F.col("reason").isNull()).select("body_id", "received_at", *TEXT),
            hw,
            [F.col("received_at").asc_nulls_first(), F.col("body_id").asc()],
        )
        added = accepted.select(*PROFILE_COLUMNS)
        versions.commit(batch_id, table.select(*PROFILE_COLUMNS).unionByName(added), refused, hw + added.count(), added.select(PROFILE_KEY))

    writer = saves.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
