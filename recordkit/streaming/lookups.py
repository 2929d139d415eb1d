"""Answer e-mail lookup requests as they arrive, against a fixed profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordkit.functions.text import email_key
from recordkit.schemas import PROFILE_KEY
from recordkit.workspace import materialize

#: About how many profiles of one address a task joins with all requests for it.
TOGETHER = 128


def stream_lookups(
    lookups: DataFrame,
    profiles: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append (request_id, employee_id) for every match of each arriving request.

    A stream-static inner join on the lower-cased e-mail; the Parquet file
    sink and the checkpoint together answer each request exactly once, also
    across restarts.  An address with many profiles can be asked for many
    times as well, and each request brings a row for each profile.  So its
    profiles are dealt to parts of about ``TOGETHER``, and each request for it
    goes to all of them; the parts are joined in many tasks.
    """
    held = profiles.select(PROFILE_KEY, email_key("employee_email").alias("_ek")).filter(F.col("_ek").isNotNull())
    asked = lookups.select("request_id", email_key("key_email").alias("_ek")).filter(F.col("_ek").isNotNull())
    counts = held.groupBy("_ek").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > TOGETHER)
    # At most one row for every TOGETHER profiles, read again by each batch.
    crowded = F.broadcast(materialize(counts.select("_ek", F.ceil(F.col("_n") / TOGETHER).cast("int").alias("_parts"))))
    parts = F.coalesce("_parts", F.lit(1))
    held = held.join(crowded, "_ek", "left").select(PROFILE_KEY, "_ek", F.pmod(F.xxhash64(PROFILE_KEY), parts).cast("int").alias("_part"))
    asked = asked.join(crowded, "_ek", "left").select("request_id", "_ek", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    # A set number of tasks: by their few bytes, Spark would take crowded parts together again.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held, asked = (rows.repartition(tasks, "_ek", "_part") for rows in (held, asked))
    answers = asked.join(held.hint("merge"), ["_ek", "_part"]).select("request_id", PROFILE_KEY)
    writer = answers.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
