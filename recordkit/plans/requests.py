"""Jobs over the raw HTTP write log: decode bodies, replay the log, and the
bulk save, update and delete jobs.

Repeated log lines are exact copies of one request (same body_id), so every
job keeps one line per body_id; requests apply in (received_at, body_id)
order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.changes import any_too_long, distinct_requests, normalise_requests, sequence_requests
from recordkit.operators.mutations import assign_ids, delete_by_email, latest_per_key, replace_rows, rows_per_email
from recordkit.operators.replay import Replay, default_high_water, replay
from recordkit.schemas import PROFILE_COLUMNS, PROFILE_KEY, PROFILE_SCHEMA, PROFILE_TEXT_COLUMNS
from recordkit.sources.json_records import decode_profiles_json
from recordkit.sources.tables import load, write_table
from recordkit.workspace import materialize, new_location

TEXT = PROFILE_TEXT_COLUMNS


def arrival_order():
    """Requests apply by time received, then log-line id."""
    return [F.col("received_at").asc_nulls_first(), F.col("body_id").asc()]


def decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_profiles_json(load(spark, tables_dir, "request_bodies"))


def request_body_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded row per log line; unreadable bodies also go to a side table."""
    # Decoded once: a filter on ``malformed`` would otherwise be pushed below
    # the decoding and parse each body again for every reference.
    decoded = materialize(decoded_requests(spark, tables_dir))
    write_table(
        decoded.filter(F.col("malformed")).select("body_id", "endpoint", "path_value", "body"),
        new_location(spark, "unreadable-bodies"),
    )
    return decoded.select("body_id", "endpoint", "path_value", PROFILE_KEY, *TEXT, "malformed")


def replay_requests(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> Replay:
    profiles = load(spark, tables_dir, "profiles")
    hw = default_high_water(profiles) if high_water is None else int(high_water)
    # Copies are dropped and lines numbered before any body is parsed: numbering
    # samples its input first, and its sort moves bodies rather than all their fields.
    lines = sequence_requests(distinct_requests(load(spark, tables_dir, "request_bodies")))
    log = normalise_requests(materialize(decode_profiles_json(lines)))
    return replay(profiles, log, hw, carry=("body_id", "endpoint"))


@dataclass
class RequestReplayJob:
    table_path: str
    outcomes_path: str
    next_high_water: int


def run_request_replay(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> RequestReplayJob:
    """Replay the decoded request log; write the new table and outcomes to new folders.

    Returns the next key high-water mark to carry into the next run.
    """
    result = replay_requests(spark, tables_dir, high_water)
    table_path = write_table(result.table.select(*PROFILE_COLUMNS), new_location(spark, "profiles"))
    outcomes_path = write_table(result.outcomes, new_location(spark, "request-outcomes"))
    saved = spark.read.parquet(outcomes_path).filter((F.col("endpoint") == "save-profile") & F.col("ok")).count()
    return RequestReplayJob(table_path, outcomes_path, result.high_water + saved)


def write_requests_replay(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """The profile table after the decoded request log, applied in arrival order."""
    job = run_request_replay(spark, tables_dir, high_water)
    return spark.read.schema(PROFILE_SCHEMA).parquet(job.table_path)


def write_request_outcomes(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """One outcome per distinct logged request."""
    outcomes = replay_requests(spark, tables_dir, high_water).outcomes
    return outcomes.select("body_id", "endpoint", "status", "ok", "rows_affected")


def _endpoint_lines(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    """One decoded row per distinct request of an endpoint, computed once.

    Every job then filters and branches on the decoded fields; materializing
    here parses each body exactly once.
    """
    lines = distinct_requests(load(spark, tables_dir, "request_bodies").filter(F.col("endpoint") == endpoint))
    return materialize(decode_profiles_json(lines))


@dataclass
class IngestJob:
    table_path: str
    outcomes_path: str
    quarantine_path: str
    next_high_water: int


def run_save_ingest(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> IngestJob:
    """Decode save requests, quarantine bad ones, append the rest under new keys."""
    profiles = load(spark, tables_dir, "profiles")
    hw = default_high_water(profiles) if high_water is None else int(high_water)
    saves = _endpoint_lines(spark, tables_dir, "save-profile")
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(any_too_long(TEXT), F.lit("too_long"))
    # A save body's own employee_id is ignored: the store issues keys.
    checked = saves.withColumn("reason", reason).drop(PROFILE_KEY)
    quarantine_path = write_table(
        checked.filter(F.col("reason").isNotNull()).select("body_id", "received_at", "body", "reason"),
        new_location(spark, "save-quarantine"),
    )
    accepted = assign_ids(
        checked.filter(F.col("reason").isNull()).select("body_id", "received_at", *TEXT),
        hw,
        arrival_order(),
    )
    table_path = write_table(
        profiles.select(*PROFILE_COLUMNS).unionByName(accepted.select(*PROFILE_COLUMNS)), new_location(spark, "profiles")
    )
    outcomes = checked.join(accepted.select("body_id", PROFILE_KEY), "body_id", "left").select(
        "body_id",
        F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status"),
        "reason",
        PROFILE_KEY,
    )
    outcomes_path = write_table(outcomes, new_location(spark, "save-outcomes"))
    inserted = spark.read.parquet(outcomes_path).filter(F.col("status") == "applied").count()
    return IngestJob(table_path, outcomes_path, quarantine_path, hw + inserted)


def save_requests_ingest(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """Profiles plus the accepted save requests under new keys."""
    job = run_save_ingest(spark, tables_dir, high_water)
    return spark.read.schema(PROFILE_SCHEMA).parquet(job.table_path)


def update_requests_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace whole profiles from the latest accepted update per key; path e-mail wins."""
    profiles = load(spark, tables_dir, "profiles")
    updates = _endpoint_lines(spark, tables_dir, "update-profile")
    rejected = F.col("malformed") | any_too_long(TEXT) | F.col(PROFILE_KEY).isNull() | F.col("path_value").isNull()
    checked = updates.withColumn("_rejected", rejected)
    accepted = checked.filter(~F.col("_rejected")).withColumn("employee_email", F.col("path_value"))
    latest = latest_per_key(accepted, PROFILE_KEY, ["received_at", "body_id"], TEXT)
    table = replace_rows(profiles.select(*PROFILE_COLUMNS), latest)
    path = write_table(table, new_location(spark, "profiles"))
    known = profiles.select(PROFILE_KEY, F.lit(True).alias("_known"))
    outcomes = checked.join(known, PROFILE_KEY, "left").select(
        "body_id",
        F.when(F.col("_rejected"), "rejected").when(F.col("_known").isNull(), "not_found").otherwise("applied").alias("status"),
        PROFILE_KEY,
    )
    write_table(outcomes, new_location(spark, "update-outcomes"))
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def delete_requests_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every profile whose e-mail a delete request names (case ignored)."""
    profiles = load(spark, tables_dir, "profiles")
    deletes = _endpoint_lines(spark, tables_dir, "delete-profile")
    table = delete_by_email(profiles.select(*PROFILE_COLUMNS), deletes, column="path_value")
    path = write_table(table, new_location(spark, "profiles"))
    write_table(rows_per_email(profiles, deletes, "path_value", "body_id"), new_location(spark, "delete-report"))
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


# Reference SQL over the tables registered as views; used by the tests.

DELETE_REQUESTS_APPLY_SQL = """SELECT * FROM profiles p WHERE NOT EXISTS (
  SELECT 1 FROM request_bodies r
  WHERE r.endpoint = 'delete-profile' AND lower(r.path_value) = lower(p.employee_email))"""
