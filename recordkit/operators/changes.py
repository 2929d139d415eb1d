"""Turn write logs into the normalised log the replay engine applies.

Three logs feed the same engine: the change log (one row per write request),
the raw HTTP request log (JSON bodies) and add/edit form submissions.  Each
adapter decides, per row, whether the request is accepted and what an insert
or update would store; the engine then decides what actually happens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.text import too_long
from recordkit.operators.ranking import number_rows
from recordkit.operators.replay import replay
from recordkit.schemas import (
    CHANGE_OPS,
    FORM_FIELDS,
    MAX_TEXT_LENGTH,
    PROFILE_KEY,
    PROFILE_TEXT_COLUMNS,
)

TEXT = PROFILE_TEXT_COLUMNS


def any_too_long(columns: list[str], limit: int = MAX_TEXT_LENGTH) -> Column:
    return reduce(lambda a, b: a | b, [too_long(c, limit) for c in columns])


def change_rejection(op: Column, employee_id: Column, key_email: Column, payload: list[str]) -> Column:
    """Why a change-log request is rejected, or NULL when it is accepted.

    unknown_op: op is not exactly one of the four operations (NULL included);
    missing_key: a key the operation needs is NULL;
    too_long: a payload value is longer than the column width.
    """
    needs_id = op.isin("update", "delete_id")
    needs_email = op.isin("update", "delete_email")
    missing = (needs_id & employee_id.isNull()) | (needs_email & key_email.isNull())
    return (
        F.when(~F.coalesce(op.isin(*CHANGE_OPS), F.lit(False)), F.lit("unknown_op"))
        .when(missing, F.lit("missing_key"))
        .when(any_too_long(payload), F.lit("too_long"))
    )


def with_rejection(changes: DataFrame) -> DataFrame:
    """The change log with ``reason``: why the replay will reject a change, or NULL."""
    return changes.withColumn("reason", change_rejection(F.col("op"), F.col(PROFILE_KEY), F.col("key_email"), TEXT))


def check_changes(changes: DataFrame) -> DataFrame:
    """Changes the replay will reject: seq, op as given, reason."""
    return with_rejection(changes).select("seq", "op", "reason").filter(F.col("reason").isNotNull())


def normalise_changes(changes: DataFrame) -> DataFrame:
    """Change log rows as engine input; an update stores the path e-mail."""
    reason = change_rejection(F.col("op"), F.col(PROFILE_KEY), F.col("key_email"), TEXT)
    payload = [
        (F.when(F.col("op") == "update", F.col("key_email")).otherwise(F.col(c)) if c == "employee_email" else F.col(c)).alias(c)
        for c in TEXT
    ]
    return changes.select(
        "seq",
        "op",
        reason.isNull().alias("accepted"),
        F.col(PROFILE_KEY).alias("target_id"),
        F.col("key_email").alias("match_email"),
        *payload,
    )


# Raw request log: which operation each endpoint performs.
ENDPOINT_OPS = {"save-profile": "insert", "update-profile": "update", "delete-profile": "delete_email"}


def request_op(endpoint: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, op in ENDPOINT_OPS.items():
        expr = F.when(endpoint == name, F.lit(op)).otherwise(expr)
    return expr


def distinct_requests(lines: DataFrame) -> DataFrame:
    """One line per body_id: repeated log lines are exact copies, so any one stands for all."""
    return lines.dropDuplicates(["body_id"])


def sequence_requests(requests: DataFrame) -> DataFrame:
    """Number distinct requests 1..n in (received_at, body_id) order, as ``seq``."""
    order = [F.col("received_at").asc_nulls_first(), F.col("body_id").asc()]
    return number_rows(requests, order, out="seq")


def normalise_requests(sequenced: DataFrame) -> DataFrame:
    """Decoded, sequenced request-log rows as engine input.

    Rejected: unknown endpoint, malformed body, a decoded field over the column
    width, or a NULL value the endpoint needs (update: employee_id and
    path_value; delete: path_value).
    """
    op = request_op(F.col("endpoint"))
    missing = ((op == "update") & (F.col(PROFILE_KEY).isNull() | F.col("path_value").isNull())) | (
        (op == "delete_email") & F.col("path_value").isNull()
    )
    rejected = op.isNull() | F.coalesce(F.col("malformed"), F.lit(False)) | missing | any_too_long(TEXT)
    payload = [
        (F.when(op == "update", F.col("path_value")).otherwise(F.col(c)) if c == "employee_email" else F.col(c)).alias(c)
        for c in TEXT
    ]
    return sequenced.select(
        "seq",
        op.alias("op"),
        (~rejected).alias("accepted"),
        F.col(PROFILE_KEY).alias("target_id"),
        F.col("path_value").alias("match_email"),
        *payload,
        "body_id",
        "endpoint",
    )


def form_to_profile(forms: DataFrame) -> DataFrame:
    """Rename the 16 form fields to profile columns, values untouched.

    ``employee_id`` passes through when the form carries it (edit form).
    """
    keep = [c for c in forms.columns if c not in FORM_FIELDS]
    return forms.select(*keep, *[F.col(f).alias(c) for f, c in zip(FORM_FIELDS, TEXT)])


def normalise_forms(forms: DataFrame) -> DataFrame:
    """Form submissions as engine input, in (submitted_at, submission_id) order.

    A NULL employee_id inserts; otherwise the form replaces that key's row.
    Any value over the column width rejects the submission.
    """
    profiles = form_to_profile(forms)
    order = [F.col("submitted_at").asc_nulls_first(), F.col("submission_id").asc()]
    sequenced = number_rows(profiles, order, out="seq")
    op = F.when(F.col(PROFILE_KEY).isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return sequenced.select(
        "seq",
        op.alias("op"),
        (~any_too_long(TEXT)).alias("accepted"),
        F.col(PROFILE_KEY).alias("target_id"),
        F.lit(None).cast("string").alias("match_email"),
        *TEXT,
        "submission_id",
    )


def apply_changes(profiles: DataFrame, changes: DataFrame, high_water: int):
    """The table after an ordered change log, as one change at a time in seq order."""
    return replay(profiles, normalise_changes(changes), high_water).table


def change_outcomes(profiles: DataFrame, changes: DataFrame, high_water: int) -> DataFrame:
    """One row per change: seq, op, status, ok, rows_affected."""
    return replay(profiles, normalise_changes(changes), high_water).outcomes
