"""Property tests: random write logs replay like the row-at-a-time model, and
numbering does not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordkit.operators.changes import normalise_changes
from recordkit.operators.mutations import assign_ids
from recordkit.operators.replay import replay
from recordkit.schemas import CHANGE_SCHEMA, PROFILE_SCHEMA, PROFILE_TEXT_COLUMNS
from tests import models

TEXT = PROFILE_TEXT_COLUMNS
EMAILS = ["a@x", "A@x", "b@x", "", None]

change_rows = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete_id", "delete_email", "Update", None]),
        st.integers(min_value=1, max_value=8),
        st.sampled_from(EMAILS),
        st.sampled_from(EMAILS),
        st.sampled_from(["n", "x" * 256, None]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=change_rows, seed=st.integers(min_value=0, max_value=3))
def test_random_logs_replay_like_the_model(spark, rows, seed):
    profiles = [
        {"employee_id": k, **dict.fromkeys(TEXT), "employee_email": EMAILS[(k + seed) % len(EMAILS)]} for k in range(1, 5)
    ]
    changes = []
    for i, (op, key, key_email, email, name) in enumerate(rows):
        row = {f.name: None for f in CHANGE_SCHEMA.fields}
        row.update(seq=(i + 1) * 7, op=op, employee_id=key, key_email=key_email, employee_email=email, employee_username=name)
        changes.append(row)
    table, outcomes, _ = models.replay_changes(profiles, changes, 4)
    base = spark.createDataFrame([tuple(p[f.name] for f in PROFILE_SCHEMA.fields) for p in profiles], PROFILE_SCHEMA)
    log = spark.createDataFrame([tuple(c[f.name] for f in CHANGE_SCHEMA.fields) for c in changes], CHANGE_SCHEMA)
    result = replay(base, normalise_changes(log), 4)
    assert {r["employee_id"]: {c: r[c] for c in TEXT} for r in result.table.collect()} == table
    assert {r["seq"]: (r["op"], r["status"], r["ok"], r["rows_affected"]) for r in result.outcomes.collect()} == outcomes


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=9))
def test_repartitioning_changes_no_key(spark, parts):
    rows = spark.range(0, 500).select((F.col("id") * 37 % 1009).alias("seq"), F.col("id").alias("v"))
    first = {r["seq"]: r["employee_id"] for r in assign_ids(rows, 100).collect()}
    second = {r["seq"]: r["employee_id"] for r in assign_ids(rows.repartition(parts), 100).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(101, 601))
    assert [first[s] for s in sorted(first)] == list(range(101, 601))
