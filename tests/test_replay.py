"""Ordered replay: the set-based jobs against a row-at-a-time model, and hand cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordkit.operators.changes import check_changes, normalise_changes
from recordkit.operators.replay import replay
from recordkit.schemas import CHANGE_SCHEMA, PROFILE_SCHEMA, PROFILE_TEXT_COLUMNS
from tests import models

TEXT = PROFILE_TEXT_COLUMNS


def _model(spark, tables, high_water=None, at_seq=None):
    profiles = [r.asDict() for r in spark.read.parquet(f"{tables}/profiles.parquet").collect()]
    changes = [r.asDict() for r in spark.read.parquet(f"{tables}/changes.parquet").collect()]
    if at_seq is not None:
        changes = [c for c in changes if c["seq"] <= at_seq]
    hw = max(p["employee_id"] for p in profiles) if high_water is None else high_water
    return models.replay_changes(profiles, changes, hw), hw


# Hand-written table made up for the test: five profiles, key mark 5; other columns NULL.
BASE = [
    (1, "Ada Lane", "ada@example.com", "AAAAA0001Z", "10"),
    (2, "bo Chen", "ADA@example.com", None, "9"),
    (3, "Cy 100%", "cy@example.com", "CCCCC0003Z", ""),
    (4, None, None, "DDDDD0004Z", "100"),
    (5, "ada lane", "", "EEEEE0005Z", "9"),
]


def base_table(spark):
    rows = []
    for key, name, email, pan, exp in BASE:
        row = dict.fromkeys(TEXT)
        row.update(employee_username=name, employee_email=email, employee_pan=pan, employee_exp=exp)
        rows.append((key, *[row[c] for c in TEXT]))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def change(seq, op, key_email=None, employee_id=None, **payload):
    row = {f.name: None for f in CHANGE_SCHEMA.fields}
    row.update(seq=seq, op=op, key_email=key_email, employee_id=employee_id, **payload)
    return tuple(row[f.name] for f in CHANGE_SCHEMA.fields)


def run(spark, changes, high_water=5):
    log = spark.createDataFrame(changes, CHANGE_SCHEMA)
    result = replay(base_table(spark), normalise_changes(log), high_water)
    table = {r["employee_id"]: r.asDict() for r in result.table.collect()}
    outcomes = {r["seq"]: (r["status"], r["rows_affected"]) for r in result.outcomes.collect()}
    return table, outcomes


def test_insert_ignores_supplied_key(spark):
    table, outcomes = run(spark, [change(1, "insert", employee_id=99, employee_username="new")])
    assert table[6]["employee_username"] == "new" and 99 not in table
    assert outcomes[1] == ("applied", 1)


def test_deleted_key_is_not_reused(spark):
    table, _ = run(spark, [change(1, "delete_id", employee_id=5), change(2, "insert", employee_username="n")])
    assert 5 not in table and table[6]["employee_username"] == "n"


def test_length_limit(spark):
    table, outcomes = run(
        spark, [change(1, "insert", employee_address="x" * 255), change(2, "insert", employee_address="y" * 256)]
    )
    assert outcomes[1] == ("applied", 1) and outcomes[2] == ("rejected", 0)
    assert table[6]["employee_address"] == "x" * 255 and 7 not in table


def test_update_replaces_row_and_takes_path_email(spark):
    table, outcomes = run(
        spark,
        [change(1, "update", key_email="new@example.com", employee_id=1, employee_username="Ada L", employee_email="body@x")],
    )
    row = table[1]
    assert row["employee_email"] == "new@example.com" and row["employee_username"] == "Ada L"
    assert row["employee_pan"] is None and row["employee_exp"] is None
    assert outcomes[1] == ("applied", 1)


def test_update_of_unknown_key_inserts_nothing(spark):
    table, outcomes = run(spark, [change(1, "update", key_email="z@example.com", employee_id=42)])
    assert outcomes[1] == ("not_found", 0) and len(table) == 5


def test_delete_by_email_ignores_case(spark):
    table, outcomes = run(spark, [change(1, "delete_email", key_email="ada@example.com")])
    assert 1 not in table and 2 not in table and outcomes[1] == ("applied", 2)


def test_delete_by_email_uses_email_at_that_time(spark):
    table, outcomes = run(
        spark,
        [
            change(1, "update", key_email="x@example.com", employee_id=3, employee_username="Cy"),
            change(2, "delete_email", key_email="cy@example.com"),
        ],
    )
    assert 3 in table and outcomes[2] == ("not_found", 0)


def test_update_does_not_revive_deleted_row(spark):
    table, outcomes = run(
        spark, [change(1, "delete_id", employee_id=3), change(2, "update", key_email="c@example.com", employee_id=3)]
    )
    assert 3 not in table and outcomes[2] == ("not_found", 0)


def test_rejections_and_reasons(spark):
    log = spark.createDataFrame(
        [
            change(1, "Update", key_email="a@b", employee_id=1),
            change(2, None),
            change(3, "update", key_email=None, employee_id=1),
            change(4, "delete_id"),
            change(5, "insert", employee_title="t" * 300),
            change(6, "delete_email", key_email="ada@example.com"),
        ],
        CHANGE_SCHEMA,
    )
    reasons = {r["seq"]: r["reason"] for r in check_changes(log).collect()}
    assert reasons == {1: "unknown_op", 2: "unknown_op", 3: "missing_key", 4: "missing_key", 5: "too_long"}


def test_retried_request_applies_again(spark):
    table, outcomes = run(spark, [change(1, "insert", employee_username="r"), change(2, "insert", employee_username="r")])
    assert table[6]["employee_username"] == "r" and table[7]["employee_username"] == "r"


def test_replay_with_hot_key_and_hot_email_equals_model(spark):
    # Made-up log: key 7 draws a third of all writes and half the rows share one inbox.
    import random

    rng = random.Random(7)
    profiles = []
    for k in range(1, 121):
        email = "desk@example.com" if k % 2 else f"u{k}@example.com"
        profiles.append({"employee_id": k, **dict.fromkeys(TEXT), "employee_username": f"p{k}", "employee_email": email})
    ops = ["insert", "update", "update", "delete_id", "delete_email", "Update", None]
    changes = []
    for seq in range(1, 1501):
        op = rng.choice(ops)
        key = 7 if rng.random() < 0.34 else rng.randint(1, 200)
        email = rng.choice(["desk@example.com", "DESK@example.com", f"u{rng.randint(1, 120)}@example.com"])
        row = {f.name: None for f in CHANGE_SCHEMA.fields}
        row.update(seq=seq * 10, op=op, key_email=email, employee_id=key, employee_username=f"c{seq}",
                   employee_email=rng.choice(["desk@example.com", f"n{seq}@example.com"]))
        changes.append(row)
    table, outcomes, _ = models.replay_changes(profiles, changes, 120)
    base = spark.createDataFrame([tuple(p[f.name] for f in PROFILE_SCHEMA.fields) for p in profiles], PROFILE_SCHEMA)
    log = spark.createDataFrame([tuple(c[f.name] for f in CHANGE_SCHEMA.fields) for c in changes], CHANGE_SCHEMA)
    result = replay(base, normalise_changes(log), 120)
    assert {r["employee_id"]: {c: r[c] for c in TEXT} for r in result.table.collect()} == table
    got = {r["seq"]: (r["op"], r["status"], r["ok"], r["rows_affected"]) for r in result.outcomes.collect()}
    assert got == outcomes


def test_profiles_that_no_change_concerns_take_no_part(spark, monkeypatch):
    """Ten changes to a large table: the rest of it is neither shuffled nor checkpointed."""
    from recordkit.operators import replay as engine

    stored = spark.range(1, 50_001).select(
        F.col("id").alias("employee_id"),
        *[F.concat(F.col("id"), F.lit("@example.com") if c == "employee_email" else F.lit(c)).alias(c) for c in TEXT],
    )
    changes = [change(i, "update", key_email=f"new{i}@example.com", employee_id=100 * i) for i in range(1, 6)]
    changes += [change(6, "delete_id", employee_id=7), change(7, "delete_email", key_email="8@EXAMPLE.com"), change(8, "insert"),
                change(9, "delete_email", key_email="new1@example.com"), change(10, "delete_id", employee_id=10**9)]
    kept, plain = [], engine.materialize
    monkeypatch.setattr(engine, "materialize", lambda df: kept.append(plain(df)) or kept[-1])
    result = replay(stored, normalise_changes(spark.createDataFrame(changes, CHANGE_SCHEMA)), 50_000)
    assert max(df.count() for df in kept) < 200
    rows = {r["employee_id"]: r["employee_email"] for r in result.table.select("employee_id", "employee_email").collect()}
    assert len(rows) == 50_000 + 1 - 3 and not {7, 8, 100} & set(rows)
    assert rows[200] == "new2@example.com" and rows[9] == "9@example.com" and rows[50_001] is None
    assert result.outcomes.filter("ok").count() == 9
