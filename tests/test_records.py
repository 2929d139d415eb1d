"""JSON decode and export, schema evolution, payload checks, lookups and edits."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recordkit.functions.checks import length_errors, marital_warnings
from recordkit.operators.lookup import lookup_by_email, lookup_many, lookup_misses
from recordkit.operators.mutations import edit_by_email
from recordkit.plans import records, requests
from recordkit.schemas import EDIT_SCHEMA, LOOKUP_SCHEMA, PROFILE_COLUMNS, PROFILE_SCHEMA
from recordkit.sources.evolve import evolve_schema
from recordkit.sources.json_records import decode_profiles_json, profile_json
from tests.test_replay import base_table

# Request bodies made up for the test, including broken ones.
BODIES = [
    (1, '{"employee_exp": 5, "other": 1}'),
    (2, '{"employee_title": "Dr", "Employee_Title": "x", "employee_pan": null}'),
    (3, '{"employee_address": {"street": "a"}}'),
    (4, "[1, 2]"),
    (5, "not json"),
    (6, ""),
    (7, None),
    (8, '{"employee_id": 7, "employee_username": "S\\u00e3o"}'),
    (9, '{"employee_id": "7"}'),
    (10, '{"employee_id": 7.5}'),
    (11, '{"employee_skills": true, "junk": [1]}'),
]


def decoded(spark):
    df = spark.createDataFrame(BODIES, "body_id bigint, body string")
    return {r["body_id"]: r.asDict() for r in decode_profiles_json(df).collect()}


def test_decode_rules(spark):
    d = decoded(spark)
    assert d[1]["employee_exp"] == "5" and d[1]["employee_title"] is None and not d[1]["malformed"]
    assert d[2]["employee_title"] == "Dr" and d[2]["employee_pan"] is None and not d[2]["malformed"]
    for bad in (3, 4, 5, 6, 9, 10):
        assert d[bad]["malformed"], bad
        assert d[bad]["employee_title"] is None and d[bad]["employee_id"] is None
    assert d[7]["malformed"] is False and d[7]["employee_title"] is None
    assert d[8]["employee_id"] == 7 and d[8]["employee_username"] == "São"
    assert d[11]["employee_skills"] == "true" and not d[11]["malformed"]


def test_request_body_decode_keeps_repeated_lines(spark, small):
    out = requests.request_body_decode(spark, small)
    assert out.count() == spark.read.parquet(f"{small}/request_bodies.parquet").count()


def test_json_export_round_trips(spark, small):
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(f"{small}/profiles.parquet")
    exported = records.profile_json_export(spark, small)
    parsed = [json.loads(r["json"]) for r in exported.collect()]
    assert all(list(p.keys()) == PROFILE_COLUMNS for p in parsed)
    back = {p["employee_id"]: p for p in parsed}
    for row in profiles.collect():
        assert back[row["employee_id"]] == row.asDict()
    decoded_back = spark.read.schema(PROFILE_SCHEMA).json(exported.select("json").rdd.map(lambda r: r[0]))
    assert decoded_back.exceptAll(profiles).count() == 0 and profiles.exceptAll(decoded_back).count() == 0


def test_job_json_keys(spark, small):
    first = json.loads(records.job_json_export(spark, small).first()["json"])
    assert list(first.keys()) == ["id", "job_Id", "job_Description", "job_Status", "contact_Person_Details"]


def test_nulls_written_as_null(spark):
    j = json.loads(profile_json(base_table(spark)).filter("employee_id = 4").first()["json"])
    assert j["employee_email"] is None and "employee_title" in j


def test_evolve_schema_keeps_extra_columns_and_types(spark, small):
    legacy = spark.read.parquet(f"{small}/legacy_profiles.parquet")
    up = evolve_schema(legacy, PROFILE_SCHEMA)
    assert up.columns[: len(legacy.columns)] == legacy.columns
    assert dict(up.dtypes)["employee_exp"] == "bigint" and "employee_phone" in up.columns
    assert up.filter(F.col("employee_mobile_number").isNotNull()).count() == 0


def test_payload_checks(spark):
    df = spark.createDataFrame(
        [("x" * 256, "Single"), ("ok", "null"), (None, None), ("y", " Single")], "employee_address string, employee_maritalStatus string"
    )
    out = df.select(length_errors(["employee_address", "employee_maritalStatus"]).alias("e"), marital_warnings().alias("w")).collect()
    assert [r["e"] for r in out] == [["employee_address"], [], [], []]
    assert [r["w"] for r in out] == [[], ["employee_maritalStatus"], [], ["employee_maritalStatus"]]


def test_lookup_cases(spark):
    table = base_table(spark)

    def ids(df):
        return sorted(r["employee_id"] for r in df.collect())

    assert ids(lookup_by_email(table, "ada@example.com")) == [1, 2]
    assert ids(lookup_by_email(table, "ada@example.com", case_sensitive=True)) == [1]
    assert ids(lookup_by_email(table, None)) == []
    assert ids(lookup_by_email(table, "")) == [5]
    asks = spark.createDataFrame([(1, None, "ADA@example.com"), (2, None, None), (3, None, "nobody@x"), (4, None, "")], LOOKUP_SCHEMA)
    assert sorted(map(tuple, lookup_many(table, asks).collect())) == [(1, 1), (1, 2), (4, 5)]
    assert sorted(r["request_id"] for r in lookup_misses(table, asks).collect()) == [2, 3]


def test_hot_key_join_matches_plain_join(spark):
    # One address holds most rows on both sides, so the join must split it.
    profiles = spark.range(0, 400).select(
        F.col("id").alias("employee_id"), F.when(F.col("id") % 10 != 0, F.lit("desk@x")).otherwise(F.format_string("u%d@x", "id")).alias("employee_email")
    )
    asks = spark.range(0, 300).select(
        F.col("id").alias("request_id"), F.lit(None).cast("timestamp").alias("requested_at"),
        F.when(F.col("id") % 3 != 0, F.lit("DESK@x")).otherwise(F.format_string("u%d@x", "id")).alias("key_email"),
    )
    from recordkit.operators.skew import split_keys

    key = F.xxhash64(F.lower("key_email")).alias("h")
    split_left, split_right = split_keys(asks.select(key), profiles.select(F.xxhash64(F.lower("employee_email")).alias("h")))
    assert split_left or split_right
    got = lookup_many(profiles, asks)
    plain = asks.join(profiles, F.lower("key_email") == F.lower("employee_email")).select("request_id", "employee_id")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_edit_by_email(spark):
    table = base_table(spark)
    edits = spark.createDataFrame(
        [
            (1, None, "ada@example.com", {"employee_pan": "P1"}),
            (2, None, "nobody@example.com", {"employee_pan": "P2"}),
            (3, None, "cy@example.com", {"employee_address": "z" * 256}),
            (4, None, "ada@example.com", {"employee_exp": None, "employee_id": "9", "bogus": "1"}),
            (5, None, "cy@example.com", {}),
        ],
        EDIT_SCHEMA,
    )
    result = edit_by_email(table, edits)
    rows = {r["employee_id"]: r for r in result.table.collect()}
    assert rows[2]["employee_pan"] == "P1" and rows[2]["employee_exp"] is None and rows[2]["employee_username"] == "bo Chen"
    assert rows[1]["employee_pan"] == "AAAAA0001Z" and rows[3]["employee_address"] is None
    outcomes = {r["seq"]: (r["status"], r["employee_id"]) for r in result.outcomes.collect()}
    assert outcomes == {1: ("applied", 2), 2: ("not_found", None), 3: ("rejected", None), 4: ("applied", 2), 5: ("applied", 3)}
