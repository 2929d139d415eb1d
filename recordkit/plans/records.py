"""Jobs that export, upgrade and check records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions.checks import length_errors, marital_warnings
from recordkit.schemas import PROFILE_SCHEMA
from recordkit.sources.evolve import evolve_schema
from recordkit.sources.json_records import job_json, profile_json, write_json_lines
from recordkit.sources.tables import load
from recordkit.workspace import new_location

#: Fields that the older store has too, by their current names.
COMPARED_FIELDS = ["employee_username", "employee_exp", "employee_skills", "employee_mobile_number", "employee_email"]


def profile_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every profile as one JSON object per line; return (employee_id, json)."""
    path = write_json_lines(profile_json(load(spark, tables_dir, "profiles")), new_location(spark, "profiles-json"))
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.employee_id").cast("long").alias("employee_id"), F.col("value").alias("json"))


def job_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every job as one JSON object per line; return (id, json)."""
    path = write_json_lines(job_json(load(spark, tables_dir, "jobs")), new_location(spark, "jobs-json"))
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("json"))


def legacy_profile_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profiles an export from the older store has lost, gained or changed, and in which fields."""
    old = load(spark, tables_dir, "legacy_profiles").withColumnRenamed("employee_phone", "employee_mobile_number")
    old = old.withColumn("employee_exp", F.when(F.col("employee_exp") >= 0, F.col("employee_exp").cast("string")))
    # Numbers of any length compare by their digits, without the zeros before them.
    digits = F.when(F.col("employee_exp").rlike(r"^[0-9]+\z"), F.regexp_replace("employee_exp", "^0+(?=[0-9])", ""))
    new = load(spark, tables_dir, "profiles").withColumn("employee_exp", digits)
    sides = [side.select("employee_id", F.struct(*COMPARED_FIELDS).alias(name)) for side, name in ((old, "old"), (new, "new"))]
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED_FIELDS)))
    status = (
        F.when(F.col("new").isNull(), "gone").when(F.col("old").isNull(), "new").when(F.size("differing") > 0, "changed").otherwise("same")
    )
    both = sides[0].join(sides[1], "employee_id", "full").withColumn("differing", differing).withColumn("status", status)
    fields = F.when(F.col("status") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return both.select("employee_id", "status", fields.alias("changed_fields"))


def legacy_profile_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy export with every current profile column present."""
    return evolve_schema(load(spark, tables_dir, "legacy_profiles"), PROFILE_SCHEMA)


def payload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change: over-long payload columns (errors) and an off-list marital status (warnings)."""
    return load(spark, tables_dir, "changes").select("seq", length_errors().alias("errors"), marital_warnings().alias("warnings"))


# Reference SQL over the tables registered as views; used by the tests.

_LEGACY_COLUMNS = ["employee_id", "employee_username", "employee_email", "employee_exp", "employee_skills", "employee_phone", "exported_by"]
_ADDED = ", ".join(f"CAST(NULL AS VARCHAR) AS {f.name}" for f in PROFILE_SCHEMA.fields if f.name not in _LEGACY_COLUMNS)

LEGACY_PROFILE_UPGRADE_SQL = f"""SELECT {", ".join(_LEGACY_COLUMNS)}, {_ADDED} FROM legacy_profiles"""

_ERROR_ITEMS = ", ".join(
    f"CASE WHEN length({f.name}) > 255 THEN '{f.name}' END" for f in PROFILE_SCHEMA.fields if f.name != "employee_id"
)

PAYLOAD_VALIDATION_REPORT_SQL = f"""SELECT seq,
  list_filter([{_ERROR_ITEMS}], lambda x: x IS NOT NULL) AS errors,
  CASE WHEN employee_maritalStatus IS NOT NULL
        AND employee_maritalStatus NOT IN ('Single', 'Married', 'Single Mother', 'Single Father')
    THEN ['employee_maritalStatus'] ELSE CAST([] AS VARCHAR[]) END AS warnings
FROM changes"""

_FIELD_PAIRS = {
    "employee_username": ("l.employee_username", "p.employee_username"),
    "employee_exp": (
        "CASE WHEN l.employee_exp >= 0 THEN CAST(l.employee_exp AS VARCHAR) END",
        "CASE WHEN regexp_full_match(p.employee_exp, '[0-9]+') THEN coalesce(nullif(ltrim(p.employee_exp, '0'), ''), '0') END",
    ),
    "employee_skills": ("l.employee_skills", "p.employee_skills"),
    "employee_mobile_number": ("l.employee_phone", "p.employee_mobile_number"),
    "employee_email": ("l.employee_email", "p.employee_email"),
}
_DIFFERING = ", ".join(f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{c}' END" for c, (a, b) in _FIELD_PAIRS.items())

LEGACY_PROFILE_RECONCILE_SQL = f"""SELECT employee_id,
  CASE WHEN here IS NULL THEN 'gone' WHEN there IS NULL THEN 'new' WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS status,
  CASE WHEN here IS NULL OR there IS NULL THEN [] ELSE differing END AS changed_fields
FROM (SELECT coalesce(l.employee_id, p.employee_id) AS employee_id, p.employee_id AS here, l.employee_id AS there,
    list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) AS differing
  FROM legacy_profiles l FULL JOIN profiles p ON l.employee_id = p.employee_id) r"""
