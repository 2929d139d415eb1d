"""Jobs applying add/edit form submissions and field edits addressed by e-mail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recordkit.operators.changes import form_to_profile, normalise_forms
from recordkit.operators.mutations import edit_by_email
from recordkit.operators.replay import default_high_water, replay
from recordkit.schemas import FORM_FIELDS, PROFILE_COLUMNS, PROFILE_SCHEMA
from recordkit.sources.tables import load, write_table
from recordkit.workspace import new_location


@dataclass
class FormJob:
    table_path: str
    outcomes_path: str
    next_high_water: int


def run_form_submissions(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> FormJob:
    """Apply form submissions in (submitted_at, submission_id) order and write the new table.

    New entries (no key) get keys high_water+1, ...; an edit replaces its
    key's row if that key is live; a value over the column width rejects it.
    """
    profiles = load(spark, tables_dir, "profiles")
    hw = default_high_water(profiles) if high_water is None else int(high_water)
    result = replay(profiles, normalise_forms(load(spark, tables_dir, "form_entries")), hw, carry=("op", "submission_id"))
    table_path = write_table(result.table.select(*PROFILE_COLUMNS), new_location(spark, "profiles"))
    outcomes_path = write_table(result.outcomes, new_location(spark, "form-outcomes"))
    inserts = spark.read.parquet(outcomes_path).filter("op = 'insert' AND ok").count()
    return FormJob(table_path, outcomes_path, hw + inserts)


def form_submissions_apply(spark: SparkSession, tables_dir: str, high_water: int | None = None) -> DataFrame:
    """The profile table after all form submissions."""
    job = run_form_submissions(spark, tables_dir, high_water)
    return spark.read.schema(PROFILE_SCHEMA).parquet(job.table_path)


def profile_edit_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiles after the field edits; writes the table and one outcome per edit."""
    result = edit_by_email(load(spark, tables_dir, "profiles"), load(spark, tables_dir, "edits"))
    path = write_table(result.table, new_location(spark, "profiles"))
    write_table(result.outcomes, new_location(spark, "edit-outcomes"))
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def profile_edit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per field edit: applied, not_found or rejected, with the target key."""
    return edit_by_email(load(spark, tables_dir, "profiles"), load(spark, tables_dir, "edits")).outcomes


def form_entries_as_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each form submission with its 16 fields under the profile column names, values untouched."""
    return form_to_profile(load(spark, tables_dir, "form_entries"))


# Reference SQL over the tables registered as views; used by the tests.

FORM_ENTRIES_AS_PROFILES_SQL = "SELECT submission_id, submitted_at, employee_id, " + ", ".join(
    f"{f} AS {c}" for f, c in zip(FORM_FIELDS, PROFILE_COLUMNS[1:])
) + " FROM form_entries"
