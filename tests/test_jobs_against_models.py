"""Request-log, form, edit and listing-request jobs against plain-Python models."""

from __future__ import annotations

import pytest

from recordkit.plans import forms, listings, requests
from recordkit.schemas import PROFILE_TEXT_COLUMNS
from tests import models

TEXT = PROFILE_TEXT_COLUMNS
FOLDERS = ["sf0.001", "odd"]


def _rows(spark, tables, name):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def _table(df):
    return {r["employee_id"]: {c: r[c] for c in TEXT} for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_decode(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = requests.request_body_decode(spark, tables).collect()
    bodies = {b["body_id"]: b["body"] for b in _rows(spark, tables, "request_bodies")}
    for r in got:
        fields, bad = models.decode_body(bodies[r["body_id"]])
        assert r["malformed"] == bad, r["body_id"]
        assert {k: r[k] for k in models.KNOWN} == fields, r["body_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_log_replay(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    profiles = _rows(spark, tables, "profiles")
    changes = models.requests_as_changes(_rows(spark, tables, "request_bodies"))
    hw = max(p["employee_id"] for p in profiles)
    table, outcomes, inserts = models.replay_changes(profiles, changes, hw)
    job = requests.run_request_replay(spark, tables)
    assert _table(spark.read.parquet(job.table_path)) == table
    assert job.next_high_water == hw + inserts
    by_body = {c["body_id"]: outcomes[c["seq"]] for c in changes}
    got = {r["body_id"]: (r["status"], r["ok"], r["rows_affected"]) for r in requests.write_request_outcomes(spark, tables).collect()}
    assert got == {b: o[1:] for b, o in by_body.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_save_ingest(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    profiles = _rows(spark, tables, "profiles")
    hw = max(p["employee_id"] for p in profiles)
    expected = {p["employee_id"]: {c: p[c] for c in TEXT} for p in profiles}
    k = 0
    for b in models.distinct_requests(_rows(spark, tables, "request_bodies")):
        if b["endpoint"] != "save-profile":
            continue
        fields, bad = models.decode_body(b["body"])
        if bad or any(fields[c] is not None and len(fields[c]) > 255 for c in TEXT):
            continue
        k += 1
        expected[hw + k] = {c: fields[c] for c in TEXT}
    assert _table(requests.save_requests_ingest(spark, tables)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_requests(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    profiles = _rows(spark, tables, "profiles")
    expected = {p["employee_id"]: {c: p[c] for c in TEXT} for p in profiles}
    for b in models.distinct_requests(_rows(spark, tables, "request_bodies")):
        if b["endpoint"] != "update-profile":
            continue
        fields, bad = models.decode_body(b["body"])
        if bad or any(fields[c] is not None and len(fields[c]) > 255 for c in TEXT):
            continue
        if fields["employee_id"] is None or b["path_value"] is None or fields["employee_id"] not in expected:
            continue
        expected[fields["employee_id"]] = {**{c: fields[c] for c in TEXT}, "employee_email": b["path_value"]}
    assert _table(requests.update_requests_apply(spark, tables)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_form_submissions(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    profiles = _rows(spark, tables, "profiles")
    hw = max(p["employee_id"] for p in profiles)
    table, inserts = models.apply_forms(profiles, _rows(spark, tables, "form_entries"), hw)
    job = forms.run_form_submissions(spark, tables)
    assert _table(spark.read.parquet(job.table_path)) == table
    assert job.next_high_water == hw + inserts


@pytest.mark.parametrize("folder", FOLDERS)
def test_edits(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    table, outcomes = models.apply_edits(_rows(spark, tables, "profiles"), _rows(spark, tables, "edits"))
    assert _table(forms.profile_edit_by_email(spark, tables)) == table
    got = {r["seq"]: (r["status"], r["employee_id"]) for r in forms.profile_edit_outcomes(spark, tables).collect()}
    assert got == outcomes


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_requests(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    listing_rows = {
        "profiles": (_rows(spark, tables, "profiles"), "employee_id", ["employee_username", "employee_email", "employee_pan"]),
        "jobs": (_rows(spark, tables, "jobs"), "id", ["job_id", "job_description", "job_status", "contact_person_details"]),
    }
    expected = {}
    counts = {}
    for q in _rows(spark, tables, "listing_requests"):
        rows, key, cells = listing_rows[q["listing"]]
        column = q["order_column"] if q["order_column"] in cells else cells[0]
        page = models.listing_page(rows, key, cells, q["search_text"], column, bool(q["descending"]), q["page"], q["page_size"])
        for pos, k in page:
            expected[(q["request_id"], pos)] = k
        everything = models.listing_page(rows, key, cells, q["search_text"], column, False, 0, -1)
        counts[q["request_id"]] = (len(rows), len(everything))
    got = {(r["request_id"], r["position"]): r["row_key"] for r in listings.listing_request_pages(spark, tables).collect()}
    assert got == expected
    got_counts = {r["request_id"]: (r["total_rows"], r["filtered_rows"]) for r in listings.listing_request_counts(spark, tables).collect()}
    assert got_counts == counts
