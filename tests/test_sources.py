"""JDBC round trips on an embedded Derby database, and plan shape checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from recordkit.plans import listings, lookups, requests
from recordkit.sources.tables import load

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _ddl(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [listings.profile_landing_page, listings.listing_request_counts, lookups.email_lookup_requests,
     requests.request_body_decode],
)
def test_no_python_in_plans(spark, small, job):
    plan = _plan(job(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    df = lookups.email_lookup_single(spark, small, "user@example.com", case_sensitive=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(employee_email), EqualTo(employee_email,user@example.com)]" in plan
    shown = listings.profile_display_rows(spark, small)
    scan = shown._jdf.queryExecution().executedPlan().toString()
    assert "employee_address" not in scan


def test_single_page_is_a_top_k(spark, small):
    plan = _plan(listings.profile_landing_page(spark, small))
    assert "TakeOrderedAndProject" in plan and "limit=6" in plan


@pytest.mark.parametrize(
    "job",
    [ lookups.email_lookup_requests,
     lookups.email_lookup_misses, requests.update_requests_apply, requests.delete_requests_apply],
)
def test_no_pairwise_joins(spark, small, job):
    # Only substring search over listing requests compares every row with every request.
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
