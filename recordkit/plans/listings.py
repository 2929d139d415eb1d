"""Listing jobs: display rows, landing pages, pages, counts, sort types and
batches of listing requests, over a folder of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators import listing as L
from recordkit.operators import listing_requests as LR
from recordkit.sources.tables import load

# Search text used when a search job is run without one.
DEFAULT_PROFILE_SEARCH = "example"
DEFAULT_JOB_SEARCH = "developer"


def _profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.display_rows(load(spark, tables_dir, "profiles"), L.PROFILE_LISTING)


def _job_rows(spark: SparkSession, tables_dir: str, fixed_row: bool = False) -> DataFrame:
    return L.job_rows(load(spark, tables_dir, "jobs"), fixed_row)


def profile_display_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, username, e-mail and PAN as the listing shows them."""
    return _profile_rows(spark, tables_dir)


def job_display_rows(spark: SparkSession, tables_dir: str, fixed_row: bool = False) -> DataFrame:
    """Key and the four job cells as shown, optionally with the constant job row."""
    return _job_rows(spark, tables_dir, fixed_row)


def profile_landing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile listing as first shown: six rows by name (text order)."""
    order = [L.OrderEntry("employee_username", False, "text")]
    return L.browse(_profile_rows(spark, tables_dir), L.PROFILE_LISTING, "", order, 0, 6)


def job_landing_page(spark: SparkSession, tables_dir: str, fixed_row: bool = False) -> DataFrame:
    """The job listing as first shown: six rows by job id (auto type)."""
    order = [L.OrderEntry("job_id", False, "auto")]
    return L.browse(_job_rows(spark, tables_dir, fixed_row), L.JOB_LISTING, "", order, 0, 6)


def profile_listing_page(
    spark: SparkSession,
    tables_dir: str,
    text: str | None = "",
    order: list[L.OrderEntry] | None = None,
    page: int = 0,
    size: int = 6,
) -> DataFrame:
    """One page of the searchable, sortable profile listing."""
    return L.browse(_profile_rows(spark, tables_dir), L.PROFILE_LISTING, text, order, page, size)


def profile_listing_page_search(spark: SparkSession, tables_dir: str, text: str = "Example an") -> DataFrame:
    """Every profile that a search keeps, the most experienced first; experience is shown but not searched."""
    listing = replace(L.PROFILE_LISTING, unsearched=("employee_exp",))
    rows = L.display_rows(load(spark, tables_dir, "profiles"), listing)
    return L.browse(rows, listing, text, [L.OrderEntry("employee_exp", True, "number")], 0, -1)


def job_listing_page(
    spark: SparkSession,
    tables_dir: str,
    text: str | None = "",
    order: list[L.OrderEntry] | None = None,
    page: int = 0,
    size: int = 6,
    fixed_row: bool = False,
) -> DataFrame:
    """One page of the searchable, sortable job listing."""
    return L.browse(_job_rows(spark, tables_dir, fixed_row), L.JOB_LISTING, text, order, page, size)


def listing_counts(
    spark: SparkSession, tables_dir: str, listing: str = "profiles", text: str | None = "", page: int = 0, size: int = 6
) -> DataFrame:
    """Footer figures of one listing view."""
    rows = _profile_rows(spark, tables_dir) if listing == "profiles" else _job_rows(spark, tables_dir)
    return L.listing_counts(rows, text, L.LISTINGS[listing].cells, page, size)


def _sort_types(rows: DataFrame, listing: L.Listing) -> DataFrame:
    return L.infer_sort_types(rows, listing.cells).orderBy("pos").select("column_name", "sort_type")


def profile_sort_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each profile cell column sorts as numbers or as text."""
    return _sort_types(_profile_rows(spark, tables_dir), L.PROFILE_LISTING)


def job_sort_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each job cell column sorts as numbers or as text."""
    return _sort_types(_job_rows(spark, tables_dir), L.JOB_LISTING)


def profile_search_matches(spark: SparkSession, tables_dir: str, text: str | None = DEFAULT_PROFILE_SEARCH) -> DataFrame:
    """Every profile the listing search keeps, unpaged and unordered."""
    return L.search_rows(_profile_rows(spark, tables_dir), text, L.PROFILE_LISTING.cells)


def job_search_matches(spark: SparkSession, tables_dir: str, text: str | None = DEFAULT_JOB_SEARCH) -> DataFrame:
    """Every job row the listing search keeps, unpaged and unordered."""
    return L.search_rows(_job_rows(spark, tables_dir), text, L.JOB_LISTING.cells)


def _numbered(rows: DataFrame, listing: L.Listing, order: list[L.OrderEntry] | None) -> DataFrame:
    order = order or [L.OrderEntry(listing.default_column)]
    resolved = L.resolve_types(rows, order, listing.cells)
    shown = L.page_rows(rows, L.sort_columns(resolved, listing.key), 0, -1)
    return shown.select(F.col("position").cast("long"), listing.key, *listing.cells)


def profile_sorted_numbering(spark: SparkSession, tables_dir: str, order: list[L.OrderEntry] | None = None) -> DataFrame:
    """The whole profile listing sorted and numbered (page size All)."""
    return _numbered(_profile_rows(spark, tables_dir), L.PROFILE_LISTING, order)


def job_sorted_numbering(spark: SparkSession, tables_dir: str, order: list[L.OrderEntry] | None = None) -> DataFrame:
    """The whole job listing sorted by job id and numbered (page size All)."""
    return _numbered(_job_rows(spark, tables_dir), L.JOB_LISTING, order)


def _rows_by_listing(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"profiles": _profile_rows(spark, tables_dir), "jobs": _job_rows(spark, tables_dir)}


def listing_request_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listing request, the keys on its page in order."""
    requests = load(spark, tables_dir, "listing_requests")
    return LR.listing_request_pages(requests, _rows_by_listing(spark, tables_dir))


def listing_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footer figures for every listing request."""
    requests = load(spark, tables_dir, "listing_requests")
    return LR.listing_request_counts(requests, _rows_by_listing(spark, tables_dir))


# Reference SQL (standard SQL over tables registered as views under their
# names) stating what some of the jobs above return; used by the tests.

_PROFILE_CELLS_SQL = """SELECT employee_id, coalesce(employee_username, '') AS employee_username,
  coalesce(employee_email, '') AS employee_email, coalesce(employee_pan, '') AS employee_pan FROM profiles"""

_JOB_CELLS_SQL = """SELECT id, coalesce(job_id, '') AS job_id, coalesce(job_description, '') AS job_description,
  coalesce(job_status, '') AS job_status, coalesce(contact_person_details, '') AS contact_person_details FROM jobs"""

_NUMBER = "'-?[0-9]+([.][0-9]+)?'"

PROFILE_DISPLAY_ROWS_SQL = _PROFILE_CELLS_SQL

JOB_DISPLAY_ROWS_SQL = _JOB_CELLS_SQL

PROFILE_LANDING_PAGE_SQL = f"""SELECT * FROM (
  SELECT row_number() OVER (ORDER BY lower(employee_username), employee_id) AS position, *
  FROM ({_PROFILE_CELLS_SQL}) c) WHERE position <= 6"""


def _auto_numbering_sql(cells_sql: str, column: str, key: str, limit: int | None) -> str:
    """Listing numbered by one column ascending, type auto, ties by key."""
    where = f" WHERE position <= {limit}" if limit else ""
    return f"""WITH c AS ({cells_sql}),
t AS (SELECT coalesce(bool_and({column} = '' OR regexp_full_match({column}, {_NUMBER})), true) AS num FROM c)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY
      CASE WHEN t.num AND regexp_full_match(c.{column}, {_NUMBER}) THEN CAST(c.{column} AS DOUBLE) END NULLS FIRST,
      CASE WHEN NOT t.num THEN lower(c.{column}) END NULLS FIRST,
      c.{key} NULLS LAST) AS position, c.*
  FROM c, t){where}"""


JOB_LANDING_PAGE_SQL = _auto_numbering_sql(_JOB_CELLS_SQL, "job_id", "id", 6)
JOB_LISTING_PAGE_SQL = JOB_LANDING_PAGE_SQL
PROFILE_LISTING_PAGE_SQL = _auto_numbering_sql(_PROFILE_CELLS_SQL, "employee_username", "employee_id", 6)
JOB_SORTED_NUMBERING_SQL = _auto_numbering_sql(_JOB_CELLS_SQL, "job_id", "id", None)
PROFILE_SORTED_NUMBERING_SQL = _auto_numbering_sql(_PROFILE_CELLS_SQL, "employee_username", "employee_id", None)


def _sort_types_sql(cells_sql: str, columns: list[str]) -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, CASE WHEN coalesce(bool_and({c} = '' OR regexp_full_match({c}, {_NUMBER})), true)
  THEN 'number' ELSE 'text' END AS sort_type FROM ({cells_sql}) c"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_SORT_TYPES_SQL = _sort_types_sql(_PROFILE_CELLS_SQL, list(L.PROFILE_LISTING.cells))
JOB_SORT_TYPES_SQL = _sort_types_sql(_JOB_CELLS_SQL, list(L.JOB_LISTING.cells))

LISTING_COUNTS_SQL = """SELECT count(*) AS total_rows, count(*) AS filtered_rows,
  CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS first_row, least(count(*), 6) AS last_row,
  CAST(ceil(count(*) / 6.0) AS BIGINT) AS page_count FROM profiles"""

PROFILE_SEARCH_MATCHES_SQL = f"""SELECT * FROM ({_PROFILE_CELLS_SQL}) c
WHERE contains(lower(employee_username || '  ' || employee_email || '  ' || employee_pan), '{DEFAULT_PROFILE_SEARCH}')"""

JOB_SEARCH_MATCHES_SQL = f"""SELECT * FROM ({_JOB_CELLS_SQL}) c
WHERE contains(lower(job_id || '  ' || job_description || '  ' || job_status || '  ' || contact_person_details),
  '{DEFAULT_JOB_SEARCH}')"""

PROFILE_LISTING_PAGE_SEARCH_SQL = f"""SELECT row_number() OVER (ORDER BY
    CASE WHEN regexp_full_match(employee_exp, {_NUMBER}) THEN CAST(employee_exp AS DOUBLE) END DESC NULLS LAST,
    employee_id) AS position, *
FROM (SELECT employee_id, coalesce(employee_username, '') AS employee_username, coalesce(employee_email, '') AS employee_email,
  coalesce(employee_pan, '') AS employee_pan, coalesce(employee_exp, '') AS employee_exp FROM profiles) c
WHERE contains(lower(employee_username || '  ' || employee_email || '  ' || employee_pan), 'example')
  AND contains(lower(employee_username || '  ' || employee_email || '  ' || employee_pan), 'an')"""
