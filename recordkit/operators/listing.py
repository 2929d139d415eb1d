"""Searchable, sortable, paged listings of profiles and jobs.

A listing shows a few display cells per row (NULL shown as empty), keeps the
rows whose cells contain every search term, sorts them by one or more
(column, direction, type) entries with ties broken by the key, and shows one
page.  Search, sort and page compile into one lazy plan: a single page is a
top-k (each task keeps its best ``offset + size`` rows), while "all rows" and
deep pages are numbered with a distributed range sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.functions.text import (
    NUMBER_PATTERN,
    display_cell,
    matches_literal_terms,
    ordered,
    parse_search_terms,
    search_haystack,
    sort_key,
)
from recordkit.operators.ranking import number_rows
from recordkit.schemas import FIXED_JOB_ROW, JOB_KEY, JOB_TEXT_COLUMNS, PROFILE_KEY


@dataclass(frozen=True)
class Listing:
    name: str
    key: str
    cells: tuple[str, ...]
    unsearched: tuple[str, ...] = ()
    """Cells that are shown and sorted, but that a search does not read."""

    @property
    def shown(self) -> tuple[str, ...]:
        return self.cells + self.unsearched

    @property
    def default_column(self) -> str:
        return self.cells[0]


PROFILE_LISTING = Listing("profiles", PROFILE_KEY, ("employee_username", "employee_email", "employee_pan"))
JOB_LISTING = Listing("jobs", JOB_KEY, tuple(JOB_TEXT_COLUMNS))
LISTINGS = {PROFILE_LISTING.name: PROFILE_LISTING, JOB_LISTING.name: JOB_LISTING}


@dataclass(frozen=True)
class OrderEntry:
    column: str
    descending: bool = False
    sort_type: str = "auto"


def display_rows(df: DataFrame, listing: Listing) -> DataFrame:
    """The key and the listing's cells, NULL shown as the empty string."""
    return df.select(listing.key, *[display_cell(c).alias(c) for c in listing.shown])


def profile_listing(profiles: DataFrame) -> DataFrame:
    """Username, e-mail and PAN as display text, with the key kept to break ties."""
    return display_rows(profiles, PROFILE_LISTING)


def job_listing(jobs: DataFrame) -> DataFrame:
    """Job id, description, status and contact as display text, with the key kept."""
    return display_rows(jobs, JOB_LISTING)


def append_rows(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """Add rows before search and sort, keeping duplicates; missing columns are NULL."""
    return rows.unionByName(extra, allowMissingColumns=True)


def fixed_job_row(spark) -> DataFrame:
    """The constant job row the job listing can append (its key is NULL)."""
    schema = f"{JOB_KEY} bigint, " + ", ".join(f"{c} string" for c in JOB_TEXT_COLUMNS)
    return spark.createDataFrame([(None, *FIXED_JOB_ROW)], schema)


def job_rows(jobs: DataFrame, fixed_row: bool = False) -> DataFrame:
    rows = display_rows(jobs, JOB_LISTING)
    return append_rows(rows, fixed_job_row(jobs.sparkSession)) if fixed_row else rows


def search_condition(cells, text: str | None) -> Column:
    """Every term of the search text occurs in the row's searchable text."""
    return matches_literal_terms(search_haystack(list(cells)), parse_search_terms(text))


def search_rows(rows: DataFrame, text: str | None, cells) -> DataFrame:
    """Rows containing every search term in their trimmed cells joined by two spaces."""
    return rows.filter(search_condition(cells, text))


def infer_sort_types(rows: DataFrame, cells) -> DataFrame:
    """For each cell column: ``number`` when every non-empty cell is a number, else ``text``."""
    flags = rows.agg(
        *[
            F.coalesce(F.bool_and((display_cell(c) == "") | display_cell(c).rlike(NUMBER_PATTERN)), F.lit(True)).alias(c)
            for c in cells
        ]
    )
    stacked = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("is_number")) for i, c in enumerate(cells)]
    )
    return (
        flags.select(F.inline(stacked))
        .select("column_name", F.when(F.col("is_number"), "number").otherwise("text").alias("sort_type"), "pos")
    )


def resolve_types(rows: DataFrame, order: list[OrderEntry], cells) -> list[OrderEntry]:
    """Replace ``auto`` with the type found over the whole (unsearched) listing."""
    if all(e.sort_type != "auto" for e in order):
        return list(order)
    types = {r["column_name"]: r["sort_type"] for r in infer_sort_types(rows, cells).collect()}
    return [OrderEntry(e.column, e.descending, types[e.column] if e.sort_type == "auto" else e.sort_type) for e in order]


def sort_columns(order: list[OrderEntry], key: str) -> list[Column]:
    """Sort expressions for resolved entries, then the key ascending with NULL last."""
    cols = [ordered(sort_key(display_cell(e.column), e.sort_type), e.descending) for e in order]
    return cols + [F.col(key).asc_nulls_last()]


def sort_rows(rows: DataFrame, order: list[OrderEntry], key: str, cells) -> DataFrame:
    """Rows sorted by the order entries, ties by key."""
    return rows.orderBy(*sort_columns(resolve_types(rows, order, cells), key))


def page_is_valid(page: int, size: int) -> bool:
    return page >= 0 and (size >= 1 or size == -1)


def page_rows(rows: DataFrame, sort_cols: list[Column], page: int, size: int, top_k: int = 10_000) -> DataFrame:
    """One zero-based page of sorted rows with a one-based ``position``; size -1 is all rows.

    Pages that end within the first ``top_k`` rows are taken as a top-k, which merges
    that many rows from every task; deeper pages are numbered with a distributed sort.
    """
    if not page_is_valid(page, size) or (size == -1 and page > 0):
        return rows.withColumn("position", F.lit(None).cast("long")).limit(0)
    if size == -1:
        return number_rows(rows, sort_cols)
    offset = page * size
    if offset + size >= 1 << 63:  # beyond any number of rows
        return rows.withColumn("position", F.lit(None).cast("long")).limit(0)
    if offset + size > top_k:
        numbered = number_rows(rows, sort_cols)
        return numbered.filter((F.col("position") > offset) & (F.col("position") <= offset + size))
    top = rows.orderBy(*sort_cols).offset(offset).limit(size)
    # At most ``size`` rows remain, so numbering them in one window is cheap.
    return top.withColumn("position", F.lit(offset).cast("long") + F.row_number().over(Window.orderBy(*sort_cols)))


def browse(
    rows: DataFrame,
    listing: Listing,
    text: str | None = "",
    order: list[OrderEntry] | None = None,
    page: int = 0,
    size: int = 6,
) -> DataFrame:
    """The whole listing query: search, sort, page; output ``position``, key, cells."""
    order = order or [OrderEntry(listing.default_column)]
    resolved = resolve_types(rows, order, listing.shown)
    found = search_rows(rows, text, listing.cells)
    shown = page_rows(found, sort_columns(resolved, listing.key), page, size)
    return shown.select(F.col("position").cast("long"), listing.key, *listing.shown)


def page_figures(total: Column, filtered: Column, page: Column, size: Column) -> list[Column]:
    """Footer figures from counts: first_row, last_row, page_count.

    Invalid requests (page below 0, size 0 or below -1) show no rows and no
    page count.
    """
    valid = (page >= 0) & ((size >= 1) | (size == -1))
    all_rows = size == -1
    offset = F.when(all_rows, F.lit(0)).otherwise(F.try_multiply(page, size))
    end = F.when(all_rows, filtered).otherwise(F.least(filtered, F.try_multiply(F.try_add(page, F.lit(1)), size)))
    shows = valid & F.coalesce(filtered > offset, F.lit(False)) & (~all_rows | (page == 0))
    first = F.when(shows, offset + 1).otherwise(F.lit(0))
    last = F.when(shows, end).otherwise(F.lit(0))
    pages = (
        F.when(~valid, F.lit(None))
        .when(filtered == 0, F.lit(0))
        .when(all_rows, F.lit(1))
        .otherwise(F.ceil(filtered / size))
    )
    return [
        total.cast("long").alias("total_rows"),
        filtered.cast("long").alias("filtered_rows"),
        first.cast("long").alias("first_row"),
        last.cast("long").alias("last_row"),
        pages.cast("long").alias("page_count"),
    ]


def listing_counts(rows: DataFrame, text: str | None, cells, page: int = 0, size: int = 6) -> DataFrame:
    """One row of footer figures, from a single aggregate over the listing."""
    hit = search_condition(cells, text)
    counts = rows.agg(F.count(F.lit(1)).alias("_total"), F.count_if(hit).alias("_filtered"))
    return counts.select(*page_figures(F.col("_total"), F.col("_filtered"), F.lit(page).cast("long"), F.lit(size).cast("long")))
