"""Listing search, sort, paging and counts on a small hand-written table."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordkit.operators import listing as L
from recordkit.operators import listing_requests as LR
from recordkit.schemas import LISTING_REQUEST_SCHEMA
from tests.test_replay import base_table

CELLS = L.PROFILE_LISTING.cells


def rows(spark):
    return L.display_rows(base_table(spark), L.PROFILE_LISTING)


def keys(df):
    return [r["employee_id"] for r in df.orderBy("position").collect()] if "position" in df.columns else sorted(
        r["employee_id"] for r in df.collect()
    )


def search(spark, text):
    return sorted(r["employee_id"] for r in L.search_rows(rows(spark), text, CELLS).collect())


def test_search_terms(spark):
    assert search(spark, "lane ada") == [1, 5]
    assert search(spark, '"lane ada"') == []
    assert search(spark, "chen example") == [2]
    assert search(spark, "%") == [3]
    assert search(spark, "") == [1, 2, 3, 4, 5]
    assert search(spark, None) == [1, 2, 3, 4, 5]
    assert search(spark, "   ") == [1, 2, 3, 4, 5]


def test_sort_by_name(spark):
    page = L.browse(rows(spark), L.PROFILE_LISTING, "", [L.OrderEntry("employee_username")], 0, -1)
    assert keys(page) == [4, 1, 5, 2, 3]


def test_sort_experience_auto_and_text(spark):
    table = base_table(spark).select("employee_id", "employee_exp")
    listing = L.Listing("exp", "employee_id", ("employee_exp",))
    shown = L.display_rows(table, listing)
    auto = L.browse(shown, listing, "", [L.OrderEntry("employee_exp", False, "auto")], 0, -1)
    text = L.browse(shown, listing, "", [L.OrderEntry("employee_exp", False, "text")], 0, -1)
    assert keys(auto) == [3, 2, 5, 1, 4]
    assert keys(text) == [3, 1, 4, 2, 5]


def test_page_and_counts(spark):
    order = [L.OrderEntry("employee_username")]
    page = L.browse(rows(spark), L.PROFILE_LISTING, "", order, 1, 2)
    assert keys(page) == [5, 2]
    assert [r["position"] for r in page.orderBy("position").collect()] == [3, 4]
    counts = L.listing_counts(rows(spark), "", CELLS, 1, 2).first()
    assert tuple(counts) == (5, 5, 3, 4, 3)
    past = L.listing_counts(rows(spark), "", CELLS, 9, 2).first()
    assert (past.first_row, past.last_row) == (0, 0)
    none = L.listing_counts(rows(spark), "nothing-matches", CELLS, 0, 6).first()
    assert (none.filtered_rows, none.page_count) == (0, 0)
    assert L.browse(rows(spark), L.PROFILE_LISTING, "", order, 9, 2).count() == 0


def test_deep_page_uses_distributed_numbering(spark):
    big = spark.range(0, 30_000).select(F.col("id").alias("employee_id"), F.format_string("n%05d", "id").alias("employee_username"))
    listing = L.Listing("big", "employee_id", ("employee_username",))
    page = L.browse(L.display_rows(big, listing), listing, "", [L.OrderEntry("employee_username", True, "text")], 2500, 6)
    got = [(r["position"], r["employee_id"]) for r in page.orderBy("position").collect()]
    assert got == [(15001 + i, 29999 - 15000 - i) for i in range(6)]


def test_pages_tile_the_sorted_listing(spark):
    order = [L.OrderEntry("employee_email", True, "text")]
    full = keys(L.browse(rows(spark), L.PROFILE_LISTING, "", order, 0, -1))
    tiled = []
    for p in range(3):
        tiled += keys(L.browse(rows(spark), L.PROFILE_LISTING, "", order, p, 2))
    assert tiled == full


def test_fixed_job_row_joins_before_sort(spark):
    jobs = spark.createDataFrame([(1, "200", "a", "Open", None), (2, "3", "b", None, "x")], "id bigint, job_id string, job_description string, job_status string, contact_person_details string")
    shown = L.job_rows(jobs, fixed_row=True)
    page = L.browse(shown, L.JOB_LISTING, "", [L.OrderEntry("job_id")], 0, 6)
    assert [(r["id"], r["job_id"]) for r in page.orderBy("position").collect()] == [(2, "3"), (None, "175"), (1, "200")]


def test_batch_requests_equal_single_requests(spark):
    listing_rows = {"profiles": rows(spark)}
    requests = spark.createDataFrame(
        [
            (1, None, "profiles", "ada", None, None, 0, 6),
            (2, None, "profiles", "", "employee_email", True, 1, 2),
            (3, None, "profiles", "", None, False, -1, 6),
            (4, None, "profiles", "example", "employee_pan", False, 0, -1),
            (5, None, "profiles", "", None, False, 0, 0),
        ],
        LISTING_REQUEST_SCHEMA,
    )
    pages = LR.listing_request_pages(requests, listing_rows)
    got = {}
    for r in pages.collect():
        got.setdefault(r["request_id"], []).append((r["position"], r["row_key"]))
    for rid, text, col, desc, page, size in [(1, "ada", "employee_username", False, 0, 6), (2, "", "employee_email", True, 1, 2), (4, "example", "employee_pan", False, 0, -1)]:
        single = L.browse(rows(spark), L.PROFILE_LISTING, text, [L.OrderEntry(col, desc)], page, size)
        assert sorted(got[rid]) == sorted((r["position"], r["employee_id"]) for r in single.collect())
    assert 3 not in got and 5 not in got
    counts = {r["request_id"]: tuple(r)[1:] for r in LR.listing_request_counts(requests, listing_rows).collect()}
    assert counts[2] == (5, 5, 3, 4, 3)
    assert counts[3][2:] == (0, 0, None) and counts[5][2:] == (0, 0, None)


def test_requests_with_longer_terms_meet_only_rows_that_share_a_piece(spark):
    """Crowded and rare pieces, repeated ones, phrases and symbols, against a plain search."""
    names = [f"{'banana' if i % 3 else 'Bandana'} {i % 50} o'neill% 日本語{i}" for i in range(600)] + [None, "", "ab", " tab\t "]
    rows = spark.createDataFrame([(i, n, None, f"P{i}") for i, n in enumerate(names)], "employee_id long, employee_username string, employee_email string, employee_pan string")
    texts = ["ana", "banana", "BANDANA 7", '"ndana 1"', "o'neill% p59", "日本語12", "zzz", "ana zzz", "banana banana", "p10 ba"] * 3
    requests = spark.createDataFrame(
        [(i, "profiles", t, None, None, 0, -1) for i, t in enumerate(texts)],
        "request_id long, listing string, search_text string, order_column string, descending boolean, page long, page_size long",
    )
    listing_rows = {"profiles": rows}
    found = LR.request_matches(LR.prepare_search(requests, listing_rows), listing_rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    expected = []
    for i, text in enumerate(texts):
        terms = [t.strip('"') for t in (['"ndana 1"'] if '"' in text else text.lower().split())]
        for key, name in enumerate(names):
            hay = "  ".join([(name or "").strip(), "", f"P{key}"]).lower()
            expected += [(i, key)] if all(t in hay for t in terms) else []
    assert sorted((r["request_id"], r["row_key"]) for r in found.collect()) == expected


def test_pages_of_one_view_share_its_search(spark):
    """Shallow and deep pages in both directions, with few searches and with many."""
    names = [f"ada {i % 7}" if i % 2 else None for i in range(60)]
    table = [(i, n, f"{59 - i}", "") for i, n in enumerate(names)]
    listing_rows = {"profiles": spark.createDataFrame(table, "employee_id long, employee_username string, employee_email string, employee_pan string")}
    asked = [(text, column, desc, page, 4) for text in ("", "ADA  ada", "ada") for column in (None, "employee_email") for desc in (None, True) for page in range(4)]
    asked.append(("ada", None, False, 0, -1))
    requests = spark.createDataFrame(
        [(i, "profiles", *request) for i, request in enumerate(asked)],
        "request_id long, listing string, search_text string, order_column string, descending boolean, page long, page_size long",
    )
    expected = []
    for i, (text, column, desc, page, size) in enumerate(asked):
        found = [r for r in table if not text or r[1]]
        found.sort(key=(lambda r: int(r[2])) if column else (lambda r: r[1] or ""), reverse=bool(desc))
        first, last = (page * size, (page + 1) * size) if size > 0 else (0, len(found))
        expected += [(i, at + 1, r[0]) for at, r in enumerate(found) if first <= at < last]
    for ways in ({}, {"few": 0}, {"broadcast_requests": 20}):
        pages = LR.listing_request_pages(requests, listing_rows, top_k=10, **ways)
        assert sorted(map(tuple, pages.collect())) == expected
    views = LR._by_view(LR._with_defaults(requests), "_column", "_desc")
    assert views.select("_view").distinct().count() == 8
