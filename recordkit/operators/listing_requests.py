"""Answer a whole table of listing page requests in one set of Spark jobs.

A request names a listing, search text, one sort column and direction, a
page and a page size.  Rather than one query per request:

* Requests that differ only in their page look at one view: the same search in
  the same order.  Each view is searched and numbered once.
* A search keeps rows that hold every term somewhere.  A few searches are tested
  on every row.  For many, rows and terms are cut into pieces of three
  characters, and each search is joined with the rows that hold the rarest piece
  of its terms; only those are tested.  Searches without a term of that length
  keep most rows, and are tested on all.
* Rows carry the sort value of each column that a request sorts by, so a task
  keeps only its own first rows of a view before anything is shuffled.
* Positions inside deep views come from a distributed numbering grouped by view,
  so a request showing "all rows" does not sort in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.functions.text import (
    display_cell,
    matches_term_slots,
    search_haystack,
    search_terms,
    sort_key,
    term_slots,
    text_pieces,
)
from recordkit.operators.bloom import BloomFilter
from recordkit.operators.listing import LISTINGS, infer_sort_types, page_figures
from recordkit.operators.ranking import number_rows
from recordkit.operators.skew import balanced_join
from recordkit.workspace import materialize

#: Characters in a search piece.
PIECE = 3
#: About how many rows are read to tell rare pieces from common ones.
COUNTED_ROWS = 50_000
#: Up to so many searches, testing each on every row costs less than cutting the rows into pieces.
FEW_SEARCHES = 500


def piece_key(listing: str, part: Column) -> Column:
    """A number for a piece in a listing; should two pieces share it, the exact test tells them apart."""
    return F.xxhash64(listing, part)


def _with_defaults(requests: DataFrame) -> DataFrame:
    """Resolve the sort column (NULL or unknown means the listing's first cell) and its place, from 0."""
    column, place = F.lit(None).cast("string"), F.lit(None).cast("int")
    for listing in LISTINGS.values():
        known = F.col("order_column").isin(*listing.cells)
        chosen = F.when(known, F.col("order_column")).otherwise(F.lit(listing.default_column))
        column = F.when(F.col("listing") == listing.name, chosen).otherwise(column)
        at = F.array_position(F.array(*map(F.lit, listing.cells)), chosen).cast("int") - 1
        place = F.when(F.col("listing") == listing.name, at).otherwise(place)
    return requests.withColumns({"_column": column, "_place": place, "_desc": F.coalesce(F.col("descending"), F.lit(False))})


def _chunks(requests: DataFrame, most: int) -> list[DataFrame]:
    """Split a request table into pieces small enough to broadcast."""
    n = requests.count()
    if n <= most:
        return [requests] if n else []
    pieces = -(-n * 5 // (4 * most))
    tagged = requests.withColumn("_chunk", F.pmod(F.xxhash64("request_id"), F.lit(pieces)))
    return [tagged.filter(F.col("_chunk") == i).drop("_chunk") for i in range(pieces)]


def _by_view(requests: DataFrame, *order: str) -> DataFrame:
    """Requests with ``_view``: the least request_id with the same listing, terms and ``order`` columns."""
    terms = F.array_sort(F.array_distinct(search_terms(F.col("search_text"))))
    return materialize(requests.withColumn("_view", F.min("request_id").over(Window.partitionBy("listing", terms, *order))))


def _haystacks(rows_by_listing: dict[str, DataFrame], sort_types: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """(listing, row_key, _hay): the text that a search reads, for every row of every listing.

    With ``sort_types`` of (listing, column) pairs, ``_values`` has the sort
    values of those columns, each at its column's place in the listing.
    """
    parts = []
    for name, rows in rows_by_listing.items():
        listing = LISTINGS[name]
        columns = [F.lit(name).alias("listing"), F.col(listing.key).alias("row_key"), search_haystack(list(listing.cells)).alias("_hay")]
        if sort_types is not None:
            kinds = [(c, sort_types.get((name, c))) for c in listing.cells]
            values = [sort_key(display_cell(c), kind) if kind else F.lit(None).cast("string") for c, kind in kinds]
            columns.append(F.array(*values).alias("_values"))
        parts.append(rows.select(*columns))
    return reduce(DataFrame.unionByName, parts)


def _row_pieces(rows: DataFrame, wanted: BloomFilter) -> DataFrame:
    """The rows once for each of their pieces that ``wanted`` may hold."""
    long_enough = rows.filter(F.length("_hay") >= PIECE)
    cut = long_enough.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_hay") - PIECE + 1)))
    part = F.substring("_hay", F.col("_at"), F.lit(PIECE))
    found = cut.withColumn("_piece", piece_key("listing", part)).filter(wanted.may_hold(F.col("_piece")))
    # A piece that a row holds more than once counts where it stands first.
    return found.filter(F.instr("_hay", part) == F.col("_at")).drop("_at")


@dataclass
class PreparedSearch:
    """Requests with their search terms, and how each finds the rows to test."""

    by_row: DataFrame
    """Requests that are tested on every row: all of a few, else those without a term as long as a piece."""
    slots: list[str]
    """Columns with one term each."""
    by_piece: DataFrame | None = None
    """Requests with ``_piece``, the piece of their terms that the fewest rows hold."""
    wanted: BloomFilter | None = None
    """The pieces in ``by_piece``."""
    crowded: tuple[list[int], list[int]] = ([], [])
    """Hashes of pieces with so many rows, or so many requests, that one task should not take them all."""


def prepare_search(requests: DataFrame, rows_by_listing: dict[str, DataFrame], few: int = 0) -> PreparedSearch:
    """Read the requests' terms and, for more than ``few`` requests, pick a piece for each.

    A row that a request keeps holds every piece of every term, so looking up
    any one of them misses no row; the rarest brings the fewest rows to test.
    """
    requests = _with_defaults(requests).withColumn("_terms", search_terms(F.col("search_text")))
    # Terms go into fixed slot columns so the test of a row needs no lambda.
    count, slots = requests.agg(F.count(F.lit(1)), F.max(F.size("_terms"))).first()
    names = [f"_t{i}" for i in range(slots or 0)]
    requests = requests.select("*", *[c.alias(n) for c, n in zip(term_slots(F.col("_terms"), len(names)), names)])
    if count <= few:
        return PreparedSearch(requests.drop("_terms"), names)

    of_terms = F.array_distinct(F.flatten(F.transform("_terms", lambda term: text_pieces(term, PIECE))))
    asked = materialize(
        requests.select("request_id", "listing", F.explode(of_terms).alias("_part")).select("request_id", piece_key("listing", F.col("_part")).alias("_piece"))
    )
    # How many rows hold a piece only decides which rows are tested, so a sample of the rows will do.
    rows = _haystacks(rows_by_listing)
    share = min(1.0, COUNTED_ROWS / max(1, rows.count()))
    held = _row_pieces(rows.sample(share, seed=1), BloomFilter.of(asked, "_piece", asked.count()))
    held = held.groupBy("_piece").agg(F.count(F.lit(1)).alias("_rows"))
    rarest = F.min(F.struct(F.coalesce("_rows", F.lit(0)).alias("_rows"), "_piece")).alias("_rarest")
    chosen = asked.join(held, "_piece", "left").groupBy("request_id").agg(rarest).select("request_id", "_rarest.*")
    by_piece = materialize(requests.drop("_terms").join(chosen, "request_id"))
    has_piece = F.exists("_terms", lambda term: F.length(term) >= PIECE)

    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    loads = by_piece.groupBy("_piece").agg(F.max("_rows").alias("_rows"), F.count(F.lit(1)).alias("_requests"))
    totals = loads.agg(F.sum("_rows"), F.sum("_requests")).first()
    # A piece is crowded with a partition's share of all rows or requests, so there are few.
    limits = [max(2, -(-(total or 0) // parts)) for total in totals]
    heavy = loads.filter((F.col("_rows") >= limits[0]) | (F.col("_requests") >= limits[1]))
    heavy = heavy.select(F.xxhash64("_piece"), F.col("_rows") >= F.col("_requests")).collect()
    crowded = [h for h, by_rows in heavy if by_rows], [h for h, by_rows in heavy if not by_rows]
    return PreparedSearch(requests.filter(~has_piece).drop("_terms"), names, by_piece, BloomFilter.of(by_piece, "_piece", count), crowded)


def request_matches(
    search: PreparedSearch,
    rows_by_listing: dict[str, DataFrame],
    which: Column | None = None,
    broadcast_requests: int = 50_000,
    sort_types: dict[tuple[str, str], str] | None = None,
) -> DataFrame:
    """(request_id, row_key) for every listing row each request's search keeps.

    ``which`` picks requests.  Requests with a piece meet only rows that hold
    it.  The others are tested on every row; at most about
    ``broadcast_requests`` of them are sent to every task at once.  With
    ``sort_types``, ``_value`` is what the request sorts the row by.
    """
    which = F.lit(True) if which is None else which
    rows = _haystacks(rows_by_listing, sort_types)
    kept = (F.col("listing") == F.col("_listing")) & matches_term_slots(F.col("_hay"), [F.col(c) for c in search.slots])
    names = ["request_id", "row_key"]
    if sort_types is not None:
        names += ["_desc", F.get("_values", F.col("_place")).alias("_value")]
    parts = []
    if search.by_piece is not None:
        requests = search.by_piece.filter(which).drop("_rows").withColumnsRenamed({"_piece": "_asked", "listing": "_listing"})
        met = balanced_join(
            _row_pieces(rows, search.wanted), requests, F.col("_piece"), F.col("_asked"),
            left_spread=F.col("row_key"), right_spread=F.col("request_id"), split=search.crowded,
        )
        parts.append(met.filter(kept).select(*names))
    for chunk in _chunks(search.by_row.filter(which), broadcast_requests):
        parts.append(rows.join(F.broadcast(chunk.withColumnRenamed("listing", "_listing")), kept).select(*names))
    return reduce(DataFrame.unionByName, parts) if parts else rows.join(search.by_row.drop("listing").limit(0)).select(*names)


def listing_request_pages(
    requests: DataFrame, rows_by_listing: dict[str, DataFrame], top_k: int = 1_000, few: int = FEW_SEARCHES, broadcast_requests: int = 50_000
) -> DataFrame:
    """request_id, position, row_key for the rows on each request's page, in order.

    Pages that end within the first ``top_k`` rows are answered with a top-k per
    view, which Spark applies before the shuffle; deeper pages and "all rows"
    use the distributed numbering.
    """
    valid = requests.filter(
        F.col("listing").isin(*rows_by_listing.keys())
        & (F.col("page") >= 0)
        & ((F.col("page_size") >= 1) | ((F.col("page_size") == -1) & (F.col("page") == 0)))
    )
    # NULL where the page lies beyond any number of rows.
    depth = F.when(F.col("page_size") >= 1, F.try_multiply(F.try_add("page", F.lit(1)), "page_size"))
    is_deep = F.coalesce(depth > top_k, F.lit(True))
    asked = _by_view(_with_defaults(valid).withColumn("_deep", is_deep), "_column", "_desc", "_deep")
    # Small summaries of the request table: sort columns in use, and the deepest page of either kind.
    in_use = asked.groupBy("listing", "_column").agg(F.max(F.when(~F.col("_deep"), depth)), F.max("_deep")).collect()
    if not in_use:
        return requests.select("request_id", F.lit(None).cast("long").alias("position"), F.lit(None).cast("long").alias("row_key")).limit(0)
    limit = max(r[2] or 0 for r in in_use)
    sort_types = {}
    for name in {r[0] for r in in_use}:
        columns = [r[1] for r in in_use if r[0] == name]
        sort_types |= {(name, r["column_name"]): r["sort_type"] for r in infer_sort_types(rows_by_listing[name], columns).collect()}
    search = prepare_search(asked.filter(F.col("request_id") == F.col("_view")), rows_by_listing, few)
    # Blank and non-numeric cells sort lowest; within a view, one of the first two is always NULL.
    order = [
        F.when(~F.col("_desc"), F.col("_value")).asc_nulls_first(),
        F.when(F.col("_desc"), F.col("_value")).desc_nulls_last(),
        F.col("row_key").asc_nulls_last(),
    ]
    cols = ["request_id", "row_key", "position"]
    parts = []
    if limit:
        # row_number() <= a literal becomes a per-view limit applied before the shuffle.
        position = F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
        top = request_matches(search, rows_by_listing, ~F.col("_deep"), sort_types=sort_types).withColumn("position", position)
        parts.append(top.filter(F.col("position") <= F.lit(limit)).select(*cols))
    if any(r[3] for r in in_use):
        rest = request_matches(search, rows_by_listing, F.col("_deep"), sort_types=sort_types)
        parts.append(number_rows(rest, order, group="request_id").select(*cols))
    numbered = reduce(DataFrame.unionByName, parts).withColumnRenamed("request_id", "_view")
    chunks = _chunks(asked.select("request_id", "_view", "page", "page_size"), broadcast_requests)
    if len(chunks) > 1:
        numbered = materialize(numbered)
    before = F.try_multiply("page", "page_size")
    on_page = (F.col("page_size") == -1) | ((F.col("position") > before) & (F.col("position") - before <= F.col("page_size")))
    shown = reduce(DataFrame.unionByName, [numbered.join(F.broadcast(chunk), "_view").filter(on_page) for chunk in chunks])
    return shown.select("request_id", F.col("position").cast("long"), F.col("row_key").cast("long"))


def listing_request_counts(requests: DataFrame, rows_by_listing: dict[str, DataFrame], few: int = FEW_SEARCHES) -> DataFrame:
    """Footer figures for every request: total, filtered, first and last row, page count."""
    asked = _by_view(requests)
    views = asked.filter(F.col("listing").isin(*rows_by_listing.keys()) & (F.col("request_id") == F.col("_view")))
    matches = request_matches(prepare_search(views, rows_by_listing, few), rows_by_listing)
    filtered = matches.groupBy(F.col("request_id").alias("_view")).agg(F.count(F.lit(1)).alias("_filtered"))
    totals = reduce(
        DataFrame.unionByName,
        [rows.agg(F.count(F.lit(1)).alias("_total")).withColumn("listing", F.lit(name)) for name, rows in rows_by_listing.items()],
    )
    joined = asked.join(totals, "listing", "left").join(filtered, "_view", "left")
    return joined.select(
        "request_id",
        *page_figures(
            F.coalesce(F.col("_total"), F.lit(0)),
            F.coalesce(F.col("_filtered"), F.lit(0)),
            F.col("page"),
            F.col("page_size"),
        ),
    )
