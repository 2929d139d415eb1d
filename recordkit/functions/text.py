"""Display cells, listing search and sort keys as Spark column expressions.

Everything here is a built-in expression, so it runs inside whole-stage code
generation and is pushed through the plan like any other column.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell sorts as a number when its whole text matches this pattern.
NUMBER_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"

# Search terms: a double-quoted phrase, or a run of characters other than space.
TERM_PATTERN = r'"[^"]+"|[^ ]+'

# Separator the listing puts between the cells of a row before searching it.
CELL_SEPARATOR = "  "


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def display_cell(c) -> Column:
    """A listing cell: the stored text, with NULL shown as the empty string."""
    return F.coalesce(as_column(c), F.lit(""))


def trim_white_space(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def search_haystack(cells) -> Column:
    """Lower-cased trimmed cells joined by two spaces: the text a search reads."""
    parts = [trim_white_space(display_cell(c)) for c in cells]
    return F.lower(F.concat_ws(CELL_SEPARATOR, *parts))


def search_terms(text) -> Column:
    """Split search text into lower-cased terms; a quoted phrase is one term.

    NULL or blank text gives no terms, which keeps every row.
    """
    t = F.lower(F.coalesce(as_column(text) if not isinstance(text, str) else F.lit(text), F.lit("")))
    raw = F.regexp_extract_all(t, F.lit(TERM_PATTERN), 0)
    return F.transform(
        raw,
        lambda w: F.when(
            w.rlike(r'(?s)^".*"$') & (F.length(w) >= 2), w.substr(F.lit(2), F.length(w) - F.lit(2))
        ).otherwise(w),
    )


def parse_search_terms(text: str | None) -> list[str]:
    """The terms of a literal search text, as ``search_terms`` finds them."""
    words = re.findall(TERM_PATTERN, (text or "").lower())
    return [w[1:-1] if len(w) >= 2 and w.startswith('"') and w.endswith('"') else w for w in words]


def matches_terms(haystack: Column, terms: Column) -> Column:
    """True when every term of an array column occurs in the haystack."""
    return F.forall(terms, lambda term: F.instr(haystack, term) > 0)


def matches_literal_terms(haystack: Column, terms: list[str]) -> Column:
    """Every literal term occurs in the haystack: plain, code-generated ``instr`` tests."""
    tests = [F.instr(haystack, F.lit(t)) > 0 for t in terms if t != ""]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def term_slots(terms: Column, slots: int) -> list[Column]:
    """Spread a term array over ``slots`` columns, NULL where a request has fewer."""
    return [F.try_element_at(terms, F.lit(i + 1)) for i in range(slots)]


def matches_term_slots(haystack: Column, slots: list[Column]) -> Column:
    """Every non-NULL slot occurs in the haystack (no lambda, so it compiles to code)."""
    tests = [slot.isNull() | (F.instr(haystack, slot) > 0) for slot in slots]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def text_pieces(text: Column, size: int) -> Column:
    """Every run of ``size`` characters of a text, as an array; none for a shorter text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    none = F.array().cast("array<string>")
    return F.when(F.length(text) >= size, F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))).otherwise(none)


def is_number_cell(cell: Column) -> Column:
    return cell.rlike(NUMBER_PATTERN)


def number_key(cell: Column) -> Column:
    """Sort value of a number of any length, NULL (lowest) when the cell is not a number.

    A text that sorts as the numbers do: the sign, how many digits stand before
    the point, and the digits without needless zeros.  Below zero, where more
    means less, lengths and digits are turned round.  Equal numbers give equal
    texts, however they are written.
    """
    whole = F.regexp_replace(F.regexp_extract(cell, "^-?0*([0-9]*)", 1), "^$", "0")
    part = F.regexp_extract(cell, "[.]([0-9]*?)0*$", 1)
    digits = F.concat(whole, F.lit("."), part)
    above = F.concat(F.lit("1"), F.lpad(F.length(whole).cast("string"), 10, "0"), digits)
    length = F.lpad((F.lit(9_999_999_999) - F.length(whole)).cast("string"), 10, "0")
    below = F.concat(F.lit("0"), length, F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.when(is_number_cell(cell), F.when(cell.startswith("-") & (digits != "0."), below).otherwise(above))


def text_key(cell: Column) -> Column:
    """Text sort value: the lower-cased cell, compared code point by code point."""
    return F.lower(cell)


def sort_key(cell: Column, sort_type: str) -> Column:
    if sort_type == "number":
        return number_key(cell)
    if sort_type == "text":
        return text_key(cell)
    raise ValueError(f"sort type must be number or text, got {sort_type!r}")


def ordered(key: Column, descending: bool) -> Column:
    """Blank and non-numeric cells sort lowest in either direction."""
    return key.desc_nulls_last() if descending else key.asc_nulls_first()


def too_long(c, limit: int) -> Column:
    """True when a non-NULL value is longer than the limit in characters."""
    return F.coalesce(F.length(as_column(c)) > F.lit(limit), F.lit(False))


def email_key(c) -> Column:
    """Case-insensitive e-mail match key; spaces and accents still count."""
    return F.lower(as_column(c))
