"""JSON request bodies in, JSON records out.

Decoding parses each body once with ``from_json`` and reads only the fixed
profile keys, all inside the JVM.  Keys match exactly (case-sensitive); unknown
keys are ignored; of a repeated key the last value counts; a missing key or
JSON null gives NULL; booleans become their text, and numbers keep the text
they were written in (``2.50``, ``1e3``).  A body is malformed when it is
not valid JSON, not an object, holds an object or array under a known key, or
has an ``employee_id`` that is not an integer; all its fields are then NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.schemas import JOB_COLUMNS, JOB_WIRE_KEYS, PROFILE_COLUMNS, PROFILE_KEY, PROFILE_TEXT_COLUMNS

#: The next number outside strings that isn't followed by a colon, after all that stands before it.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"((?>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+))(?!\s*:)"
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELDS = ", ".join(f"{c} variant" for c in PROFILE_COLUMNS)


def decode_profiles_json(df: DataFrame, column: str = "body") -> DataFrame:
    """Add employee_id, the 16 profile columns and ``malformed`` decoded from a JSON column."""
    # The body's hash marks numbers, which are parsed as strings to keep their text.  It also stands in a second
    # element after the body: text behind the body's end would break the array or add to it.
    mark = F.concat(F.xxhash64(column).cast("string"), F.lit(":"))
    numbers_quoted = F.regexp_replace(F.col(column), F.lit(_NUMBER), F.concat(F.lit('$1"'), mark, F.lit('$2"')))
    both = F.from_json(
        F.concat(F.lit("["), numbers_quoted, F.lit('\n,{"_mark":"'), mark, F.lit('"}]')), f"array<struct<_mark string, {_FIELDS}>>", _STRICT
    )
    parsed = df.withColumn("_mark", mark).withColumn("_both", both)
    record = F.get("_both", F.lit(0))
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))["_mark"] == F.col("_mark")) & record.isNotNull()
    nested = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.schema_of_variant(record[c]).rlike("^(OBJECT|ARRAY)"), F.lit(False)) for c in PROFILE_COLUMNS],
    )

    def written(name: str) -> Column:
        text = F.variant_get(record[name], "$", "string")
        return F.when(text.startswith(F.col("_mark")), F.substr(text, F.length("_mark") + 1)).otherwise(text)

    key = F.variant_get(record[PROFILE_KEY], "$", "string")
    is_integer = key.startswith(F.col("_mark")) & written(PROFILE_KEY).rlike("^-?[0-9]+$") & written(PROFILE_KEY).try_cast("bigint").isNotNull()
    malformed = F.col(column).isNotNull() & (~F.coalesce(whole, F.lit(False)) | nested | (key.isNotNull() & ~is_integer))
    ok = ~F.col("malformed")
    fields = [F.when(ok, written(PROFILE_KEY).try_cast("bigint")).alias(PROFILE_KEY)] + [
        F.when(ok, written(c)).alias(c) for c in PROFILE_TEXT_COLUMNS
    ]
    return parsed.withColumn("malformed", malformed).select(*df.columns, *fields, "malformed")


def encode_json(df: DataFrame, wire_keys: dict[str, str] | None = None) -> Column:
    """A JSON object per row under the wire keys, with NULLs written as null."""
    names = wire_keys or {c: c for c in df.columns}
    return F.to_json(F.struct(*[F.col(c).alias(k) for c, k in names.items()]), {"ignoreNullFields": "false"})


def profile_json(profiles: DataFrame) -> DataFrame:
    """employee_id and the JSON record of every profile (17 keys in table order)."""
    return profiles.select(PROFILE_KEY, encode_json(profiles.select(*PROFILE_COLUMNS)).alias("json"))


def job_json(jobs: DataFrame) -> DataFrame:
    """id and the JSON record of every job under the keys the job listing reads."""
    return jobs.select("id", encode_json(jobs.select(*JOB_COLUMNS), JOB_WIRE_KEYS).alias("json"))


def write_json_lines(records: DataFrame, path: str, column: str = "json") -> str:
    """Write one JSON object per line to a new folder."""
    records.select(column).write.mode("errorifexists").text(path)
    return path
