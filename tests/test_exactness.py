"""Folder tables, long numbers, far pages, crowded keys and odd JSON."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from recordkit.functions.text import NUMBER_PATTERN, number_key
from recordkit.operators.asof import SeqBuckets, next_after
from recordkit.operators.components import connected_components
from recordkit.operators.mutations import assign_ids
from recordkit.operators.listing import JOB_LISTING, listing_counts, page_rows
from recordkit.plans.lookups import email_lookup_requests
from recordkit.plans.requests import save_requests_ingest
from recordkit.sources.json_records import decode_profiles_json


@pytest.fixture(scope="module")
def folder_tables(spark, small, tmp_path_factory) -> str:
    """The small tables, each written as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("profiles", "changes", "lookups", "request_bodies"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_numbers_sort_by_value(spark):
    groups = [["-10000000000000000000001"], ["-12.5"], ["-12", "-012.0"], ["-1.51"], ["-1.5"], ["-0.1"], ["0", "-0", "0.0", "-0.00"], ["0.05"],
              ["1", "1.0", "001"], ["1.5"], ["9"], ["10"], ["9007199254740992"], ["9007199254740993"]]
    cells = [(c, i) for i, group in enumerate(groups) for c in group]
    keys = spark.createDataFrame(cells, "c string, i int").select("i", number_key(F.col("c")).alias("k")).distinct().orderBy("k").collect()
    assert [r["i"] for r in keys] == list(range(len(groups)))
    assert [r[0] for r in spark.createDataFrame([("175",), ("175\n",)], "c string").select(F.col("c").rlike(NUMBER_PATTERN)).collect()] == [True, False]


def test_pages_beyond_any_row_are_empty(spark):
    rows = spark.createDataFrame([(1, "1", "a", "b", "c")], "id long, job_id string, job_description string, job_status string, contact_person_details string")
    figures = listing_counts(rows, "", JOB_LISTING.cells, page=2**62, size=20).first()
    assert (figures["total_rows"], figures["first_row"], figures["last_row"], figures["page_count"]) == (1, 0, 0, 1)
    assert page_rows(rows, [F.col("id")], 2**62, 20).count() == 0


def test_text_after_a_json_body_is_refused(spark):
    # Bodies made up for the test.
    bodies = {'{"employee_username":"a"}': False, ' {"employee_username":"a"} ': False, '{"employee_username":"a"} xyz': True, '{"employee_username":"a"}{}': True,
              '{"employee_username":"a"},{}': True, '{"employee_username":"a"}]': True, "": True, None: False}
    got = decode_profiles_json(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r["body"]: r["malformed"] for r in got} == bodies


def test_json_numbers_keep_their_text_and_repeated_keys_their_last_value(spark):
    # Bodies made up for the test.
    long_number = "1234567890" * 5
    bodies = {'{"employee_exp":2.50}': "2.50", '{"employee_exp": 1e3 }': "1e3", f'{{"employee_exp":-{long_number}}}': "-" + long_number,
              '{"employee_exp":"a","employee_exp":"b","x":1,"x":2}': "b", '{"employee_exp":"say \\"5, 6\\""}': 'say "5, 6"',
              '{"employee_exp":01}': None, '{"employee_exp":"a",5:1}': None, "{'employee_exp':\"a\"}": None, '{"employee_exp":NaN}': None,
              '{"employee_exp":"a","employee_id":"5"}': None, '{"employee_exp":"a","employee_id":5.0}': None}
    got = decode_profiles_json(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r["body"]: r["employee_exp"] for r in got} == bodies
    assert all(r["malformed"] == (r["employee_exp"] is None) for r in got)


def test_shallow_and_deep_pages_agree(spark):
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("x")).repartition(5)
    order = [F.col("x").desc(), F.col("id").asc()]
    pages = [sorted(map(tuple, page_rows(rows, order, 3, 9, top_k=k).collect())) for k in (0, 1000)]
    assert pages[0] == pages[1] and len(pages[0]) == 9


def test_one_crowded_key_in_one_bucket_is_quick(spark):
    n = 100_000
    events = spark.range(n).select(F.lit(1).alias("k"), F.col("id").alias("s"))
    began = time.time()
    got = next_after(events, events.withColumnRenamed("s", "e"), ["k"], "s", "e", "n", SeqBuckets(0))
    assert got.filter((F.col("n") == F.col("s") + 1) | ((F.col("s") == n - 1) & F.col("n").isNull())).count() == n
    assert time.time() - began < 30


@pytest.mark.parametrize("early", [1, 2000, 60_000])
def test_clustered_seqs_are_cut_at_equal_row_counts(spark, early):
    """Some seqs are small and the others start far away; keys still count in seq order."""
    rows = 100_000
    seqs = spark.range(rows).select((F.col("id") + F.when(F.col("id") < early, 0).otherwise(10**12)).alias("seq"))
    sizes = [r["count"] for r in seqs.groupBy(SeqBuckets.of(seqs, "seq").bucket("seq").alias("b")).count().collect()]
    assert max(sizes) < 3 * rows**0.5 and len(sizes) > rows**0.5 / 2
    keyed = assign_ids(seqs, 50)
    assert keyed.filter(F.col("employee_id") == F.when(F.col("seq") < early, F.col("seq")).otherwise(F.col("seq") - 10**12) + 51).count() == rows


def test_buckets_follow_the_order_of_seqs(spark):
    cuts = tuple(range(10, 2000, 7))
    seqs = spark.createDataFrame([(i,) for i in [None, -5, 2, 3, *range(4, 2100, 3)]], "s long")
    for s, b in seqs.select("s", SeqBuckets(3, cuts).bucket("s").alias("b")).collect():
        assert b == (-2 if s is None else -1 if s < 3 else sum(c <= s for c in cuts))


def test_long_chains_and_large_stars_become_components(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5001 + i) for i in range(500)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (3, 2)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1001)}, **{i: 5000 for i in range(5000, 5501)}}
    assert connected_components(links.limit(0), "a", "b").count() == 0
