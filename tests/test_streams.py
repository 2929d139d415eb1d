"""Streaming jobs: batch boundaries and restarts change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from recordkit.plans import requests
from recordkit.plans.streams import email_lookup_stream
from recordkit.operators.lookup import lookup_many
from recordkit.operators.replay import default_high_water
from recordkit.schemas import REQUEST_BODY_SCHEMA
from recordkit.sources.tables import load
from recordkit.streaming.changes import  streamed_table
from recordkit.streaming.saves import REFUSED_SCHEMA, stream_save_requests
from recordkit.streaming.sources import read_stream
from recordkit.streaming.versions import VersionedTable


def _split_files(df, order_col, pieces, folder):
    """Write a table as several files in order, as a stream of arrivals."""
    os.makedirs(folder)
    total = df.count()
    ordered = df.orderBy(order_col).collect()
    step = -(-total // pieces)
    for i in range(pieces):
        part = ordered[i * step:(i + 1) * step]
        if part:
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _link(src_dir, dst_dir):
    """Make the files of src_dir appear in dst_dir (as new arrivals)."""
    for d in sorted(os.listdir(src_dir)):
        for f in os.listdir(os.path.join(src_dir, d)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(src_dir, d, f), os.path.join(dst_dir, f"{d}-{f}"))


def test_lookup_stream_equals_batch(spark, small):
    got = email_lookup_stream(spark, small)
    expected = lookup_many(load(spark, small, "profiles"), load(spark, small, "lookups"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_save_stream_with_restart_equals_batch_ingest(spark, small):
    work = tempfile.mkdtemp(prefix="saves-")
    bodies = load(spark, small, "request_bodies")
    arrived = sorted(r["received_at"] for r in bodies.select("received_at").collect())
    cut = F.col("received_at") <= F.lit(arrived[len(arrived) // 2])
    first, second, source = (os.path.join(work, name) for name in ("in1", "in2", "source"))
    _split_files(bodies.filter(cut), F.struct("received_at", "body_id"), 2, first)
    _split_files(bodies.filter(~cut), F.struct("received_at", "body_id"), 2, second)
    os.makedirs(source)
    profiles = load(spark, small, "profiles")
    out = os.path.join(work, "out")
    for arrivals in (first, second):
        _link(arrivals, source)
        stream = read_stream(spark, source, REQUEST_BODY_SCHEMA, file_pattern="*.parquet", max_files_per_trigger=1)
        stream_save_requests(stream, profiles, default_high_water(profiles), out, os.path.join(work, "ckpt")).awaitTermination()
    expected = requests.run_save_ingest(spark, small)
    refused = VersionedTable(spark, out).outcomes(REFUSED_SCHEMA)
    for got, want in ((streamed_table(spark, out), spark.read.parquet(expected.table_path)), (refused, spark.read.parquet(expected.quarantine_path))):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert refused.count() > 0


def test_retried_batch_commits_once(spark):
    work = tempfile.mkdtemp(prefix="versions-")
    versions = VersionedTable(spark, work)
    table = spark.createDataFrame([(1, "a")], "employee_id bigint, employee_username string")
    outcomes = spark.createDataFrame([(10, "applied")], "seq bigint, status string")
    versions.commit(0, table, outcomes, 5)
    # The same batch committed again, as after a failure between commit and checkpoint.
    versions.commit(0, table, outcomes, 5)
    versions.commit(1, table, spark.createDataFrame([(11, "applied")], "seq bigint, status string"), 6)
    assert versions.latest_before()["batch_id"] == 1 and versions.latest_before(1)["high_water"] == 5
    got = sorted(r["seq"] for r in versions.outcomes("seq bigint, status string").collect())
    assert got == [10, 11]


def test_a_batch_writes_only_the_ranges_that_it_changes(spark):
    work = tempfile.mkdtemp(prefix="ranges-")
    versions = VersionedTable(spark, work, range_keys=10)
    schema = "employee_id bigint, employee_username string"

    def table(names):
        return spark.createDataFrame(sorted(names.items()), schema)

    def keys(*changed):
        return spark.createDataFrame([(k,) for k in changed], "employee_id bigint")

    names = {k: f"n{k}" for k in range(1, 50)}
    versions.commit(0, table(names), None, 49, keys())
    first = versions._ranges(versions.latest_before())
    del names[41], names[42]
    names |= {7: "new", 50: "added"}
    for k in range(20, 30):
        del names[k]
    versions.commit(1, table(names), None, 50, keys(7, 41, 42, 50, *range(20, 30)))
    second = versions._ranges(versions.latest_before())
    assert sorted(first) == [0, 1, 2, 3, 4] and sorted(second) == [0, 1, 3, 4, 5]
    assert [r for r in second if second[r] == first.get(r)] == [1, 3]
    assert dict(map(tuple, versions.table(schema).collect())) == names
    versions.commit(2, table(names), None, 50, keys())
    assert versions._ranges(versions.latest_before()) == second
    versions.commit(3, table({}), None, 50, keys(*names))
    assert versions.table(schema).count() == 0


def test_a_wide_range_is_written_by_many_tasks(spark):
    versions = VersionedTable(spark, tempfile.mkdtemp(prefix="wide-"))
    # Small parts stay apart, as they would in a large table.
    apart = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(apart)
    spark.conf.set(apart, "false")
    try:
        versions.commit(0, spark.range(5000).withColumnRenamed("id", "employee_id"), None, 5000)
    finally:
        spark.conf.set(apart, before)
    written = versions.table("employee_id bigint").groupBy(F.input_file_name()).count().collect()
    assert len(written) > 3 and sum(r["count"] for r in written) == 5000


def test_lookup_stream_restart_answers_each_request_once(spark, small):
    from recordkit.schemas import LOOKUP_SCHEMA
    from recordkit.streaming.lookups import stream_lookups

    work = tempfile.mkdtemp(prefix="lookups-")
    lookups = load(spark, small, "lookups")
    staged = os.path.join(work, "staged")
    _split_files(lookups, "request_id", 4, staged)
    source = os.path.join(work, "source")
    os.makedirs(source)
    profiles = load(spark, small, "profiles")
    out, ckpt = os.path.join(work, "answers"), os.path.join(work, "ckpt")
    parts = sorted(os.listdir(staged))
    for group in (parts[:2], parts[2:]):
        for d in group:
            for f in os.listdir(os.path.join(staged, d)):
                if f.endswith(".parquet"):
                    os.symlink(os.path.join(staged, d, f), os.path.join(source, f"{d}-{f}"))
        stream = read_stream(spark, source, LOOKUP_SCHEMA, file_pattern="*.parquet", max_files_per_trigger=1)
        stream_lookups(stream, profiles, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    expected = lookup_many(profiles, lookups)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_crowded_address_is_answered_by_many_tasks(spark, tmp_path):
    from recordkit.streaming.lookups import stream_lookups

    desk = F.when(F.col("id") % 3 == 0, F.lit("Desk@example.com")).otherwise(F.concat("id", F.lit("@example.com")))
    profiles = spark.range(6000).select(F.col("id").alias("employee_id"), desk.alias("employee_email"))
    asked = spark.createDataFrame([(1, "desk@EXAMPLE.com"), (2, "1@example.com"), (3, None), (4, "nobody")], "request_id long, key_email string")
    asked.write.parquet(str(tmp_path / "in"))
    stream = read_stream(spark, str(tmp_path / "in"), "request_id long, key_email string")
    # Joined by a shuffle whose small parts stay apart, as they would in a large table.
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        stream_lookups(stream, profiles, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.count() == 2001 and got.filter("request_id = 2").first()["employee_id"] == 1
    sizes = got.filter("request_id = 1").groupBy(F.input_file_name()).count().collect()
    assert len(sizes) > 3 and max(r["count"] for r in sizes) < 1000


def test_many_requests_for_one_address_are_answered_by_many_tasks(spark, tmp_path):
    from recordkit.streaming.lookups import stream_lookups

    # The desk has a small share of the profiles, but each of its many requests finds all of them.
    desk = F.when(F.col("id") % 20 == 0, F.lit("desk@example.com")).otherwise(F.concat("id", F.lit("@example.com")))
    profiles = spark.range(20_000).select(F.col("id").alias("employee_id"), desk.alias("employee_email"))
    spark.range(300).select(F.col("id").alias("request_id"), F.lit("Desk@example.com").alias("key_email")).write.parquet(str(tmp_path / "in"))
    stream = read_stream(spark, str(tmp_path / "in"), "request_id long, key_email string")
    stream_lookups(stream, profiles, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.count() == got.distinct().count() == 300_000
    sizes = got.groupBy(F.input_file_name()).count().collect()
    assert len(sizes) > 3 and max(r["count"] for r in sizes) < 150_000
