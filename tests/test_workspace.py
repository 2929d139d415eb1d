"""Written tables go to new folders under the session's checkpoint folder."""

from __future__ import annotations

import os

from recordkit.workspace import materialize, new_location, work_root


def test_outputs_live_under_the_configured_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root
    a, b = new_location(spark, "t"), new_location(spark, "t")
    assert a != b and a.startswith(root) and not os.path.exists(a)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    plan = kept._jdf.queryExecution().analyzed().toString()
    assert "Range" not in plan
