"""Vector search and near-duplicate vectors against brute force, with NULL, zero, infinite and repeated vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordkit.llm import vector_neighbours, vector_search

SCHEMA = "vec_id long, embedding array<double>, point string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    chance = np.random.default_rng(2)
    base = chance.standard_normal((300, 16))
    near = base[:60] + 0.05 * chance.standard_normal((60, 16))
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate([*base, *near])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return rows + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(2000 + i, rows[5][1], "x") for i in range(40)]


@pytest.mark.parametrize("scale", [256, 10**8])
def test_search_equals_brute_force(spark, vectors, scale):
    frame = spark.createDataFrame(vectors, SCHEMA).select("vec_id", vector_search.in_steps(F.col("embedding"), scale).alias("values"))
    usable = {i: [int(np.floor(x * float(scale))) for x in v] for i, v, _ in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, max(-(2**63), min(2**63 - 1, -s))) for rank, (s, i) in enumerate(scores, 1)}
    got = vector_search.search(frame, F.col("vec_id") % 50 == 0, block_rows=70, query_rows=3)
    assert {tuple(r) for r in got.collect()} == want
    assert vector_search.search(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_near_vectors_find_the_links(spark, vectors):
    got = {r["vec_id"]: r for r in vector_neighbours.near_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: sum(float(v @ w) >= 0.95 for j, w in usable.items() if j != i) for i, v in usable.items()}
    assert len(got) == len(vectors) and {i: got[i]["n_links"] for i in links} == links and sum(links.values()) > 0
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(6))
    assert {got[2000 + i]["component_id"] for i in range(40)} == {5}
    assert vector_neighbours.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_vectors_miss_no_link_in_a_crowd(spark):
    chance = np.random.default_rng(3)
    # A crowd at a mutual cosine about the limit, one at about 0.85 with a few close pairs, and vectors far from both.
    limit = chance.standard_normal(32) + 0.225 * chance.standard_normal((2400, 32))
    below = chance.standard_normal(32) + 0.42 * chance.standard_normal((1200, 32))
    values = np.concatenate([limit, below, below[:100] + 0.2 * chance.standard_normal((100, 32)), chance.standard_normal((300, 32))])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(near))
    while (group != (least := np.where(near, group, len(near)).min(axis=1))).any():
        group = least
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = vector_neighbours.near_vectors(frame).orderBy("vec_id").collect()
    assert near.sum(axis=1).max() > 1600
    assert [(r["n_links"], r["component_id"]) for r in got] == list(zip((near.sum(axis=1) - 1).tolist(), group.tolist()))


@pytest.mark.parametrize("size", [2000, 8000])
def test_small_windows_meet_nearly_all_links(spark, size):
    chance = np.random.default_rng(size)
    # A third of the vectors at a mutual cosine of about 0.85, and pairs just above the limit inside and outside of it.
    crowd = chance.standard_normal(32) + 0.42 * chance.standard_normal((size // 3, 32))
    values = np.concatenate([crowd, chance.standard_normal((size // 3, 32))])
    values = np.concatenate([values, values[::2] + 0.25 * chance.standard_normal((len(values[::2]), 32))])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = np.array([r["n_links"] for r in vector_neighbours.near_vectors(frame, window=128).orderBy("vec_id").collect()])
    assert (got <= links).all() and links.sum() > size / 10
    assert got.sum() >= 0.95 * links.sum()
