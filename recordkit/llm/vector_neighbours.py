"""Near-duplicate vectors by sorted passes over random projections.

Each pass gives every vector a key of random hashes, the sides of random planes
that it lies on, and sorts the vectors by it.  Near vectors often share the
start of their keys, so they stand close together in some pass.  The order is
cut into windows, and each window is compared with itself and the next one.
Where a crowd shares the start of its keys over more than one window, all
windows of that stretch meet, so a crowd costs time but no links.

A crowd of near vectors has far more links than members, so tasks don't list
links: they count them for each vector and name one vector for all that are
connected.  A pair that met in an earlier pass isn't counted again; both
vectors carry their windows of all passes, which tell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.vector_search import finite
from recordkit.operators.components import connected_components
from recordkit.operators.ranking import number_rows
from recordkit.workspace import materialize

#: Vectors on each side of one matrix product.
TILE = 1024
#: Hashes in a key.
HASHES = 32


def plan_passes(vectors: int, window: int, cosine: float, recall: float) -> tuple[int, int]:
    """(hashes, passes) so that a pair at ``cosine`` meets with a probability of ``recall`` at least.

    A pair meets for sure where the first ``hashes`` of its keys agree; there are
    enough of them to leave about one window of evenly spread vectors to each value.
    """
    hashes = min(HASHES, max(0, math.ceil(math.log2(max(1, vectors) / window))))
    agree = (1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi) ** hashes
    return hashes, 1 if agree > recall else math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _unit(values: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1; by the largest value first, so that squares stay in range."""
    rows = np.stack(values.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _keys(points: DataFrame, passes: int) -> DataFrame:
    """(point, width, keys): one key for each pass."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, rows in batch.groupby(batch["values"].map(len)):
                if width not in planes:
                    planes[width] = np.random.default_rng(width).standard_normal((width, passes * HASHES))
                sides = np.packbits(_unit(rows["values"]) @ planes[width] > 0, axis=1)
                keys = sides.view(f">u{HASHES // 8}").astype(np.int64)
                yield pd.DataFrame({"point": rows["point"], "width": width, "keys": list(keys)})

    return points.select("point", "values").mapInPandas(keyed, "point long, width int, keys array<long>")


def _windows(keys: DataFrame, window: int, hashes: int) -> DataFrame:
    """(point, places): the window of a point in each pass, with the first and last window that it meets."""
    turns = keys.select("point", "width", F.posexplode("keys").alias("turn", "key"))
    numbered = number_rows(turns, [F.col(c) for c in ("turn", "width", "key", "point")])
    placed = numbered.select(
        "turn", "width", "point",
        F.shiftright("key", HASHES - hashes).alias("start"),
        F.floor((F.col("position") - 1) / window).cast("int").alias("at"),
    )
    # Stretches of one start that reach over several windows: no more than there are windows.
    long = placed.groupBy("turn", "width", "start").agg(F.min("at").alias("first"), F.max("at").alias("last")).filter("last > first")
    meets = (
        placed.groupBy("turn", "width", "at").agg(F.min("start").alias("least"), F.max("start").alias("most"))
        .join(long.select("turn", "width", F.col("start").alias("least"), "first"), ["turn", "width", "least"], "left")
        .join(long.select("turn", "width", F.col("start").alias("most"), "last"), ["turn", "width", "most"], "left")
        .select("turn", "width", "at", F.least("first", F.col("at") - 1).alias("first"), F.greatest("last", F.col("at") + 1).alias("last"))
    )
    return placed.join(meets, ["turn", "width", "at"]).groupBy("point").agg(
        F.array_sort(F.collect_list(F.struct("turn", "at", "first", "last"))).alias("places")
    )


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the least member's place for each place, after links join ``a`` and ``b``."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        parent = np.arange(len(group))
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group = parent[group]


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """(point, root, others) of the vectors with new links between two windows, or inside the first of two neighbours.

    ``others`` counts the rows linked to the point, copies included; all points
    that the links connect have the same ``root``.
    """
    turn, low, high = (int(rows[c].iloc[0]) for c in ("turn", "low", "high"))
    at, last = np.stack(rows["at"].to_list()), np.stack(rows["last"].to_list())
    order = np.lexsort((rows["point"], at[:, turn]))
    rows, at, last = rows.iloc[order], at[order], last[order]
    points, copies, values = rows["point"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["values"])
    first = int((at[:, turn] == low).sum())
    inside = high == low + 1
    short = values.astype(np.float32)
    # More than single precision can be off; products so close to the limit are worked out again.
    margin = (values.shape[1] + 4) * 2.0**-23
    group, others = np.arange(len(rows)), np.zeros(len(rows))
    for i in range(0, first, TILE):
        for j in range(i if inside else first, len(rows), TILE):
            left, right = slice(i, min(i + TILE, first)), slice(j, j + TILE)
            products = short[left] @ short[right].T
            a, b = np.divmod(np.flatnonzero(products >= cosine - margin), products.shape[1])
            if len(a) and products[a, b].min() < cosine + margin:
                close = (values[left] @ values[right].T)[a, b] >= cosine
                a, b = a[close], b[close]
            a, b = a + i, b + j
            # Tiles of the first window may reach into the second, so each pair is taken from its smaller place.
            new = a < b
            for q in range(turn):
                new &= np.where(at[a, q] < at[b, q], last[a, q] < at[b, q], last[b, q] < at[a, q])
            a, b = a[new], b[new]
            if len(a):
                others += np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
                group = _joined(group, a, b)
    linked = others > 0
    return pd.DataFrame({"point": points[linked], "root": points[group[linked]], "others": others[linked].astype(np.int64)})


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.99, window: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings``.

    Links join vectors with at least ``cosine``, checked in double precision.
    A pair at the limit is met with a probability of ``recall`` at least,
    however many vectors there are and however crowded they are; nearer pairs
    are met more often, and up to ``window`` different vectors all are.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    least id that links lead to, and ``kept`` marks the row that stands for its
    component.  Vectors that are NULL, zero, or hold NULL or non-finite values
    have no links; nor do those of different lengths with each other.  Equal
    vectors are compared once, as one point, and all linked.  A task holds two
    windows.  Passes grow with the logarithm of the number of vectors; only
    crowds that share the start of their keys cost more.
    """
    usable = finite(F.col("embedding").cast("array<double>")) & F.exists("embedding", lambda v: v != 0)
    rows = materialize(embeddings.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("point"), F.col("embedding").alias("values")))
    points = materialize(
        rows.filter("point IS NOT NULL").groupBy("point")
        .agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.min("values").alias("values"))
    )

    hashes, passes = plan_passes(points.count(), window, cosine, recall)
    places = _windows(_keys(points, passes), window, hashes)
    # A vector goes to the pairs of windows that hold one of its own; a window's inside belongs to the pair with the next.
    dealt = (
        points.select("point", "copies", "values").join(places, "point")
        .select("point", "copies", "values", F.col("places.at").alias("at"), F.col("places.last").alias("last"), F.explode("places").alias("place"))
        .withColumn("other", F.explode(F.sequence("place.first", "place.last")))
        .filter("other != place.at")
        .select(
            "point", "copies", "values", "at", "last", "place.turn",
            F.least("other", "place.at").alias("low"), F.greatest("other", "place.at").alias("high"),
        )
    )
    met = dealt.groupBy(F.size("values").alias("width"), "turn", "low", "high")
    links = materialize(met.applyInPandas(lambda x: _compare(x, cosine), "point long, root long, others long"))

    linked = links.groupBy("point").agg(F.sum("others").alias("others"))
    groups = connected_components(links, "point", "root").withColumnRenamed("node", "point")
    joined = points.drop("values").join(groups, "point", "left").withColumn("component", F.coalesce("component", "point"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    answers = materialize(
        joined.join(least, "component").join(linked, "point", "left")
        .select("point", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    )
    return rows.select("vec_id", "point").join(answers, "point", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
