"""Connected components of a graph given as a table of links.

Each round has two steps, both built from least-neighbour aggregates.  First
every node hands its larger neighbours to its least neighbour, then every node
links its smaller neighbours to the least of them.  Links only ever move to
smaller nodes, and the number of rounds grows with the logarithm of the
longest chain.  The loop ends when the links form stars around the least node
of each component.

A component may hold a large share of all nodes.  Its centre then has that many
links, so the least neighbours are dealt out again before they meet the links:
both sides of the join come from plain exchanges, which adaptive execution can
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.workspace import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m")).hint("rebalance")


def _shape(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every linked node with the least node it can reach.

    Rows with a NULL end and links of a node to itself are ignored, so a node
    without links is absent.  Repeated links and both directions are welcome.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNull() | F.col(b).isNull())
    stars = materialize(ends.toDF("u", "v", "open").filter(~F.col("open") & (F.col("u") != F.col("v"))).select("u", "v").distinct())
    shape = _shape(stars)
    while shape[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_least_neighbours(both), "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        least = _least_neighbours(larger)
        moved = larger.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before, shape = shape, _shape(stars)
        if shape == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
