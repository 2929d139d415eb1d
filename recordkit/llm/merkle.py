"""A manifest of digests that proves what a dataset holds, row by row.

The rows of a source are the leaves of a tree.  While more than one node is
left, every run of ``ARITY`` consecutive nodes becomes one digest.  The roots of
all sources are the leaves of a last tree, whose root stands for the dataset.

Only every ``STORED``-th level is kept.  A proof needs the siblings of a leaf
and of all nodes above it.  They are found from the root down: each aligned
subtree between two kept levels is built again from its lowest nodes, gives out
the siblings, and is dropped.  A subtree has at most ``ARITY ** STORED`` nodes
at its foot, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordkit.operators.ranking import number_rows
from recordkit.operators.skew import balanced_join
from recordkit.workspace import materialize

ARITY, STORED = 16, 2
FOOT = ARITY**STORED


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of values written as byte count, colon, value; ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(foot: list[str], size: int) -> list[list[str]]:
    """The levels above ``foot`` up to the next kept one, in a tree with ``size`` nodes at that height."""
    levels = [foot]
    while size > 1 and len(levels) <= STORED:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
        size = -(-size // ARITY)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """What stands before and after a foot node, and before and after each node above it, within their runs."""
    found = []
    for level in levels[:-1]:
        run = place - place % ARITY
        found += ["".join(level[run:place]), "".join(level[place + 1 : run + ARITY])]
        place //= ARITY
    return found


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = _digest(before + leaf + after)
    return leaf


def _rounds(size: int) -> int:
    """How many kept levels lie above ``size`` leaves."""
    rounds = 0
    while size > 1:
        size, rounds = -(-size // FOOT), rounds + 1
    return rounds


def _level(path: str, rounds: int) -> str:
    return f"{path}/level-{STORED * rounds}"


@dataclass
class Forest:
    """The kept levels of many trees, from the leaves up."""

    levels: list[DataFrame]

    @staticmethod
    def read(spark: SparkSession, path: str) -> Forest:
        leaves = spark.read.parquet(_level(path, 0))
        largest = leaves.agg(F.max("size")).first()[0] or 1
        return Forest([leaves, *[spark.read.parquet(_level(path, i + 1)) for i in range(_rounds(largest))]])

    def roots(self) -> DataFrame:
        """(tree, digest, rounds): one row for each tree, with the number of kept levels above its leaves."""
        tops = [level.filter("size = 1").select("tree", "digest", F.lit(i).alias("rounds")) for i, level in enumerate(self.levels)]
        return reduce(DataFrame.unionByName, tops)


def _subtrees(level: DataFrame, *more: str) -> DataFrame:
    """One row for each subtree whose foot is on this level, with the foot in order."""
    block = F.floor(F.col("position") / FOOT).cast("long").alias("block")
    return level.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("position", "digest", *more))).alias("foot"))


def _raised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        tops = [subtree(foot, size)[-1][0] for foot, size in zip(rows["foot"], rows["size"])]
        columns = [rows["tree"], [-(-size // FOOT) for size in rows["size"]], rows["block"], tops]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "size", "position", "digest"])


def grow(leaves: DataFrame, path: str) -> Forest:
    """Builds the trees over ``leaves`` (tree, size, position from 0, digest, ...) and writes the levels to keep."""
    spark = leaves.sparkSession
    leaves.write.parquet(_level(path, 0))
    largest = spark.read.parquet(_level(path, 0)).agg(F.max("size")).first()[0] or 1
    for i in range(_rounds(largest)):
        feet = _subtrees(spark.read.parquet(_level(path, i)).filter("size > 1")).withColumn("foot", F.col("foot.digest"))
        feet.mapInArrow(_raised, "tree string, size long, position long, digest string").write.parquet(_level(path, i + 1))
    return Forest.read(spark, path)


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the tree's size."""
    numbered = number_rows(rows, [F.col("tree"), *order], out="position")
    trees = numbered.groupBy(F.col("tree").alias("of")).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    placed = balanced_join(numbered, trees, F.col("tree"), F.col("of"), left_spread=F.col("position"))
    return placed.withColumn("position", F.col("position") - F.col("first")).drop("of", "first")


def write_manifest(leaves: DataFrame, path: str) -> None:
    """Writes the manifest of ``leaves`` (source, doc_id, leaf[, claim]) to a new folder.

    The leaves of a source stand in ascending order of ``doc_id``, NULL first,
    and those of one id in the order of their digests, so reruns agree and
    repeated rows stay apart.  Sources stand in the order of their UTF-8 bytes,
    NULL first; an empty source is not a NULL one.  An empty table has no root.
    """
    # A mark before each name keeps the order and tells NULL from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    more = [c for c in ("claim",) if c in leaves.columns]
    rows = materialize(leaves.select(tree, F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), *more))
    sources = grow(_placed(rows, [F.col("doc_id").asc_nulls_first(), F.col("digest"), *map(F.col, more)]), f"{path}/sources")
    tops = sources.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", "rounds")
    grow(_placed(tops, [F.col("source")]), f"{path}/dataset")


def _each_node(feet: DataFrame, make: Callable[[dict, dict, list[str]], dict], schema: str) -> DataFrame:
    """One row for each foot node, made from its subtree, the node and its siblings up to the root of all."""
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_pylist():
                levels = subtree([node["digest"] for node in tree["foot"]], tree["size"])
                rows = [make(tree, node, siblings(levels, i) + tree["path"]) for i, node in enumerate(tree["foot"])]
                yield pa.RecordBatch.from_pylist(rows, kind)

    return feet.mapInArrow(opened, schema)


def _lowest_subtrees(forest: Forest, tops: DataFrame, *more: str) -> DataFrame:
    """The subtrees at the leaves, each with the siblings from its top up to the root of all.

    ``tops`` has those of each tree's own root (tree, rounds, subroot, path).
    Level by level, a subtree is built again from its foot and hands its nodes
    their siblings; the level below joins them as its tops.
    """
    found = None
    for i in reversed(range(len(forest.levels))):
        above = tops.filter(F.col("rounds") == i).select("tree", F.lit(0).cast("long").alias("block"), "subroot", "path")
        if found is not None:
            nodes = _each_node(
                found,
                lambda tree, node, path: {"tree": tree["tree"], "block": node["position"], "subroot": tree["subroot"], "path": path},
                "tree string, block long, subroot string, path array<string>",
            )
            above = above.unionByName(nodes)
        found = _subtrees(forest.levels[i], *(more if i == 0 else ())).join(above, ["tree", "block"])
    return found


def proofs(spark: SparkSession, path: str, with_siblings: bool = False) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root[, siblings]) of every row in a manifest.

    ``proof_sha256`` is the digest of all siblings on the way up, from left to
    right on each level.  ``folded_root`` is what they lead to from the row's
    claim, or from its leaf if it has none: it is the root if the claim holds.
    ``siblings`` has what stands before and after each node on the way.
    """
    sources, dataset = Forest.read(spark, f"{path}/sources"), Forest.read(spark, f"{path}/dataset")
    top = dataset.roots()
    of_sources = _each_node(
        _lowest_subtrees(dataset, top.select("tree", "rounds", F.col("digest").alias("subroot"), F.array().cast("array<string>").alias("path")), "source", "rounds"),
        lambda _, node, path: {"tree": node["source"], "rounds": node["rounds"], "subroot": node["digest"], "path": path},
        "tree string, rounds int, subroot string, path array<string>",
    )
    has_claims = "claim" in sources.levels[0].columns

    def proof(tree: dict, node: dict, way: list[str]) -> dict:
        claim = has_claims and node["claim"] or node["digest"]
        found = {"doc_id": node["doc_id"], "leaf": node["digest"], "subroot": tree["subroot"], "proof_sha256": _digest("".join(way)), "folded_root": fold(claim, way)}
        return found | {"siblings": way} if with_siblings else found

    schema = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string" + ", siblings array<string>" * with_siblings
    proved = _each_node(_lowest_subtrees(sources, of_sources, "doc_id", *["claim"] * has_claims), proof, schema)
    root = top.first()
    return proved.withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
