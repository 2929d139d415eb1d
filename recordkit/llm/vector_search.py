"""Exact top-k search over vectors by inner product, with MaxScore pruning.

Each dimension of a query is a term, and a block of vectors holds its postings.
A block knows the least and greatest value of each dimension, which bounds
what a term can add to a score.  The terms with the largest spread are
essential: without them no vector of the block reaches the query's k-th best
score, so their postings are summed for the whole block.  The others are probed
one by one, only for vectors that can still reach it.  A task takes the score to
beat from block to block and skips blocks that can't reach it.  The best of each
block are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = float(1 << 53)


def best_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, beat: list):
    """(query index, vector id, score) of each query's k best vectors of a block, ties to smaller ids.

    ``ids`` ascends; ``own`` holds the queries' ids, which are no answers of theirs.
    ``beat`` holds the k-th best score that each query is known to reach, or
    None, and is raised; vectors below it may be left out.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    columns = np.ascontiguousarray(vectors.T)
    for q, (query, me) in enumerate(zip(queries, own)):
        floor, ceiling = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
        order = np.argsort((floor - ceiling).astype(float), kind="stable")
        # What the terms after each place can still add at most.
        rest = np.append(np.cumsum(ceiling[order][::-1])[::-1], ceiling[:1] * 0)
        if beat[q] is not None and rest[0] < beat[q]:
            continue
        alive = np.flatnonzero(ids != me)
        if len(alive) > k:
            # Whole scores of the vectors that lead on the strongest terms give a score to beat.
            strongest = order[: max(1, len(order) // 8)]
            lead = (query[strongest] @ columns[strongest])[alive]
            reached = (vectors[alive[np.argpartition(-lead.astype(float), k - 1)[:k]]] @ query).min()
            beat[q] = reached if beat[q] is None else max(beat[q], reached)
            # Terms that, at their best, lift a vector with the least value of all others to the score to beat.
            spread = (ceiling - floor)[order]
            essential = max(1, int((np.cumsum(spread[::-1])[::-1] >= beat[q] - floor.sum()).sum()))
            scores = (query[order[:essential]] @ columns[order[:essential]])[alive]
            for place in range(essential, len(order) + 1):
                if (place - essential) % 4 == 0 or place == len(order):
                    competitive = scores + rest[place] >= beat[q]
                    alive, scores = alive[competitive], scores[competitive]
                if place < len(order):
                    scores = scores + query[order[place]] * columns[order[place]][alive]
        else:
            scores = vectors[alive] @ query
        top = sorted(zip(-scores, ids[alive]))[:k]
        if len(top) == k:
            beat[q] = -top[-1][0] if beat[q] is None else max(beat[q], -top[-1][0])
        yield np.full(len(top), q), np.array([i for _, i in top], dtype=np.int64), np.array([-s for s, _ in top], dtype=vectors.dtype)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows packed into blocks of about ``rows`` vectors: ids and values, padded with zeros to one length."""
    count = max(1, -(-vectors.count() // rows))

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        values = np.zeros((len(block), max(map(len, block["values"]))))
        for row, x in zip(values, block["values"]):
            row[: len(x)] = x
        return pd.DataFrame({"ids": [block["vec_id"].to_numpy(np.int64).tobytes()], "values": [values.tobytes()]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return dealt.groupBy("block").applyInPandas(packed, "ids binary, values binary").toDF(f"{name}_ids", f"{name}_values")


def _matrix(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(values).reshape(len(names), -1)


def finite(values: Column) -> Column:
    """Whether an array of doubles has values, none of them NULL, NaN or infinite; false for NULL."""
    whole = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(values) > 0) & whole, F.lit(False))


def in_steps(embedding: Column, steps: int) -> Column:
    """Each value as the number of whole 1/``steps`` below it; NULL unless all values are finite."""
    values = embedding.cast("array<double>")
    # Greater values have no fraction, and would not fit the long that floor gives.
    whole = F.transform(values, lambda x: F.when(F.abs(x * steps) < _EXACT, F.floor(x * steps).cast("double")).otherwise(x * steps))
    return F.when(finite(values), whole)


def search(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096, query_rows: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the greatest inner product with each query.

    ``vectors`` has ``vec_id`` and whole-number ``values`` (array of double);
    the rows for which ``is_query`` holds are searched for among all others.
    Rows with a NULL id or values that aren't all finite take no part.  Ties go to
    the smaller id; fewer than k others give fewer rows.  Shorter vectors count
    as padded with zeros; of rows with one id only the first answers.  Scores
    are exact up to the limits of a long, where they end.  Blocks of queries meet
    blocks of vectors, so neither side is ever in one place.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite(F.col("values"))).groupBy("vec_id").agg(F.min("values").alias("values"))
    pairs = _blocks(rows.filter(is_query), query_rows, "query").crossJoin(_blocks(rows, block_rows, "vector"))

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, beat = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, queries = _matrix(row.query_ids, row.query_values)
                if row.query_ids != before:
                    before, beat = row.query_ids, [None] * len(own)
                ids, values = _matrix(row.vector_ids, row.vector_values)
                width = max(queries.shape[1], values.shape[1])
                queries, values = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, values))
                if width * np.abs(queries).max() * np.abs(values).max() >= _EXACT:
                    queries, values = (np.vectorize(int, otypes=[object])(x) for x in (queries, values))
                found = [np.concatenate(x) for x in zip(*best_in_block(queries, own, values, ids, k, beat))]
                if not found:
                    continue
                scores = [max(-(1 << 63), min((1 << 63) - 1, int(s))) for s in found[2]]
                yield pd.DataFrame({"query_id": own[found[0]], "vec_id": found[1], "score": scores})

    # Sorted by a short hash, so that blocks that meet the same queries follow each other.
    dealt = pairs.repartition(F.col("query_ids"), F.xxhash64("vector_ids")).sortWithinPartitions(F.xxhash64("query_ids"))
    found = dealt.mapInPandas(answers, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
