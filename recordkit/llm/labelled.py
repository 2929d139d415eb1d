"""Labelled documents: the held-out split and a bounded sample to fit a model on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for testing; false for a NULL id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, max_rows: int, max_chars: int
) -> pd.DataFrame:
    """(text, label, weight) of about ``max_rows`` labelled documents outside the held-out fold.

    Half of the sample comes from each class where there are enough; ``weight``
    restores the shares.  Rows are chosen by a hash of their id, so reruns pick
    the same ones, and texts over ``max_chars`` characters are left out, so the
    sample's size has a bound.  A document labelled twice counts with its lower
    label; NULL ids, labels and texts are left out.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("doc_id", folds, fold))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {k: min(1.0, max_rows / 2 / n) for k, n in counts.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    cut = F.when(F.col("label") == 1, F.lit(share.get(1, 0.0))).otherwise(F.lit(share.get(0, 0.0)))
    # About max_rows rows of one id and one label each: a bound that holds at every size.
    chosen = F.broadcast(known.filter(draw < cut * 1_000_000))
    rows = (
        documents.select("doc_id", "text")
        .filter(F.col("text").isNotNull() & (F.length("text") <= max_chars))
        .join(chosen, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
        .toPandas()
        .sort_values("doc_id")
    )
    rows["weight"] = rows["label"].map(lambda k: 1 / share[k])
    return rows[["text", "label", "weight"]].reset_index(drop=True)
