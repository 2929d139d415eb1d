"""Packed sequences hold every id once and waste little."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordkit.llm import jobs, packing, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pieces(lengths):
    return [packing.Piece(i, 0, np.arange(n, dtype="<u4"), int(n)) for i, n in enumerate(lengths)]


def test_differencing_keeps_sums_close():
    sizes = np.random.default_rng(3).integers(20, 900, 400).tolist()
    bins = packing.spread_evenly(sizes, 50)
    sums = np.bincount(bins, weights=sizes, minlength=50)
    assert len(bins) == 400 and sums.max() - sums.min() < 0.03 * sums.mean()
    assert sorted(np.bincount(packing.spread_evenly([8, 7, 6, 5, 4], 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    assert packing.spread_evenly([5], 3).tolist() in ([0], [1], [2])


@pytest.mark.parametrize("lengths", [[], [1], [64], [65], [63, 2], [500], [40, 40, 40], [33] * 31, list(range(1, 200)), [1] * 1000])
def test_sequences_hold_everything_once(lengths):
    sequences = list(packing.pack(_pieces(lengths), 64))
    found = {}
    for sequence in sequences:
        assert 0 < sum(len(p.ids) for p in sequence) <= 64
        for piece in sequence:
            found.setdefault(piece.doc_id, []).append(piece)
    for i, length in enumerate(lengths):
        pieces = sorted(found[i], key=lambda p: p.start)
        assert np.concatenate([p.ids for p in pieces]).tolist() == list(range(length))
        assert [p.start for p in pieces] == [int(p.ids[0]) for p in pieces]
    padding = sum(64 - n for s in sequences if (n := sum(len(p.ids) for p in s)).bit_count() != 1)
    assert padding <= 0.05 * sum(lengths) + 64


def test_a_sequence_more_when_one_would_overflow(monkeypatch):
    monkeypatch.setattr(packing, "GAPS", 10**9)
    sequences = list(packing.pack(_pieces([40] * 8), 64))
    assert max(sum(len(p.ids) for p in s) for s in sequences) <= 64
    assert sum(len(p.ids) for s in sequences for p in s) == 320


def test_documents_with_odd_rows(spark):
    big = 2**53 + 1
    texts = [(big, "amber birch " * 900, "a"), (None, "cedar", "b"), (3, None, None), (4, "", "a"), (5, "two words", "a"), (5, "two words", "a")]
    texts += [(6, "delta <|endoftext|> Ember's 42 fjörds", "a"), (7, "x" * 5000, "a")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, offset string").repartition(2)
    packed = packing.pack_documents(documents, lambda: token_files.WordEncoder(TOKENIZER), end_id=1, capacity=128, group=4)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in texts)
    by_id: dict[int | None, dict[int, list[np.ndarray]]] = {}
    for r in rows:
        by_id.setdefault(r["doc_id"], {}).setdefault(r["start"], []).append(np.frombuffer(r["ids"], "<u4"))
    for doc_id, starts in by_id.items():
        ids = [e for i, e in expected if i == str(doc_id)]
        copies = len(ids)
        assert all(len(found) == copies for found in starts.values())
        assert np.concatenate([starts[s][0] for s in sorted(starts)]).tolist() == ids[0]
    assert set(by_id) == {i for i, _, _ in texts}
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += len(r["ids"]) // 4
        assert at <= 128
    assert packing.pack_documents(documents.limit(0), lambda: token_files.WordEncoder(TOKENIZER), 1).count() == 0


def test_job_columns(spark, small):
    found = jobs.packed_sequences(spark, small)
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = found.collect()
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()))
    assert sum(r["length"] for r in rows) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    sums = [r["n"] for r in found.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert max(sums) <= 2048 and sum(2048 - n for n in sums if n.bit_count() != 1) <= 0.01 * sum(sums)
