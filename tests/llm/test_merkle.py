"""The manifest's digests and proofs against a tree built whole."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from recordkit.llm import jobs, merkle


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root and, for each leaf, what stands before and after it on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            run = i // 16 * 16
            path += ["".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])]
        places = [i // 16 for i in places]
        nodes = [_h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _whole(leaves):
    """{(doc_id, leaf): (subroot, root, path)} of (source, doc_id, leaf) rows."""
    sources = sorted({s for s, _, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        rows = sorted(((d, x) for s, d, x in leaves if s == source), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((rows, *_tree([x for _, x in rows])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return {row: (subroot, root, path + up) for (rows, subroot, paths), up in zip(trees, above) for row, path in zip(rows, paths)}


@pytest.mark.parametrize("stored", [1, 2, 3])
def test_proofs_equal_those_of_a_whole_tree(spark, tmp_path, monkeypatch, stored):
    monkeypatch.setattr(merkle, "STORED", stored)
    monkeypatch.setattr(merkle, "FOOT", 16**stored)
    sizes = {"a": 1, "b": 16, "B": 17, "é": 256, None: 257, "": 2, "hot": 700}
    leaves = [(s, 10**16 + 3 * i, _h(f"{s}{i}")) for s, n in sizes.items() for i in range(n)] + [("b2", None, _h("none")), ("b2", 5, _h("five"))]
    df = spark.createDataFrame([(*r, "x") for r in leaves], "source string, doc_id long, leaf string, root string").repartition(5)
    merkle.write_manifest(df, str(tmp_path / "m"))
    rows = merkle.proofs(spark, str(tmp_path / "m"), with_siblings=True).collect()
    expected = _whole(leaves)
    assert len(rows) == len(leaves)
    for r in rows:
        subroot, root, path = expected[r["doc_id"], r["leaf"]]
        assert (r["subroot"], r["root"], r["siblings"], r["folded_root"]) == (subroot, root, path, root)
        assert r["proof_sha256"] == _h(*path)


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 1, "w")], "source string, doc_id long, leaf string")
    merkle.write_manifest(df, str(tmp_path / "m"))
    rows = merkle.proofs(spark, str(tmp_path / "m")).collect()
    assert len(rows) == 3 and {r["root"] for r in rows} == {r["folded_root"] for r in rows} == {_h("w", "x", "x")}
    merkle.write_manifest(df.limit(0), str(tmp_path / "none"))
    assert merkle.proofs(spark, str(tmp_path / "none")).count() == 0


def test_row_digest_writes_byte_counts(spark):
    df = spark.createDataFrame([(7, "é", None, "")], "a long, b string, c string, d string")
    assert df.select(merkle.row_digest(*map(F.col, "abcd"))).first()[0] == _h("1:72:é-0:")


def test_job_finds_changed_texts(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()

    def leaf(row, text):
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in [*row[:4], text]]
        return _h(*values)

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = _whole([(r["source"], r["doc_id"], leaf(r, r["text"])) for r in documents])
    found = jobs.manifest_proofs(spark, odd)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = found.collect()
    intact = {}
    for r in documents:
        same = r["doc_id"] is None or crc32(str(r["doc_id"]).encode()) % 5 or r["text"] is None or r["text"] == r["text"].translate(lower)
        intact[r["doc_id"], leaf(r, r["text"])] = bool(same)
    assert len(rows) == len(documents) and not all(intact.values())
    for r in rows:
        subroot, root, path = expected[r["doc_id"], r["leaf"]]
        assert (r["subroot"], r["root"], r["proof_sha256"]) == (subroot, root, _h(*path))
        assert r["verified"] == intact[r["doc_id"], r["leaf"]] == (r["folded_root"] == root)
