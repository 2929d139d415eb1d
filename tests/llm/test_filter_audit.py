"""What filters remove in each order, against a plain run through all orders."""

from __future__ import annotations

import re
from itertools import permutations

from recordkit.llm import filter_audit, jobs

WORDS = [f"w{i}" for i in range(70)]


def _plain(documents, labels):
    """Applies the filters one after another, in every order."""
    least = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    fails = []
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        failed |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and doc_id > least[text]}
        fails.append((source or "", {k for k, v in failed.items() if v}, *labels.get(doc_id, (0, 0))))
    found = {}
    for part in {f[0] for f in fails}:
        rows, shapley = {}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            gone = []
            for step, k in enumerate(order, 1):
                here = [f for f in left if k in f[1]]
                left = [f for f in left if k not in f[1]]
                shapley[k] += len(here)
                redundant = sum(k in f[1] for f in gone)
                alone = sum(f[1] == {k} for f in fails if f[0] == part)
                rows["".join(order), step] = (len(left), len(here), redundant, alone, sum(f[2] for f in here), sum(f[3] for f in here))
                gone += here
        found |= {(part, *key): (*row, shapley[key[0][key[1] - 1]]) for key, row in rows.items()}
    return found


def _rows(df):
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in rows}
    assert len(found) == len(rows)
    return found


def _documents():
    text = " ".join(WORDS)
    rows = [(i, f"{text} {i % 7}", "hot") for i in range(60)]
    rows += [(100 + i, text[: 40 + i], "short") for i in range(20)] + [(200 + i, "a b " * 40 + "#" * (i % 2), None) for i in range(9)]
    rows += [(2**53 + 1, text, "a"), (2**53, text, "a"), (None, text, "a"), (None, text, ""), (1000, None, "a"), (1001, "", "b"), (1002, text.upper(), "a")]
    rows += [(1003, text + " é" * 30, "a"), (1003, text + " é" * 30, "a"), (1004, "long " * 30000, "a"), (1005, "long " * 30000 + "end", "a"), (999, "long " * 30000, "b")]
    return rows


def test_every_order_equals_a_plain_run(spark, monkeypatch):
    rows = _documents()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 240, 2)} | {1003: (1, 1), 2**53 + 1: (1, 0)}
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, n int").repartition(5)
    labelled = [(i, q, int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (0, None, None), (1003, 0, None)]
    table = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    expected = _plain(rows, labels)
    assert _rows(filter_audit.audit_filters(documents, table)) == expected
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 500)
    assert _rows(filter_audit.audit_filters(documents, table)) == expected
    assert filter_audit.audit_filters(documents.limit(0), table).count() == 0


def test_trie_tells_texts_apart():
    trie = filter_audit.Trie()
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abcdefgh" * 50, b"abcdefgh" * 50 + b"x", b"abcdefgh" * 49 + b"abcdefgx"]
    for i, text in enumerate(texts * 2):
        trie.add(text, (i, "", 0), 1)
    assert sorted((end.text, end.least, len(end.rows)) for end in trie.ends()) == sorted((t, i, 2) for i, t in enumerate(texts))


def test_job_equals_a_plain_run(spark, small):
    documents = [(r["doc_id"], r["text"], r["source"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    found = jobs.filter_interactions(spark, small)
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert _rows(found) == _plain(documents, labels)
