"""Token ids equal those of the tokenizer libraries, whole and in chunks, and survive the packed files."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordkit.llm import piece_tokenizer, token_files

# Made-up texts with odd spacing, marks, scripts and control characters.
ODD = [
    "", " ", "  two  spaces ", "a\tb\nc\r\n\n d", "don't we'll I'd", "Ünïcödé é ́x Straße ΣΑΣ İx ﬁ", "日本語 テキスト",
    "x" * 70 + " " * 40 + "y", "\x00\x01 \x1c \x85 \xa0z", "aaaa aaaaa aaaaaa", "<|endoftext|> <s> </s>", "a.b,c;d!? ... 3.14 007 1st",
]


def _texts(n: int) -> list[str]:
    chance = random.Random(4)
    return ODD + ["".join(chance.choice("aabcdethiner  \n.,-=01'É") for _ in range(chance.randrange(300))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def words() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_equal_the_library(pieces):
    model, library = piece_tokenizer.PieceModel(pieces), SentencePieceProcessor(model_file=pieces)
    for text in _texts(500):
        (ids,) = model.encode([text])
        assert ids.tolist() == library.encode(text)
        assert model.spelling.decode(ids) == text


@pytest.mark.parametrize("chunk", [40, 97])
def test_chunks_give_the_same_pieces(pieces, chunk):
    model, library = piece_tokenizer.PieceModel(pieces), SentencePieceProcessor(model_file=pieces)
    for text in filter(None, _texts(200)):
        spelled = piece_tokenizer.marked(text)
        cuts = [*range(0, len(spelled), chunk), len(spelled)]
        spans = list(zip(cuts, cuts[1:]))
        states = piece_tokenizer.best_states([model.matrix(spelled, a, b) for a, b in spans])
        parts = [model.between(spelled, a, b, s, t) for (a, b), s, t in zip(spans, states, states[1:])]
        assert np.frombuffer(b"".join(parts), dtype=np.int32).tolist() == library.encode(text)


def test_products_of_matrices_can_be_taken_in_any_order():
    a, b, c = {((0, 0), (-1, 1)): 0.0, ((0, 0), (-2, 0)): -1.0}, {((-1, 1), (-1, 0)): -3.0, ((-2, 0), (-1, 0)): -1.0}, {((-1, 0), (-3, 0)): 0.5}
    once = piece_tokenizer.combine(piece_tokenizer.combine(a, b), c)
    assert once == piece_tokenizer.combine(a, piece_tokenizer.combine(b, c)) == {((0, 0), (-3, 0)): -1.5}


def test_documents_are_encoded_and_decoded(spark, pieces):
    library = SentencePieceProcessor(model_file=pieces)
    rows = [*enumerate(_texts(20)), (900, None), (None, "no id"), (7, "repeated"), (7, "repeated"), (8, "long text " * 300), (8, "long text " * 300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    got = piece_tokenizer.decode_documents(piece_tokenizer.encode_documents(docs, pieces, chunk=64), pieces).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text, list(r.ids)) for r in got), key=key) == sorted(((i, t or "", library.encode(t or "")) for i, t in rows), key=key)
    assert piece_tokenizer.encode_documents(docs.limit(0), pieces).count() == 0


def test_words_equal_the_library(words):
    encode, library = token_files.WordEncoder(words), Tokenizer.from_file(words)
    for text in [*_texts(500), "a <|endoftext|> b<|endoftext|>c <|ENDOFTEXT|>"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 10_000).astype("<u4")
    record = next(token_files.records(token_files.write_record([3, None], [ids[:9000], ids[9000:]], bits, 0) + b"\n"))
    assert record.doc_ids == [3, None] and len(record.data) <= len(ids) * bits // 8 + 3
    for first, count in [(0, 10_000), (4095, 2), (8191, 1200), (17, 0), (9999, 1)]:
        assert (record.ids(first, count) == ids[first : first + count]).all()


def test_token_files_hold_all_documents_in_order(spark, words, tmp_path):
    library = Tokenizer.from_file(words)
    rows = [(i, t) for i, t in enumerate(_texts(60))] + [(70, None), (None, "without id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    path = str(tmp_path / "ids")
    token_files.write_tokens(docs, path, lambda: token_files.WordEncoder(words), 49_408, end_id=1, record_ids=500)
    got = token_files.read_tokens(spark, path, with_ids=True).orderBy("start").collect()
    want, at = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        at += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32, list(r.ids)) for r in got] == want
    empty = str(tmp_path / "none")
    token_files.write_tokens(docs.limit(0), empty, lambda: token_files.WordEncoder(words), 49_408, end_id=1)
    assert token_files.read_tokens(spark, empty).count() == 0
