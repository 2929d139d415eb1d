"""Jobs over a folder of tables: each reads ``documents`` or ``embeddings`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.llm import (
    filter_audit,
    labelled,
    merkle,
    mixing,
    packing,
    personal_data,
    piece_tokenizer,
    quality_model,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    vector_neighbours,
    vector_search,
)
from recordkit.workspace import new_location

#: Labelled documents that a classifier is fitted on, and the longest among them in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 4000, 20_000


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take["words"])
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    return personal_data.find_personal_data(_table(spark, tables, "documents"))


def packed_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as packed token ids and returns what the files say about each document."""
    path, tokenizer = new_location(spark, "token-files"), _tokenizer("word_bpe_49k.json")
    token_files.write_tokens(_table(spark, tables, "documents"), path, lambda: token_files.WordEncoder(tokenizer), 49_408, end_id=1)
    return token_files.read_tokens(spark, path)


def _quality_network(spark: SparkSession, tables: str) -> quality_model.ByteNetwork:
    sample = labelled.training_sample(
        _table(spark, tables, "documents"), _table(spark, tables, "labels"), "quality", 3, 1, SAMPLE_ROWS, SAMPLE_CHARS
    )
    return quality_model.fit(sample["text"].to_list(), sample["label"].to_numpy(), sample["weight"].to_numpy())


def _scores(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select(
        "doc_id", labelled.held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is of good quality, from a model that never saw the held-out third."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return _scores(quality_model.score_documents(documents, _quality_network(spark, tables)), 3, 1)


def good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality model does not reject."""
    return quality_model.score_documents(documents, _quality_network(spark, tables)).filter("score >= 0.5").select(*documents.columns)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the greatest inner product with each fiftieth vector, in steps of 1/256."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", vector_search.in_steps(F.col("embedding"), 256).alias("values"))
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's links to others at a cosine of 0.95 or more, and the vector that stands for its group."""
    return vector_neighbours.near_vectors(_table(spark, tables, "embeddings"), cosine=0.95)


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The SentencePiece ids of each document and the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    return piece_tokenizer.decode_documents(piece_tokenizer.encode_documents(_table(spark, tables, "documents"), model), model)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic, from a model that never saw the held-out fifth."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    sample = labelled.training_sample(documents, _table(spark, tables, "labels"), "toxic", 5, 0, SAMPLE_ROWS, SAMPLE_CHARS)
    model = toxicity.fit(sample["text"].to_list(), sample["label"].to_numpy(), sample["weight"].to_numpy())
    return _scores(toxicity.score_documents(documents, model), 5, 0)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secret_scan.scan_documents(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 ids."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    packed = packing.pack_documents(_table(spark, tables, "documents"), lambda: token_files.WordEncoder(tokenizer), end_id=1)
    length, checksum = F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", length, checksum, "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source, for every order of applying them."""
    return filter_audit.audit_filters(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def manifest_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Writes a manifest of all documents and checks each against it, with every fifth text put in lower case by id."""
    documents = _table(spark, tables, "documents")
    known = ["doc_id", "source", "lang", "n_chars"]
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = documents.select(
        "source",
        "doc_id",
        merkle.row_digest(*map(F.col, known), F.col("text")).alias("leaf"),
        F.when(tampered, merkle.row_digest(*map(F.col, known), changed)).alias("claim"),
    )
    path = new_location(spark, "manifest")
    merkle.write_manifest(leaves, path)
    found = merkle.proofs(spark, path).withColumn("verified", F.col("folded_root") == F.col("root"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
