"""The corpus operators applied to whole tables: each function takes a Spark session and the folder
with the tables. Digests stand in for texts and ids where a result would repeat the input."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    backoff_lm,
    bpe_codec,
    exact_dedup,
    line_dedup,
    ngram_join,
    secret_scan,
    shard_layout,
    source_mixing,
    toxicity,
    unigram_counts,
    vector_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int) -> Column:
    """One part in so many of the documents, by their doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys, hexadecimal keys and random-looking tokens in documents."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_random")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of documents, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels"), ~_held_out(4))
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out(4).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of documents, learned from six sevenths of them."""
    scored = backoff_lm.score_documents(_table(spark, folder, "documents"), ~_held_out(7))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of documents, and the texts decoded from them."""
    encoded = bpe_codec.encode_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of documents."""
    vocabulary = unigram_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return unigram_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_join.link_documents(_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that nearly coincide."""
    return vector_dedup.link_vectors(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, and its place there; shards hold equally many, equal texts lie together."""
    dealt = shard_layout.shard_documents(_table(spark, folder, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
