"""Each operator applied to its whole table, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (bpe, divergence, fingerprint, mixing, mixture, naming, neardup, prefix_trie, quality, sharding,
                           token_files, topk)
from fleetlake.llm.tables import saved
from fleetlake.session import new_run_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode the ids again."""
    return bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their five-word shingles."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def token_file_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path,
                                  _tokenizer("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.document_positions(spark, path)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes from each document."""
    sizes = saved(_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")),
                  "document-sizes")
    return (mixing.allocate_copies(sizes)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal bytes."""
    return sharding.balanced_shards(_table(spark, tables_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return fingerprint.edited_fingerprints(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is clean prose, from a classifier trained without labels."""
    return quality.score_quality(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products with all other vectors, for every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return mixture.score_texts(_table(spark, tables_dir, "documents"), held_out)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversation beginnings, with groups of twenty sharing up to three first turns."""
    turns = prefix_trie.turn_sequences(_table(spark, tables_dir, "conversations"))
    return prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, A to Z compared without case."""
    return naming.equal_texts(_table(spark, tables_dir, "documents"))
