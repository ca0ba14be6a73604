"""Prepare a document table for language model training.

Junk goes first, then all but one document of each near-duplicate group.  What
is left is mixed to the sources' target weights and encoded.  Every stage is
written as Parquet before the next one starts, so a stopped run loses at most
one stage and a lost executor only its running tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, mixing, neardup, quality
from fleetlake.llm.tables import saved


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier takes for clean prose."""
    return quality.classified(docs).where("keep").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each near-duplicate group.

    Rows are told apart by a stored number, since a doc_id may be missing or
    repeated.  A row without doc_id is kept only if no relative has one.
    """
    numbered = saved(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")),
                     "numbered-documents")
    # Keys order rows by doc_id, missing ones last.
    key = F.struct(F.col("document.doc_id").isNull().alias("missing"), "document.doc_id", "row")
    groups = neardup.near_duplicates(numbered.select(key.alias("doc_id"), "document.text"), percent=80)
    dropped = groups.where("NOT kept").select("doc_id.row")
    return numbered.join(dropped, "row", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target weight."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its byte-level BPE ids."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
