"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` run in order.  Each takes a session, the documents that its
predecessor kept and the folder of input tables, and returns the documents to
go on with; the last returns the token ids and the decoded text of each.
Texts without a language go first, then exact and near copies; the rest is
mixed to the target weights of its sources and encoded.

An empty table passes through every stage as an empty table.  In a table
without labelled languages, only texts without a letter go at the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.llm import bpe, language_id, mixing, near_dup, trie_dedup
from ordercraft.llm.arrow import fresh_dir, stored
from ordercraft.llm.queries import vocabulary


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language; learns from the labelled ones."""
    return language_id.drop_unidentified(docs, language_id.sample(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text."""
    return trie_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents up to each source's share; small sources repeat."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe.encode_and_decode(docs, vocabulary())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = fresh_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{target}/{i}")
    return docs
