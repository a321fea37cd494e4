"""The corpus jobs over a folder of Parquet tables, with production parameters.

Each takes a session and the folder that holds ``documents.parquet`` and its
sister tables.  The jobs that encode read the vocabulary files in the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm import (
    bpe,
    fill_middle,
    katz,
    language_id,
    mixing,
    near_dup,
    quality_rules,
    records,
    repeats,
    toxicity,
    trie_dedup,
    vantage,
    vector_codes,
)
from ordercraft.llm.arrow import batches, fresh_dir, stored

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as framed token-id records and describe what the files hold."""
    target = fresh_dir(spark, "token-records")
    records.write_records(_documents(spark, folder), vocabulary(), target, END_ID)
    return records.read_records(spark, target)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of sources takes of each document."""
    return mixing.mix(_documents(spark, folder))


def exact_text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return trie_dedup.exact_duplicates(_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of each document."""
    found = bpe.encode_and_decode(_documents(spark, folder), vocabulary())
    return found.select("doc_id", "ids", F.sha2(F.col("decoded").cast("binary"), 256)).mapInArrow(_digests, _DIGESTS)


def _digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and SHA-256 of ids, each taken as four bytes, the lowest first."""

    def rows():
        for batch in parts:
            for doc_id, ids, decoded in zip(*batch.columns, strict=True):
                data = ids.values.to_numpy().astype("<u4", copy=False)
                yield doc_id.as_py(), len(data), hashlib.sha256(data).hexdigest(), decoded.as_py()

    yield from batches(rows(), _DIGESTS)


def held_out(parts: int, part: int = 2) -> F.Column:
    """Whether a document belongs to the fixed part of the corpus that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the labels is held out."""
    docs = _documents(spark, folder)
    samples = language_id.sample(docs.where(~held_out(4)))
    return language_id.predict(docs, samples).withColumn("held_out", held_out(4))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by exact search."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vantage.nearest(vectors, F.col("vec_id") % 100 == 0, fresh_dir(spark, "vector-shards"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, from a chain of low quality and toxicity."""
    docs, names = _documents(spark, folder), ["low_quality", "toxic"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("low_quality", 1 - F.col("quality"))
    found = toxicity.score(docs, toxicity.train(docs, labels, names), names)
    return found.select("doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), "p_toxic", "p_low_quality")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dup.near_duplicates(_documents(spark, folder))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out of the model."""
    found = katz.score(_documents(spark, folder), ~held_out(7))
    return found.withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    found = repeats.remove_repeats(_documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors, and how much each loses."""
    vectors, target = spark.read.parquet(f"{folder}/embeddings.parquet"), fresh_dir(spark, "vector-codes")
    codes, books = vector_codes.compress(vectors, target, carried=("label",))
    codes = stored(codes, f"{target}/codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What every quality rule measures in each document, and whether the current policy keeps it."""
    found = stored(quality_rules.ledger(_documents(spark, folder)), fresh_dir(spark, "quality-ledger"))
    base = ~quality_rules.passes(1)
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        quality_rules.passes(2).alias("kept"),
        "failed",
    )


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, with digests of the texts."""
    found = fill_middle.fill_in_middle(_documents(spark, folder))
    return found.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )
