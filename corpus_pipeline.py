"""Prepare a document collection for training a language model.

Stages, each written as Parquet before the next one reads it: drop toxic
documents, keep one document of each near-duplicate group, drop documents that
hold benchmark items, encode the rest to SentencePiece ids. Every stage passes
all other rows and columns on unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.decontamination import without_leaks
from txrisk.llm.jobs import tokenizer_file
from txrisk.llm.near_duplicates import near_duplicates
from txrisk.llm.piece_codec import encode_documents
from txrisk.llm.storage import materialize, select_documents
from txrisk.llm.toxicity import score_toxicity, train_toxicity
from txrisk.sources.tables import read_table

# Texts go to the Python workers so many bytes at a time: a batch is held several
# times over by the executor and its worker.
BATCH_BYTES = "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with the session set to send texts in batches of ``BATCH_BYTES``."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier trained on the labelled ones does not call toxic."""
    weights = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return select_documents(docs, score_toxicity(docs, weights).where("predicted = 1"), keep=False)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return select_documents(docs, near_duplicates(docs).where("not kept"), keep=False)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of each document, with both round trips checked."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
