"""The language-model data jobs, each over the whole tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.class_model import score_texts
from txrisk.llm.decontamination import find_leaks
from txrisk.llm.divergence import source_divergence
from txrisk.llm.manifest import build_manifest, proof_digest
from txrisk.llm.near_duplicates import near_duplicates
from txrisk.llm.piece_codec import encode_documents
from txrisk.llm.sharding import shard_by_size
from txrisk.llm.similarity_join import join_similar
from txrisk.llm.token_counts import token_counts
from txrisk.llm.token_files import token_file_index
from txrisk.llm.toxicity import score_toxicity, train_toxicity
from txrisk.llm.vector_search import top_k
from txrisk.llm.warc import archived_pages
from txrisk.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """A stable fold number for each id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same, and which one stands for each group?"""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def balanced_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Into which of 24 shards of nearly equal bytes does each document go, and where in it?"""
    return shard_by_size(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five embeddings match each query embedding (every fiftieth id) best?"""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens has each document, and which exceed a 4096-token context?"""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which ids does each document hold in the memory-mapped training files, and where?"""
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    return token_file_index(read_table(spark, data_dir, "documents"), definition, end_id=2)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of each document, with both round trips checked."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur in which documents, also slightly edited?"""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic? A fifth of the documents is held out from learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    weights = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do the web archives written from the pages hold, read back record by record?"""
    return archived_pages(read_table(spark, data_dir, "pages"), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable is each text under a class-based model of nine tenths of the documents?"""
    held_out = fold("doc_id", 10) == 0
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far does the vocabulary of each source lie from the others, and which terms set it apart?"""
    return source_divergence(read_table(spark, data_dir, "documents"))


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are joined by links of at least 80% common five-word sequences?"""
    return join_similar(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the manifest of all documents show which texts changed on their way?

    Every fifth document, by its id, is checked with its text in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(fold("doc_id", 5) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    return build_manifest(read_table(spark, data_dir, "documents"), delivered=changed).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
