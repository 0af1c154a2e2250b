"""Jobs that apply the operators to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.llm import filter_audit, fingerprints, language, main_text, packing, passages, quality, sharding, similar_texts, similar_vectors, token_alignment, tokenizer, web_archive

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_file(folder: str | None = None) -> str:
    """The piece model's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    return passages.repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tokenizer.round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of documents that share most of their five-word sequences."""
    return similar_texts.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints of every document and of an edit of it, and how alike they are."""
    return fingerprints.edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "slot", "shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    return quality.score_quality(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "quality_score", "good")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training windows of 1024."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from normalised WARC files."""
    return web_archive.archived(spark.read.parquet(f"{folder}/pages.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest, chosen by their id, are held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = documents.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return language.identify_languages(documents, piece_file(), ~held_out).select("doc_id", "held_out", "lang_pred", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers fit together in every document."""
    return token_alignment.align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(), piece_file())


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, by source of the documents."""
    return filter_audit.audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
