"""Prepare a corpus of documents for training: filter, deduplicate, clean and pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents its predecessor
kept.  A stage's result is written to the shared folder and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.llm import packing, passages, quality, similar_texts
from relaylens.llm.jobs import tokenizer_file
from relaylens.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier refuses."""
    return quality.score_quality(docs).where("good").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal rows and of documents that are near copies of each other, keep one row: that with the smallest ``doc_id``.

    Rows are told apart by all their columns, as a ``doc_id`` may be missing or stand for several texts.
    """
    missing = [F.col(c).isNull() for c in docs.columns]  # the hash itself skips nulls
    rows = docs.withColumn("row", F.xxhash64(*docs.columns, *missing))
    repeated = written(rows.groupBy("row").count().where("count > 1").select("row"), "repeated_rows")
    rows = rows.join(repeated, "row", "left_anti").unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    groups = similar_texts.similar_documents(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "group_id")
    members = written(rows.select("row", "doc_id").join(groups, "row"), "group_members")
    first = members.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
    copies = written(members.join(first, "row", "left_anti").select("row"), "copies")
    return rows.join(copies, "row", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of earlier documents out of the texts; documents with nothing else go."""
    cleaned = passages.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training windows."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
