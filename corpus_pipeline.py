"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and
works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.llm import queries
from corpact.llm.contamination import without_benchmark_leaks
from corpact.llm.lines import without_repeated_lines
from corpact.llm.near_duplicates import without_near_duplicates
from corpact.llm.packing import pack_documents
from corpact.llm.quality import without_poor_documents
from corpact.llm.store import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return without_poor_documents(docs, queries.trusted_documents(spark, folder))


def keep_one_of_each_line(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat earlier ones out of the texts."""
    return without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", keep_one_of_each_line),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
