"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpact.llm import contamination, fill_middle, language, language_model, lines, packing, pii, quality, resampling, tokens, top_products, warc
from corpact.llm import near_duplicates as near
from corpact.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, and list the records read back."""
    archives = work_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k SentencePiece vocabulary."""
    return tokens.token_report(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    return language.language_report(_table(spark, folder, "documents"), held_out=part == 2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that reviewers found good and not toxic."""
    return _table(spark, folder, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, judged by trusted text."""
    return quality.judged_documents(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat or nearly repeat earlier ones in the corpus."""
    return lines.repeats_by_document(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products.top_products(_table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model of six sevenths of the corpus."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_model.scored_documents(_table(spark, folder, "documents"), held_out=part == 2)


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the word use of the benchmark texts."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as digests, with the text rebuilt."""
    return fill_middle.infill_report(_table(spark, folder, "documents"))
