"""Readers for the Parquet tables of a data folder, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.sources.schemas import TABLES
from corpact.sources.storage import exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but an absent table reads as an empty one."""
    path = table_path(folder, name)
    if exists(spark, path):
        return spark.read.schema(TABLES[name]).parquet(path)
    return spark.createDataFrame([], TABLES[name])


class Tables:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def optional(self, name: str) -> DataFrame:
        return read_table_or_empty(self.spark, self.folder, name)
