"""Intermediate tables of the corpus jobs, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corpact.session import work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage: what was written survives a lost executor, and several
    readers share one computation.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
