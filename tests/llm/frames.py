"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None] | dict[int, str | None], langs: list[str | None] | None = None) -> DataFrame:
    """Documents with the given texts, numbered from 0 or by the given ids."""
    items = list(texts.items()) if isinstance(texts, dict) else list(enumerate(texts))
    langs = langs or ["en"] * len(items)
    rows = [(i, t, lang, "made-up", len(t or "")) for (i, t), lang in zip(items, langs, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = {r[key]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows
