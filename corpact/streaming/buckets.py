"""State tables for streaming jobs, kept per ticker bucket.

Every ticker belongs to one of ``n`` buckets (a hash of its code).  A
micro-batch reads the state of the buckets its rows touch, merges its rows,
writes the new contents of those buckets into a folder of its own, and then
commits a new bucket manifest naming, for every bucket, the batch folder that
holds its current contents.  Readers follow the manifest:

* a stopped micro-batch never committed, so its folder is never read;
* a replayed micro-batch writes a fresh folder and commits again; the merges
  are idempotent (distinct rows, min/max), so the result is unchanged;
* buckets a batch does not touch are neither read nor rewritten, so the cost
  of a micro-batch follows the tickers it carries, not the table size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpact.sources.storage import VersionedTable, create_text, exists, read_text

MANIFEST = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.StringType())])


def bucket_of(ticker: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", bucket_of(F.col("ticker"), buckets))


class BucketStore:
    """Named parts (tables) kept per bucket under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = self._kept_count(buckets)
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def _kept_count(self, buckets: int) -> int:
        """The bucket count that the state was begun with; ``buckets`` counts for new state only."""
        path = f"{self.root}/bucket_count.txt"
        create_text(self.spark, path, str(buckets))
        return int(read_text(self.spark, path))

    def _manifest(self) -> DataFrame:
        current = self.manifest.current()
        if current is None:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(current)

    def read(self, part: str, schema: T.StructType, touched: DataFrame | None = None) -> DataFrame:
        """Current rows of ``part`` (with a ``bucket`` column), for ``touched`` buckets or all.

        Only the folders the manifest names are opened: one per bucket, so the
        cost of a read does not grow with the number of batches written
        before.  The manifest has at most one row per bucket, so it is read on
        the driver to build the list of folders.
        """
        full = T.StructType(
            [*schema.fields, T.StructField("batch", T.StringType()), T.StructField("part", T.StringType()),
             T.StructField("bucket", T.IntegerType())]
        )
        entries = self._manifest()
        if touched is not None:
            entries = entries.join(touched.select("bucket").distinct(), "bucket", "left_semi")
        paths = [
            f"{self.root}/data/batch={row.batch}/part={part}/bucket={row.bucket}"
            for row in entries.collect()
        ]
        paths = [p for p in paths if exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], full).drop("batch", "part")
        rows = self.spark.read.schema(full).option("basePath", f"{self.root}/data").parquet(*paths)
        return rows.drop("batch", "part")

    def stage(self, label: str) -> StagedBatch:
        return StagedBatch(self, f"{label}-{uuid.uuid4().hex[:8]}")


class StagedBatch:
    """The new contents of some buckets, written part by part and committed once."""

    def __init__(self, store: BucketStore, batch: str):
        self.store = store
        self.batch = batch

    def _path(self, part: str) -> str:
        return f"{self.store.root}/data/batch={self.batch}/part={part}"

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write ``df`` (with ``bucket``) as this batch's ``part``; return it read back."""
        df.write.partitionBy("bucket").parquet(self._path(part))
        schema = df.schema
        return self.store.spark.read.schema(schema).parquet(self._path(part))

    def commit(self, touched: DataFrame) -> None:
        """Point the ``touched`` buckets (a one-column ``bucket`` frame) at this batch."""
        entries = touched.select("bucket").distinct().withColumn("batch", F.lit(self.batch))
        merged = self.store._manifest().join(entries.select("bucket"), "bucket", "left_anti").unionByName(entries)
        version = self.store.manifest.new_version()
        merged.write.parquet(version)
        self.store.manifest.commit(version)
