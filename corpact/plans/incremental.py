"""Incremental price adjustment: rewrite only the tickers whose inputs changed.

Layout under the job's root folder:

* ``batches/batch=<id>/ticker=<code>/`` adjusted bars, written once per batch;
* ``manifest/`` a versioned table of ``(ticker, fingerprint, batch)`` naming,
  for every committed ticker, its input fingerprint and the batch holding its
  current rows.

A ticker's fingerprint is an order-independent digest of its distinct bar
versions and its dated records, so a re-delivered copy of a bar changes
nothing, while a new bar, a corrected value or a new record changes it.  A run
compares fingerprints with the committed manifest, recomputes the whole
history of changed tickers only, and commits them in hash chunks: each chunk
writes a new batch and then a new manifest version in one commit.  A run that
stops part way leaves earlier chunks committed and the table readable; the
next run finds their fingerprints current and only redoes the rest.  Readers
join the manifest to the batches, so rows of abandoned batches are never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpact.operators import adjust as adjust_ops
from corpact.operators import timeline as tl
from corpact.operators.records import parse_action_records
from corpact.plans.jobs import ADJUSTED_SCHEMA, job_root
from corpact.sources.schemas import ADJUSTED_COLUMNS, BAR_COLUMNS
from corpact.sources.storage import VersionedTable, exists
from corpact.sources.tables import Tables

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)
RECORD_KEY = ["ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10"]


def _digest(columns: list[str]) -> F.Column:
    missing = [F.col(c).isNull() for c in columns]  # the hash skips nulls, so a value that changes columns needs these
    return F.sum(F.xxhash64(*columns, *missing).cast("decimal(38,0)"))


def ticker_fingerprints(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """``(ticker, fingerprint)`` for every ticker with bars.

    Sums of row hashes are order independent and combine map-side, so the
    digest of a ticker never needs its rows gathered in one place.
    """
    versions = tl.bar_versions(raw_bars).select(*BAR_COLUMNS)
    bars = versions.groupBy("ticker").agg(_digest(BAR_COLUMNS).alias("h_bars"), F.count(F.lit(1)).alias("n_bars"))
    dated = records.where(F.col("ex_date").isNotNull()).select(*RECORD_KEY)
    recs = dated.groupBy("ticker").agg(_digest(RECORD_KEY).alias("h_recs"), F.count(F.lit(1)).alias("n_recs"))
    joined = bars.join(recs, "ticker", "left")
    parts = F.concat_ws(
        "|",
        F.col("h_bars").cast("string"),
        F.col("n_bars").cast("string"),
        F.coalesce(F.col("h_recs").cast("string"), F.lit("")),
        F.coalesce(F.col("n_recs").cast("string"), F.lit("0")),
    )
    return joined.select("ticker", F.sha2(parts, 256).alias("fingerprint"))


def _manifest(spark: SparkSession, table: VersionedTable) -> DataFrame:
    current = table.current()
    if current is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(current)


def read_incremental_table(spark: SparkSession, root: str) -> DataFrame:
    """The committed adjusted table: rows of each ticker's current batch only.

    Only batch folders the manifest still references are opened (their
    distinct names are few: each run adds at most one per chunk), so reads do
    not slow down as superseded batches accumulate.
    """
    schema = T.StructType([*ADJUSTED_SCHEMA.fields[:-1], T.StructField("batch", T.StringType()),
                           T.StructField("ticker", T.StringType())])
    table = VersionedTable(spark, f"{root}/manifest")
    if table.current() is None:
        return spark.createDataFrame([], schema).select(*ADJUSTED_COLUMNS)
    manifest = _manifest(spark, table)
    live = [row.batch for row in manifest.select("batch").distinct().collect()]
    paths = [f"{root}/batches/batch={b}" for b in live if exists(spark, f"{root}/batches/batch={b}")]
    if not paths:
        return spark.createDataFrame([], schema).select(*ADJUSTED_COLUMNS)
    rows = spark.read.schema(schema).option("basePath", f"{root}/batches").parquet(*paths)
    return rows.join(manifest.select("ticker", "batch"), ["ticker", "batch"], "left_semi").select(*ADJUSTED_COLUMNS)


def run_incremental_adjust(
    spark: SparkSession,
    raw_bars: DataFrame,
    records: DataFrame,
    root: str,
    chunks: int = 4,
) -> DataFrame:
    """Bring the adjusted table under ``root`` up to date with the inputs; return it.

    ``records`` are parsed records.  Tickers that lost all their bars leave
    the manifest; changed or new tickers are recomputed whole, chunk by chunk.
    """
    manifest_table = VersionedTable(spark, f"{root}/manifest")
    run_id = uuid.uuid4().hex
    fingerprints_path = f"{root}/runs/{run_id}/fingerprints"
    ticker_fingerprints(raw_bars, records).write.parquet(fingerprints_path)
    current = spark.read.parquet(fingerprints_path)

    committed = _manifest(spark, manifest_table)
    stale = committed.join(current, "ticker", "left_anti")
    if not stale.isEmpty():
        kept = committed.join(stale.select("ticker"), "ticker", "left_anti")
        version = manifest_table.new_version()
        kept.write.parquet(version)
        manifest_table.commit(version)

    chunk_of = F.pmod(F.hash("ticker"), F.lit(chunks))
    for chunk in range(chunks):
        committed = _manifest(spark, manifest_table)
        changed = current.where(chunk_of == chunk).join(
            committed.select("ticker", "fingerprint"), ["ticker", "fingerprint"], "left_anti"
        )
        if changed.isEmpty():
            continue
        batch = f"{run_id}-{chunk}"
        tickers = changed.select("ticker")
        adjusted = adjust_ops.adjust_prices(
            raw_bars.join(tickers, "ticker", "left_semi"), records.join(tickers, "ticker", "left_semi")
        )
        (
            adjusted.repartition("ticker")
            .sortWithinPartitions("ticker", "trade_date")
            .write.partitionBy("ticker")
            .parquet(f"{root}/batches/batch={batch}")
        )
        entries = changed.select("ticker", "fingerprint", F.lit(batch).alias("batch"))
        merged = committed.join(tickers, "ticker", "left_anti").unionByName(entries)
        version = manifest_table.new_version()
        merged.write.parquet(version)
        manifest_table.commit(version)
    return read_incremental_table(spark, root)


def adjust_prices_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the folder's adjusted table up to date, rewriting only changed tickers."""
    t = Tables(spark, folder)
    root = job_root(spark, "adjust_incremental", folder)
    return run_incremental_adjust(spark, t.price_bars, parse_action_records(t.fhps_stored), root)
