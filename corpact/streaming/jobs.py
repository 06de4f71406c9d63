"""Structured Streaming jobs: bars, vendor series and record snapshots as they land.

Each job reads landing folders with ``readStream`` and maintains its results
in a :class:`~corpact.streaming.buckets.BucketStore` from ``foreachBatch``:

* ``stream_bars`` keeps distinct bar versions, the clean bars, the
  quarantined conflicts and (given records) the adjusted bars;
* ``stream_audit`` keeps bar versions and both vendor series and the audit
  rows of every auditable ticker;
* ``stream_refresh`` keeps the snapshot rows received so far and the merged
  record store.

A micro-batch recomputes the whole history of the tickers it touches (the
history of a ticker lives in one bucket), so a bar arriving late, even out
of order, rewrites that ticker's later rows, and a conflicting bar withdraws
its ticker as soon as it lands.  Nothing is dropped for lateness: the state
holds every distinct row, so the bound on lateness only matters for how much
of a ticker's history a batch rewrites, and the result once all rows are in
equals the batch job over the same rows, whatever the order and batching.
Progress is checkpointed by Structured Streaming; with the idempotent bucket
commits, a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpact.operators import adjust as adjust_ops
from corpact.operators import audit as audit_ops
from corpact.operators import bars as bar_ops
from corpact.operators import refresh as refresh_ops
from corpact.operators import timeline as tl
from corpact.operators.records import parse_action_records
from corpact.sources.schemas import (
    ADJUSTED_COLUMNS,
    BAR_COLUMNS,
    FHPS_INCOMING,
    HFQ_BARS,
    LOG_COLUMNS,
    PRICE_BARS,
    QFQ_BARS,
    STORE,
    STORE_COLUMNS,
)
from corpact.streaming.buckets import BucketStore, with_bucket

BUCKETS = 16

VERSIONS = T.StructType(
    [f for f in PRICE_BARS.fields if f.name != "ingested_at"]
    + [T.StructField("first_ingested", T.TimestampNTZType()), T.StructField("last_ingested", T.TimestampNTZType())]
)


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source(spark: SparkSession, folder: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


def _merge_versions(old: DataFrame, raw: DataFrame, buckets: int) -> DataFrame:
    """Distinct bar versions of ``old`` state and new raw rows; min/max keep it idempotent."""
    new = tl.bar_versions(raw).drop("n_rows")
    both = old.unionByName(with_bucket(new, buckets))
    return both.groupBy(*BAR_COLUMNS, "bucket").agg(
        F.min("first_ingested").alias("first_ingested"), F.max("last_ingested").alias("last_ingested")
    )


def _as_raw(versions: DataFrame) -> DataFrame:
    return versions.select(*BAR_COLUMNS, F.col("first_ingested").alias("ingested_at"))


def stream_bars(
    spark: SparkSession,
    landing: str,
    root: str,
    records: DataFrame | None = None,
    max_files: int = 1,
    buckets: int = BUCKETS,
) -> BucketStore:
    """Maintain clean (and, with parsed ``records``, adjusted) bars from a landing folder.

    ``buckets`` sets how finely state is split: a micro-batch rewrites the
    buckets of the tickers it carries, so more buckets mean smaller rewrites.
    """
    store = BucketStore(spark, f"{root}/state", buckets)
    buckets = store.buckets

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = with_bucket(batch.select("ticker").distinct(), buckets).select("bucket").distinct()
        if touched.isEmpty():
            return
        staged = store.stage(f"b{batch_id}")
        old = store.read("versions", VERSIONS, touched)
        versions = staged.write("versions", _merge_versions(old, batch, buckets))
        riders = None
        if records is not None:
            riders = with_bucket(records, buckets).join(touched, "bucket", "left_semi").drop("bucket")
        day = tl.day_view(versions.select(*BAR_COLUMNS), riders)
        staged.write("clean", with_bucket(bar_ops.clean_from_day_view(day), buckets))
        quarantined = day.where(tl.is_bar() & (F.col("n_versions") > 1)).withColumn("trade_date", F.col("d"))
        staged.write("quarantine", with_bucket(quarantined.select(*BAR_COLUMNS, "n_versions"), buckets))
        if records is not None:
            adjusted = adjust_ops.adjusted_frame(tl.bars_only(tl.sequenced(day))).select(*ADJUSTED_COLUMNS)
            staged.write("adjusted", with_bucket(adjusted, buckets))
        staged.commit(touched)

    _run(_source(spark, landing, PRICE_BARS, max_files), process, f"{root}/checkpoint")
    return store


def clean_table(store: BucketStore) -> DataFrame:
    schema = T.StructType([f for f in PRICE_BARS.fields if f.name in BAR_COLUMNS])
    return store.read("clean", schema).select(*BAR_COLUMNS)


def adjusted_table(store: BucketStore) -> DataFrame:
    schema = T.StructType(
        [f for f in PRICE_BARS.fields if f.name in BAR_COLUMNS]
        + [T.StructField(c, T.DoubleType()) for c in ("prev_close", "actual_pct", "adj_factor")]
    )
    return store.read("adjusted", schema).select(*ADJUSTED_COLUMNS)


def stream_audit(
    spark: SparkSession,
    bars_landing: str,
    hfq_landing: str,
    qfq_landing: str,
    records: DataFrame,
    root: str,
    max_files: int = 1,
    buckets: int = BUCKETS,
) -> BucketStore:
    """Maintain audit rows of every auditable ticker while the three series land."""
    store = BucketStore(spark, f"{root}/state", buckets)
    buckets = store.buckets
    bars = _source(spark, bars_landing, PRICE_BARS, max_files).withColumn("kind", F.lit(tl.BAR))
    hfq = _source(spark, hfq_landing, HFQ_BARS, max_files).withColumn("kind", F.lit(tl.HFQ))
    qfq = _source(spark, qfq_landing, QFQ_BARS, max_files).withColumn("kind", F.lit(tl.QFQ))
    stream = bars.unionByName(hfq, allowMissingColumns=True).unionByName(qfq, allowMissingColumns=True)
    records = with_bucket(records, buckets)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = with_bucket(batch.select("ticker").distinct(), buckets).select("bucket").distinct()
        if touched.isEmpty():
            return
        staged = store.stage(f"b{batch_id}")
        old = store.read("versions", VERSIONS, touched)
        new_bars = batch.where(F.col("kind") == tl.BAR).select(*PRICE_BARS.fieldNames())
        versions = staged.write("versions", _merge_versions(old, new_bars, buckets))
        series = {}
        for name, schema, kind in (("hfq_close", HFQ_BARS, tl.HFQ), ("qfq_close", QFQ_BARS, tl.QFQ)):
            kept = store.read(name, schema, touched)
            new = with_bucket(batch.where(F.col("kind") == kind).select(*schema.fieldNames()), buckets)
            series[name] = staged.write(name, kept.unionByName(new).distinct())
        seq = audit_ops.audit_timeline(
            _as_raw(versions),
            records.join(touched, "bucket", "left_semi").drop("bucket"),
            series["hfq_close"].drop("bucket"),
            series["qfq_close"].drop("bucket"),
        )
        staged.write("audit_rows", with_bucket(audit_ops.audit_rows(audit_ops.flagged_bars(seq)), buckets))
        staged.commit(touched)

    _run(stream, process, f"{root}/checkpoint")
    return store


def audit_log(store: BucketStore, previous: DataFrame) -> DataFrame:
    """The previous log (as loaded) with the maintained audit rows upserted."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])
    rows = store.read("audit_rows", schema).select(*LOG_COLUMNS)
    return audit_ops.audit_log_upsert(audit_ops.load_audit_log(previous), rows)


def stream_refresh(
    spark: SparkSession,
    stored: DataFrame,
    incoming_landing: str,
    root: str,
    max_files: int = 1,
    buckets: int = BUCKETS,
) -> BucketStore:
    """Maintain the record store as snapshot rows land; ``stored`` is the starting store."""
    store = BucketStore(spark, f"{root}/state", buckets)
    buckets = store.buckets
    parsed = with_bucket(parse_action_records(stored), buckets)
    no_rows = spark.createDataFrame([], FHPS_INCOMING)
    if store.manifest.current() is None:
        staged = store.stage("initial")
        start = refresh_ops.refresh_actions(parsed.drop("bucket"), no_rows).select(*STORE_COLUMNS)
        staged.write("store", with_bucket(start, buckets))
        staged.commit(parsed.select("bucket"))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = with_bucket(batch.select("ticker").distinct(), buckets).select("bucket").distinct()
        if touched.isEmpty():
            return
        staged = store.stage(f"b{batch_id}")
        kept = store.read("incoming", FHPS_INCOMING, touched)
        received = staged.write("incoming", kept.unionByName(with_bucket(batch, buckets)).distinct())
        base = parsed.join(touched, "bucket", "left_semi").drop("bucket")
        merged = refresh_ops.refresh_actions(base, received.drop("bucket")).select(*STORE_COLUMNS)
        staged.write("store", with_bucket(merged, buckets))
        staged.commit(touched)

    _run(_source(spark, incoming_landing, FHPS_INCOMING, max_files), process, f"{root}/checkpoint")
    return store


def store_table(store: BucketStore) -> DataFrame:
    return store.read("store", STORE).select(*STORE_COLUMNS)
