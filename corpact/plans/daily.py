"""The daily cycle: each run builds on the record store and audit log that the last one left.

A run merges the day's vendor snapshot into the store, adjusts prices with the
refreshed records, audits them and updates the log.  A snapshot can only change
the results of its own tickers, so later runs adjust and audit just those.  The
store is committed last, and only if no other run has committed in between: a
run that stops before that is repeated whole by the next one, with the same
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpact.operators import adjust as adjust_ops
from corpact.operators import audit as audit_ops
from corpact.operators import records as record_ops
from corpact.operators import refresh as refresh_ops
from corpact.plans import jobs
from corpact.session import work_folder
from corpact.sources.schemas import STORE_COLUMNS
from corpact.sources.storage import VersionedTable
from corpact.sources.tables import Tables


def store_table(spark: SparkSession, root: str) -> VersionedTable:
    """The committed states of the cycle under ``root``: each has a ``store`` and the ``tickers`` known to it."""
    return VersionedTable(spark, f"{root}/state")


def read_daily_store(spark: SparkSession, root: str) -> DataFrame:
    """The record store that the last run committed."""
    return jobs.read_store(spark, f"{store_table(spark, root).current()}/store").select(*STORE_COLUMNS)


def known_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker that the store has ever held, and its latest snapshot since the first day."""
    return spark.read.schema("ticker string, last_fetched timestamp_ntz").parquet(f"{store_table(spark, root).current()}/tickers")


def _run(t: Tables, root: str, refreshed: DataFrame, tickers: DataFrame, previous_log: DataFrame, changed: DataFrame | None) -> None:
    """Write and commit one run; ``changed`` holds the tickers to adjust and audit, all if None."""
    spark, state = t.spark, store_table(t.spark, root)
    start, version = state.last_commit(), state.new_version()
    refreshed.write.partitionBy("merged").parquet(f"{version}/store")
    tickers.write.parquet(f"{version}/tickers")
    store = jobs.read_store(spark, f"{version}/store")
    records = store.where(F.col("ex_date").isNotNull()).select(*jobs.RECORD_COLUMNS)
    # Only bars of changed tickers are shuffled: a snapshot's tickers fit in every task.
    of_run = (lambda df: df) if changed is None else (lambda df: df.join(F.broadcast(changed), "ticker", "left_semi"))
    bars, records = of_run(t.price_bars), of_run(records)
    jobs.write_adjusted_table(adjust_ops.adjust_prices(bars, records), f"{root}/adjusted")
    timeline = audit_ops.audit_timeline(bars, records, of_run(t.hfq_bars), of_run(t.qfq_bars))
    jobs.run_audit(spark, audit_ops.audit_rows(audit_ops.flagged_bars(timeline)), previous_log, f"{root}/log")
    state.commit(version, after=start)


def run_new_snapshots(t: Tables, root: str) -> int:
    """Run the cycle for every snapshot not merged yet, day by day; returns the number of runs.

    The first run merges ``fhps_incoming`` into ``fhps_stored``.  Later snapshots
    come from ``fhps_updates``: all rows of a ticker with one ``fetched_at``.
    """
    spark, runs = t.spark, 0
    if store_table(spark, root).current() is None:
        stored = record_ops.parse_action_records(t.fhps_stored)
        tickers = t.fhps_stored.select("ticker").union(t.fhps_incoming.select("ticker")).distinct()
        tickers = tickers.withColumn("last_fetched", F.lit(None).cast("timestamp_ntz"))
        log = audit_ops.load_audit_log(t.optional("check_log"))
        _run(t, root, refresh_ops.refresh_actions(stored, t.fhps_incoming), tickers, log, None)
        runs = 1
    merged = known_tickers(spark, root)
    new = t.fhps_updates.join(merged, "ticker", "left").where("last_fetched is null or fetched_at > last_fetched").drop("last_fetched")
    # A ticker fetched twice on one day takes part in two runs.
    day = F.to_date("fetched_at")
    turn = F.dense_rank().over(Window.partitionBy("ticker", day).orderBy("fetched_at"))
    new = new.select("*", day.alias("day"), turn.alias("turn"))
    for at in new.select("day", "turn").distinct().orderBy("day", "turn").collect():
        snapshot = new.where((F.col("day") == at["day"]) & (F.col("turn") == at["turn"])).drop("day", "turn")
        known, fetched = known_tickers(spark, root), snapshot.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched"))
        refreshed = refresh_ops.refresh_actions(read_daily_store(spark, root), snapshot, known)
        tickers = known.unionByName(fetched).groupBy("ticker").agg(F.max("last_fetched").alias("last_fetched"))
        _run(t, root, refreshed, tickers, jobs.committed_log(spark, f"{root}/log"), fetched.select("ticker"))
        runs += 1
    return runs


def daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cycle over all snapshots of ``folder``, the first included; returns the store of the last run."""
    root = work_folder(spark, "daily_runs")
    run_new_snapshots(Tables(spark, folder), root)
    return read_daily_store(spark, root)
