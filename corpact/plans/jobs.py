"""Jobs that write: adjusted tables, the record store, the audit log and exports.

Every job writes complete new outputs and then commits them (see
:mod:`corpact.sources.storage`): the store and the log are versioned tables,
so what a job reads stays readable until its successor is committed, and a
job that stops part way leaves only an uncommitted folder behind.  Re-running
a stopped job starts again from the same inputs and commits once.  Adjusted
bars are partitioned by ticker and written with dynamic partition overwrite,
so a run replaces exactly the tickers it processed.

Written tables are also how long plans are cut: a job reads back what it has
written instead of carrying the lineage of the computation forward.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpact.functions.columns import parse_date_text
from corpact.operators import adjust as adjust_ops
from corpact.operators import audit as audit_ops
from corpact.operators import bars as bar_ops
from corpact.operators import records as record_ops
from corpact.operators import refresh as refresh_ops
from corpact.session import work_folder
from corpact.sources import text_files
from corpact.sources.schemas import ADJUSTED_COLUMNS, BAR_COLUMNS, BAR_VALUES, LOG_COLUMNS, STORE, STORE_COLUMNS
from corpact.sources.storage import VersionedTable, for_many_files, spread_by_ticker
from corpact.sources.tables import Tables

RECORD_COLUMNS = ["ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10"]


def job_root(spark: SparkSession, job: str, folder: str) -> str:
    """A stable output root for ``job`` over the tables of ``folder`` in the shared work area."""
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_folder(spark, job, digest)


# --- adjusted bars ---------------------------------------------------------


def write_adjusted_table(adjusted: DataFrame, path: str) -> None:
    """Write adjusted bars as Parquet partitioned by ticker, replacing only those tickers."""
    rows = spread_by_ticker(adjusted.select(*ADJUSTED_COLUMNS)).sortWithinPartitions("ticker", "trade_date")
    (
        for_many_files(rows.write)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .parquet(path)
    )


ADJUSTED_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        *[
            T.StructField(c, T.LongType() if c == "volume" else T.DoubleType())
            for c in ADJUSTED_COLUMNS
            if c not in ("ticker", "trade_date")
        ],
        T.StructField("ticker", T.StringType()),
    ]
)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *[T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in BAR_VALUES],
        T.StructField("first_ingested", T.TimestampType()),
        T.StructField("last_ingested", T.TimestampType()),
        T.StructField("n_versions", T.LongType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)


def read_adjusted_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ADJUSTED_SCHEMA).parquet(path).select(*ADJUSTED_COLUMNS)


def land_bars(spark: SparkSession, root: str, raw_bars: DataFrame) -> DataFrame:
    """Validate ``raw_bars`` in one read and commit them as a version; returns its clean bars.

    A version holds every distinct bar, those of rejected tickers in a folder of
    their own (see :func:`landed_bars`).  Committing it withdraws the clean bars
    of a ticker that has turned conflicting since the version before.
    """
    table = VersionedTable(spark, f"{root}/bars")
    version = table.new_version()
    judged = bar_ops.judged_bars(raw_bars)
    ordered = judged.sortWithinPartitions("rejected", "ticker", "trade_date")
    ordered.write.partitionBy("rejected").parquet(version)
    table.commit(version)
    return clean_landed_bars(spark, root)


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The committed version that :func:`land_bars` wrote, as ``judged_bars`` gives it."""
    return spark.read.schema(LANDED_SCHEMA).parquet(VersionedTable(spark, f"{root}/bars").current())


def clean_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    return landed_bars(spark, root).where(~F.col("rejected")).select(*BAR_COLUMNS)


def write_record_quarantine(spark: SparkSession, root: str, stored: DataFrame) -> None:
    """Commit the stored records whose ex-date text is not a date."""
    invalid = record_ops.invalid_dates(record_ops.parse_action_records(stored), stored)
    table = VersionedTable(spark, f"{root}/quarantine/records")
    version = table.new_version()
    invalid.write.parquet(version)
    table.commit(version)


def run_adjust(
    spark: SparkSession,
    raw_bars: DataFrame,
    records: DataFrame,
    out_root: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate, land, adjust and write; returns the written rows of the processed tickers.

    ``records`` are parsed records; ``stored`` (raw store rows), when given,
    is checked for invalid ex-dates, which go to a quarantine.  The raw bars are
    read once; all later steps start from the landed ones.
    """
    clean = land_bars(spark, out_root, raw_bars)
    if stored is not None:
        write_record_quarantine(spark, out_root, stored)
    path = f"{out_root}/adjusted"
    write_adjusted_table(adjust_ops.adjust_clean_prices(clean, records), path)
    return read_adjusted_table(spark, path).join(clean.select("ticker").distinct(), "ticker", "left_semi")


def adjust_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust and write the watchlist's tickers only; returns their adjusted bars."""
    t = Tables(spark, folder)
    wanted = bar_ops.requested_tickers(t.watchlist)
    bars = t.price_bars.join(wanted, "ticker", "left_semi")
    stored = t.fhps_stored.join(wanted, "ticker", "left_semi")
    records = record_ops.parse_action_records(stored)
    return run_adjust(spark, bars, records, job_root(spark, "adjust_watchlist", folder), stored)


def export_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write each ticker's adjusted bars as its own GBK text file; return the rows read back.

    Files have a header and the trade date (``yyyy-MM-dd``) as the last column;
    a ticker's earlier output is replaced only when it is processed.
    """
    t = Tables(spark, folder)
    root = job_root(spark, "export_adjusted_bars", folder)
    clean = land_bars(spark, f"{root}/landed", t.price_bars)
    adjusted = adjust_ops.adjust_clean_prices(clean, record_ops.parse_action_records(t.fhps_stored))
    values = [c for c in ADJUSTED_COLUMNS if c not in ("ticker", "trade_date")]
    out = f"{root}/bars"
    text_files.write_per_ticker(
        adjusted.select("ticker", *values, F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date")),
        out,
        ["trade_date"],
    )
    file_schema = T.StructType(
        [
            *[T.StructField(c, T.LongType() if c == "volume" else T.DoubleType()) for c in values],
            T.StructField("trade_date", T.StringType()),
            T.StructField("ticker", T.StringType()),
        ]
    )
    back = text_files.read_per_ticker(spark, out, file_schema)
    return back.join(clean.select("ticker").distinct(), "ticker", "left_semi").select(
        "ticker",
        F.to_date("trade_date").alias("trade_date"),
        *values,
        F.col("trade_date").alias("trade_date_text"),
    )


# --- audit log ---------------------------------------------------------------


def run_audit(
    spark: SparkSession,
    rows: DataFrame,
    previous: DataFrame,
    log_root: str,
) -> DataFrame:
    """Write this run's audit ``rows``, upsert them into ``previous`` and commit the log.

    The run's rows are written first and read back, so the upsert does not
    recompute the audit; the merged log is written as a new version (Parquet
    plus a GBK text copy) and committed in one step.  Returns the run's rows.
    """
    table = VersionedTable(spark, log_root)
    version = table.new_version()
    rows.write.parquet(f"{version}/run_rows")
    run_rows = spark.read.parquet(f"{version}/run_rows")
    merged = audit_ops.audit_log_upsert(previous, run_rows)
    merged.write.parquet(f"{version}/log")
    text_files.write_single_file(spark.read.parquet(f"{version}/log"), f"{version}/text", text_files.LOG_HEADERS)
    table.commit(f"{version}/log")
    return run_rows


def committed_log(spark: SparkSession, log_root: str) -> DataFrame:
    version = VersionedTable(spark, log_root).current()
    return spark.read.parquet(version).select(*LOG_COLUMNS)


def audit_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the watchlist's tickers and upsert their rows into the log; returns their rows."""
    t = Tables(spark, folder)
    log_root = job_root(spark, "audit_log", folder)
    rows = _requested_audit_rows(t)
    return run_audit(spark, rows, audit_ops.load_audit_log(t.optional("check_log")), log_root)


def _requested_audit_rows(t: Tables) -> DataFrame:
    wanted = bar_ops.requested_tickers(t.watchlist)

    def narrow(df: DataFrame) -> DataFrame:
        return df.join(wanted, "ticker", "left_semi")

    records = narrow(record_ops.parse_action_records(t.fhps_stored))
    seq = audit_ops.audit_timeline(narrow(t.price_bars), records, narrow(t.hfq_bars), narrow(t.qfq_bars))
    return audit_ops.audit_rows(audit_ops.flagged_bars(seq))


def audit_actions_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every auditable ticker and commit the upserted log; returns the whole committed log.

    The previous log is the folder's ``check_log``; a stopped earlier attempt
    left at most an uncommitted version, which this run ignores.
    """
    t = Tables(spark, folder)
    log_root = job_root(spark, "audit_log_restart", folder)
    seq = audit_ops.audit_timeline(
        t.price_bars, record_ops.parse_action_records(t.fhps_stored), t.hfq_bars, t.qfq_bars
    )
    rows = audit_ops.audit_rows(audit_ops.flagged_bars(seq))
    run_audit(spark, rows, audit_ops.load_audit_log(t.optional("check_log")), log_root)
    return committed_log(spark, log_root)


def export_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the upserted audit log as one GBK text file; return it as read back from the file."""
    t = Tables(spark, folder)
    log_root = job_root(spark, "export_audit_log", folder)
    seq = audit_ops.audit_timeline(
        t.price_bars, record_ops.parse_action_records(t.fhps_stored), t.hfq_bars, t.qfq_bars
    )
    rows = audit_ops.audit_rows(audit_ops.flagged_bars(seq))
    run_audit(spark, rows, audit_ops.load_audit_log(t.optional("check_log")), log_root)
    version = VersionedTable(spark, log_root).current()
    text_path = version.rsplit("/", 1)[0] + "/text"
    return audit_ops.load_audit_log(text_files.read_audit_log_file(spark, text_path))


# --- record store -------------------------------------------------------------


def run_refresh(
    spark: SparkSession,
    stored: DataFrame,
    incoming: DataFrame,
    store_root: str,
    watchlist: DataFrame | None = None,
    failures: DataFrame | None = None,
) -> str:
    """Merge ``incoming`` into ``stored`` and commit the result as a new store version.

    ``stored`` is the raw store (ex-dates as text) the run starts from; a
    stopped run is resumed by calling again with the same inputs.  The status
    of the requested tickers is written into the same version.  Returns the
    committed store path.
    """
    table = VersionedTable(spark, store_root)
    version = table.new_version()
    refreshed = refresh_ops.refresh_actions(record_ops.parse_action_records(stored), incoming)
    refreshed.write.partitionBy("merged").parquet(f"{version}/store")
    if watchlist is not None and failures is not None:
        refresh_ops.refresh_status(watchlist, incoming, failures).write.parquet(f"{version}/status")
    table.commit(f"{version}/store")
    return f"{version}/store"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*STORE.fields, T.StructField("merged", T.BooleanType())])
    return spark.read.schema(schema).parquet(path)


def refresh_actions_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the store from the folder's snapshot and commit it; returns the committed store."""
    t = Tables(spark, folder)
    path = run_refresh(
        spark, t.fhps_stored, t.fhps_incoming, job_root(spark, "record_store", folder), t.watchlist, t.fetch_failures
    )
    return read_store(spark, path).select(*STORE_COLUMNS)


def export_action_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the refreshed store as per-ticker GBK files in a new version; return them read back.

    Merged tickers carry slashed ex-dates (``yyyy/MM/dd``), first-loaded
    tickers dashed ones, and a missing ex-date is written empty.
    """
    t = Tables(spark, folder)
    root = job_root(spark, "record_store_export", folder)
    store = read_store(spark, run_refresh(spark, t.fhps_stored, t.fhps_incoming, f"{root}/store"))
    text = F.coalesce(
        F.when(F.col("merged"), F.date_format("ex_date", "yyyy/MM/dd")).otherwise(
            F.date_format("ex_date", "yyyy-MM-dd")
        ),
        F.lit(""),
    )
    values = [c for c in STORE_COLUMNS if c not in ("ticker", "ex_date")]
    files = VersionedTable(spark, f"{root}/files")
    version = files.new_version()
    text_files.write_per_ticker(store.select("ticker", *values, text.alias("ex_date_text")), version, ["seq"])
    files.commit(version)
    file_schema = T.StructType(
        [*[f for f in STORE.fields if f.name in values], T.StructField("ex_date_text", T.StringType()),
         T.StructField("ticker", T.StringType())]
    )
    back = text_files.read_per_ticker(spark, version, file_schema)
    ex_date, _ = parse_date_text(F.col("ex_date_text"))
    return back.select(
        "ticker", "seq", ex_date.alias("ex_date"), *[c for c in values if c != "seq"],
        F.coalesce(F.col("ex_date_text"), F.lit("")).alias("ex_date_text"),
    ).select(*STORE_COLUMNS, "ex_date_text")


def refresh_and_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run: commit the refreshed store, then adjust every ticker with it and write the table."""
    t = Tables(spark, folder)
    root = job_root(spark, "refresh_and_adjust", folder)
    store = read_store(spark, run_refresh(spark, t.fhps_stored, t.fhps_incoming, f"{root}/store"))
    records = store.where(F.col("ex_date").isNotNull()).select(*RECORD_COLUMNS)
    return run_adjust(spark, t.price_bars, records, root)


def refresh_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the refreshed store, audit against it, upsert and commit the log; returns the run's rows."""
    t = Tables(spark, folder)
    root = job_root(spark, "refresh_and_audit", folder)
    store = read_store(spark, run_refresh(spark, t.fhps_stored, t.fhps_incoming, f"{root}/store"))
    records = store.where(F.col("ex_date").isNotNull()).select(*RECORD_COLUMNS)
    seq = audit_ops.audit_timeline(t.price_bars, records, t.hfq_bars, t.qfq_bars)
    rows = audit_ops.audit_rows(audit_ops.flagged_bars(seq))
    return run_audit(spark, rows, audit_ops.load_audit_log(t.optional("check_log")), f"{root}/log")


# --- the core jobs, as run in production ------------------------------------


def clean_price_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw bars and commit them, clean and quarantined ones apart; returns the clean bars as written."""
    return land_bars(spark, job_root(spark, "clean_price_bars", folder), Tables(spark, folder).price_bars)


def adjust_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust every ticker and write the table partitioned by ticker, with the landed bars."""
    t = Tables(spark, folder)
    records = record_ops.parse_action_records(t.fhps_stored)
    return run_adjust(spark, t.price_bars, records, job_root(spark, "adjust_prices", folder), t.fhps_stored)


def audit_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every auditable ticker, upsert into the previous log and commit it; returns this run's rows."""
    t = Tables(spark, folder)
    seq = audit_ops.audit_timeline(
        t.price_bars, record_ops.parse_action_records(t.fhps_stored), t.hfq_bars, t.qfq_bars
    )
    rows = audit_ops.audit_rows(audit_ops.flagged_bars(seq))
    previous = audit_ops.load_audit_log(t.optional("check_log"))
    return run_audit(spark, rows, previous, job_root(spark, "audit_actions", folder))


def refresh_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the snapshot, commit the store with the run's status, export it; returns the store."""
    t = Tables(spark, folder)
    path = run_refresh(
        spark, t.fhps_stored, t.fhps_incoming, job_root(spark, "refresh_actions", folder), t.watchlist,
        t.fetch_failures,
    )
    store = read_store(spark, path)
    text = F.coalesce(
        F.when(F.col("merged"), F.date_format("ex_date", "yyyy/MM/dd")).otherwise(
            F.date_format("ex_date", "yyyy-MM-dd")
        ),
        F.lit(""),
    )
    values = [c for c in STORE_COLUMNS if c not in ("ticker", "ex_date")]
    version = path.rsplit("/", 1)[0]
    files = store.select("ticker", *values, text.alias("ex_date_text"))
    text_files.write_per_ticker(files, f"{version}/files", ["seq"])
    return store.select(*STORE_COLUMNS)
