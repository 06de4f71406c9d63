"""The refresh and the audit run straight on text files, as the vendor delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpact.operators import audit as audit_ops
from corpact.operators import records as record_ops
from corpact.operators import refresh as refresh_ops
from corpact.plans import jobs
from corpact.sources import text_files
from corpact.sources.schemas import CHECK_LOG, STORE_COLUMNS
from corpact.sources.storage import VersionedTable, exists

#: Ex-dates last, as in files that a merge has written.
STORE_HEADERS = {zh: en for zh, en in text_files.RECORD_HEADERS.items() if en != "ex_date"} | {"除权除息日": "ex_date"}


def refresh_record_files(spark: SparkSession, stored: str, snapshot: str, root: str) -> DataFrame:
    """Merge the snapshot's record files into the stored ones and commit the result as new files under ``root``.

    ``stored`` and ``snapshot`` are folders of per-ticker files in either layout.
    Returns the refreshed store as read back from the new files.
    """
    old, new = (record_ops.parse_action_records(text_files.read_vendor_records(spark, folder)) for folder in (stored, snapshot))
    refreshed = refresh_ops.refresh_actions(old, new)
    pattern = F.when(F.col("merged"), F.date_format("ex_date", "yyyy/MM/dd")).otherwise(F.date_format("ex_date", "yyyy-MM-dd"))
    files = VersionedTable(spark, root)
    start, version = files.last_commit(), files.new_version()
    text_files.write_vendor_files(refreshed.withColumn("ex_date", pattern), version, STORE_HEADERS)
    files.commit(version, after=start)
    return record_ops.parse_action_records(text_files.read_vendor_records(spark, version)).select(*STORE_COLUMNS)


def audit_price_files(
    spark: SparkSession, origin: str, hfq: str, qfq: str, records: str, log: str, root: str
) -> DataFrame:
    """Audit the price files of three folders against the record files, and commit the updated log under ``root``.

    ``log`` is the previous log's file or folder; without one the log starts
    empty.  Returns the whole log as read back from its new text file.
    """
    bars = text_files.read_vendor_bars(spark, origin).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    series = [text_files.read_vendor_series(spark, folder, name) for folder, name in ((hfq, "hfq_close"), (qfq, "qfq_close"))]
    stored = record_ops.parse_action_records(text_files.read_vendor_records(spark, records))
    previous = text_files.read_audit_log_file(spark, log) if exists(spark, log) else spark.createDataFrame([], CHECK_LOG)
    rows = audit_ops.audit_rows(audit_ops.flagged_bars(audit_ops.audit_timeline(bars, stored, *series)))
    jobs.run_audit(spark, rows, audit_ops.load_audit_log(previous), root)
    version = VersionedTable(spark, root).current()
    return audit_ops.load_audit_log(text_files.read_audit_log_file(spark, version.rsplit("/", 1)[0] + "/text"))
