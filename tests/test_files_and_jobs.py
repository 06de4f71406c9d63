"""Text files, versioned tables, restartable and incremental jobs.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corpact.operators import adjust
from corpact.operators.audit import load_audit_log
from corpact.operators.bars import judged_bars, quarantined
from corpact.operators.records import parse_action_records
from corpact.plans import jobs
from corpact.plans.incremental import run_incremental_adjust
from corpact.sources import text_files
from corpact.sources.schemas import CHECK_LOG
from corpact.sources.storage import VersionedTable
from corpact.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="corpact-files-")


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_dir(), "sf0.001"))


def test_versioned_table_keeps_last_commit_until_next(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.current() is None
    first = table.new_version()
    spark.range(3).write.parquet(first)
    table.commit(first)
    stopped = table.new_version()
    spark.range(5).write.parquet(stopped)
    assert table.current() == first
    assert spark.read.parquet(table.current()).count() == 3
    second = table.new_version()
    spark.range(7).write.parquet(second)
    assert table.commit(second) == 2
    assert spark.read.parquet(table.current()).count() == 7


def test_audit_log_text_round_trip_repairs_numbers(spark, scratch):
    log = spark.createDataFrame(
        [("000001", "20240110.0", "20240110.0", "20240104|20240110"), ("000002", "", "", None)], CHECK_LOG
    )
    text_files.write_single_file(load_audit_log(log), f"{scratch}/log", text_files.LOG_HEADERS)
    back = load_audit_log(text_files.read_audit_log_file(spark, f"{scratch}/log"))
    assert sorted(tuple(r) for r in back.collect()) == [
        ("000001", "20240110", "20240110", "20240104|20240110"),
        ("000002", "", "", ""),
    ]


def test_per_ticker_files_keep_leading_zeros_and_replace_only_written_tickers(spark, scratch):
    from pyspark.sql import types as T

    first = spark.createDataFrame([("000001", 1, "a"), ("000002", 1, "b")], "ticker string, n int, v string")
    text_files.write_per_ticker(first.select("n", "v", "ticker"), scratch, ["n"])
    again = spark.createDataFrame([("000002", 2, "c")], "ticker string, n int, v string")
    text_files.write_per_ticker(again.select("n", "v", "ticker"), scratch, ["n"])
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("v", T.StringType()),
                           T.StructField("ticker", T.StringType())])
    back = sorted(tuple(r) for r in text_files.read_per_ticker(spark, scratch, schema).collect())
    assert back == [(1, "a", "000001"), (2, "c", "000002")]


def test_misordered_file_header_is_an_error(spark, scratch):
    from pyspark.sql import types as T

    df = spark.createDataFrame([("000001", 1, "a")], "ticker string, n int, v string")
    text_files.write_per_ticker(df.select("v", "n", "ticker"), scratch, ["n"])
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("v", T.StringType()),
                           T.StructField("ticker", T.StringType())])
    with pytest.raises(Exception):
        text_files.read_per_ticker(spark, scratch, schema).collect()


def test_record_files_in_both_layouts_bind_by_header(spark, scratch):
    rows = [
        ("first", "000001", ",除权除息日,现金分红-现金分红比例,送转股份-送转总比例\n0,2024-01-04,5.0,\n"),
        ("merged", "000002", ",现金分红-现金分红比例,送转股份-送转总比例,除权除息日\n0,2.5,2.5,2024/01/09\n"),
        ("empty", "000003", ",除权除息日,现金分红-现金分红比例,送转股份-送转总比例\n"),
        ("log", "check_log", "代码,最后未记录调整日,未记录调整日,所有调整日\n000001,20240110.0,20240110.0,20240104|20240110\n"),
    ]
    for _, name, text in rows:
        with open(os.path.join(scratch, f"{name}.csv"), "wb") as f:
            f.write(text.encode("gbk"))
    got = sorted(
        (r.ticker, r.seq, r.ex_date, r.cash_per_10, r.bonus_per_10)
        for r in text_files.read_vendor_records(spark, scratch).collect()
    )
    assert got == [("000001", 0, "2024-01-04", 5.0, None), ("000002", 0, "2024/01/09", 2.5, 2.5)]
    log = load_audit_log(text_files.read_audit_log_file(spark, os.path.join(scratch, "check_log.csv")))
    assert [tuple(r) for r in log.collect()] == [("000001", "20240110", "20240110", "20240104|20240110")]


def test_refresh_job_resumes_after_a_stop(spark, tables, scratch):
    root = f"{scratch}/store"
    stopped = VersionedTable(spark, root).new_version()
    tables.fhps_stored.limit(5).write.parquet(f"{stopped}/store")
    path = jobs.run_refresh(spark, tables.fhps_stored, tables.fhps_incoming, root)
    again = jobs.run_refresh(spark, tables.fhps_stored, tables.fhps_incoming, root)
    first, second = jobs.read_store(spark, path), jobs.read_store(spark, again)
    assert VersionedTable(spark, root).current() == again
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_incremental_adjust_equals_full_and_skips_unchanged(spark, tables, scratch):
    recs = parse_action_records(tables.fhps_stored)
    early = tables.price_bars.where(F.col("trade_date") < dt.date(2025, 9, 1))
    got = run_incremental_adjust(spark, early, recs, scratch, chunks=2)
    want = adjust.adjust_prices(early, recs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    full = run_incremental_adjust(spark, tables.price_bars, recs, scratch, chunks=2)
    want = adjust.adjust_prices(tables.price_bars, recs)
    assert full.exceptAll(want).count() == 0 and want.exceptAll(full).count() == 0
    commits = len(os.listdir(f"{scratch}/manifest/_commits"))
    run_incremental_adjust(spark, tables.price_bars, recs, scratch, chunks=2)
    assert len(os.listdir(f"{scratch}/manifest/_commits")) == commits


def test_export_writes_one_gbk_file_per_ticker_with_the_date_last(spark, tables):
    import glob

    back = jobs.export_adjusted_bars(spark, tables.folder)
    root = jobs.job_root(spark, "export_adjusted_bars", tables.folder) + "/bars"
    local = root.replace("file:", "")
    folders = glob.glob(f"{local}/ticker=*")
    assert len(folders) == back.select("ticker").distinct().count()
    for folder in folders[:5]:
        files = glob.glob(f"{folder}/*.csv")
        assert len(files) == 1
        lines = open(files[0], "rb").read().decode("gbk").splitlines()
        assert lines[0].split(",")[-1] == "trade_date"
        dates = [line.rsplit(",", 1)[-1] for line in lines[1:]]
        assert dates == sorted(dates)


def test_approximate_quantiles_on_ties_nulls_and_single_values(spark):
    from corpact.operators.adjust import DAY_QUANTILES, return_quantiles

    # Made-up returns: heavy ties, negatives, NULLs and a day with one value.
    rows = [(dt.date(2024, 1, 2), float(v)) for v in [0] * 40 + [1] * 30 + [-2] * 20 + list(range(10))]
    rows += [(dt.date(2024, 1, 3), None), (dt.date(2024, 1, 3), 7.5)]
    df = spark.createDataFrame(rows, "trade_date date, actual_pct double")
    levels = list(DAY_QUANTILES)
    got = return_quantiles(df, "trade_date", DAY_QUANTILES)
    for row in got.collect():
        vals = sorted(v for d, v in rows if d == row.trade_date and v is not None)
        n = len(vals)
        assert row.n == n
        for q, value in zip(levels, [row.p01, row.p05, row.p25, row.p50, row.p75, row.p95, row.p99]):
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_command_line_writes_a_report(spark, tables, scratch):
    from corpact.__main__ import main
    from corpact.plans import refresh as refresh_plans

    out = f"{scratch}/status"
    main(["refresh-status", "--tables", tables.folder, "--out", out])
    got = spark.read.parquet(out)
    want = refresh_plans.refresh_status(spark, tables.folder)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_landing_withdraws_a_ticker_that_turns_conflicting(spark, scratch):
    when = dt.datetime(2024, 1, 3, 9)
    bar = lambda ticker, close, hours=0: (ticker, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, close, 5, 1.0, 0.0, when + dt.timedelta(hours=hours))
    schema = (
        "ticker string, trade_date date, open double, high double, low double, close double, "
        "volume long, amount double, reported_pct double, ingested_at timestamp"
    )
    first = [bar("000001", 1.0), bar("000002", 1.0), bar("000002", 1.0, hours=1)]
    assert {r.ticker for r in jobs.land_bars(spark, scratch, spark.createDataFrame(first, schema)).collect()} == {"000001", "000002"}
    later = [*first, bar("000002", 2.0, hours=2)]
    assert [r.ticker for r in jobs.land_bars(spark, scratch, spark.createDataFrame(later, schema)).collect()] == ["000001"]
    held = quarantined(jobs.landed_bars(spark, scratch)).orderBy("close").collect()
    assert [(r.ticker, r.close, r.n_versions, (r.last_ingested - r.first_ingested).seconds) for r in held] == [
        ("000002", 1.0, 2, 3600),
        ("000002", 2.0, 2, 0),
    ]


def test_validation_reads_the_raw_bars_once(tables):
    plan = judged_bars(tables.price_bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
