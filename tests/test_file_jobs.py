"""The refresh and the audit on text files equal those on tables; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from corpact.operators import audit
from corpact.operators.records import parse_action_records
from corpact.operators.refresh import refresh_actions
from corpact.plans import files
from corpact.sources import text_files
from corpact.sources.schemas import CHECK_LOG, STORE_COLUMNS
from corpact.sources.tables import Tables
from tests.conftest import data_dir

TEXTS = [None, "", " ", " padded\t", "10派5.39元(含税)", 'a "quoted", text', "two\nlines\r\nand more", "naïve 😀 한글 €", "\\N", '"', "null", "a\\u0041b", "，。"]
SCHEMA = "ticker string, seq long, ex_date string, cash_per_10 double, bonus_per_10 double, report_period string, plan_text string, progress string, record_date date, fetched_at timestamp_ntz"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="corpact-file-jobs-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def records(spark):
    """Stored records and a snapshot with awkward values; ticker 000002 is on one side only."""
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    stored = [("000001", i, f"2024/{i + 1:02d}/3", 0.1 + 0.2, 1e-17 * i, t, t, "实施方案", None, None) for i, t in enumerate(TEXTS[:11])]
    stored += [("000002", i, d, None, 12345678901.123457, "x", t, t, None, None) for i, (d, t) in enumerate(zip([None, "", "--", " 2024-1-2 "] * 4, TEXTS))]
    new = [("000001", i, f"2024-{i % 12 + 1}-3", 5.0, None, None, t, None, dt.date(2024, 1, 2), at) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(new, SCHEMA)


def test_refresh_keeps_every_value(spark, scratch, records):
    stored, new = records
    text_files.write_vendor_files(stored.where("ticker = '000001'"), f"{scratch}/fhps", text_files.RECORD_HEADERS)
    text_files.write_vendor_files(stored.where("ticker = '000002'"), f"{scratch}/fhps", files.STORE_HEADERS)
    text_files.write_single_file(spark.createDataFrame([("000001", "", "", "")], CHECK_LOG), f"{scratch}/fhps/check_log", text_files.LOG_HEADERS)
    text_files.write_vendor_files(new, f"{scratch}/snapshot", text_files.RECORD_HEADERS)
    with open(f"{scratch}/snapshot/000003.csv", "w", encoding="gbk") as empty:
        empty.write("序号," + ",".join(text_files.RECORD_HEADERS) + "\n")
    expected = refresh_actions(parse_action_records(stored), parse_action_records(new)).select(*STORE_COLUMNS)
    once = files.refresh_record_files(spark, f"{scratch}/fhps", f"{scratch}/snapshot", f"{scratch}/out")
    assert rows(once) == rows(expected)
    for folder, _, names in os.walk(f"{scratch}/out"):
        for name in names:
            if name.endswith(".csv"):
                with open(os.path.join(folder, name), encoding="gbk") as file:
                    assert file.readline().startswith("序号,现金分红")


def test_audit_equals_the_one_on_tables(spark, scratch):
    t = Tables(spark, os.path.join(data_dir(), "odd"))
    text_files.write_vendor_files(t.price_bars.withColumnRenamed("volume", "shares").selectExpr("*", "shares volume", "'，' note"), f"{scratch}/origin", {"备注": "note", **text_files.PRICE_HEADERS})
    text_files.write_vendor_files(t.hfq_bars.selectExpr("ticker", "date_format(trade_date, 'yyyy/M/d') trade_date", "hfq_close"), f"{scratch}/hfq", {"收盘": "hfq_close", "日期": "trade_date"})
    text_files.write_vendor_files(t.qfq_bars, f"{scratch}/qfq", {"日期": "trade_date", "收盘": "qfq_close"})
    stored = t.fhps_stored.selectExpr("*", "cast(null as date) record_date", "cast(null as timestamp_ntz) fetched_at")
    text_files.write_vendor_files(stored, f"{scratch}/fhps", text_files.RECORD_HEADERS)
    text_files.write_single_file(t.check_log, f"{scratch}/check_log", text_files.LOG_HEADERS)
    new = audit.audit_rows(audit.flagged_bars(audit.audit_timeline(t.price_bars, parse_action_records(t.fhps_stored), t.hfq_bars, t.qfq_bars)))
    folders = [f"{scratch}/{name}" for name in ("origin", "hfq", "qfq", "fhps")]
    log = files.audit_price_files(spark, *folders, f"{scratch}/check_log", f"{scratch}/log")
    assert rows(log) == rows(audit.audit_log_upsert(audit.load_audit_log(t.check_log), new))
    first = files.audit_price_files(spark, *folders, f"{scratch}/none", f"{scratch}/first")
    assert rows(first) == rows(new)
