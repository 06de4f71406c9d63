"""Runs that stop, change their settings or meet unusual files keep right results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from corpact.functions.columns import parse_date_text, requested
from corpact.plans.incremental import _digest
from corpact.sources.storage import VersionedTable, create_text, read_text
from corpact.sources.text_files import read_vendor_bars
from corpact.streaming.buckets import BucketStore


def test_a_value_that_changes_columns_changes_the_fingerprint(spark):
    rows = spark.createDataFrame([("a", 5.0, None), ("b", None, 5.0)], "ticker string, cash double, bonus double")
    found = rows.groupBy("ticker").agg(_digest(["cash", "bonus"]).alias("h")).select("h").distinct()
    assert found.count() == 2


def test_commit_files_appear_whole_and_are_never_replaced(spark):
    root = tempfile.mkdtemp()
    assert create_text(spark, f"{root}/x.txt", "one") and not create_text(spark, f"{root}/x.txt", "two")
    assert read_text(spark, f"{root}/x.txt") == "one"
    assert [n for n in os.listdir(root) if n.endswith(".tmp")] == []
    table = VersionedTable(spark, f"{root}/table")
    first = table.new_version()
    table.commit(first)
    open(f"{root}/table/_commits/000000002.txt.stopped.tmp", "w").close()  # a run that stopped while committing
    assert table.current() == first


def test_state_keeps_its_bucket_count(spark):
    root = tempfile.mkdtemp()
    assert BucketStore(spark, root, 4).buckets == 4
    assert BucketStore(spark, root, 8).buckets == 4


def test_all_white_space_is_trimmed(spark):
    row = spark.range(1).select(requested(F.lit("\t600000 \n")).alias("t"), parse_date_text(F.lit("\t2024/1/4　"))[0].alias("d")).first()
    assert row.t == "600000" and row.d == dt.date(2024, 1, 4)


def test_wide_price_files_with_slashed_dates(spark):
    folder = tempfile.mkdtemp()
    names = ["", "日期", *(f"x{i}" for i in range(38)), "收盘"]
    cells = ["0", "2024/1/4", *["1"] * 38, "12.5"]
    with open(f"{folder}/600000.csv", "w", encoding="gbk") as file:
        file.write(",".join(names) + "\n" + ",".join(cells) + "\n")
    row = read_vendor_bars(spark, folder).first()
    assert (row.ticker, row.trade_date, row.close) == ("600000", dt.date(2024, 1, 4), 12.5)
