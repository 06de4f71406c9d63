"""Writes of a file for each ticker are dealt over all tasks, also when the table is small; all rows are made up."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corpact.plans import jobs
from corpact.sources import text_files
from corpact.sources.schemas import ADJUSTED_COLUMNS


def write_text(df, folder):
    text_files.write_per_ticker(df.select("ticker", "trade_date", "close"), folder, ["trade_date"])


def one_bar_each(spark, tickers):
    values = [F.lit(1).cast("bigint" if c == "volume" else "double").alias(c) for c in ADJUSTED_COLUMNS[2:]]
    return spark.range(tickers).select(F.format_string("%06d", "id").alias("ticker"), F.lit("2024-01-02").cast("date").alias("trade_date"), *values)


@pytest.mark.parametrize("write", [jobs.write_adjusted_table, write_text])
def test_small_tables_are_written_by_all_tasks(spark, write):
    bars = one_bar_each(spark, 60)
    folder = tempfile.mkdtemp(prefix="corpact-spread-")
    write(bars.dropDuplicates(["ticker"]), folder)  # a shuffle by ticker comes before the write
    files = glob.glob(f"{folder}/ticker=*/part-*")
    assert len(files) == 60
    assert len({name.split("/part-")[1][:5] for name in files}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("write", [jobs.write_adjusted_table, write_text])
def test_one_new_file_for_each_ticker_on_a_local_disk(spark, write):
    folder = tempfile.mkdtemp(prefix="corpact-spread-")
    write(one_bar_each(spark, 5), folder)
    assert len(glob.glob(f"{folder}/ticker=*/*", include_hidden=True)) == 5  # no checksum files beside them


def test_folders_of_many_tickers_are_listed_in_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="corpact-listing-")
    bars = one_bar_each(spark, 60).select("ticker", F.lit(0).alias("序号"), F.col("trade_date").alias("日期"), F.col("close").alias("收盘"))
    text_files.write_per_ticker(bars, folder, ["日期"])
    spark.sparkContext.setJobGroup("listing", "read the files of 60 tickers")
    try:
        assert text_files.read_vendor_bars(spark, folder).count() == 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup("listing") for i in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism


def test_vendor_files_stand_side_by_side_on_a_local_disk(spark):
    folder = tempfile.mkdtemp(prefix="corpact-vendor-")
    text_files.write_vendor_files(one_bar_each(spark, 60), folder, text_files.PRICE_HEADERS)
    assert sorted(os.listdir(folder)) == [f"{i:06d}.csv" for i in range(60)]  # no folders, whose permissions cost a process each


def test_vendor_files_keep_tickers_and_rows_over_several_batches(spark):
    tickers = ["000001", "a/b", "50%", "深", " x"]
    bars = spark.createDataFrame([(t, i, float(i)) for t in tickers for i in range(5)], "ticker string, seq long, close double")
    folder, key = tempfile.mkdtemp(prefix="corpact-vendor-"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 2)
    try:
        text_files.write_vendor_files(bars.withColumn("trade_date", F.lit("2024-01-02")), folder, {"日期": "trade_date", "收盘": "close"})
    finally:
        spark.conf.set(key, before)
    back = text_files.read_vendor_series(spark, folder, "close").select("ticker", "close")
    assert len(os.listdir(folder)) == len(tickers)
    assert sorted(map(tuple, back.collect())) == sorted((t, float(i)) for t in tickers for i in range(5))


def test_rows_meet_their_header_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="corpact-vendor-")
    text_files.write_vendor_files(one_bar_each(spark, 5), folder, text_files.PRICE_HEADERS)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        plan = text_files.read_vendor_bars(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("FileScan csv") == 1  # headers are found without splitting every line into cells again
