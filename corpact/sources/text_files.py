"""GBK text files: the vendor's per-ticker files in, per-ticker exports out.

Reading binds columns by their header names, file by file, never by position:
the vendor's record files come in two layouts whose columns are in different
orders, and one directory scan bound by position would silently swap them.
Every file is read once with a generic all-text schema; header rows are
recognised by their column names, give a small per-file layout table (one row
per file), and each data row picks its cells through its file's layout.  No
file list or header passes through the driver.

Cells keep every value: text that holds anything but plain characters of the
encoding (line breaks, quotes, padding, characters that GBK lacks, or nothing at
all) is written as a JSON string in ASCII, so that each row stays on one line,
and a missing value is an empty cell.

Exports use one output folder per ticker (``ticker=<code>``), rows in date
order, and dynamic partition overwrite, so a run replaces exactly the tickers
it wrote and leaves every other ticker's output alone; each ticker's new
files become visible together when the job commits.  Files in the vendor's form
stand side by side in one folder, ``<code>.csv`` each, when it is on a local disk.
"""

from __future__ import annotations

import csv
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpact.functions.columns import parse_date_text
from corpact.session import enable_gbk, few_listing_tasks
from corpact.sources.storage import for_many_files, local_path, spread_by_ticker

ENCODING = "GBK"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
#: Stands for a missing ticker in file names, as in Spark's own folder names.
NO_TICKER = "__HIVE_DEFAULT_PARTITION__"

# Vendor column headers, in file order of the vendor's price files, and the
# names they get here.  The first three are the ones the adjustment reads.
PRICE_HEADERS = {
    "日期": "trade_date",
    "收盘": "close",
    "涨跌幅": "reported_pct",
    "开盘": "open",
    "最高": "high",
    "最低": "low",
    "成交量": "volume",
    "成交额": "amount",
}
# Vendor headers of the dividend and bonus-share record files.
RECORD_HEADERS = {
    "除权除息日": "ex_date",
    "现金分红-现金分红比例": "cash_per_10",
    "送转股份-送转总比例": "bonus_per_10",
    "报告期": "report_period",
    "现金分红-现金分红比例描述": "plan_text",
    "方案进度": "progress",
    "股权登记日": "record_date",
    "抓取时间": "fetched_at",
}
# Exact ticker text, for tickers that can't be a file name as they are.
CODE_HEADER = "代码"
# Headers of the audit log file; its first column holds the ticker.
LOG_HEADERS = {
    "代码": "ticker",
    "最后未记录调整日": "last_missing",
    "未记录调整日": "missing_dates",
    "所有调整日": "all_dates",
}


# ASCII without quotes and backslashes, Chinese characters and full-width forms, with no blanks at the ends.
PLAIN_TEXT = r"^(?! )[ !#-\[\]-~\u3001\u3002\u4E00-\u9FA5\uFF01-\uFF5E]+(?<! )$"


def text_cell(text: Column) -> Column:
    """``text`` as a cell of a text file; see the module's docstring."""
    json = F.to_json(F.struct(text.alias("v")), {"writeNonAsciiCharacterAsCodePoint": "true"})
    return F.when(text.rlike(PLAIN_TEXT), text).otherwise(F.substring(json, F.lit(6), F.length(json) - 6))


def cell_text(cell: Column) -> Column:
    """The text that :func:`text_cell` wrote; other cells are taken as they are."""
    parsed = F.from_json(F.concat(F.lit('{"v":'), cell, F.lit("}")), "v string")["v"]
    return F.when(cell.startswith('"'), F.coalesce(parsed, cell)).otherwise(cell)


def _cells_of(df: DataFrame, keep: str = "ticker") -> list[Column]:
    """The columns of ``df`` with texts as cells, but for the folder column ``keep``."""
    return [text_cell(F.col(f"`{c}`")).alias(c) if t == "string" and c != keep else F.col(f"`{c}`") for c, t in df.dtypes]


def _widest(spark: SparkSession, folder: str) -> int:
    """Cells that the widest row under ``folder`` can have, by its commas; no GBK character holds a comma's byte."""
    with few_listing_tasks(spark):
        lines = spark.read.option("recursiveFileLookup", True).text(folder)
    return 1 + (lines.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","))))).first()[0] or 0)


def _generic(spark: SparkSession, folder: str, multiline: bool) -> DataFrame:
    enable_gbk(spark)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(_widest(spark, folder))])
    reader = (
        spark.read.schema(schema)
        .option("header", False)
        .option("encoding", ENCODING)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )
    with few_listing_tasks(spark):
        rows = reader.csv(folder)
    return rows.select("*", F.col("_metadata.file_path").alias("file_path"))


def _lines_with(spark: SparkSession, folder: str, text: str, columns: list[str]) -> DataFrame:
    """``file_path`` and ``cells`` of the lines that hold ``text``; no other line is decoded or split."""
    with few_listing_tasks(spark):
        lines = spark.read.option("recursiveFileLookup", True).text(folder)
    line = F.col("value").cast("binary")
    found = lines.where(F.contains(line, F.lit(bytearray(text.encode(ENCODING)))))
    cells = F.from_csv(F.decode(line, ENCODING), ", ".join(f"{c} string" for c in columns), {"escape": '"'})
    split = found.select(cells.alias("line"), F.col("_metadata.file_path").alias("file_path"))
    return split.select("file_path", F.array(*[F.col("line")[c] for c in columns]).alias("cells"))


def _cells(rows: DataFrame) -> Column:
    return F.array(*[F.col(c) for c in rows.columns if c != "file_path"])


def read_by_header(
    spark: SparkSession, folder: str, headers: dict[str, str], anchor: str, multiline: bool = False
) -> DataFrame:
    """Rows of every CSV file under ``folder``, columns bound by header name.

    ``anchor`` is a header every file of the kind carries; a row holding it is
    that file's header row.  Output: ``file_path``, ``c0`` (the first cell, a
    row label in the vendor's files) and one text column per ``headers``
    value (NULL when a file lacks that column).

    The layouts are sent to every task, so that no data row has to be shuffled to
    meet its own.  There is one for each file, and Spark keeps the list of files
    on the driver anyway.
    """
    generic = _generic(spark, folder, multiline)
    rows = generic.select("file_path", "c0", _cells(generic).alias("cells"))
    is_header = F.array_contains("cells", anchor)
    candidates = rows if multiline else _lines_with(spark, folder, anchor, generic.columns[:-1])
    layouts = (
        candidates.where(is_header)
        .groupBy("file_path")
        .agg(
            F.max(
                F.struct(*[F.array_position("cells", zh).cast("int").alias(en) for zh, en in headers.items()])
            ).alias("layout")
        )
    )
    data = rows.where(~F.coalesce(is_header, F.lit(False)))
    picked = [
        F.when(F.col("layout")[en] > 0, F.element_at("cells", F.col("layout")[en])).alias(en) for en in headers.values()
    ]
    texts = data.join(F.broadcast(layouts), "file_path").select("file_path", "c0", *picked)
    return texts.select("file_path", "c0", *[cell_text(F.col(en)).alias(en) for en in headers.values()])


def _ticker() -> Column:
    """The ticker of a row: its code cell, else its ``ticker=<code>`` folder, else the file name ``<code>.csv``."""
    folder = F.regexp_extract(F.col("file_path"), r"/ticker=([^/]+)/[^/]*$", 1)
    name = F.regexp_extract(F.col("file_path"), r"([^/]+)\.csv$", 1)
    return F.coalesce("code", F.when(folder != "", folder).otherwise(name))


def read_vendor_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker price files (``<ticker>.csv``) as a typed bar table; ticker from the file name."""
    rows = read_by_header(spark, folder, {**PRICE_HEADERS, CODE_HEADER: "code"}, "日期")
    return rows.select(
        _ticker().alias("ticker"),
        parse_date_text("trade_date")[0].alias("trade_date"),
        *[F.col(c).try_cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.coalesce(F.col("volume").try_cast("bigint"), F.col("volume").try_cast("double").cast("bigint")).alias("volume"),
        F.col("amount").try_cast("double").alias("amount"),
        F.col("reported_pct").try_cast("double").alias("reported_pct"),
    )


def read_vendor_series(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Per-ticker adjusted price files (hfq or qfq) as ``(ticker, trade_date, <name>)``."""
    rows = read_by_header(spark, folder, {"日期": "trade_date", "收盘": "close", CODE_HEADER: "code"}, "日期")
    return rows.select(
        _ticker().alias("ticker"),
        parse_date_text("trade_date")[0].alias("trade_date"),
        F.col("close").try_cast("double").alias(name),
    )


def read_vendor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker record files of the store or a snapshot, either layout, with ex-dates kept as text.

    The audit log file, which sits in the same folder, lacks the ex-date
    header and so is skipped.  ``seq`` is the file's row label.
    """
    rows = read_by_header(spark, folder, {**RECORD_HEADERS, CODE_HEADER: "code"}, "除权除息日", multiline=True)
    return rows.select(
        _ticker().alias("ticker"),
        F.col("c0").try_cast("bigint").alias("seq"),
        "ex_date",
        F.col("cash_per_10").try_cast("double").alias("cash_per_10"),
        F.col("bonus_per_10").try_cast("double").alias("bonus_per_10"),
        "report_period",
        "plan_text",
        "progress",
        parse_date_text("record_date")[0].alias("record_date"),
        F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"),
    )


def read_audit_log_file(spark: SparkSession, path: str) -> DataFrame:
    """An audit log text file, every value as text (ticker leading zeros kept)."""
    rows = read_by_header(spark, path, LOG_HEADERS, "代码")
    return rows.select(*LOG_HEADERS.values())


def write_per_ticker(df: DataFrame, folder: str, order: list[str]) -> None:
    """Write ``df`` as GBK CSV, one folder per ticker, rows sorted by ``order``.

    Only the tickers present in ``df`` are replaced (dynamic partition
    overwrite); the columns are written in ``df``'s order.
    """
    enable_gbk(df.sparkSession)
    rows = spread_by_ticker(df).sortWithinPartitions("ticker", *(f"`{c}`" for c in order)).select(*_cells_of(df))
    (
        for_many_files(rows.write)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("encoding", ENCODING)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .partitionBy("ticker")
        .csv(folder)
    )


def _file_writer(folder: str, headers: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes lines, sorted by file name, as files in ``folder``, and returns how many.

    A file gets its name once it is complete, so a repeated task replaces whole files.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for batch in batches:
            names, lines = batch.columns
            runs, start = pc.run_end_encode(names), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                yield name, "\n".join(lines.slice(start, end - start).to_pylist()) + "\n"
                start = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = 0
        for name, texts in groupby(stretches(batches), itemgetter(0)):
            draft = os.path.join(folder, f".{uuid.uuid4().hex}.tmp")
            with open(draft, "w", encoding=ENCODING, newline="") as out:
                csv.writer(out, lineterminator="\n").writerow(headers)
                out.writelines(text for _, text in texts)
            os.replace(draft, os.path.join(folder, f"{quote(name, safe='')}.csv"))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    return write


def write_vendor_files(df: DataFrame, folder: str, headers: dict[str, str]) -> None:
    """Write ``df`` in the vendor's form: one file per ticker, the row label ``seq`` first, then ``headers`` in order.

    On a local disk the tasks write the files themselves: Hadoop would start a
    process for every file and folder to set its permissions, which takes longer
    than the writing.  Other file systems get a folder for each ticker.
    """
    label = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
    cells = [F.col(en).alias(zh) for zh, en in headers.items()]
    rows = df.select("ticker", label.alias("序号"), *cells, F.col("ticker").alias(CODE_HEADER))
    disk = local_path(df.sparkSession, folder)
    if disk is None:
        write_per_ticker(rows, folder, ["序号"])
        return
    os.makedirs(disk, exist_ok=True)
    name = F.when(F.col("ticker") != "", F.col("ticker")).otherwise(NO_TICKER)
    line = F.to_csv(F.struct(*_cells_of(rows)[1:]), {"escape": '"', "timestampNTZFormat": TIMESTAMP_FORMAT})
    lines = spread_by_ticker(rows).sortWithinPartitions("ticker", "序号").select(name.alias("name"), line.alias("line"))
    write = _file_writer(disk, rows.columns[1:])
    lines.mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()


def read_per_ticker(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read :func:`write_per_ticker` output; ``schema`` lists the file columns then ``ticker``.

    The header of every file is checked against the schema, so a file with
    another column order fails instead of being read misaligned.
    """
    enable_gbk(spark)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", ENCODING)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(folder)
    )
    texts = [f.name for f in schema.fields if f.dataType == T.StringType() and f.name != "ticker"]
    return rows.select(*(cell_text(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns))


def write_single_file(df: DataFrame, folder: str, headers: dict[str, str]) -> None:
    """Write ``df`` as one GBK CSV file in ``folder``, columns renamed to ``headers`` keys."""
    enable_gbk(df.sparkSession)
    renamed = df.select(*[text_cell(F.coalesce(F.col(en), F.lit(""))).alias(zh) for zh, en in headers.items()])
    (
        renamed.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("encoding", ENCODING)
        .option("quoteAll", True)
        .option("escape", '"')
        .csv(folder)
    )
