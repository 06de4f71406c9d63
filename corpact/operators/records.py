"""Operators on dividend and bonus-share records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpact.functions.columns import nan_to_null, parse_date_text

RECORD_COLUMNS = ["ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10"]


def parse_action_records(stored: DataFrame) -> DataFrame:
    """Parse stored records: ex-date text to a date plus a ``date_status``.

    Both file layouts are read by column name.  Text is trimmed; ``yyyy-M-d``
    or ``yyyy/M/d`` gives the date and ``'ok'``; NULL or empty text gives
    ``'blank'``; anything else, impossible dates included, ``'invalid'``.
    Ratios pass through with NaN read as NULL.  Columns beyond the core ones
    (report period, plan text, progress) are kept after ``date_status``.
    """
    ex_date, status = parse_date_text(F.col("ex_date"))
    extra = [c for c in stored.columns if c not in RECORD_COLUMNS]
    return stored.select(
        "ticker",
        "seq",
        ex_date.alias("ex_date"),
        nan_to_null("cash_per_10").alias("cash_per_10"),
        nan_to_null("bonus_per_10").alias("bonus_per_10"),
        status.alias("date_status"),
        *extra,
    )


def invalid_dates(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Records whose ex-date text is not a date, with the text as stored."""
    bad = parsed.where(F.col("date_status") == "invalid").select("ticker", "seq")
    return raw.select("ticker", "seq", F.col("ex_date").alias("ex_date_text")).join(
        bad, ["ticker", "seq"], "left_semi"
    )


def actions_in_range(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Dated records within their ticker's listing range, both ends included.

    ``ranges`` is :func:`corpact.operators.bars.listing_range` output: one small
    row per ticker, joined on ticker only.
    """
    joined = parsed.where(F.col("ex_date").isNotNull()).join(
        ranges.select("ticker", "first_date", "last_date"), "ticker"
    )
    return joined.where(F.col("ex_date").between(F.col("first_date"), F.col("last_date"))).select(
        *RECORD_COLUMNS
    )


def ignored_records(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Stored records price adjustment does not apply, with the first reason that holds."""
    joined = parsed.join(ranges.select("ticker", "first_date", "last_date"), "ticker", "left")
    reason = (
        F.when(F.col("date_status") == "invalid", "invalid_date")
        .when(F.col("date_status") == "blank", "no_date")
        .when(F.col("first_date").isNull(), "no_bars")
        .when(F.col("ex_date") < F.col("first_date"), "before_first_bar")
        .when(F.col("ex_date") > F.col("last_date"), "after_last_bar")
    )
    return joined.select("ticker", "seq", "ex_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unmerged_action_files(parsed: DataFrame) -> DataFrame:
    """Tickers whose records still have first-load shape: blank, invalid or repeated dates.

    The next refresh collapses such records, which changes adjusted prices.
    Two aggregates: per (ticker, ex_date) then per ticker; both combine map-side.
    """
    per_date = parsed.groupBy("ticker", "ex_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("date_status") == "blank", 1).otherwise(0)).alias("n_blank"),
        F.sum(F.when(F.col("date_status") == "invalid", 1).otherwise(0)).alias("n_invalid"),
    )
    per_ticker = per_date.groupBy("ticker").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_blank").alias("n_blank"),
        F.sum("n_invalid").alias("n_invalid"),
        F.sum(F.when(F.col("ex_date").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias(
            "n_repeated_dates"
        ),
    )
    return per_ticker.where(
        (F.col("n_blank") > 0) | (F.col("n_invalid") > 0) | (F.col("n_repeated_dates") > 0)
    ).select(
        "ticker",
        F.col("n_rows").cast("bigint"),
        F.col("n_blank").cast("bigint"),
        F.col("n_invalid").cast("bigint"),
        F.col("n_repeated_dates").cast("bigint"),
    )


def upcoming_actions(incoming: DataFrame, ranges: DataFrame) -> DataFrame:
    """Vendor records dated after the ticker's last bar: announced, not yet in prices."""
    joined = incoming.where(F.col("ex_date").isNotNull()).join(
        ranges.select("ticker", "last_date"), "ticker"
    )
    return joined.where(F.col("ex_date") > F.col("last_date")).select(
        "ticker",
        "seq",
        "ex_date",
        "record_date",
        nan_to_null("cash_per_10").alias("cash_per_10"),
        nan_to_null("bonus_per_10").alias("bonus_per_10"),
    )
