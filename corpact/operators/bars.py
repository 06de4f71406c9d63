"""Operators on raw and clean daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import pct_change, requested
from corpact.operators import timeline as tl
from corpact.sources.schemas import BAR_COLUMNS


def clean_from_day_view(day: DataFrame) -> DataFrame:
    """Clean bars out of a :func:`timeline.day_view`: bar rows of tickers not rejected."""
    return (
        day.where(tl.is_bar() & ~F.col("rejected"))
        .withColumn("trade_date", F.col("d"))
        .select(*BAR_COLUMNS)
    )


def clean_price_bars(raw: DataFrame) -> DataFrame:
    """Validate raw bars: one row per (ticker, trade_date), conflicting tickers held back.

    NaN prices read as NULL; repeated deliveries of one bar collapse to one row;
    a ticker with two different bars on one day is rejected whole (see
    :func:`quarantined_bars`).  Zero and negative prices are kept.
    """
    return clean_from_day_view(tl.day_view(tl.bar_versions(raw)))


def judged_bars(raw: DataFrame) -> DataFrame:
    """Every distinct raw bar, clean or not, from one read of the raw bars.

    Columns: the bar's, its ``first_ingested`` and ``last_ingested``,
    ``n_versions`` (distinct bars of its ticker on that day) and ``rejected``
    (the ticker has a day with two different bars).
    """
    day, ticker = Window.partitionBy("ticker", "trade_date"), Window.partitionBy("ticker")
    # One exchange by ticker serves both windows.
    counted = tl.bar_versions(raw).repartition("ticker").withColumn("n_versions", F.count(F.lit(1)).over(day))
    return counted.withColumn("rejected", F.max("n_versions").over(ticker) > 1).drop("n_rows")


def quarantined(judged: DataFrame) -> DataFrame:
    """The conflicting bars among :func:`judged_bars`, as in :func:`quarantined_bars`."""
    conflicting = judged.where(F.col("rejected") & (F.col("n_versions") > 1))
    return conflicting.select(*BAR_COLUMNS, "n_versions", "first_ingested", "last_ingested")


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Conflicting bars of rejected tickers: every version on every conflicting day.

    Columns: the bar's, ``n_versions`` and the first and last ingestion time of
    each version, so the conflict can be resolved upstream.
    """
    return quarantined(judged_bars(raw))


def ticker_conflicts(raw: DataFrame) -> DataFrame:
    """Every ticker with raw bars and its ``conflicting_days``: those with two different bars, none if it is clean.

    Reads the bars once, by aggregates only (no per-ticker sort).
    """
    versions = tl.bar_versions(raw).groupBy("ticker", "trade_date").agg(F.count(F.lit(1)).alias("n_versions"))
    day = F.when(F.col("n_versions") > 1, F.col("trade_date"))
    return versions.groupBy("ticker").agg(F.collect_list(day).alias("conflicting_days"))


def clean_tickers(conflicts: DataFrame) -> DataFrame:
    """Tickers that have clean bars, from :func:`ticker_conflicts`."""
    return conflicts.where(F.size("conflicting_days") == 0).select("ticker")


def bar_key_violations(raw: DataFrame) -> DataFrame:
    """Every (ticker, trade_date) held by more than one raw row.

    ``n_versions`` counts distinct bars among those rows (all columns but
    ``ingested_at``, NULL equal to NULL, NaN as NULL).  Both aggregates are
    hash aggregates with map-side partial aggregation, so a bar delivered many
    times never gathers its copies in one task.
    """
    versions = tl.bar_versions(raw)
    per_key = versions.groupBy("ticker", "trade_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return per_key.where(F.col("n_rows") > 1).select(
        "ticker",
        "trade_date",
        "n_rows",
        "n_versions",
        (F.col("n_versions") > 1).alias("conflicting"),
        "first_ingested",
        "last_ingested",
    )


def late_bars(raw: DataFrame) -> DataFrame:
    """Bars whose first delivery came one or more days after the trading day."""
    first = raw.groupBy("ticker", "trade_date").agg(F.min("ingested_at").alias("first_ingested"))
    lateness = F.datediff(F.to_date("first_ingested"), F.col("trade_date"))
    return first.select(
        "ticker", "trade_date", "first_ingested", lateness.cast("int").alias("lateness_days")
    ).where(F.col("lateness_days") >= 1)


def listing_range(clean: DataFrame) -> DataFrame:
    """First and last trading day and bar count (NULL closes included) per ticker."""
    return clean.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
    )


def requested_tickers(watchlist: DataFrame) -> DataFrame:
    """Tickers a run requests: watchlist entries trimmed of white space, each once."""
    return watchlist.select(requested("ticker").alias("ticker")).distinct()


def select_tickers(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of ``bars`` whose ticker is requested by ``watchlist`` (exact text match).

    A left semi join: with a small watchlist, adaptive execution broadcasts it
    and no bar is shuffled for the selection.
    """
    return bars.join(requested_tickers(watchlist), "ticker", "left_semi")


def daily_returns(clean: DataFrame) -> DataFrame:
    """Previous close and simple return of every clean bar, before any action is allowed for.

    ``ret`` compares the last non-NULL close up to the bar with the one up to
    the previous bar (0 on the first bar, NULL if undefined); ``pct`` is
    ``100*ret`` except on the first bar, where it is the vendor's reported
    change.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    last_close = F.last("close", ignorenulls=True)
    with_l = clean.select(
        "ticker",
        "trade_date",
        "close",
        "reported_pct",
        F.lag("close").over(w).alias("prev_close"),
        last_close.over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("l_now"),
        last_close.over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("l_prev"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    ret = F.when(F.col("is_first"), F.lit(0.0)).otherwise(pct_change(F.col("l_now"), F.col("l_prev")))
    return with_l.select(
        "ticker",
        "trade_date",
        "close",
        "prev_close",
        F.when(F.col("is_first"), F.col("reported_pct")).otherwise(ret * 100.0).alias("pct"),
        ret.alias("ret"),
    )


def blank_close_runs(clean: DataFrame) -> DataFrame:
    """Maximal runs of consecutive bars without a close, per ticker.

    Gaps and islands: a running count of non-blank bars is constant along a
    run of blank bars, so it names the run.  The grouping key starts with
    ticker, so the aggregate reuses the window's partitioning.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    blank = F.col("close").isNull() | F.isnan("close")
    marked = clean.select(
        "ticker",
        "trade_date",
        blank.alias("blank"),
        F.sum(F.when(~blank, 1).otherwise(0)).over(w).alias("run_key"),
    )
    return (
        marked.where("blank")
        .groupBy("ticker", "run_key")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        .select("ticker", "start_date", "end_date", "n_bars")
    )
