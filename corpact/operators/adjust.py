"""Price adjustment for cash dividends and bonus shares.

A record moves to the first bar on or after its ex-date (within the ticker's
listing range).  On that bar the previous close is reduced record by record,
in ``seq`` order: ``p = (p - cash/10) / (1 + bonus/10)``; the real return is
measured against it.  ``adj_factor`` is the one-day gross return, and the
hfq / qfq series chain those factors from the first or the last close.

All of it runs on the per-ticker timeline (:mod:`corpact.operators.timeline`),
so bars are shuffled once by ticker after deduplication, whatever is asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import ex_price_fold, pct_change
from corpact.operators import timeline as tl
from corpact.sources.schemas import ADJUSTED_COLUMNS


def _running() -> Window:
    return tl.slot_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def adjusted_frame(bars: DataFrame) -> DataFrame:
    """Add the adjustment columns to bar rows of :func:`timeline.sequenced`.

    Adds ``n_records``, ``prev_close`` (adjusted on bars carrying records),
    ``actual_pct`` (percent) and ``adj_factor``; keeps the timeline columns.
    """
    n_records = F.size("records")
    has_records = n_records > 0
    folded = ex_price_fold(F.col("raw_prev_close"), F.col("records"))
    prev_close = F.when(has_records, folded).otherwise(F.col("raw_prev_close"))
    with_prev = bars.select("*", n_records.alias("n_records"), prev_close.alias("prev_close"))
    has_records = F.col("n_records") > 0
    actual_pct = (
        F.when(has_records, pct_change(F.col("close"), F.col("prev_close")) * 100.0)
        .when(F.col("is_first"), F.col("reported_pct"))
        .otherwise(pct_change(F.col("close_l"), F.col("close_l_prev")) * 100.0)
    )
    return with_prev.select("*", actual_pct.alias("actual_pct"), (actual_pct / 100.0 + 1.0).alias("adj_factor"))


def adjusted_bars(raw_bars: DataFrame, records: DataFrame, **vendor: DataFrame) -> DataFrame:
    """Validate raw bars and adjust them with ``records`` (parsed, dated or not).

    Extra keyword arguments ``hfq``/``qfq`` add the vendor series to the same
    timeline, so audit columns come out of the same single pass.
    """
    return _adjusted(tl.bar_versions(raw_bars), records, **vendor)


def _adjusted(versions: DataFrame, records: DataFrame, **vendor: DataFrame) -> DataFrame:
    day = tl.day_view(versions, records, vendor.get("hfq"), vendor.get("qfq"))
    return adjusted_frame(tl.bars_only(tl.sequenced(day)))


def adjust_prices(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Every clean bar with its adjusted previous close, real return and one-day factor."""
    return adjusted_bars(raw_bars, records).select(*ADJUSTED_COLUMNS)


def adjust_clean_prices(clean: DataFrame, records: DataFrame) -> DataFrame:
    """:func:`adjust_prices` for bars that are validated already, which need no second check for copies."""
    return _adjusted(clean, records).select(*ADJUSTED_COLUMNS)


def snap_to_trading_day(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """In-range records with the first trading day on or after their ex-date."""
    day = tl.day_view(tl.bar_versions(raw_bars), records)
    snapped = tl.records_only(tl.sequenced(day))
    return snapped.select(
        "ticker",
        "seq",
        "ex_date",
        "trade_date",
        (F.col("trade_date") != F.col("ex_date")).alias("rolled"),
    )


def ex_day_prices(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Bars carrying records: raw and adjusted previous close, record count, real return."""
    adjusted = adjusted_bars(raw_bars, records)
    return adjusted.where(F.col("n_records") > 0).select(
        "ticker",
        "trade_date",
        "close",
        "raw_prev_close",
        F.col("n_records").cast("bigint").alias("n_records"),
        "prev_close",
        "actual_pct",
    )


def _product_or_null(factor: Column, frame: Window) -> tuple[Column, Column]:
    """Running product of ``factor`` over ``frame`` and the count of NULL factors in it."""
    nulls = F.coalesce(F.sum(F.when(factor.isNull(), 1).otherwise(0)).over(frame), F.lit(0))
    return F.product(factor).over(frame), nulls


def with_hfq(adjusted: DataFrame) -> DataFrame:
    """Add ``hfq_close``: first close times the factors of bars 2..t.

    The first bar's own factor never counts; a NULL factor after it nulls the
    rest of the series.  The running window orders by ``bar_slot``, the order
    the timeline is already sorted in, so it needs no further sort.
    """
    factor = F.when(F.col("is_first"), F.lit(1.0)).otherwise(F.col("adj_factor"))
    product, nulls = _product_or_null(factor, _running())
    first_close = F.first("close").over(_running())
    hfq = F.when(nulls == 0, first_close * product)
    return adjusted.withColumn("hfq_close", hfq)


def with_qfq(adjusted: DataFrame, order_col: str = "bar_slot") -> DataFrame:
    """Add ``qfq_close``: last close divided by the factors of all later bars.

    Computed on a descending running window: the frame "all later bars" is
    ``rows between unbounded preceding and 1 preceding`` in reverse order,
    which Spark evaluates incrementally.  NULL when a later factor is NULL,
    their product is 0, or the last close is NULL.
    """
    w = Window.partitionBy("ticker").orderBy(F.col(order_col).desc())
    later = w.rowsBetween(Window.unboundedPreceding, -1)
    product, nulls = _product_or_null(F.col("adj_factor"), later)
    last_close = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    qfq = F.when(nulls == 0, F.try_divide(last_close, F.coalesce(product, F.lit(1.0))))
    return adjusted.withColumn("qfq_close", qfq)


def hfq_prices(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Back-adjusted (hfq) closes anchored at each ticker's first close."""
    return with_hfq(adjusted_bars(raw_bars, records)).select(
        "ticker", "trade_date", "close", "adj_factor", "hfq_close"
    )


def qfq_prices(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Forward-adjusted (qfq) closes anchored at each ticker's last close, on demand."""
    return with_qfq(adjusted_bars(raw_bars, records)).select(
        "ticker", "trade_date", "close", "adj_factor", "qfq_close"
    )


def qfq_prices_asof(raw_bars: DataFrame, records: DataFrame, as_of: str) -> DataFrame:
    """qfq closes as they stood on ``as_of``: anchored at the last close on or before it.

    Factors come from the whole history, since a bar's factor only depends on
    earlier bars and the records that snap to it.
    """
    adjusted = adjusted_bars(raw_bars, records).where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    return with_qfq(adjusted).select("ticker", "trade_date", "close", "qfq_close")


def adjusted_series_consistency(raw_bars: DataFrame, records: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per ticker, check hfq and qfq differ by one constant factor, as they must.

    Both series come from the same adjusted frame, so no join is needed.
    ``consistent`` is false when ratios have mixed signs, else true when
    ``max|r| / min|r| - 1 <= tolerance``.
    """
    both = with_qfq(with_hfq(adjusted_bars(raw_bars, records)))
    r = F.try_divide(F.col("hfq_close"), F.col("qfq_close"))
    usable = both.where(
        F.col("hfq_close").isNotNull() & F.col("qfq_close").isNotNull() & (F.col("qfq_close") != 0)
    ).select("ticker", r.alias("r"))
    per_ticker = usable.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("r").alias("r_min"),
        F.max("r").alias("r_max"),
        F.min(F.abs("r")).alias("a_min"),
        F.max(F.abs("r")).alias("a_max"),
    )
    mixed = (F.col("r_min") < 0) & (F.col("r_max") > 0)
    spread = F.try_divide(F.col("a_max"), F.col("a_min")) - 1.0
    consistent = F.when(mixed, F.lit(False)).otherwise(
        (F.col("a_max") == F.col("a_min")) | F.coalesce(spread <= tolerance, F.lit(False))
    )
    return per_ticker.select("ticker", "n_bars", consistent.alias("consistent"))


def monthly_adjusted_returns(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Compounded real return per ticker and calendar month (``yyyy-MM``).

    The month's factors are multiplied in date order (``aggregate`` over the
    sorted month), so the result does not depend on how partial aggregates
    were combined; a NULL factor makes the month NULL.
    """
    adjusted = adjusted_bars(raw_bars, records).select(
        "ticker", F.date_format("trade_date", "yyyy-MM").alias("month"), "trade_date", "adj_factor"
    )
    per_month = adjusted.groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.array_sort(F.collect_list(F.struct("trade_date", "adj_factor"))).alias("days"),
    )
    compounded = F.aggregate("days", F.lit(1.0), lambda acc, x: acc * x["adj_factor"])
    return per_month.select("ticker", "month", "n_bars", (compounded - 1.0).alias("ret"))


def daily_market_breadth(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Per trading day, tickers up, down, flat or unknown on their real return."""
    adjusted = adjusted_bars(raw_bars, records)
    pct = F.col("actual_pct")
    return adjusted.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        _count_if(pct > 0).alias("n_up"),
        _count_if(pct < 0).alias("n_down"),
        _count_if(pct == 0).alias("n_flat"),
        _count_if(pct.isNull()).alias("n_unknown"),
    )


# Quantile levels reported for the cross-section of returns on one day.
DAY_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
TICKER_QUANTILES = (0.01, 0.5, 0.99)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def return_quantiles(rows: DataFrame, key: str, levels: tuple[float, ...], accuracy: int = 10000) -> DataFrame:
    """Per ``key``: the exact count of non-NULL ``actual_pct`` and its approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    combines map-side and never gathers a group's values in one task; every
    returned quantile is one of the values, with rank error at most
    ``n / accuracy``.  Columns are named ``p01``, ``p50``, ... after the levels.
    """
    valid = rows.where(F.col("actual_pct").isNotNull())
    grouped = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("actual_pct", list(levels), accuracy).alias("q")
    )
    cols = [F.col("q")[i].alias(f"p{int(round(q * 100)):02d}") for i, q in enumerate(levels)]
    return grouped.select(key, "n", *cols)


def return_quantiles_approx(raw_bars: DataFrame, records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of real daily returns across tickers, per trading day."""
    return return_quantiles(adjusted_bars(raw_bars, records), "trade_date", DAY_QUANTILES, accuracy)


def ticker_return_quantiles_approx(raw_bars: DataFrame, records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of each ticker's real daily returns."""
    return return_quantiles(adjusted_bars(raw_bars, records), "ticker", TICKER_QUANTILES, accuracy)
