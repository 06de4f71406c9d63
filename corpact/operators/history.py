"""What adjusted prices and records say over time: yields, drawdowns, weekly bars, an index, misdated records.

Bars and dated rows share one timeline per ticker, so a look back to the last
trading day, or over a year, is a window and not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import nan_to_null, pct_change
from corpact.operators.adjust import adjusted_bars, with_hfq
from corpact.operators.bars import clean_price_bars, requested_tickers

CHANGED = 1e-9


def max_drawdowns(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Per ticker, the deepest fall of the back-adjusted close from an earlier high.

    Closes below or at 0 have no drawdown until a higher one comes.  Among equal
    highs the latest counts, among equal falls the earliest.
    """
    closes = with_hfq(adjusted_bars(raw_bars, records)).where(F.col("hfq_close").isNotNull())
    so_far = Window.partitionBy("ticker").orderBy("bar_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("hfq_close", "trade_date")).over(so_far)
    falls = closes.select("ticker", "trade_date", "hfq_close", peak.alias("peak")).where("peak.hfq_close > 0")
    drawdown = F.col("hfq_close") / F.col("peak.hfq_close") - 1.0
    deepest = F.min(F.struct(drawdown.alias("drawdown"), "trade_date", F.col("peak.trade_date").alias("peak_date"))).alias("fall")
    return falls.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"), deepest).select(
        "ticker", "n_bars", F.col("fall.drawdown").alias("max_drawdown"), "fall.peak_date", F.col("fall.trade_date").alias("trough_date")
    )


def weekly_adjusted_bars(raw_bars: DataFrame, records: DataFrame) -> DataFrame:
    """Open, high, low and close of each ticker and week (from Monday) on the back-adjusted scale.

    Bars without a close, or with a close of 0, are left out: their scale is
    unknown.  First and last values combine before the shuffle.
    """
    bars = with_hfq(adjusted_bars(raw_bars, records)).where("close != 0 and hfq_close is not null")
    scale = F.col("hfq_close") / F.col("close")
    week = F.to_date(F.date_trunc("week", "trade_date"))
    return bars.groupBy("ticker", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by(F.col("open") * scale, "trade_date").alias("hfq_open"),
        F.max(F.col("high") * scale).alias("hfq_high"),
        F.min(F.col("low") * scale).alias("hfq_low"),
        F.max_by("hfq_close", "trade_date").alias("hfq_close"),
        F.sum("volume").alias("volume"),
    )


def watchlist_index(raw_bars: DataFrame, records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Equal-weighted index of the requested tickers' real daily returns, starting from 100."""
    wanted = requested_tickers(watchlist)
    bars = adjusted_bars(raw_bars.join(wanted, "ticker", "left_semi"), records.join(wanted, "ticker", "left_semi"))
    days = bars.where(~F.col("is_first")).groupBy("trade_date").agg(
        F.count("actual_pct").alias("n_tickers"), F.avg(F.col("actual_pct") / 100.0).alias("ret")
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each trading day
    return days.select("*", (F.product(1.0 + F.coalesce("ret", F.lit(0.0))).over(so_far) * 100.0).alias("level"))


def with_last_bar(rows: DataFrame, clean: DataFrame) -> DataFrame:
    """``rows`` (ticker, ex_date, ...) with ``before``, the last bar's date and close before ex_date, and the ticker's first and last date.

    A row sorts before the bar of its own day, so the bar before it is the last
    one strictly earlier.  Rows of tickers without bars have no dates.
    """
    bars = clean.select("ticker", F.col("trade_date").alias("day"), F.struct("trade_date", "close").alias("bar"), F.lit(1).alias("kind"))
    other = rows.select("ticker", F.col("ex_date").alias("day"), F.struct(*(c for c in rows.columns if c != "ticker")).alias("row"), F.lit(0).alias("kind"))
    ordered = Window.partitionBy("ticker").orderBy("day", "kind")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = bars.unionByName(other, allowMissingColumns=True).select(
        "ticker",
        "row",
        F.last("bar", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("bar.trade_date").over(whole).alias("first_date"),
        F.max("bar.trade_date").over(whole).alias("last_date"),
    )
    return placed.where(F.col("row").isNotNull()).select("ticker", "row.*", "before", "first_date", "last_date")


def record_date_gaps(raw_bars: DataFrame, *snapshots: DataFrame) -> DataFrame:
    """Vendor records whose record date is not the trading day before the ex-date, one row for each pair of dates."""
    rows = snapshots[0]
    for more in snapshots[1:]:
        rows = rows.unionByName(more)
    dated = rows.where("record_date is not null and ex_date is not null").groupBy("ticker", "ex_date", "record_date")
    dated = dated.agg(F.count(F.lit(1)).alias("n_rows"), F.max("fetched_at").alias("last_fetched"))
    judged = with_last_bar(dated, clean_price_bars(raw_bars)).where("before is not null and ex_date <= last_date")
    expected = F.col("before.trade_date")
    return judged.where(F.col("record_date") != expected).select(
        "ticker", "ex_date", "record_date", expected.alias("expected_date"), F.datediff("record_date", expected).alias("gap_days"), "n_rows", "last_fetched"
    )


def dividend_yield_history(raw_bars: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Cash dividend of each ex-date over the close before it, and the sum of the yields of the last twelve months.

    ``refreshed`` is the record store; repeated records count once.
    """
    paid = refreshed.where("cash_per_10 is not null and ex_date is not null")
    paid = paid.select("ticker", "ex_date", "report_period", "cash_per_10", "bonus_per_10").distinct()
    cash = paid.groupBy("ticker", "ex_date").agg((F.sum("cash_per_10") / 10.0).alias("cash_per_share"))
    placed = with_last_bar(cash, clean_price_bars(raw_bars)).where("ex_date between first_date and last_date")
    close = F.col("before.close")
    yields = placed.select("ticker", "ex_date", "cash_per_share", close.alias("prev_close"), F.try_divide("cash_per_share", close).alias("dividend_yield"))
    # A year has 366 days at most; the months are counted inside.
    year = Window.partitionBy("ticker").orderBy(F.unix_date("ex_date")).rangeBetween(-366, 0)
    recent = F.filter(F.array_sort(F.collect_list(F.struct("ex_date", "dividend_yield")).over(year)), lambda x: (x["ex_date"] > F.add_months("ex_date", -12)) & x["dividend_yield"].isNotNull())
    total = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x["dividend_yield"])
    return yields.select("*", F.when(F.size(recent) > 0, total).alias("ttm_yield"))


def adjusted_bars_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bars of two versions of the adjusted table whose previous close or real return differs."""
    values = ("prev_close", "actual_pct", "adj_factor")
    side = lambda df, name: df.select("ticker", "trade_date", *(F.col(c).alias(f"{name}_{c}") for c in values))
    both = side(old, "old").join(side(new, "new"), ["ticker", "trade_date"])

    def changed(c: str):
        before, after = F.col(f"old_{c}"), F.col(f"new_{c}")
        return (before.isNull() != after.isNull()) | F.coalesce(F.abs(before - after) > CHANGED, F.lit(False))

    return both.where(changed("prev_close") | changed("actual_pct")).select(
        "ticker", "trade_date", *(f"{side}_{c}" for c in values for side in ("old", "new"))
    )


def listing_return_check(raw_bars: DataFrame, listings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Whether the return reported for each listing day agrees with the offer price, for tickers whose bars start on that day.

    ``agrees`` is missing where either return is.
    """
    first = clean_price_bars(raw_bars).groupBy("ticker").agg(F.min(F.struct("trade_date", "close", "reported_pct")).alias("bar"))
    offers = listings.select("ticker", "listed_on", nan_to_null("offer_price").alias("offer_price"))
    listed = first.join(offers, "ticker").where("bar.trade_date = listed_on").select("ticker", "bar.*", "offer_price")
    checked = listed.withColumn("expected_pct", pct_change(F.col("close"), F.col("offer_price")) * 100.0)
    agrees = F.abs(F.col("reported_pct") - F.col("expected_pct")) <= tolerance
    return checked.select("ticker", "trade_date", "close", "offer_price", "reported_pct", "expected_pct", agrees.alias("agrees"))
