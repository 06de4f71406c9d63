"""Price adjustment and adjusted-return reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.operators import adjust as ops
from corpact.operators import bars as bar_ops
from corpact.operators.records import parse_action_records
from corpact.plans.bars import CLEAN_BARS_CTE
from corpact.plans.records import PARSED_RECORDS_CTE, RANGES_CTE
from corpact.sources.tables import Tables

# The day forward-adjusted closes are anchored at in the as-of report.
AS_OF = "2024-12-31"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return t.price_bars, parse_action_records(t.fhps_stored)


def adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean bar with adjusted previous close, real return and one-day factor."""
    return ops.adjust_prices(*_inputs(spark, folder))


def snap_to_trading_day(spark: SparkSession, folder: str) -> DataFrame:
    """In-range records moved to the first trading day on or after their ex-date."""
    return ops.snap_to_trading_day(*_inputs(spark, folder))


def ex_day_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Bars carrying records, with the record-by-record adjusted previous close."""
    return ops.ex_day_prices(*_inputs(spark, folder))


def hfq_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Back-adjusted closes anchored at each ticker's first close."""
    return ops.hfq_prices(*_inputs(spark, folder))


def qfq_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-adjusted closes anchored at each ticker's last close."""
    return ops.qfq_prices(*_inputs(spark, folder))


def qfq_prices_asof(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Forward-adjusted closes as they stood on ``as_of``."""
    return ops.qfq_prices_asof(*_inputs(spark, folder), as_of)


def adjusted_series_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, whether hfq and qfq differ by one constant factor."""
    return ops.adjusted_series_consistency(*_inputs(spark, folder))


def monthly_adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compounded real return per ticker and calendar month."""
    return ops.monthly_adjusted_returns(*_inputs(spark, folder))


def daily_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, tickers up, down, flat or unknown on their real return."""
    return ops.daily_market_breadth(*_inputs(spark, folder))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate cross-sectional quantiles of real daily returns per day."""
    return ops.return_quantiles_approx(*_inputs(spark, folder))


def ticker_return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of each ticker's real daily returns."""
    return ops.ticker_return_quantiles_approx(*_inputs(spark, folder))


def adjust_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted bars of the watchlist's tickers only.

    The raw bars are narrowed to requested tickers with a semi join before
    validation, so unrequested tickers are never shuffled; each ticker's rows
    depend on its own history only.
    """
    t = Tables(spark, folder)
    bars = bar_ops.select_tickers(t.price_bars, t.watchlist)
    return ops.adjust_prices(bars, parse_action_records(t.fhps_stored))


# Reference SQL (DuckDB dialect) for the tests.  It takes other routes than the
# DataFrame plan on purpose: an ASOF JOIN snaps records to trading days and
# list_reduce folds each bar's records in seq order.
ADJUSTED_BODY = """,
in_range AS (
  SELECT p.ticker, p.seq, p.ex_date, p.cash_per_10, p.bonus_per_10
  FROM adjust_records p JOIN ranges r ON p.ticker = r.ticker
  WHERE p.ex_date BETWEEN r.first_date AND r.last_date),
snapped AS (
  SELECT i.*, b.trade_date
  FROM in_range i ASOF JOIN clean_bars b ON i.ticker = b.ticker AND b.trade_date >= i.ex_date),
per_bar AS (
  SELECT ticker, trade_date,
         list({'seq': seq, 'cash': cash_per_10, 'bonus': bonus_per_10} ORDER BY seq) AS recs
  FROM snapped GROUP BY ticker, trade_date),
seqd AS (
  SELECT c.*,
         lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS raw_prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l_now,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l_prev
  FROM clean_bars c),
folded AS (
  SELECT s.*, p.recs,
         CASE WHEN p.recs IS NULL THEN s.raw_prev_close
              ELSE list_reduce(p.recs,
                     lambda acc, e: (acc - coalesce(e.cash, 0) / 10) / nullif(1 + coalesce(e.bonus, 0) / 10, 0),
                     s.raw_prev_close) END AS prev_close
  FROM seqd s LEFT JOIN per_bar p USING (ticker, trade_date)),
pct AS (
  SELECT *,
         CASE WHEN recs IS NOT NULL THEN (close / nullif(prev_close, 0) - 1) * 100
              WHEN rn = 1 THEN reported_pct
              ELSE (l_now / nullif(l_prev, 0) - 1) * 100 END AS actual_pct
  FROM folded),
adjusted AS (
  SELECT *, actual_pct / 100 + 1 AS adj_factor FROM pct)
"""
STORED_RECORDS_CTE = """,
adjust_records AS (SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10 FROM parsed_records)
"""
ADJUSTED_CTE = (
    "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + "," + RANGES_CTE + STORED_RECORDS_CTE + ADJUSTED_BODY
)

ADJUST_PRICES_SQL = ADJUSTED_CTE + """
SELECT ticker, trade_date, open, high, low, close, volume, amount, reported_pct, prev_close, actual_pct, adj_factor
FROM adjusted
"""

SNAP_TO_TRADING_DAY_SQL = ADJUSTED_CTE + """
SELECT ticker, seq, ex_date, trade_date, trade_date <> ex_date AS rolled FROM snapped
"""

EX_DAY_PRICES_SQL = ADJUSTED_CTE + """
SELECT ticker, trade_date, close, raw_prev_close, len(recs)::BIGINT AS n_records, prev_close, actual_pct
FROM adjusted WHERE recs IS NOT NULL
"""

MONTHLY_ADJUSTED_RETURNS_SQL = ADJUSTED_CTE + """
SELECT ticker, strftime(trade_date, '%Y-%m') AS month, count(*)::BIGINT AS n_bars,
       CASE WHEN count(adj_factor) = count(*)
            THEN list_reduce(list(adj_factor ORDER BY trade_date), lambda a, b: a * b) - 1 END AS ret
FROM adjusted GROUP BY ticker, strftime(trade_date, '%Y-%m')
"""

DAILY_MARKET_BREADTH_SQL = ADJUSTED_CTE + """
SELECT trade_date, count(*)::BIGINT AS n_bars,
       count(*) FILTER (WHERE actual_pct > 0)::BIGINT AS n_up,
       count(*) FILTER (WHERE actual_pct < 0)::BIGINT AS n_down,
       count(*) FILTER (WHERE actual_pct = 0)::BIGINT AS n_flat,
       count(*) FILTER (WHERE actual_pct IS NULL)::BIGINT AS n_unknown
FROM adjusted GROUP BY trade_date
"""

HFQ_PRICES_SQL = ADJUSTED_CTE + """,
chained AS (
  SELECT ticker, trade_date, close, adj_factor,
         first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS first_close,
         product(CASE WHEN rn = 1 THEN 1.0 ELSE adj_factor END) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
         count(*) FILTER (WHERE rn > 1 AND adj_factor IS NULL) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_null
  FROM adjusted)
SELECT ticker, trade_date, close, adj_factor, CASE WHEN n_null = 0 THEN first_close * p END AS hfq_close
FROM chained
"""

QFQ_PRICES_SQL = ADJUSTED_CTE + """,
chained AS (
  SELECT ticker, trade_date, close, adj_factor,
         last_value(close) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
         product(adj_factor) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p,
         count(*) FILTER (WHERE adj_factor IS NULL) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_null
  FROM adjusted)
SELECT ticker, trade_date, close, adj_factor,
       CASE WHEN coalesce(n_null, 0) = 0 THEN last_close / nullif(coalesce(p, 1.0), 0) END AS qfq_close
FROM chained
"""

QFQ_PRICES_ASOF_SQL = ADJUSTED_CTE + """,
cut AS (SELECT * FROM adjusted WHERE trade_date <= DATE '""" + AS_OF + """'),
chained AS (
  SELECT ticker, trade_date, close,
         last_value(close) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
         product(adj_factor) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p,
         count(*) FILTER (WHERE adj_factor IS NULL) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_null
  FROM cut)
SELECT ticker, trade_date, close,
       CASE WHEN coalesce(n_null, 0) = 0 THEN last_close / nullif(coalesce(p, 1.0), 0) END AS qfq_close
FROM chained
"""

ADJUSTED_SERIES_CONSISTENCY_SQL = ADJUSTED_CTE + """,
chained AS (
  SELECT ticker, trade_date,
         first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS first_close,
         product(CASE WHEN rn = 1 THEN 1.0 ELSE adj_factor END) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_h,
         count(*) FILTER (WHERE rn > 1 AND adj_factor IS NULL) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_h,
         last_value(close) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_close,
         product(adj_factor) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p_q,
         count(*) FILTER (WHERE adj_factor IS NULL) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_q
  FROM adjusted),
both_series AS (
  SELECT ticker,
         CASE WHEN n_h = 0 THEN first_close * p_h END AS hfq,
         CASE WHEN coalesce(n_q, 0) = 0 THEN last_close / nullif(coalesce(p_q, 1.0), 0) END AS qfq
  FROM chained),
ratios AS (
  SELECT ticker, hfq / qfq AS r FROM both_series WHERE hfq IS NOT NULL AND qfq IS NOT NULL AND qfq <> 0)
SELECT ticker, count(*)::BIGINT AS n_bars,
       CASE WHEN min(r) < 0 AND max(r) > 0 THEN false
            ELSE max(abs(r)) = min(abs(r)) OR coalesce(max(abs(r)) / nullif(min(abs(r)), 0) - 1 <= 1e-9, false)
       END AS consistent
FROM ratios GROUP BY ticker
"""

EXPORT_ADJUSTED_BARS_SQL = ADJUSTED_CTE + """
SELECT ticker, trade_date, open, high, low, close, volume, amount, reported_pct, prev_close, actual_pct, adj_factor,
       strftime(trade_date, '%Y-%m-%d') AS trade_date_text
FROM adjusted
"""

ADJUST_WATCHLIST_SQL = (
    "SELECT * FROM (" + ADJUST_PRICES_SQL + ") WHERE ticker IN (SELECT trim(ticker) FROM watchlist)"
)
