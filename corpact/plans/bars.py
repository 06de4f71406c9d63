"""Bar validation and bar-level reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.operators import bars as ops
from corpact.sources.tables import Tables


def clean_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Validated bars: one row per ticker and day, conflicting tickers held back."""
    return ops.clean_price_bars(Tables(spark, folder).price_bars)


def quarantined_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The conflicting bars that made their tickers rejected."""
    return ops.quarantined_bars(Tables(spark, folder).price_bars)


def bar_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, trade_date) pairs delivered more than once: repeats versus conflicts."""
    return ops.bar_key_violations(Tables(spark, folder).price_bars)


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars first delivered one or more days after their trading day."""
    return ops.late_bars(Tables(spark, folder).price_bars)


def listing_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trading day and bar count per ticker."""
    return ops.listing_range(clean_price_bars(spark, folder))


def select_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars of the tickers the watchlist requests."""
    t = Tables(spark, folder)
    return ops.clean_price_bars(ops.select_tickers(t.price_bars, t.watchlist))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Previous close and simple return of every clean bar, before any action."""
    return ops.daily_returns(clean_price_bars(spark, folder))


def blank_close_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive bars without a close, such as suspensions."""
    return ops.blank_close_runs(clean_price_bars(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their own names), used by
# the tests to check the DataFrame plans.  CLEAN_BARS_CTE states the validation
# rules once; each query appends its own CTEs and final SELECT.
CLEAN_BARS_CTE = """
raw_bars AS (
  SELECT ticker, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         CASE WHEN isnan(reported_pct) THEN NULL ELSE reported_pct END AS reported_pct,
         ingested_at
  FROM price_bars),
bar_versions AS (
  SELECT ticker, trade_date, open, high, low, close, volume, amount, reported_pct,
         count(*) AS n_rows, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM raw_bars GROUP BY ALL),
conflicted AS (
  SELECT DISTINCT ticker FROM bar_versions GROUP BY ticker, trade_date HAVING count(*) > 1),
clean_bars AS (
  SELECT ticker, trade_date, open, high, low, close, volume, amount, reported_pct
  FROM bar_versions WHERE ticker NOT IN (SELECT ticker FROM conflicted))
"""

CLEAN_PRICE_BARS_SQL = "WITH " + CLEAN_BARS_CTE + "SELECT * FROM clean_bars"

BAR_KEY_VIOLATIONS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, trade_date, sum(n_rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       count(*) > 1 AS conflicting, min(first_ingested) AS first_ingested, max(last_ingested) AS last_ingested
FROM bar_versions GROUP BY ticker, trade_date HAVING sum(n_rows) > 1
"""

LATE_BARS_SQL = """
SELECT ticker, trade_date, min(ingested_at) AS first_ingested,
       date_diff('day', trade_date, min(ingested_at)::DATE)::INTEGER AS lateness_days
FROM price_bars GROUP BY ticker, trade_date
HAVING date_diff('day', trade_date, min(ingested_at)::DATE) >= 1
"""

LISTING_RANGE_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::BIGINT AS n_bars
FROM clean_bars GROUP BY ticker
"""

SELECT_TICKERS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT * FROM clean_bars WHERE ticker IN (SELECT trim(ticker) FROM watchlist)
"""

DAILY_RETURNS_SQL = "WITH " + CLEAN_BARS_CTE + """,
lv AS (
  SELECT ticker, trade_date, close, reported_pct,
         lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l_now,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS l_prev
  FROM clean_bars),
r AS (
  SELECT *, CASE WHEN rn = 1 THEN 0.0 ELSE l_now / nullif(l_prev, 0) - 1 END AS ret FROM lv)
SELECT ticker, trade_date, close, prev_close,
       CASE WHEN rn = 1 THEN reported_pct ELSE ret * 100 END AS pct, ret
FROM r
"""

BLANK_CLOSE_RUNS_SQL = "WITH " + CLEAN_BARS_CTE + """,
m AS (
  SELECT ticker, trade_date, close IS NULL AS blank,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
       - row_number() OVER (PARTITION BY ticker, close IS NULL ORDER BY trade_date) AS island
  FROM clean_bars)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*)::BIGINT AS n_bars
FROM m WHERE blank GROUP BY ticker, island
"""

QUARANTINED_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """,
conflict_days AS (
  SELECT ticker, trade_date, count(*) AS n FROM bar_versions GROUP BY ticker, trade_date HAVING count(*) > 1)
SELECT v.ticker, v.trade_date, v.open, v.high, v.low, v.close, v.volume, v.amount, v.reported_pct,
       c.n::BIGINT AS n_versions, v.first_ingested, v.last_ingested
FROM bar_versions v JOIN conflict_days c ON v.ticker = c.ticker AND v.trade_date = c.trade_date
"""
