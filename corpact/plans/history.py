"""Reports over time on a folder of tables, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpact.operators import adjust as adjust_ops
from corpact.operators import history as ops
from corpact.operators.records import parse_action_records
from corpact.operators.refresh import refresh_actions
from corpact.plans import jobs
from corpact.plans.adjust import ADJUST_PRICES_SQL, HFQ_PRICES_SQL
from corpact.plans.bars import CLEAN_PRICE_BARS_SQL
from corpact.plans.refresh import REFRESH_ACTIONS_SQL, REFRESH_AND_ADJUST_SQL
from corpact.session import work_folder
from corpact.sources.storage import VersionedTable
from corpact.sources.tables import Tables


def max_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest fall of each ticker's back-adjusted close from an earlier high."""
    t = Tables(spark, folder)
    return ops.max_drawdowns(t.price_bars, parse_action_records(t.fhps_stored))


def weekly_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly bars of each ticker on the back-adjusted scale."""
    t = Tables(spark, folder)
    return ops.weekly_adjusted_bars(t.price_bars, parse_action_records(t.fhps_stored))


def watchlist_index(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted index of the watchlist's real daily returns."""
    t = Tables(spark, folder)
    return ops.watchlist_index(t.price_bars, parse_action_records(t.fhps_stored), t.watchlist)


def record_date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor records, of all snapshots, whose record date is not the trading day before the ex-date."""
    t = Tables(spark, folder)
    return ops.record_date_gaps(t.price_bars, t.fhps_incoming, t.fhps_updates)


def dividend_yield_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dividend yield of each ex-date and over twelve months, from refreshed records."""
    t = Tables(spark, folder)
    return ops.dividend_yield_history(t.price_bars, refresh_actions(parse_action_records(t.fhps_stored), t.fhps_incoming))


def adjusted_bars_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What a refresh of the records would change in the published adjusted table.

    The table made with the stored records is published; the one made with the
    refreshed records is committed beside it for review.
    """
    t, root = Tables(spark, folder), work_folder(spark, "adjusted_bars_diff")
    stored = parse_action_records(t.fhps_stored)
    refreshed = refresh_actions(stored, t.fhps_incoming).where(F.col("ex_date").isNotNull())
    versions = []
    for name, records in (("published", stored), ("review", refreshed)):
        table = VersionedTable(spark, f"{root}/{name}")
        version = table.new_version()
        adjust_ops.adjust_prices(t.price_bars, records.select(*jobs.RECORD_COLUMNS)).write.parquet(version)
        table.commit(version)
        versions.append(spark.read.parquet(table.current()))
    return ops.adjusted_bars_diff(*versions)


def listing_return_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported returns of listing days against the offer prices of the register."""
    t = Tables(spark, folder)
    return ops.listing_return_check(t.price_bars, t.listings)


MAX_DRAWDOWNS_SQL = f"""
WITH closes AS (SELECT ticker, trade_date, hfq_close FROM ({HFQ_PRICES_SQL}) WHERE hfq_close IS NOT NULL),
peaks AS (SELECT *, max(hfq_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM closes),
falls AS (SELECT *, hfq_close / peak - 1 AS fall FROM peaks WHERE peak > 0)
SELECT ticker, count(*) AS n_bars, min(fall) AS max_drawdown FROM falls GROUP BY ticker
"""

WEEKLY_ADJUSTED_BARS_SQL = f"""
WITH bars AS (
  SELECT c.*, h.hfq_close, h.hfq_close / c.close AS k, CAST(date_trunc('week', c.trade_date) AS DATE) AS week_start
  FROM ({CLEAN_PRICE_BARS_SQL}) c JOIN ({HFQ_PRICES_SQL}) h USING (ticker, trade_date)
  WHERE c.close <> 0 AND h.hfq_close IS NOT NULL),
ends AS (SELECT ticker, week_start, min(trade_date) AS a, max(trade_date) AS z FROM bars GROUP BY ALL)
SELECT b.ticker, b.week_start, count(*) AS n_bars, max(CASE WHEN trade_date = a THEN open * k END) AS hfq_open,
  max(high * k) AS hfq_high, min(low * k) AS hfq_low, max(CASE WHEN trade_date = z THEN hfq_close END) AS hfq_close,
  CAST(sum(volume) AS BIGINT) AS volume
FROM bars b JOIN ends USING (ticker, week_start) GROUP BY b.ticker, b.week_start
"""

WATCHLIST_INDEX_SQL = f"""
WITH wanted AS (SELECT DISTINCT trim(ticker, ' ' || chr(9) || chr(10) || chr(13)) AS ticker FROM watchlist),
bars AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM ({ADJUST_PRICES_SQL}) SEMI JOIN wanted USING (ticker)),
days AS (SELECT trade_date, count(actual_pct) AS n_tickers, avg(actual_pct / 100) AS ret FROM bars WHERE n > 1 GROUP BY trade_date)
SELECT *, 100 * product(1 + coalesce(ret, 0)) OVER (ORDER BY trade_date) AS level FROM days
"""

RECORD_DATE_GAPS_SQL = f"""
WITH bars AS ({CLEAN_PRICE_BARS_SQL}),
ranges AS (SELECT ticker, min(trade_date) AS a, max(trade_date) AS z FROM bars GROUP BY ticker),
dated AS (
  SELECT ticker, ex_date, record_date, count(*) AS n_rows, max(fetched_at) AS last_fetched
  FROM (SELECT * FROM fhps_incoming UNION ALL BY NAME SELECT * FROM fhps_updates)
  WHERE record_date IS NOT NULL AND ex_date IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT d.*, (SELECT max(b.trade_date) FROM bars b WHERE b.ticker = d.ticker AND b.trade_date < d.ex_date) AS expected_date
  FROM dated d JOIN ranges USING (ticker) WHERE ex_date > a AND ex_date <= z)
SELECT ticker, ex_date, record_date, expected_date, CAST(record_date - expected_date AS INT) AS gap_days, n_rows, last_fetched
FROM judged WHERE record_date <> expected_date
"""

DIVIDEND_YIELD_HISTORY_SQL = f"""
WITH bars AS ({CLEAN_PRICE_BARS_SQL}),
ranges AS (SELECT ticker, min(trade_date) AS a, max(trade_date) AS z FROM bars GROUP BY ticker),
paid AS (
  SELECT DISTINCT ticker, ex_date, report_period, cash_per_10, bonus_per_10 FROM ({REFRESH_ACTIONS_SQL})
  WHERE cash_per_10 IS NOT NULL AND ex_date IS NOT NULL),
cash AS (SELECT ticker, ex_date, sum(cash_per_10) / 10 AS cash_per_share FROM paid GROUP BY ticker, ex_date),
priced AS (
  SELECT c.*, (SELECT b.close FROM bars b WHERE b.ticker = c.ticker AND b.trade_date < c.ex_date
               ORDER BY b.trade_date DESC LIMIT 1) AS prev_close
  FROM cash c JOIN ranges USING (ticker) WHERE ex_date BETWEEN a AND z),
yields AS (SELECT *, cash_per_share / nullif(prev_close, 0) AS dividend_yield FROM priced)
SELECT y.*, (SELECT sum(o.dividend_yield) FROM yields o WHERE o.ticker = y.ticker AND o.ex_date <= y.ex_date
             AND o.ex_date > y.ex_date - INTERVAL 12 MONTH) AS ttm_yield
FROM yields y
"""

ADJUSTED_BARS_DIFF_SQL = f"""
WITH both_versions AS (
  SELECT ticker, trade_date, o.prev_close AS old_prev_close, n.prev_close AS new_prev_close, o.actual_pct AS old_actual_pct,
    n.actual_pct AS new_actual_pct, o.adj_factor AS old_adj_factor, n.adj_factor AS new_adj_factor
  FROM ({ADJUST_PRICES_SQL}) o JOIN ({REFRESH_AND_ADJUST_SQL}) n USING (ticker, trade_date))
SELECT * FROM both_versions
WHERE (old_prev_close IS NULL) <> (new_prev_close IS NULL) OR abs(old_prev_close - new_prev_close) > 1e-9
  OR (old_actual_pct IS NULL) <> (new_actual_pct IS NULL) OR abs(old_actual_pct - new_actual_pct) > 1e-9
"""

LISTING_RETURN_CHECK_SQL = f"""
WITH bars AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM ({CLEAN_PRICE_BARS_SQL})),
offers AS (SELECT ticker, listed_on, CASE WHEN NOT isnan(offer_price) THEN offer_price END AS offer_price FROM listings),
checked AS (
  SELECT ticker, trade_date, close, offer_price, reported_pct, 100 * (close / nullif(offer_price, 0) - 1) AS expected_pct
  FROM bars JOIN offers USING (ticker) WHERE n = 1 AND trade_date = listed_on)
SELECT *, abs(reported_pct - expected_pct) <= 0.01 AS agrees FROM checked
"""
