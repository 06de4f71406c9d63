"""Record parsing and record-level reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.operators import bars as bar_ops
from corpact.operators import records as ops
from corpact.plans.bars import CLEAN_BARS_CTE
from corpact.sources.tables import Tables


def parse_action_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records with parsed ex-dates and a date status."""
    parsed = ops.parse_action_records(Tables(spark, folder).fhps_stored)
    return parsed.select("ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10", "date_status")


def invalid_action_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records whose ex-date text is not a date, to be fixed at the source."""
    stored = Tables(spark, folder).fhps_stored
    return ops.invalid_dates(ops.parse_action_records(stored), stored)


def _ranges(t: Tables) -> DataFrame:
    return bar_ops.listing_range(bar_ops.clean_price_bars(t.price_bars))


def actions_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Dated records within their ticker's listing range."""
    t = Tables(spark, folder)
    return ops.actions_in_range(ops.parse_action_records(t.fhps_stored), _ranges(t))


def ignored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records that adjustment does not apply, with the reason."""
    t = Tables(spark, folder)
    return ops.ignored_records(ops.parse_action_records(t.fhps_stored), _ranges(t))


def unmerged_action_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose stored records still have first-load shape."""
    return ops.unmerged_action_files(ops.parse_action_records(Tables(spark, folder).fhps_stored))


def upcoming_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor records dated after the ticker's last bar."""
    t = Tables(spark, folder)
    return ops.upcoming_actions(t.fhps_incoming, _ranges(t))


# Reference SQL (DuckDB dialect) for the tests; see ``corpact.plans.bars``.
PARSED_RECORDS_CTE = """
stored_text AS (
  SELECT *, trim(ex_date) AS t FROM fhps_stored),
parsed_full AS (
  SELECT ticker, seq,
         CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(t, '%Y-%m-%d')::DATE
              WHEN regexp_matches(t, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN try_strptime(t, '%Y/%m/%d')::DATE
         END AS ex_date,
         CASE WHEN isnan(cash_per_10) THEN NULL ELSE cash_per_10 END AS cash_per_10,
         CASE WHEN isnan(bonus_per_10) THEN NULL ELSE bonus_per_10 END AS bonus_per_10,
         t, report_period, plan_text, progress
  FROM stored_text),
parsed_records AS (
  SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10,
         CASE WHEN t IS NULL OR t = '' THEN 'blank' WHEN ex_date IS NOT NULL THEN 'ok' ELSE 'invalid' END
           AS date_status,
         report_period, plan_text, progress
  FROM parsed_full)
"""

PARSE_ACTION_RECORDS_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10, date_status FROM parsed_records
"""

RANGES_CTE = """
ranges AS (
  SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars
  FROM clean_bars GROUP BY ticker)
"""

ACTIONS_IN_RANGE_SQL = "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + "," + RANGES_CTE + """
SELECT p.ticker, p.seq, p.ex_date, p.cash_per_10, p.bonus_per_10
FROM parsed_records p JOIN ranges r ON p.ticker = r.ticker
WHERE p.ex_date BETWEEN r.first_date AND r.last_date
"""

IGNORED_RECORDS_SQL = "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + "," + RANGES_CTE + """
SELECT * FROM (
  SELECT p.ticker, p.seq, p.ex_date,
         CASE WHEN p.date_status = 'invalid' THEN 'invalid_date'
              WHEN p.date_status = 'blank' THEN 'no_date'
              WHEN r.ticker IS NULL THEN 'no_bars'
              WHEN p.ex_date < r.first_date THEN 'before_first_bar'
              WHEN p.ex_date > r.last_date THEN 'after_last_bar' END AS reason
  FROM parsed_records p LEFT JOIN ranges r ON p.ticker = r.ticker)
WHERE reason IS NOT NULL
"""

UNMERGED_ACTION_FILES_SQL = "WITH " + PARSED_RECORDS_CTE + """,
per_ticker AS (
  SELECT ticker, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE date_status = 'blank')::BIGINT AS n_blank,
         count(*) FILTER (WHERE date_status = 'invalid')::BIGINT AS n_invalid
  FROM parsed_records GROUP BY ticker),
repeats AS (
  SELECT ticker, count(*)::BIGINT AS n_repeated_dates FROM (
    SELECT ticker, ex_date FROM parsed_records WHERE ex_date IS NOT NULL
    GROUP BY ticker, ex_date HAVING count(*) > 1) GROUP BY ticker)
SELECT p.ticker, p.n_rows, p.n_blank, p.n_invalid, coalesce(r.n_repeated_dates, 0)::BIGINT AS n_repeated_dates
FROM per_ticker p LEFT JOIN repeats r USING (ticker)
WHERE p.n_blank > 0 OR p.n_invalid > 0 OR coalesce(r.n_repeated_dates, 0) > 0
"""

UPCOMING_ACTIONS_SQL = "WITH " + CLEAN_BARS_CTE + "," + RANGES_CTE + """
SELECT i.ticker, i.seq, i.ex_date, i.record_date,
       CASE WHEN isnan(i.cash_per_10) THEN NULL ELSE i.cash_per_10 END AS cash_per_10,
       CASE WHEN isnan(i.bonus_per_10) THEN NULL ELSE i.bonus_per_10 END AS bonus_per_10
FROM fhps_incoming i JOIN ranges r ON i.ticker = r.ticker
WHERE i.ex_date > r.last_date
"""

INVALID_ACTION_DATES_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT s.ticker, s.seq, s.ex_date AS ex_date_text
FROM fhps_stored s JOIN parsed_records p ON s.ticker = p.ticker AND s.seq = p.seq
WHERE p.date_status = 'invalid'
"""
