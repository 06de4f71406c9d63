"""Refresh of the record store from the vendor snapshot, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.operators import adjust as adjust_ops
from corpact.operators import audit as audit_ops
from corpact.operators import refresh as ops
from corpact.operators.records import parse_action_records
from corpact.plans.adjust import ADJUSTED_BODY
from corpact.plans.audit import AUDIT_BODY
from corpact.plans.bars import CLEAN_BARS_CTE
from corpact.plans.records import PARSED_RECORDS_CTE, RANGES_CTE
from corpact.sources.schemas import STORE_COLUMNS
from corpact.sources.tables import Tables


def refreshed_store(t: Tables) -> DataFrame:
    """The record store after merging the folder's snapshot (with the ``merged`` flag)."""
    return ops.refresh_actions(parse_action_records(t.fhps_stored), t.fhps_incoming)


def refresh_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The record store after merging the vendor snapshot into the stored records."""
    return refreshed_store(Tables(spark, folder)).select(*STORE_COLUMNS)


def refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested ticker: updated, no vendor records, or failed to fetch."""
    t = Tables(spark, folder)
    return ops.refresh_status(t.watchlist, t.fhps_incoming, t.fetch_failures)


def one_sided_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers a refresh passes through because they have records on one side only."""
    t = Tables(spark, folder)
    return ops.one_sided_tickers(t.fhps_stored, t.fhps_incoming)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dates a refresh adds or changes, for tickers on both sides."""
    t = Tables(spark, folder)
    return ops.refresh_changes(parse_action_records(t.fhps_stored), t.fhps_incoming)


def record_value_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratios the snapshot disagrees with, which the merge keeps."""
    t = Tables(spark, folder)
    return ops.record_value_conflicts(parse_action_records(t.fhps_stored), t.fhps_incoming)


def adjust_with_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted bars computed with the refreshed records instead of the stored ones."""
    t = Tables(spark, folder)
    records = refreshed_store(t).select("ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10")
    return adjust_ops.adjust_prices(t.price_bars, records)


def audit_with_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of every auditable ticker, checked against the refreshed records."""
    t = Tables(spark, folder)
    records = refreshed_store(t).select("ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10")
    seq = audit_ops.audit_timeline(t.price_bars, records, t.hfq_bars, t.qfq_bars)
    return audit_ops.audit_rows(audit_ops.flagged_bars(seq))


# Reference SQL (DuckDB dialect) for the tests.
REFRESH_BODY = """,
incoming AS (
  SELECT ticker, seq, ex_date,
         CASE WHEN isnan(cash_per_10) THEN NULL ELSE cash_per_10 END AS cash_per_10,
         CASE WHEN isnan(bonus_per_10) THEN NULL ELSE bonus_per_10 END AS bonus_per_10,
         report_period, plan_text, progress, record_date, fetched_at, 0 AS side
  FROM fhps_incoming),
stored AS (
  SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10, report_period, plan_text, progress,
         NULL::DATE AS record_date, NULL::TIMESTAMP AS fetched_at, 1 AS side
  FROM parsed_records),
stacked AS (SELECT * FROM incoming UNION ALL SELECT * FROM stored),
sides AS (
  SELECT ticker, bool_or(side = 1) AND bool_or(side = 0) AS both_sides FROM stacked GROUP BY ticker),
merged AS (
  SELECT ticker, ex_date,
    arg_max(cash_per_10, side * 1000000000000 + seq) FILTER (WHERE cash_per_10 IS NOT NULL) AS cash_per_10,
    arg_max(bonus_per_10, side * 1000000000000 + seq) FILTER (WHERE bonus_per_10 IS NOT NULL) AS bonus_per_10,
    arg_max(report_period, side * 1000000000000 + seq) FILTER (WHERE report_period IS NOT NULL) AS report_period,
    arg_max(plan_text, side * 1000000000000 + seq) FILTER (WHERE plan_text IS NOT NULL) AS plan_text,
    arg_max(progress, side * 1000000000000 + seq) FILTER (WHERE progress IS NOT NULL) AS progress,
    arg_max(record_date, side * 1000000000000 + seq) FILTER (WHERE record_date IS NOT NULL) AS record_date,
    arg_max(fetched_at, side * 1000000000000 + seq) FILTER (WHERE fetched_at IS NOT NULL) AS fetched_at
  FROM stacked WHERE ticker IN (SELECT ticker FROM sides WHERE both_sides) AND ex_date IS NOT NULL
  GROUP BY ticker, ex_date),
refreshed AS (
  SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10, report_period, plan_text, progress, record_date, fetched_at
  FROM stacked WHERE ticker IN (SELECT ticker FROM sides WHERE NOT both_sides)
  UNION ALL
  SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY ex_date) - 1)::BIGINT AS seq, ex_date,
         cash_per_10, bonus_per_10, report_period, plan_text, progress, record_date, fetched_at
  FROM merged)
"""
REFRESH_CTE = "WITH " + PARSED_RECORDS_CTE + REFRESH_BODY

REFRESH_ACTIONS_SQL = REFRESH_CTE + "SELECT * FROM refreshed"

REFRESH_STATUS_SQL = """
WITH wanted AS (SELECT DISTINCT trim(ticker) AS ticker FROM watchlist),
counts AS (SELECT ticker, count(*) AS n FROM fhps_incoming GROUP BY ticker)
SELECT w.ticker,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'updated'
            WHEN w.ticker IN (SELECT ticker FROM fetch_failures) THEN 'fetch_failed'
            ELSE 'no_records' END AS status,
       coalesce(c.n, 0)::BIGINT AS n_incoming
FROM wanted w LEFT JOIN counts c ON w.ticker = c.ticker
"""

ONE_SIDED_TICKERS_SQL = """
WITH s AS (SELECT ticker, count(*) AS n FROM fhps_stored GROUP BY ticker),
i AS (SELECT ticker, count(*) AS n FROM fhps_incoming GROUP BY ticker)
SELECT ticker, 'stored_only' AS side, n::BIGINT AS n_rows FROM s WHERE ticker NOT IN (SELECT ticker FROM i)
UNION ALL
SELECT ticker, 'incoming_only' AS side, n::BIGINT AS n_rows FROM i WHERE ticker NOT IN (SELECT ticker FROM s)
"""

RECORD_VALUE_CONFLICTS_SQL = REFRESH_CTE + """,
last_values AS (
  SELECT side, ticker, ex_date,
    arg_max(cash_per_10, seq) FILTER (WHERE cash_per_10 IS NOT NULL) AS cash_per_10,
    arg_max(bonus_per_10, seq) FILTER (WHERE bonus_per_10 IS NOT NULL) AS bonus_per_10
  FROM stacked WHERE ticker IN (SELECT ticker FROM sides WHERE both_sides) AND ex_date IS NOT NULL
  GROUP BY side, ticker, ex_date),
pairs AS (
  SELECT k.ticker, k.ex_date, k.cash_per_10 AS k_cash, o.cash_per_10 AS o_cash,
         k.bonus_per_10 AS k_bonus, o.bonus_per_10 AS o_bonus
  FROM last_values k JOIN last_values o ON k.ticker = o.ticker AND k.ex_date = o.ex_date
  WHERE k.side = 1 AND o.side = 0)
SELECT ticker, ex_date, 'cash_per_10' AS field, k_cash AS kept, o_cash AS offered FROM pairs
WHERE k_cash IS NOT NULL AND o_cash IS NOT NULL AND k_cash <> o_cash
UNION ALL
SELECT ticker, ex_date, 'bonus_per_10' AS field, k_bonus AS kept, o_bonus AS offered FROM pairs
WHERE k_bonus IS NOT NULL AND o_bonus IS NOT NULL AND k_bonus <> o_bonus
"""

REFRESH_CHANGES_SQL = REFRESH_CTE + """,
old AS (
  SELECT ticker, ex_date,
    arg_max(cash_per_10, seq) FILTER (WHERE cash_per_10 IS NOT NULL) AS cash_per_10,
    arg_max(bonus_per_10, seq) FILTER (WHERE bonus_per_10 IS NOT NULL) AS bonus_per_10
  FROM stored WHERE ticker IN (SELECT ticker FROM sides WHERE both_sides) AND ex_date IS NOT NULL
  GROUP BY ticker, ex_date),
new AS (SELECT * FROM refreshed WHERE ticker IN (SELECT ticker FROM sides WHERE both_sides))
SELECT * FROM (
  SELECT n.ticker, n.ex_date,
         CASE WHEN o.ticker IS NULL THEN 'added'
              WHEN o.cash_per_10 IS DISTINCT FROM n.cash_per_10 OR o.bonus_per_10 IS DISTINCT FROM n.bonus_per_10
              THEN 'changed' END AS change,
         o.cash_per_10 AS old_cash_per_10, o.bonus_per_10 AS old_bonus_per_10,
         n.cash_per_10 AS new_cash_per_10, n.bonus_per_10 AS new_bonus_per_10
  FROM new n LEFT JOIN old o ON n.ticker = o.ticker AND n.ex_date = o.ex_date)
WHERE change IS NOT NULL
"""

REFRESHED_RECORDS_CTE = """,
adjust_records AS (SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10 FROM refreshed WHERE ex_date IS NOT NULL),
audit_records AS (SELECT * FROM adjust_records)
"""

REFRESH_AND_ADJUST_SQL = (
    "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + "," + RANGES_CTE + REFRESH_BODY + REFRESHED_RECORDS_CTE
    + ADJUSTED_BODY
    + """
SELECT ticker, trade_date, open, high, low, close, volume, amount, reported_pct, prev_close, actual_pct, adj_factor
FROM adjusted
"""
)

REFRESH_AND_AUDIT_SQL = (
    "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + REFRESH_BODY + REFRESHED_RECORDS_CTE + AUDIT_BODY
    + "SELECT * FROM audit_rows"
)

EXPORT_ACTION_STORE_SQL = REFRESH_CTE + """
SELECT r.*,
       coalesce(CASE WHEN s.both_sides THEN strftime(r.ex_date, '%Y/%m/%d')
                     ELSE strftime(r.ex_date, '%Y-%m-%d') END, '')
         AS ex_date_text
FROM refreshed r JOIN sides s ON r.ticker = s.ticker
"""
