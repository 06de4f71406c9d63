"""Audit of stored records against the vendor series, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpact.operators import audit as ops
from corpact.operators.bars import requested_tickers
from corpact.operators.records import parse_action_records
from corpact.plans.bars import CLEAN_BARS_CTE
from corpact.plans.adjust import ADJUSTED_BODY, STORED_RECORDS_CTE
from corpact.plans.records import PARSED_RECORDS_CTE, RANGES_CTE
from corpact.sources.tables import Tables

THRESHOLD = ops.DEFAULT_THRESHOLD


def audit_sequence(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """The audit timeline of a folder's tables; ``records`` replaces the stored ones."""
    if records is None:
        records = parse_action_records(t.fhps_stored)
    return ops.audit_timeline(t.price_bars, records, t.hfq_bars, t.qfq_bars)


def _flagged(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    return ops.flagged_bars(audit_sequence(Tables(spark, folder)), threshold)


def auditable_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with clean bars and both vendor series."""
    t = Tables(spark, folder)
    return ops.auditable_tickers(t.price_bars, t.hfq_bars, t.qfq_bars)


def aligned_series(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, hfq and qfq closes of auditable tickers side by side by trading day."""
    return ops.aligned_series(_flagged(spark, folder))


def divergence_flags(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Returns of the three series and where a vendor series departs from the raw one."""
    return ops.divergence_flags(_flagged(spark, folder, threshold))


def detected_events(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Days on which both vendor series imply a price adjustment."""
    return ops.detected_events(_flagged(spark, folder, threshold))


def missing_events(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Detected days no stored record carries as its exact ex-date."""
    return ops.missing_events(_flagged(spark, folder, threshold))


def audit_actions(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """This run's audit log rows, one per auditable ticker."""
    return ops.audit_rows(_flagged(spark, folder, threshold))


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The previous audit log as text; an absent log reads as empty."""
    return ops.load_audit_log(Tables(spark, folder).optional("check_log"))


def audit_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The previous log with this run's rows upserted."""
    return ops.audit_log_upsert(load_audit_log(spark, folder), audit_actions(spark, folder))


def audit_log_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Missing days this audit newly reports or no longer reports."""
    return ops.audit_log_changes(load_audit_log(spark, folder), audit_actions(spark, folder))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per auditable ticker: bars, detected, missing, one-series flags, unconfirmed records."""
    return ops.audit_summary(audit_sequence(Tables(spark, folder)))


def audit_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Detected and missing counts at several thresholds, to tune the audit."""
    return ops.audit_threshold_sweep(audit_sequence(Tables(spark, folder)))


def vendor_return_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where our real return and the vendor's hfq return disagree."""
    return ops.vendor_return_gaps(audit_sequence(Tables(spark, folder)))


def unconfirmed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """In-range records whose trading day shows no adjustment in the vendor series."""
    return ops.unconfirmed_actions(audit_sequence(Tables(spark, folder)))


def implied_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Per detected day, the ratio each vendor series implies and whether it is recorded."""
    return ops.implied_adjustments(_flagged(spark, folder))


def action_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    """On bars carrying records, our ratio against the hfq series' ratio."""
    return ops.action_ratio_check(_flagged(spark, folder))


def vendor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How completely the vendor series cover each clean ticker's trading days."""
    t = Tables(spark, folder)
    return ops.vendor_coverage(t.price_bars, t.hfq_bars, t.qfq_bars)


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which tables know each ticker, before a run."""
    t = Tables(spark, folder)
    return ops.ticker_coverage(
        t.price_bars, t.hfq_bars, t.qfq_bars, t.fhps_stored, t.fhps_incoming, t.optional("check_log"), t.watchlist
    )


def audit_requested(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the watchlist's auditable tickers only.

    Every input is narrowed to the requested tickers by a semi join before the
    timeline is built, so a ticker's row never depends on the other requests.
    """
    t = Tables(spark, folder)
    wanted = requested_tickers(t.watchlist)

    def narrow(df: DataFrame) -> DataFrame:
        return df.join(wanted, "ticker", "left_semi")

    records = narrow(parse_action_records(t.fhps_stored))
    seq = ops.audit_timeline(narrow(t.price_bars), records, narrow(t.hfq_bars), narrow(t.qfq_bars))
    return ops.audit_rows(ops.flagged_bars(seq))


# Reference SQL (DuckDB dialect) for the tests: joins and correlated subqueries
# instead of the timeline, with the default threshold 0.003.
AUDIT_BODY = """,
hfq AS (
  SELECT ticker, trade_date, max(CASE WHEN isnan(hfq_close) THEN NULL ELSE hfq_close END) AS hfq_close
  FROM hfq_bars GROUP BY ticker, trade_date),
qfq AS (
  SELECT ticker, trade_date, max(CASE WHEN isnan(qfq_close) THEN NULL ELSE qfq_close END) AS qfq_close
  FROM qfq_bars GROUP BY ticker, trade_date),
auditable AS (
  SELECT DISTINCT ticker FROM clean_bars
  WHERE ticker IN (SELECT ticker FROM hfq_bars) AND ticker IN (SELECT ticker FROM qfq_bars)),
aligned AS (
  SELECT c.ticker, c.trade_date, c.close, h.hfq_close, q.qfq_close
  FROM clean_bars c
  LEFT JOIN hfq h ON c.ticker = h.ticker AND c.trade_date = h.trade_date
  LEFT JOIN qfq q ON c.ticker = q.ticker AND c.trade_date = q.trade_date
  WHERE c.ticker IN (SELECT ticker FROM auditable)),
lv AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c1,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c0,
    last_value(hfq_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h1,
    last_value(hfq_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h0,
    last_value(qfq_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q1,
    last_value(qfq_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS q0
  FROM aligned),
rets AS (
  SELECT ticker, trade_date, close, hfq_close, qfq_close, rn,
    CASE WHEN rn = 1 THEN 0.0 ELSE c1 / nullif(c0, 0) - 1 END AS raw_ret,
    CASE WHEN rn = 1 THEN 0.0 ELSE h1 / nullif(h0, 0) - 1 END AS hfq_ret,
    CASE WHEN rn = 1 THEN 0.0 ELSE q1 / nullif(q0, 0) - 1 END AS qfq_ret
  FROM lv),
flags AS (
  SELECT *, coalesce(abs(raw_ret - hfq_ret) > 0.003, false) AS hfq_flag,
            coalesce(abs(raw_ret - qfq_ret) > 0.003, false) AS qfq_flag
  FROM rets),
events AS (
  SELECT f.*, f.hfq_flag AND f.qfq_flag AS detected,
         f.hfq_flag AND f.qfq_flag AND NOT EXISTS (
           SELECT 1 FROM audit_records p WHERE p.ticker = f.ticker AND p.ex_date = f.trade_date) AS missing
  FROM flags f),
audit_rows AS (
  SELECT ticker,
    coalesce(max(CASE WHEN missing THEN strftime(trade_date, '%Y%m%d') END), '') AS last_missing,
    coalesce(string_agg(CASE WHEN missing THEN strftime(trade_date, '%Y%m%d') END, '|' ORDER BY trade_date), '')
      AS missing_dates,
    coalesce(string_agg(CASE WHEN detected THEN strftime(trade_date, '%Y%m%d') END, '|' ORDER BY trade_date), '')
      AS all_dates
  FROM events GROUP BY ticker),
previous_log AS (
  SELECT ticker,
    regexp_replace(coalesce(last_missing, ''), '\\.0(\\||$)', '\\1', 'g') AS last_missing,
    regexp_replace(coalesce(missing_dates, ''), '\\.0(\\||$)', '\\1', 'g') AS missing_dates,
    regexp_replace(coalesce(all_dates, ''), '\\.0(\\||$)', '\\1', 'g') AS all_dates
  FROM check_log)
"""
STORED_AUDIT_RECORDS_CTE = """,
audit_records AS (SELECT ticker, seq, ex_date, cash_per_10, bonus_per_10 FROM parsed_records)
"""
AUDIT_CTE = "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + STORED_AUDIT_RECORDS_CTE + AUDIT_BODY

AUDITABLE_TICKERS_SQL = AUDIT_CTE + "SELECT ticker FROM auditable"
ALIGNED_SERIES_SQL = AUDIT_CTE + "SELECT ticker, trade_date, close, hfq_close, qfq_close FROM aligned"
DIVERGENCE_FLAGS_SQL = AUDIT_CTE + "SELECT ticker, trade_date, raw_ret, hfq_ret, qfq_ret, hfq_flag, qfq_flag FROM flags"
DETECTED_EVENTS_SQL = AUDIT_CTE + "SELECT ticker, trade_date, raw_ret, hfq_ret, qfq_ret FROM events WHERE detected"
MISSING_EVENTS_SQL = AUDIT_CTE + "SELECT ticker, trade_date FROM events WHERE missing"
AUDIT_ACTIONS_SQL = AUDIT_CTE + "SELECT * FROM audit_rows"
LOAD_AUDIT_LOG_SQL = AUDIT_CTE + "SELECT * FROM previous_log"
AUDIT_LOG_UPSERT_SQL = AUDIT_CTE + """
SELECT * FROM previous_log WHERE ticker NOT IN (SELECT ticker FROM audit_rows)
UNION ALL SELECT * FROM audit_rows
"""
IMPLIED_ADJUSTMENTS_SQL = AUDIT_CTE + """
SELECT ticker, trade_date,
       (1 + hfq_ret) / nullif(1 + raw_ret, 0) AS hfq_factor,
       (1 + qfq_ret) / nullif(1 + raw_ret, 0) AS qfq_factor,
       NOT missing AS recorded
FROM events WHERE detected
"""
AUDIT_LOG_CHANGES_SQL = AUDIT_CTE + """,
new_days AS (SELECT DISTINCT ticker, unnest(string_split(missing_dates, '|')) AS day FROM audit_rows),
old_days AS (SELECT DISTINCT ticker, unnest(string_split(missing_dates, '|')) AS day FROM previous_log
             WHERE ticker IN (SELECT ticker FROM audit_rows))
SELECT ticker, day, 'new' AS change FROM (SELECT * FROM new_days WHERE day <> '' EXCEPT SELECT * FROM old_days)
UNION ALL
SELECT ticker, day, 'resolved' AS change FROM (SELECT * FROM old_days WHERE day <> '' EXCEPT SELECT * FROM new_days)
"""

AUDIT_ADJUSTED_CTE = (
    "WITH " + CLEAN_BARS_CTE + "," + PARSED_RECORDS_CTE + "," + RANGES_CTE + STORED_RECORDS_CTE + ADJUSTED_BODY
    + STORED_AUDIT_RECORDS_CTE + AUDIT_BODY
)

VENDOR_RETURN_GAPS_SQL = AUDIT_ADJUSTED_CTE + """
SELECT e.ticker, e.trade_date, a.actual_pct / 100 AS our_ret, e.hfq_ret, a.actual_pct / 100 - e.hfq_ret AS gap
FROM events e JOIN adjusted a ON e.ticker = a.ticker AND e.trade_date = a.trade_date
WHERE e.rn > 1 AND a.actual_pct IS NOT NULL AND e.hfq_ret IS NOT NULL AND abs(a.actual_pct / 100 - e.hfq_ret) > 0.003
"""

UNCONFIRMED_ACTIONS_SQL = AUDIT_ADJUSTED_CTE + """
SELECT s.ticker, s.seq, s.ex_date, s.trade_date,
       coalesce(e.hfq_flag, false) AS hfq_flag, coalesce(e.qfq_flag, false) AS qfq_flag
FROM snapped s LEFT JOIN events e ON s.ticker = e.ticker AND s.trade_date = e.trade_date
WHERE s.ticker IN (SELECT ticker FROM auditable) AND NOT coalesce(e.detected, false)
"""

ACTION_RATIO_CHECK_SQL = AUDIT_ADJUSTED_CTE + """
SELECT a.ticker, a.trade_date, len(a.recs)::BIGINT AS n_records,
       a.raw_prev_close / nullif(a.prev_close, 0) AS our_factor,
       (1 + e.hfq_ret) / nullif(1 + e.raw_ret, 0) AS vendor_factor,
       ((1 + e.hfq_ret) / nullif(1 + e.raw_ret, 0)) / nullif(a.raw_prev_close / nullif(a.prev_close, 0), 0) - 1
         AS rel_gap
FROM adjusted a JOIN events e ON a.ticker = e.ticker AND a.trade_date = e.trade_date
WHERE a.recs IS NOT NULL
"""

AUDIT_SUMMARY_SQL = AUDIT_ADJUSTED_CTE + """,
bar_counts AS (
  SELECT ticker, count(*) AS n_bars, count(*) FILTER (WHERE detected) AS n_detected,
         count(*) FILTER (WHERE missing) AS n_missing,
         count(*) FILTER (WHERE hfq_flag AND NOT qfq_flag) AS n_hfq_only,
         count(*) FILTER (WHERE qfq_flag AND NOT hfq_flag) AS n_qfq_only
  FROM events GROUP BY ticker),
unconfirmed AS (
  SELECT s.ticker, count(*) AS n
  FROM snapped s LEFT JOIN events e ON s.ticker = e.ticker AND s.trade_date = e.trade_date
  WHERE s.ticker IN (SELECT ticker FROM auditable) AND NOT coalesce(e.detected, false)
  GROUP BY s.ticker)
SELECT b.ticker, b.n_bars::BIGINT AS n_bars, b.n_detected::BIGINT AS n_detected, b.n_missing::BIGINT AS n_missing,
       b.n_hfq_only::BIGINT AS n_hfq_only, b.n_qfq_only::BIGINT AS n_qfq_only,
       coalesce(u.n, 0)::BIGINT AS n_unconfirmed
FROM bar_counts b LEFT JOIN unconfirmed u ON b.ticker = u.ticker
"""

AUDIT_THRESHOLD_SWEEP_SQL = AUDIT_CTE + """,
levels AS (
  SELECT unnest([0.001::DOUBLE, 0.002::DOUBLE, 0.003::DOUBLE, 0.005::DOUBLE, 0.01::DOUBLE, 0.02::DOUBLE])
    AS threshold),
scored AS (
  SELECT e.ticker, l.threshold,
         coalesce(abs(e.raw_ret - e.hfq_ret) > l.threshold, false)
           AND coalesce(abs(e.raw_ret - e.qfq_ret) > l.threshold, false) AS hit,
         EXISTS (SELECT 1 FROM audit_records p WHERE p.ticker = e.ticker AND p.ex_date = e.trade_date) AS recorded
  FROM events e CROSS JOIN levels l)
SELECT threshold, count(*) FILTER (WHERE hit)::BIGINT AS n_detected,
       count(*) FILTER (WHERE hit AND NOT recorded)::BIGINT AS n_missing,
       count(DISTINCT ticker) FILTER (WHERE hit AND NOT recorded)::BIGINT AS n_tickers
FROM scored GROUP BY threshold
"""

VENDOR_COVERAGE_SQL = "WITH " + CLEAN_BARS_CTE + """,
h AS (SELECT ticker, trade_date, count(CASE WHEN NOT isnan(hfq_close) THEN 1 END) AS n_val
      FROM hfq_bars GROUP BY ticker, trade_date),
q AS (SELECT ticker, trade_date, count(CASE WHEN NOT isnan(qfq_close) THEN 1 END) AS n_val
      FROM qfq_bars GROUP BY ticker, trade_date),
per_bar AS (
  SELECT c.ticker, count(*) AS n_bars,
         count(*) FILTER (WHERE h.ticker IS NULL) AS hfq_absent,
         count(*) FILTER (WHERE h.ticker IS NOT NULL AND h.n_val = 0) AS hfq_blank,
         count(*) FILTER (WHERE q.ticker IS NULL) AS qfq_absent,
         count(*) FILTER (WHERE q.ticker IS NOT NULL AND q.n_val = 0) AS qfq_blank
  FROM clean_bars c
  LEFT JOIN h ON c.ticker = h.ticker AND c.trade_date = h.trade_date
  LEFT JOIN q ON c.ticker = q.ticker AND c.trade_date = q.trade_date
  GROUP BY c.ticker),
h_extra AS (
  SELECT h.ticker, count(*) AS n FROM h
  WHERE NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.ticker = h.ticker AND c.trade_date = h.trade_date)
  GROUP BY h.ticker),
q_extra AS (
  SELECT q.ticker, count(*) AS n FROM q
  WHERE NOT EXISTS (SELECT 1 FROM clean_bars c WHERE c.ticker = q.ticker AND c.trade_date = q.trade_date)
  GROUP BY q.ticker)
SELECT p.ticker, p.n_bars::BIGINT AS n_bars, p.hfq_absent::BIGINT AS hfq_absent, p.hfq_blank::BIGINT AS hfq_blank,
       coalesce(he.n, 0)::BIGINT AS hfq_extra, p.qfq_absent::BIGINT AS qfq_absent,
       p.qfq_blank::BIGINT AS qfq_blank, coalesce(qe.n, 0)::BIGINT AS qfq_extra
FROM per_bar p LEFT JOIN h_extra he ON p.ticker = he.ticker LEFT JOIN q_extra qe ON p.ticker = qe.ticker
"""

TICKER_COVERAGE_SQL = "WITH " + CLEAN_BARS_CTE + """,
known AS (
  SELECT ticker FROM price_bars UNION SELECT ticker FROM hfq_bars UNION SELECT ticker FROM qfq_bars
  UNION SELECT ticker FROM fhps_stored UNION SELECT ticker FROM fhps_incoming UNION SELECT ticker FROM check_log
  UNION SELECT trim(ticker) FROM watchlist)
SELECT ticker,
       ticker IN (SELECT ticker FROM price_bars) AS in_bars,
       ticker IN (SELECT ticker FROM hfq_bars) AS in_hfq,
       ticker IN (SELECT ticker FROM qfq_bars) AS in_qfq,
       ticker IN (SELECT ticker FROM fhps_stored) AS in_stored,
       ticker IN (SELECT ticker FROM fhps_incoming) AS in_incoming,
       ticker IN (SELECT ticker FROM check_log) AS in_log,
       ticker IN (SELECT trim(ticker) FROM watchlist) AS in_watchlist,
       ticker IN (SELECT ticker FROM price_bars) AND ticker NOT IN (SELECT ticker FROM clean_bars) AS rejected
FROM known
"""

AUDIT_WATCHLIST_SQL = "SELECT * FROM (" + AUDIT_ACTIONS_SQL + ") WHERE ticker IN (SELECT trim(ticker) FROM watchlist)"
