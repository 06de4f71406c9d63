"""Each report equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from corpact.plans import adjust, audit, bars, jobs, records, refresh
from tests.conftest import duck, table_sets
from tests.frames import assert_same

# (report, reference SQL, key columns, relative tolerance)
CASES = [
    (bars.clean_price_bars, bars.CLEAN_PRICE_BARS_SQL, ["ticker", "trade_date"], 0),
    (bars.bar_key_violations, bars.BAR_KEY_VIOLATIONS_SQL, ["ticker", "trade_date"], 0),
    (bars.late_bars, bars.LATE_BARS_SQL, ["ticker", "trade_date"], 0),
    (bars.listing_range, bars.LISTING_RANGE_SQL, ["ticker"], 0),
    (bars.select_tickers, bars.SELECT_TICKERS_SQL, ["ticker", "trade_date"], 0),
    (bars.daily_returns, bars.DAILY_RETURNS_SQL, ["ticker", "trade_date"], 0),
    (bars.blank_close_runs, bars.BLANK_CLOSE_RUNS_SQL, ["ticker", "start_date"], 0),
    (records.parse_action_records, records.PARSE_ACTION_RECORDS_SQL, ["ticker", "seq"], 0),
    (records.actions_in_range, records.ACTIONS_IN_RANGE_SQL, ["ticker", "seq"], 0),
    (records.ignored_records, records.IGNORED_RECORDS_SQL, ["ticker", "seq"], 0),
    (records.unmerged_action_files, records.UNMERGED_ACTION_FILES_SQL, ["ticker"], 0),
    (records.upcoming_actions, records.UPCOMING_ACTIONS_SQL, ["ticker", "seq"], 0),
    (adjust.adjust_prices, adjust.ADJUST_PRICES_SQL, ["ticker", "trade_date"], 0),
    (adjust.snap_to_trading_day, adjust.SNAP_TO_TRADING_DAY_SQL, ["ticker", "seq"], 0),
    (adjust.ex_day_prices, adjust.EX_DAY_PRICES_SQL, ["ticker", "trade_date"], 0),
    (adjust.monthly_adjusted_returns, adjust.MONTHLY_ADJUSTED_RETURNS_SQL, ["ticker", "month"], 0),
    (adjust.daily_market_breadth, adjust.DAILY_MARKET_BREADTH_SQL, ["trade_date"], 0),
    (adjust.hfq_prices, adjust.HFQ_PRICES_SQL, ["ticker", "trade_date"], 1e-9),
    (adjust.qfq_prices, adjust.QFQ_PRICES_SQL, ["ticker", "trade_date"], 1e-9),
]


@pytest.mark.parametrize("folder", table_sets(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("report,sql,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, report, sql, key, rel):
    got = report(spark, folder).toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert_same(got, want, key, rel=rel)

MORE = [
    (audit.auditable_tickers, audit.AUDITABLE_TICKERS_SQL, ["ticker"], 0),
    (audit.aligned_series, audit.ALIGNED_SERIES_SQL, ["ticker", "trade_date"], 0),
    (audit.divergence_flags, audit.DIVERGENCE_FLAGS_SQL, ["ticker", "trade_date"], 0),
    (audit.detected_events, audit.DETECTED_EVENTS_SQL, ["ticker", "trade_date"], 0),
    (audit.missing_events, audit.MISSING_EVENTS_SQL, ["ticker", "trade_date"], 0),
    (audit.audit_actions, audit.AUDIT_ACTIONS_SQL, ["ticker"], 0),
    (audit.load_audit_log, audit.LOAD_AUDIT_LOG_SQL, ["ticker"], 0),
    (audit.audit_log_upsert, audit.AUDIT_LOG_UPSERT_SQL, ["ticker"], 0),
    (audit.audit_log_changes, audit.AUDIT_LOG_CHANGES_SQL, ["ticker", "day"], 0),
    (audit.implied_adjustments, audit.IMPLIED_ADJUSTMENTS_SQL, ["ticker", "trade_date"], 0),
    (refresh.refresh_actions, refresh.REFRESH_ACTIONS_SQL, ["ticker", "seq", "ex_date"], 0),
    (refresh.refresh_status, refresh.REFRESH_STATUS_SQL, ["ticker"], 0),
    (refresh.one_sided_tickers, refresh.ONE_SIDED_TICKERS_SQL, ["ticker"], 0),
    (refresh.record_value_conflicts, refresh.RECORD_VALUE_CONFLICTS_SQL, ["ticker", "ex_date", "field"], 0),
    (refresh.refresh_changes, refresh.REFRESH_CHANGES_SQL, ["ticker", "ex_date"], 0),
    (refresh.adjust_with_refreshed, refresh.REFRESH_AND_ADJUST_SQL, ["ticker", "trade_date"], 0),
    (refresh.audit_with_refreshed, refresh.REFRESH_AND_AUDIT_SQL, ["ticker"], 0),
    (audit.vendor_return_gaps, audit.VENDOR_RETURN_GAPS_SQL, ["ticker", "trade_date"], 0),
    (audit.unconfirmed_actions, audit.UNCONFIRMED_ACTIONS_SQL, ["ticker", "seq"], 0),
    (audit.action_ratio_check, audit.ACTION_RATIO_CHECK_SQL, ["ticker", "trade_date"], 0),
    (audit.audit_summary, audit.AUDIT_SUMMARY_SQL, ["ticker"], 0),
    (audit.audit_threshold_sweep, audit.AUDIT_THRESHOLD_SWEEP_SQL, ["threshold"], 0),
    (audit.vendor_coverage, audit.VENDOR_COVERAGE_SQL, ["ticker"], 0),
    (audit.ticker_coverage, audit.TICKER_COVERAGE_SQL, ["ticker"], 0),
    (audit.audit_requested, audit.AUDIT_WATCHLIST_SQL, ["ticker"], 0),
    (adjust.qfq_prices_asof, adjust.QFQ_PRICES_ASOF_SQL, ["ticker", "trade_date"], 1e-9),
    (adjust.adjusted_series_consistency, adjust.ADJUSTED_SERIES_CONSISTENCY_SQL, ["ticker"], 0),
    (adjust.adjust_requested, adjust.ADJUST_WATCHLIST_SQL, ["ticker", "trade_date"], 0),
    (bars.quarantined_bars, bars.QUARANTINED_BARS_SQL, [
        "ticker", "trade_date", "open", "high", "low", "close", "volume", "amount", "reported_pct"], 0),
    (records.invalid_action_dates, records.INVALID_ACTION_DATES_SQL, ["ticker", "seq"], 0),
]


@pytest.mark.parametrize("folder", table_sets(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("report,sql,key,rel", MORE, ids=[c[0].__name__ for c in MORE])
def test_audit_and_refresh_match_reference_sql(spark, folder, report, sql, key, rel):
    got = report(spark, folder).toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert_same(got, want, key, rel=rel)


#: Jobs that write their result and return it as read back.
WRITING = [
    (jobs.clean_price_bars_job, bars.CLEAN_PRICE_BARS_SQL, ["ticker", "trade_date"], 0),
    (jobs.adjust_prices_job, adjust.ADJUST_PRICES_SQL, ["ticker", "trade_date"], 1e-9),
    (jobs.refresh_and_adjust, refresh.REFRESH_AND_ADJUST_SQL, ["ticker", "trade_date"], 1e-9),
    (jobs.export_adjusted_bars, adjust.EXPORT_ADJUSTED_BARS_SQL, ["ticker", "trade_date"], 1e-9),
    (jobs.audit_actions_job, audit.AUDIT_ACTIONS_SQL, ["ticker"], 0),
    (jobs.audit_actions_restart, audit.AUDIT_LOG_UPSERT_SQL, ["ticker"], 0),
    (jobs.export_audit_log, audit.AUDIT_LOG_UPSERT_SQL, ["ticker"], 0),
    (jobs.refresh_and_audit, refresh.REFRESH_AND_AUDIT_SQL, ["ticker"], 0),
    (jobs.refresh_actions_job, refresh.REFRESH_ACTIONS_SQL, ["ticker", "seq"], 0),
    (jobs.refresh_actions_restart, refresh.REFRESH_ACTIONS_SQL, ["ticker", "seq"], 0),
    (jobs.export_action_store, refresh.EXPORT_ACTION_STORE_SQL, ["ticker", "seq"], 0),
]


@pytest.mark.parametrize("folder", table_sets(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql,key,rel", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_written_results_match_reference_sql(spark, folder, job, sql, key, rel):
    assert_same(job(spark, folder).toPandas(), duck(folder).execute(sql).fetchdf(), key, rel=rel)
