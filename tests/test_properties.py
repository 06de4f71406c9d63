"""Laws the reports must obey on real-shaped data, and the shape of the plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpact.operators import adjust, refresh
from corpact.operators.records import parse_action_records
from corpact.plans import adjust as adjust_plans
from corpact.plans import audit as audit_plans
from corpact.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_dir(), "sf0.001"))


def test_without_records_adjusted_series_equal_close(spark, tables):
    raw = tables.price_bars.where(~F.isnan("close") & F.col("close").isNotNull() & (F.col("close") > 0))
    empty = parse_action_records(tables.fhps_stored.limit(0))
    frame = adjust.with_qfq(adjust.with_hfq(adjust.adjusted_bars(raw, empty)))
    bad = frame.where(
        (F.abs(F.col("hfq_close") / F.col("close") - 1) > 1e-9) | (F.abs(F.col("qfq_close") / F.col("close") - 1) > 1e-9)
    )
    assert bad.count() == 0


def test_hfq_and_qfq_differ_by_a_constant(spark, tables):
    consistency = adjust.adjusted_series_consistency(tables.price_bars, parse_action_records(tables.fhps_stored))
    assert consistency.count() > 0
    assert consistency.where(~F.col("consistent")).count() == 0


def test_qfq_as_of_after_every_bar_equals_qfq(spark, tables):
    recs = parse_action_records(tables.fhps_stored)
    asof = adjust.qfq_prices_asof(tables.price_bars, recs, "2100-01-01")
    full = adjust.qfq_prices(tables.price_bars, recs).select("ticker", "trade_date", "close", "qfq_close")
    assert asof.exceptAll(full).count() == 0 and full.exceptAll(asof).count() == 0


def test_refresh_is_stable_from_the_second_run(spark, tables):
    from corpact.sources.schemas import STORE_COLUMNS

    first = refresh.refresh_actions(parse_action_records(tables.fhps_stored), tables.fhps_incoming)
    as_stored = first.select(
        "ticker", "seq", F.date_format("ex_date", "yyyy-MM-dd").alias("ex_date"), "cash_per_10", "bonus_per_10",
        "report_period", "plan_text", "progress",
    )
    second = refresh.refresh_actions(parse_action_records(as_stored), tables.fhps_incoming).select(*STORE_COLUMNS)
    stored_again = second.select(
        "ticker", "seq", F.date_format("ex_date", "yyyy-MM-dd").alias("ex_date"), "cash_per_10", "bonus_per_10",
        "report_period", "plan_text", "progress",
    )
    third = refresh.refresh_actions(parse_action_records(stored_again), tables.fhps_incoming).select(*STORE_COLUMNS)
    assert second.exceptAll(third).count() == 0 and third.exceptAll(second).count() == 0


def test_threshold_sweep_never_rises(spark, tables):
    rows = audit_plans.audit_threshold_sweep(spark, tables.folder).orderBy("threshold").collect()
    assert [r.threshold for r in rows] == [0.001, 0.002, 0.003, 0.005, 0.01, 0.02]
    for a, b in zip(rows, rows[1:]):
        assert a.n_detected >= b.n_detected and a.n_missing >= b.n_missing and a.n_tickers >= b.n_tickers
    at_default = [r for r in rows if r.threshold == 0.003][0]
    assert at_default.n_detected == audit_plans.detected_events(spark, tables.folder).count()
    assert at_default.n_missing == audit_plans.missing_events(spark, tables.folder).count()


def test_approximate_quantiles_are_values_within_rank_bounds(spark, tables):
    recs = parse_action_records(tables.fhps_stored)
    values = adjust.adjust_prices(tables.price_bars, recs).where(F.col("actual_pct").isNotNull())
    per_ticker = {}
    for r in values.select("ticker", "actual_pct").collect():
        per_ticker.setdefault(r.ticker, []).append(r.actual_pct)
    for row in adjust.ticker_return_quantiles_approx(tables.price_bars, recs).collect():
        vals = sorted(per_ticker[row.ticker])
        n = len(vals)
        assert row.n == n
        for q, got in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (row.ticker, q, got)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_breadth_counts_add_up(spark, tables):
    rows = adjust_plans.daily_market_breadth(spark, tables.folder).collect()
    assert rows and all(r.n_up + r.n_down + r.n_flat + r.n_unknown == r.n_bars for r in rows)


def test_audit_summary_agrees_with_event_reports(spark, tables):
    summary = audit_plans.audit_summary(spark, tables.folder)
    totals = summary.agg(F.sum("n_detected"), F.sum("n_missing"), F.sum("n_unconfirmed"), F.sum("n_bars")).first()
    assert totals[0] == audit_plans.detected_events(spark, tables.folder).count()
    assert totals[1] == audit_plans.missing_events(spark, tables.folder).count()
    assert totals[2] == audit_plans.unconfirmed_actions(spark, tables.folder).count()
    assert totals[3] == audit_plans.aligned_series(spark, tables.folder).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_adjustment_plan_shuffles_twice_and_runs_no_python(spark, tables):
    plan = _plan(adjust_plans.adjust_prices(spark, tables.folder))
    assert plan.count("Exchange hashpartitioning") == 2, plan
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_audit_plan_aligns_series_without_joins(spark, tables):
    plan = _plan(audit_plans.audit_actions(spark, tables.folder))
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_unrequested_tickers_do_not_change_a_tickers_rows(spark, tables):
    from corpact.operators.bars import requested_tickers

    recs = parse_action_records(tables.fhps_stored)
    wanted = requested_tickers(tables.watchlist)
    narrowed = adjust.adjust_prices(tables.price_bars.join(wanted, "ticker", "left_semi"), recs)
    full = adjust.adjust_prices(tables.price_bars, recs).join(wanted, "ticker", "left_semi")
    assert narrowed.exceptAll(full).count() == 0 and full.exceptAll(narrowed).count() == 0
    assert narrowed.count() > 0


PLAN_REPORTS = [
    "corpact.plans.bars.clean_price_bars", "corpact.plans.bars.daily_returns", "corpact.plans.bars.blank_close_runs",
    "corpact.plans.bars.bar_key_violations", "corpact.plans.records.ignored_records",
    "corpact.plans.adjust.hfq_prices", "corpact.plans.adjust.qfq_prices", "corpact.plans.adjust.monthly_adjusted_returns",
    "corpact.plans.adjust.return_quantiles_approx", "corpact.plans.adjust.adjusted_series_consistency",
    "corpact.plans.audit.audit_summary", "corpact.plans.audit.vendor_coverage", "corpact.plans.audit.ticker_coverage",
    "corpact.plans.audit.vendor_return_gaps", "corpact.plans.audit.audit_log_upsert",
    "corpact.plans.refresh.refresh_actions", "corpact.plans.refresh.refresh_changes",
    "corpact.plans.refresh.record_value_conflicts", "corpact.plans.refresh.adjust_with_refreshed",
]


@pytest.mark.parametrize("name", PLAN_REPORTS, ids=lambda n: n.rsplit(".", 1)[-1])
def test_plans_stay_in_the_jvm_and_partitioned(spark, tables, name):
    import importlib

    module, fn = name.rsplit(".", 1)
    plan = _plan(getattr(importlib.import_module(module), fn)(spark, tables.folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert banned not in plan, (banned, plan)


def test_auditing_our_own_series_finds_exactly_the_hidden_record(spark, tables):
    from corpact.operators import audit

    raw = tables.price_bars.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") > 0))
    parsed = parse_action_records(tables.fhps_stored)
    snapped = adjust.snap_to_trading_day(raw, parsed)
    records = snapped.join(parsed.select("ticker", "seq", "cash_per_10", "bonus_per_10"), ["ticker", "seq"]).select(
        "ticker", "seq", F.col("trade_date").alias("ex_date"), "cash_per_10", "bonus_per_10"
    )
    ours = adjust.with_qfq(adjust.with_hfq(adjust.adjusted_bars(raw, records)))
    hfq = ours.select("ticker", "trade_date", "hfq_close")
    qfq = ours.select("ticker", "trade_date", "qfq_close")

    flagged = audit.flagged_bars(audit.audit_timeline(raw, records, hfq, qfq))
    assert flagged.where("detected").count() > 0
    assert flagged.where("missing").count() == 0

    big = (
        adjust.ex_day_prices(raw, records)
        .where((F.col("n_records") == 1) & (F.abs(F.col("raw_prev_close") / F.col("prev_close") - 1) > 0.05))
        .orderBy("ticker", "trade_date")
        .first()
    )
    hidden = records.where(~((F.col("ticker") == big.ticker) & (F.col("ex_date") == big.trade_date)))
    flagged = audit.flagged_bars(audit.audit_timeline(raw, hidden, hfq, qfq))
    assert [(r.ticker, r.trade_date) for r in flagged.where("missing").collect()] == [(big.ticker, big.trade_date)]


def test_hot_ticker_copies_collapse_before_the_shuffle(spark):
    import datetime as dt

    from corpact.operators.bars import clean_price_bars
    from corpact.sources.schemas import PRICE_BARS

    # Made-up bars: ticker 999001 is re-delivered 50 times, a third of all rows.
    ts = dt.datetime(2024, 3, 1)
    base = [(f"{t:06d}", dt.date(2024, 1, 1) + dt.timedelta(days=d), 1.0, 1.0, 1.0, 1.0 + d, 10, 1.0, 0.0, ts)
            for t in range(1, 5) for d in range(25)]
    hot = [("999001", dt.date(2024, 1, 1) + dt.timedelta(days=d), 1.0, 1.0, 1.0, 2.0, 10, 1.0, 0.0,
            ts + dt.timedelta(minutes=k)) for k in range(50) for d in range(1)]
    raw = spark.createDataFrame(base + hot, PRICE_BARS).repartition(4)
    clean = clean_price_bars(raw)
    assert clean.count() == 100 + 1
    plan = _plan(clean)
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:], plan
