"""Reports over time: reference SQL on the tables, and worked cases on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpact.operators import history as ops
from corpact.plans import history
from corpact.sources.schemas import FHPS_INCOMING, PRICE_BARS
from tests.conftest import duck, table_sets
from tests.frames import assert_same

CASES = [
    (lambda s, f: history.max_drawdowns(s, f).drop("peak_date", "trough_date"), history.MAX_DRAWDOWNS_SQL, ["ticker"]),
    (history.weekly_adjusted_bars, history.WEEKLY_ADJUSTED_BARS_SQL, ["ticker", "week_start"]),
    (history.watchlist_index, history.WATCHLIST_INDEX_SQL, ["trade_date"]),
    (history.record_date_gaps, history.RECORD_DATE_GAPS_SQL, ["ticker", "ex_date", "record_date"]),
    (history.dividend_yield_history, history.DIVIDEND_YIELD_HISTORY_SQL, ["ticker", "ex_date"]),
    (history.adjusted_bars_diff, history.ADJUSTED_BARS_DIFF_SQL, ["ticker", "trade_date"]),
    (history.listing_return_check, history.LISTING_RETURN_CHECK_SQL, ["ticker"]),
]


@pytest.mark.parametrize("folder", table_sets(), ids=lambda f: f.rsplit("/", 1)[-1])
@pytest.mark.parametrize("report,sql,key", CASES, ids=["drawdowns", "weeks", "index", "record_dates", "yields", "diff", "listings"])
def test_matches_reference_sql(spark, folder, report, sql, key):
    got = report(spark, folder).toPandas()
    assert len(got) or folder.endswith("0.001")  # few dates are wrong
    assert_same(got, duck(folder).execute(sql).fetchdf(), key, rel=1e-9)


def bars(spark, closes: dict[str, float | None], ticker: str = "000001"):
    """Made-up bars by date; open, high and low follow the close, and a missing close has no open."""
    at = dt.datetime(2030, 1, 1)
    rows = [(ticker, dt.date.fromisoformat(d), c, c and c + 1, c and c - 1, c, 10, 1.0, 0.0, at) for d, c in closes.items()]
    return spark.createDataFrame(rows, PRICE_BARS)


def records(spark, rows):
    return spark.createDataFrame(rows, "ticker string, seq long, ex_date date, cash_per_10 double, bonus_per_10 double, report_period string")


def test_drawdown_of_ties_and_low_peaks(spark):
    none = records(spark, [])
    closes = {"2024-01-02": 8.0, "2024-01-03": 10.0, "2024-01-04": 5.0, "2024-01-05": 10.0, "2024-01-08": 5.0}
    row = ops.max_drawdowns(bars(spark, closes), none).first()
    assert (row.n_bars, row.max_drawdown, row.peak_date, row.trough_date) == (5, pytest.approx(-0.5), dt.date(2024, 1, 3), dt.date(2024, 1, 4))
    assert ops.max_drawdowns(bars(spark, {"2024-01-02": -2.0, "2024-01-03": -1.0}), none).count() == 0
    assert ops.max_drawdowns(bars(spark, {"2024-01-02": 2.0, "2024-01-03": 3.0}), none).first().max_drawdown == 0


def test_week_that_starts_with_a_holiday(spark):
    week = bars(spark, {"2024-01-02": 4.0, "2024-01-03": None, "2024-01-05": 6.0, "2024-01-08": 7.0})
    week = week.withColumn("open", F.when(F.col("trade_date") != "2024-01-08", F.col("open")))
    rows = {r.week_start: r for r in ops.weekly_adjusted_bars(week, records(spark, [])).collect()}
    first, second = rows[dt.date(2024, 1, 1)], rows[dt.date(2024, 1, 8)]
    assert tuple(first)[2:] == pytest.approx((2, 4, 7, 3, 6, 20)) and second.hfq_open is None and second.hfq_close == pytest.approx(7)


def test_index_skips_days_without_returns(spark):
    raw = bars(spark, {"2024-01-02": 10.0, "2024-01-03": 11.0, "2024-01-04": 0.0, "2024-01-05": 5.0, "2024-01-08": 10.0})
    watched = spark.createDataFrame([(" 000001 ",), ("000001",), ("9",)], "ticker string")
    rows = ops.watchlist_index(raw, records(spark, []), watched).orderBy("trade_date").collect()
    assert [(r.n_tickers, r.ret and round(r.ret, 9)) for r in rows] == [(1, 0.1), (1, -1.0), (0, None), (1, 1.0)]
    assert [r.level for r in rows] == pytest.approx([110, 0, 0, 0])


def test_twelve_months_end_on_the_same_day(spark):
    raw = bars(spark, {"2022-01-03": 10.0, "2023-02-27": 10.0, "2023-02-28": 10.0, "2023-03-01": 10.0, "2024-02-29": 10.0, "2024-03-01": 10.0})
    paid = [("000001", i, dt.date.fromisoformat(d), 1.0, None, "x") for i, d in enumerate(["2022-01-03", "2023-02-28", "2023-03-01", "2024-02-29", "2024-03-01"])]
    rows = ops.dividend_yield_history(raw, records(spark, paid + paid[:2])).orderBy("ex_date").collect()
    assert [r.dividend_yield for r in rows] == [None, *[pytest.approx(0.01)] * 4]
    assert [r.ttm_yield for r in rows] == [None, *map(pytest.approx, (0.01, 0.02, 0.02, 0.02))]


def test_record_date_before_a_weekend(spark):
    raw = bars(spark, {"2024-01-04": 1.0, "2024-01-05": 1.0, "2024-01-08": 1.0})
    day = lambda d: dt.date(2024, 1, d)
    rows = [("000001", i, None, None, None, None, None, day(r), day(x), dt.datetime(2024, 2, 1)) for i, (r, x) in enumerate([(5, 6), (4, 6), (4, 8), (5, 8), (3, 4), (8, 9)])]
    found = ops.record_date_gaps(raw, spark.createDataFrame(rows, FHPS_INCOMING)).orderBy("ex_date").collect()
    assert [(r.record_date, r.ex_date, r.expected_date, r.gap_days) for r in found] == [(day(4), day(6), day(5), -1), (day(4), day(8), day(5), -1)]


def test_swapped_versions_swap_old_and_new(spark):
    schema = "ticker string, trade_date date, prev_close double, actual_pct double, adj_factor double"
    day = dt.date(2024, 1, 2)
    old = spark.createDataFrame([("1", day, 1.0, 2.0, 1.02), ("2", day, None, 2.0, 1.02), ("3", day, 5.0, None, None)], schema)
    new = spark.createDataFrame([("1", day, 1.0, 2.0 + 1e-12, 1.02), ("2", day, 1.0, 2.0, 1.02), ("3", day, 5.5, None, None)], schema)
    there, back = (sorted(ops.adjusted_bars_diff(*pair).collect()) for pair in ((old, new), (new, old)))
    assert [r.ticker for r in there] == ["2", "3"] and ops.adjusted_bars_diff(old, old).isEmpty()
    assert [(r.old_prev_close, r.new_prev_close) for r in there] == [(r.new_prev_close, r.old_prev_close) for r in back]
