"""Hand-worked cases for adjustment, audit and refresh.

All rows here are made up for the tests; expected values were worked out by
hand from the rules in the operator docstrings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpact.operators import adjust, audit, refresh
from corpact.operators.records import parse_action_records
from corpact.sources.schemas import FHPS_INCOMING, FHPS_STORED, HFQ_BARS, PRICE_BARS, QFQ_BARS

D = dt.date
TS = dt.datetime(2024, 2, 1, 18, 0)


def bars_df(spark, rows):
    """rows: (ticker, date, close, reported_pct)."""
    full = [(t, d, c, c, c, c, 100, 1000.0, p, TS) for t, d, c, p in rows]
    return spark.createDataFrame(full, PRICE_BARS)


def stored_df(spark, rows):
    """rows: (ticker, seq, ex_date text, cash, bonus)."""
    return spark.createDataFrame([(*r, "2023-12-31", "plan", "done") for r in rows], FHPS_STORED)


ACTIONS_A = [
    ("000001", 0, "2023-12-29", 9.0, None),
    ("000001", 1, "2024-01-04", 5.0, None),
    ("000001", 2, "2024-01-05", None, 10.0),
    ("000001", 3, "2024-01-06", 5.0, None),
    ("000001", 4, "2024-01-07", None, 10.0),
    ("000001", 5, "2024-01-09", 2.5, 2.5),
    ("000001", 6, "2024-02-01", 9.0, None),
    ("000001", 7, None, 9.0, None),
    ("000002", 0, "2024-01-02", 10.0, None),
    ("000009", 0, "2024-01-03", 1.0, None),
]
BARS_A = [
    ("000001", D(2024, 1, 2), 10.0, 2.0),
    ("000001", D(2024, 1, 3), 11.0, 99.0),
    ("000001", D(2024, 1, 4), 10.5, 99.0),
    ("000001", D(2024, 1, 5), 5.5, 99.0),
    ("000001", D(2024, 1, 8), 2.75, 99.0),
    ("000001", D(2024, 1, 9), 2.2, 99.0),
    ("000002", D(2024, 1, 2), 20.0, 1.0),
    ("000002", D(2024, 1, 3), 21.0, 99.0),
    ("000003", D(2024, 1, 2), 10.0, 0.0),
    ("000003", D(2024, 1, 3), None, 99.0),
    ("000003", D(2024, 1, 4), 12.0, 99.0),
]
# (ticker, date) -> prev_close, actual_pct, adj_factor, hfq_close, qfq_close
EXPECTED_A = {
    ("000001", D(2024, 1, 2)): (None, 2.0, 1.02, 10.0, 1.577761),
    ("000001", D(2024, 1, 3)): (10.0, 10.0, 1.1, 11.0, 1.735537),
    ("000001", D(2024, 1, 4)): (10.5, 0.0, 1.0, 11.0, 1.735537),
    ("000001", D(2024, 1, 5)): (5.25, 4.761905, 1.047619, 11.523810, 1.818182),
    ("000001", D(2024, 1, 8)): (2.5, 10.0, 1.1, 12.676190, 2.0),
    ("000001", D(2024, 1, 9)): (2.0, 10.0, 1.1, 13.943810, 2.2),
    ("000002", D(2024, 1, 2)): (None, None, None, 20.0, 20.0),
    ("000002", D(2024, 1, 3)): (20.0, 5.0, 1.05, 21.0, 21.0),
    ("000003", D(2024, 1, 2)): (None, 0.0, 1.0, 10.0, 10.0),
    ("000003", D(2024, 1, 3)): (10.0, 0.0, 1.0, 10.0, 10.0),
    ("000003", D(2024, 1, 4)): (None, 20.0, 1.2, 12.0, 12.0),
}


def close_to(a, b, digits=6):
    if a is None or b is None:
        return a is None and b is None
    return round(a, digits) == pytest.approx(b, abs=10 ** -digits)


def adjusted_rows(spark, bars, actions):
    raw = bars_df(spark, bars)
    recs = parse_action_records(stored_df(spark, actions))
    frame = adjust.with_qfq(adjust.with_hfq(adjust.adjusted_bars(raw, recs)))
    rows = frame.select("ticker", "trade_date", "prev_close", "actual_pct", "adj_factor", "hfq_close", "qfq_close")
    return {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()}


def test_adjustment_worked_case(spark):
    got = adjusted_rows(spark, BARS_A, ACTIONS_A)
    assert set(got) == set(EXPECTED_A), "one row per bar; a ticker without bars gives nothing"
    for key, want in EXPECTED_A.items():
        for name, a, b in zip(("prev_close", "actual_pct", "adj_factor", "hfq", "qfq"), got[key], want):
            assert close_to(a, b), (key, name, a, b)


def test_records_of_one_bar_fold_in_seq_order(spark):
    swapped = [
        (t, {3: 4, 4: 3}.get(s, s) if t == "000001" else s, d, c, b) for t, s, d, c, b in ACTIONS_A
    ]
    got = adjusted_rows(spark, BARS_A, swapped)
    assert close_to(got[("000001", D(2024, 1, 8))][0], 2.25)


def test_record_on_bar_after_blank_close_nulls_the_chain(spark):
    got = adjusted_rows(spark, BARS_A, ACTIONS_A + [("000003", 0, "2024-01-04", 1.0, None)])
    prev_close, actual_pct, factor, hfq, qfq = got[("000003", D(2024, 1, 4))]
    assert prev_close is None and actual_pct is None and factor is None and hfq is None
    assert close_to(qfq, 12.0)
    assert got[("000003", D(2024, 1, 2))][4] is None and got[("000003", D(2024, 1, 3))][4] is None


def test_cash_equal_to_the_price_gives_zero_and_null_return(spark):
    bars = [("000005", D(2024, 1, 2), 1.0, 0.0), ("000005", D(2024, 1, 3), 1.0, 0.0)]
    got = adjusted_rows(spark, bars, [("000005", 0, "2024/1/3", 10.0, None)])
    prev_close, actual_pct, factor, _, _ = got[("000005", D(2024, 1, 3))]
    assert prev_close == 0.0 and actual_pct is None and factor is None


def test_input_order_and_partitioning_do_not_matter(spark):
    raw = bars_df(spark, BARS_A)
    recs = parse_action_records(stored_df(spark, ACTIONS_A))
    base = adjust.adjust_prices(raw, recs)
    shuffled = adjust.adjust_prices(raw.orderBy(F.rand(3)).repartition(5), recs.orderBy(F.rand(4)).repartition(3))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_conflicting_bar_rejects_the_ticker_and_repeats_collapse(spark):
    from corpact.operators.bars import bar_key_violations, clean_price_bars

    rows = BARS_A + [BARS_A[0], BARS_A[0], ("000002", D(2024, 1, 3), 21.5, 99.0)]
    raw = bars_df(spark, rows)
    clean = clean_price_bars(raw)
    assert {r.ticker for r in clean.select("ticker").distinct().collect()} == {"000001", "000003"}
    assert clean.count() == 9
    v = {(r.ticker, r.trade_date): (r.n_rows, r.n_versions, r.conflicting) for r in bar_key_violations(raw).collect()}
    assert v == {("000001", D(2024, 1, 2)): (3, 1, False), ("000002", D(2024, 1, 3)): (2, 2, True)}


# --- audit ----------------------------------------------------------------

AUDIT_DAYS = [
    (D(2024, 1, 2), 10.0, 20.0, 5.0),
    (D(2024, 1, 3), 9.0, 20.0, 5.0),
    (D(2024, 1, 4), 9.0, 20.2, 5.0),
    (D(2024, 1, 5), 9.0, 20.2, 5.05),
    (D(2024, 1, 8), 8.1, 20.2, 5.05),
    (D(2024, 1, 9), 8.1, 20.24, 5.06),
    (D(2024, 1, 10), 7.29, 20.24, 5.06),
]


def audit_inputs(spark, ticker="600000", days=AUDIT_DAYS, with_qfq=True, drop_hfq=()):
    raw = bars_df(spark, [(ticker, d, c, 0.0) for d, c, _, _ in days])
    hfq = spark.createDataFrame([(ticker, d, h) for d, _, h, _ in days if d not in drop_hfq], HFQ_BARS)
    qfq = spark.createDataFrame([(ticker, d, q) for d, _, _, q in days if with_qfq], QFQ_BARS)
    return raw, hfq, qfq


def audit_row(spark, records, **kw):
    raw, hfq, qfq = audit_inputs(spark, **kw)
    seq = audit.audit_timeline(raw, parse_action_records(stored_df(spark, records)), hfq, qfq)
    return [tuple(r) for r in audit.audit_rows(audit.flagged_bars(seq)).collect()]


RECORDS_B = [("600000", 0, "2024-01-03", 1.0, None), ("600000", 1, "2024-01-06", 1.0, None),
             ("600000", 2, None, 1.0, None)]


def test_audit_worked_case(spark):
    assert audit_row(spark, RECORDS_B) == [
        ("600000", "20240110", "20240108|20240110", "20240103|20240108|20240110")
    ]


def test_audit_flags_worked_case(spark):
    raw, hfq, qfq = audit_inputs(spark)
    seq = audit.audit_timeline(raw, parse_action_records(stored_df(spark, RECORDS_B)), hfq, qfq)
    flags = {r.trade_date: (r.hfq_flag, r.qfq_flag) for r in audit.flagged_bars(seq).collect()}
    assert flags == {
        D(2024, 1, 2): (False, False), D(2024, 1, 3): (True, True), D(2024, 1, 4): (True, False),
        D(2024, 1, 5): (False, True), D(2024, 1, 8): (True, True), D(2024, 1, 9): (False, False),
        D(2024, 1, 10): (True, True),
    }


def test_audit_without_records_reports_every_event(spark):
    assert audit_row(spark, [("999999", 0, "2024-01-03", 1.0, None)]) == [
        ("600000", "20240110", "20240103|20240108|20240110", "20240103|20240108|20240110")
    ]


def test_audit_aligns_by_date_not_position(spark):
    assert audit_row(spark, RECORDS_B, drop_hfq=(D(2024, 1, 3),)) == audit_row(spark, RECORDS_B)


def test_threshold_is_strict(spark):
    days = [(D(2024, 1, 2), 10.0, 4.0, 4.0), (D(2024, 1, 3), 10.0, 5.0, 5.0)]
    raw, hfq, qfq = audit_inputs(spark, days=days)
    seq = audit.audit_timeline(raw, parse_action_records(stored_df(spark, [])), hfq, qfq)
    assert audit.flagged_bars(seq, threshold=0.25).where("hfq_flag or qfq_flag").count() == 0


def test_log_upsert_replaces_audited_and_keeps_others(spark):
    from corpact.sources.schemas import CHECK_LOG

    previous = spark.createDataFrame(
        [("600000", "20200101.0", "20200101.0", "20200101.0"), ("700000", None, "", "20230419.0|20230420")],
        CHECK_LOG,
    )
    flat = [(d, 10.0, 10.0, 10.0) for d, _, _, _ in AUDIT_DAYS]
    raw, hfq, qfq = audit_inputs(spark, days=flat)
    seq = audit.audit_timeline(raw, parse_action_records(stored_df(spark, [])), hfq, qfq)
    rows = audit.audit_rows(audit.flagged_bars(seq))
    merged = audit.audit_log_upsert(audit.load_audit_log(previous), rows)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("600000", "", "", ""), ("700000", "", "", "20230419|20230420")]
    twice = audit.audit_log_upsert(merged, rows)
    assert sorted(tuple(r) for r in twice.collect()) == got


def test_ticker_without_qfq_is_not_audited(spark):
    assert audit_row(spark, RECORDS_B, with_qfq=False) == []


# --- refresh ----------------------------------------------------------------


def test_refresh_worked_case(spark):
    stored = stored_df(spark, [
        ("000001", 0, "2024-01-04", 5.0, None),
        ("000001", 1, "2023-06-01", 1.0, None),
        ("000001", 2, None, 9.0, None),
    ])
    incoming = spark.createDataFrame(
        [
            ("000001", 0, "2023-12-31", "p", "x", 6.0, 2.0, None, D(2024, 1, 4), TS),
            ("000001", 1, "2023-12-31", "p", "x", 3.0, 1.0, None, D(2024, 6, 3), TS),
            ("000001", 2, "2023-12-31", "p", "x", 4.0, None, None, D(2024, 6, 3), TS),
            ("000005", 0, "2023-12-31", "p", "x", 4.0, None, None, None, TS),
            ("000005", 1, "2023-12-31", "p", "x", 4.0, None, None, None, TS),
        ],
        FHPS_INCOMING,
    )
    merged = refresh.refresh_actions(parse_action_records(stored), incoming)
    got = sorted(
        (r.ticker, r.seq, r.ex_date, r.cash_per_10, r.bonus_per_10) for r in merged.collect()
    )
    assert got == [
        ("000001", 0, D(2023, 6, 1), 1.0, None),
        ("000001", 1, D(2024, 1, 4), 5.0, 2.0),
        ("000001", 2, D(2024, 6, 3), 4.0, 1.0),
        ("000005", 0, None, 4.0, None),
        ("000005", 1, None, 4.0, None),
    ]
    fetched = {r.ticker: r.fetched_at for r in merged.collect()}
    assert fetched["000001"] == TS
