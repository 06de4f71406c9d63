"""Adjustment against a plain-Python implementation on random small inputs.

The rows are random and made up for the test: a few tickers, gaps between
trading days, blank closes, and records dated on, between, before and after
trading days, several per bar, in random file order.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from corpact.operators import adjust
from corpact.operators.records import parse_action_records
from corpact.sources.schemas import FHPS_STORED, PRICE_BARS

START = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 3, 1, 12, 0)


def random_case(seed: int):
    rng = random.Random(seed)
    bars, records = [], []
    for t in range(rng.randint(1, 3)):
        ticker = f"{t:06d}"
        day, dates = START, []
        for _ in range(rng.randint(1, 12)):
            day += dt.timedelta(days=rng.randint(1, 4))
            dates.append(day)
        for d in dates:
            close = None if rng.random() < 0.15 else round(rng.uniform(1, 20), 2)
            pct = None if rng.random() < 0.2 else round(rng.uniform(-5, 5), 2)
            bars.append((ticker, d, close, close, close, close, 100, 1.0, pct, TS))
        for seq in range(rng.randint(0, 6)):
            ex = dates[0] + dt.timedelta(days=rng.randint(-3, (dates[-1] - dates[0]).days + 3))
            text = None if rng.random() < 0.1 else ex.strftime("%Y/%m/%d" if rng.random() < 0.5 else "%Y-%m-%d")
            cash = None if rng.random() < 0.3 else round(rng.uniform(0, 5), 2)
            bonus = None if rng.random() < 0.6 else float(rng.randint(1, 10))
            records.append((ticker, seq, text, cash, bonus, "2023-12-31", "plan", "done"))
    rng.shuffle(records)
    return bars, records


def expected(bars, records):
    """The adjustment rules, one ticker and one bar at a time."""
    out = {}
    by_ticker = {}
    for b in bars:
        by_ticker.setdefault(b[0], []).append(b)
    for ticker, rows in by_ticker.items():
        rows.sort(key=lambda r: r[1])
        dates = [r[1] for r in rows]
        recs = []
        for r in records:
            if r[0] != ticker or r[2] is None:
                continue
            ex = dt.date.fromisoformat(r[2].replace("/", "-"))
            if dates[0] <= ex <= dates[-1]:
                target = min(d for d in dates if d >= ex)
                recs.append((target, r[1], r[3], r[4]))
        last_before = None
        for i, row in enumerate(rows):
            d, close, pct = row[1], row[5], row[8]
            last_now = close if close is not None else last_before
            prev_close = rows[i - 1][5] if i > 0 else None
            mine = sorted((s, c, b) for t, s, c, b in recs if t == d)
            if mine:
                p = prev_close
                for _, c, b in mine:
                    if p is None:
                        break
                    denom = 1 + (b or 0.0) / 10
                    p = None if denom == 0 else (p - (c or 0.0) / 10) / denom
                prev_close = p
                actual = None if close is None or p is None or p == 0 else (close / p - 1) * 100
            elif i == 0:
                actual = pct
            elif last_before is None or last_now is None or last_before == 0:
                actual = None
            else:
                actual = (last_now / last_before - 1) * 100
            last_before = last_now
            out[(ticker, d)] = (prev_close, actual, None if actual is None else actual / 100 + 1)
    return out


@pytest.mark.parametrize("seed", range(12))
def test_adjustment_matches_brute_force(spark, seed):
    bars, records = random_case(seed)
    raw = spark.createDataFrame(bars, PRICE_BARS)
    stored = spark.createDataFrame(records, FHPS_STORED) if records else spark.createDataFrame([], FHPS_STORED)
    got = {
        (r.ticker, r.trade_date): (r.prev_close, r.actual_pct, r.adj_factor)
        for r in adjust.adjust_prices(raw, parse_action_records(stored)).collect()
    }
    want = expected(bars, records)
    assert set(got) == set(want)
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12), (seed, key, got[key], values)
