"""The daily cycle against a plain merge of all snapshots, one ticker after another."""

from __future__ import annotations

import math
import tempfile

import pytest

from corpact.operators import adjust, audit
from corpact.operators.records import parse_action_records
from corpact.operators.refresh import refresh_actions
from corpact.plans import daily, jobs
from corpact.sources.schemas import STORE_COLUMNS
from corpact.sources.storage import VersionedTable
from corpact.sources.tables import Tables
from tests.conftest import table_sets

VALUES = STORE_COLUMNS[3:]


def clean(row: dict) -> dict:
    return {c: None if isinstance(v := row.get(c), float) and math.isnan(v) else v for c in STORE_COLUMNS}


def merged(stored: list[dict], snapshot: list[dict]) -> list[dict]:
    dates: dict = {}
    for row in snapshot + stored:  # in order of precedence, the last non-missing value wins
        if row["ex_date"] is not None:
            kept = dates.setdefault(row["ex_date"], dict.fromkeys(VALUES))
            kept.update({c: row[c] for c in VALUES if row[c] is not None})
    return [{"ticker": snapshot[0]["ticker"], "seq": i, "ex_date": d} | dates[d] for i, d in enumerate(sorted(dates))]


@pytest.mark.parametrize("folder", table_sets())
def test_equals_merging_each_ticker_by_hand(spark, folder):
    t, root = Tables(spark, folder), tempfile.mkdtemp(prefix="corpact-daily-")
    assert daily.run_new_snapshots(t, root) == 1 + t.fhps_updates.selectExpr("to_date(fetched_at)").distinct().count()

    store: dict[str, list[dict]] = {}
    for table in (t.fhps_stored, t.fhps_incoming):
        for r in table.select("ticker").distinct().collect():
            store[r.ticker] = []
    for r in refresh_actions(parse_action_records(t.fhps_stored), t.fhps_incoming).collect():
        store[r.ticker].append(clean(r.asDict()))
    snapshots: dict = {}
    for r in t.fhps_updates.orderBy("fetched_at", "ticker", "seq").collect():
        snapshots.setdefault((r.fetched_at, r.ticker), []).append(clean(r.asDict()))
    for (_, ticker), rows in snapshots.items():
        store[ticker] = merged(store[ticker], rows) if ticker in store else rows
    expected = sorted((tuple(r[c] for c in STORE_COLUMNS) for rows in store.values() for r in rows), key=lambda r: r[:2])
    found = sorted((tuple(r) for r in daily.read_daily_store(spark, root).collect()), key=lambda r: r[:2])
    assert found == expected

    # What the runs left piece by piece equals one adjustment and one audit with the last store.
    records = daily.read_daily_store(spark, root).where("ex_date is not null").select(*jobs.RECORD_COLUMNS)
    written = jobs.read_adjusted_table(spark, f"{root}/adjusted")
    whole = adjust.adjust_prices(t.price_bars, records)
    assert written.exceptAll(whole).isEmpty() and whole.exceptAll(written).isEmpty()
    rows = audit.audit_rows(audit.flagged_bars(audit.audit_timeline(t.price_bars, records, t.hfq_bars, t.qfq_bars)))
    log = audit.audit_log_upsert(audit.load_audit_log(t.check_log), rows)
    assert sorted(map(tuple, jobs.committed_log(spark, f"{root}/log").collect())) == sorted(map(tuple, log.collect()))

    commits = daily.store_table(spark, root).last_commit()
    assert daily.run_new_snapshots(t, root) == 0
    assert daily.store_table(spark, root).last_commit() == commits


def test_commit_fails_if_another_run_was_faster(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="corpact-commit-"))
    start = table.last_commit()
    assert table.commit(f"{table.root}/v=one", after=start) == 1
    with pytest.raises(RuntimeError, match="has changed"):
        table.commit(f"{table.root}/v=two", after=start)
