"""Schemas of the tables the jobs read and write.

Tickers are six-digit text codes whose leading zeros matter, so every reader
uses an explicit schema and never infers types.
"""

from pyspark.sql import types as T

S, D, F, L, TS, DT = (
    T.StringType(),
    T.DateType(),
    T.DoubleType(),
    T.LongType(),
    T.TimestampNTZType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE_BARS = _schema(
    ("ticker", S), ("trade_date", D), ("open", F), ("high", F), ("low", F), ("close", F),
    ("volume", L), ("amount", F), ("reported_pct", F), ("ingested_at", TS),
)
HFQ_BARS = _schema(("ticker", S), ("trade_date", D), ("hfq_close", F))
QFQ_BARS = _schema(("ticker", S), ("trade_date", D), ("qfq_close", F))
FHPS_STORED = _schema(
    ("ticker", S), ("seq", L), ("ex_date", S), ("cash_per_10", F), ("bonus_per_10", F),
    ("report_period", S), ("plan_text", S), ("progress", S),
)
FHPS_INCOMING = _schema(
    ("ticker", S), ("seq", L), ("report_period", S), ("plan_text", S), ("progress", S),
    ("cash_per_10", F), ("bonus_per_10", F), ("record_date", DT), ("ex_date", DT), ("fetched_at", TS),
)
CHECK_LOG = _schema(("ticker", S), ("last_missing", S), ("missing_dates", S), ("all_dates", S))
FETCH_FAILURES = _schema(("ticker", S), ("failed_at", TS), ("error", S))
WATCHLIST = _schema(("ticker", S), ("added_at", TS), ("note", S))
LISTINGS = _schema(("ticker", S), ("listed_on", DT), ("offer_price", F))

TABLES = {
    "price_bars": PRICE_BARS,
    "hfq_bars": HFQ_BARS,
    "qfq_bars": QFQ_BARS,
    "fhps_stored": FHPS_STORED,
    "fhps_incoming": FHPS_INCOMING,
    "check_log": CHECK_LOG,
    "fetch_failures": FETCH_FAILURES,
    "watchlist": WATCHLIST,
    "fhps_updates": FHPS_INCOMING,
    "listings": LISTINGS,
}

# Bar columns in output order; the key is (ticker, trade_date).
BAR_VALUES = ["open", "high", "low", "close", "volume", "amount", "reported_pct"]
BAR_COLUMNS = ["ticker", "trade_date", *BAR_VALUES]
ADJUSTED_COLUMNS = [*BAR_COLUMNS, "prev_close", "actual_pct", "adj_factor"]

# Columns of the record store after a refresh, in output order.
STORE_COLUMNS = [
    "ticker", "seq", "ex_date", "cash_per_10", "bonus_per_10", "report_period", "plan_text",
    "progress", "record_date", "fetched_at",
]
STORE = _schema(
    ("ticker", S), ("seq", L), ("ex_date", D), ("cash_per_10", F), ("bonus_per_10", F),
    ("report_period", S), ("plan_text", S), ("progress", S), ("record_date", DT), ("fetched_at", TS),
)
LOG_COLUMNS = ["ticker", "last_missing", "missing_dates", "all_dates"]
