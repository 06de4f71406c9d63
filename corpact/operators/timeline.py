"""Per-ticker timeline: one sorted pass that validates, aligns and snaps.

Raw bars, dated records and the vendor's adjusted series are unioned into one
long frame keyed by ``(ticker, d)`` with a ``kind`` column, hash-partitioned
by ticker once and sorted by ``(d, kind, seq)`` within each ticker.  Every
per-ticker question the jobs ask is then a window over that one ordering:

* a ticker with two different bars on one day is rejected (day window);
* a vendor close lines up with the bar of the same day (day window);
* a record snaps forward to the first bar on or after its ex-date: records
  sort before bars on the same day, so the records of a bar are exactly those
  between the previous bar and it (running bar count);
* previous closes and returns come from running ``last(..., ignorenulls)``.

This replaces the as-of join, the three-way series join and the record join
with a single exchange of deduplicated rows.  Raw bars are deduplicated first
with a hash aggregate, whose map-side partial aggregation collapses repeated
deliveries before any shuffle, so a ticker whose file landed many times costs
no more than any other once it reaches the per-ticker sort.  A ticker's
timeline holds one row per trading day plus its records, which bounds the
size of every window partition by the length of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import nan_to_null
from corpact.sources.schemas import BAR_COLUMNS, BAR_VALUES

RECORD, BAR, HFQ, QFQ = 0, 1, 2, 3

_UNBOUNDED = Window.unboundedPreceding
_END = Window.unboundedFollowing

# Window specifications are built on demand: a Column or Window can only be
# created once a session exists.


def ticker_order() -> Window:
    """The one ordering every timeline window shares, so a single sort serves all."""
    return Window.partitionBy("ticker").orderBy("d", "kind", "seq")


def _whole() -> Window:
    return ticker_order().rowsBetween(_UNBOUNDED, _END)


def _day() -> Window:
    return Window.partitionBy("ticker", "d").orderBy("kind", "seq").rowsBetween(_UNBOUNDED, _END)


def _slot() -> Window:
    """Rows grouped by the bar they belong to (see :func:`sequenced`)."""
    return Window.partitionBy("ticker", "bar_slot")


def slot_order() -> Window:
    """Date order of a ticker's bars after snapping.

    ``bar_slot`` is the bar's number within its ticker, so ordering by it is
    date order, and the slot window and later running windows share one sort.
    """
    return Window.partitionBy("ticker").orderBy("bar_slot")


def kind() -> Column:
    return F.col("kind")


def is_bar() -> Column:
    return F.col("kind") == BAR


def is_record() -> Column:
    return F.col("kind") == RECORD


# Per-bar facts a record row can look up on the bar it snaps to.
BAR_FACTS = ("bar_no", "close_l", "close_l_prev", "hfq_l", "hfq_l_prev", "qfq_l", "qfq_l_prev")


def bar_versions(raw: DataFrame) -> DataFrame:
    """Distinct bars of the raw bar table, NaN read as NULL.

    Rows that agree in every column but ``ingested_at`` are one version,
    however often they were delivered; NULL equals NULL.  ``n_rows``,
    ``first_ingested`` and ``last_ingested`` describe the deliveries.
    """
    values = [nan_to_null(c).alias(c) if c != "volume" else F.col(c) for c in BAR_VALUES]
    cleaned = raw.select("ticker", "trade_date", *values, "ingested_at")
    return cleaned.groupBy(*BAR_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def _bar_rows(versions: DataFrame) -> DataFrame:
    return versions.select(
        "ticker",
        F.col("trade_date").alias("d"),
        F.lit(BAR).alias("kind"),
        _null("bigint").alias("seq"),
        *BAR_VALUES,
    )


def _record_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("ex_date").isNotNull()).select(
        "ticker",
        F.col("ex_date").alias("d"),
        F.lit(RECORD).alias("kind"),
        F.col("seq").cast("bigint").alias("seq"),
        nan_to_null("cash_per_10").alias("cash_per_10"),
        nan_to_null("bonus_per_10").alias("bonus_per_10"),
    )


def _vendor_rows(series: DataFrame, column: str, kind: int) -> DataFrame:
    return series.select(
        "ticker",
        F.col("trade_date").alias("d"),
        F.lit(kind).alias("kind"),
        _null("bigint").alias("seq"),
        nan_to_null(column).alias(column),
    )


def day_view(
    versions: DataFrame,
    records: DataFrame | None = None,
    hfq: DataFrame | None = None,
    qfq: DataFrame | None = None,
) -> DataFrame:
    """Union the inputs into one timeline and add day- and ticker-level facts.

    ``versions`` comes from :func:`bar_versions`; ``records`` holds parsed
    records ``(ticker, seq, ex_date DATE, cash_per_10, bonus_per_10)``;
    ``hfq``/``qfq`` are the vendor series.  Added columns:

    * ``n_versions``: distinct bars of the ticker on that day;
    * ``hfq_day``/``qfq_day``: the vendor close of that day (copies count once);
    * ``recorded``: some record carries exactly that day as its ex-date;
    * ``bar_day``/``hfq_row``/``qfq_row``: the ticker has a row of that kind that day;
    * ``rejected``: the ticker has a day with two different bars;
    * ``has_hfq``/``has_qfq``: the ticker has any row in that vendor series.
    """
    parts = [_bar_rows(versions)]
    if records is not None:
        parts.append(_record_rows(records))
    if hfq is not None:
        parts.append(_vendor_rows(hfq, "hfq_close", HFQ))
    if qfq is not None:
        parts.append(_vendor_rows(qfq, "qfq_close", QFQ))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    for name, dtype in (
        ("cash_per_10", "double"),
        ("bonus_per_10", "double"),
        ("hfq_close", "double"),
        ("qfq_close", "double"),
    ):
        if name not in rows.columns:
            rows = rows.withColumn(name, _null(dtype))

    # One exchange by ticker serves the day windows and all ticker windows after
    # them; without it the day windows would shuffle by (ticker, d) first and the
    # ticker windows shuffle again.  Both kinds of window require the ordering
    # (ticker, d, kind, seq), so a single sort serves them all.
    rows = rows.repartition("ticker")
    day_window, whole = _day(), _whole()
    bar_row, record_row, k = is_bar(), is_record(), kind()
    day = rows.select(
        "*",
        F.sum(bar_row.cast("int")).over(day_window).alias("n_versions"),
        F.max(F.when(k == HFQ, F.col("hfq_close"))).over(day_window).alias("hfq_day"),
        F.max(F.when(k == QFQ, F.col("qfq_close"))).over(day_window).alias("qfq_day"),
        F.max(record_row).over(day_window).alias("recorded"),
        F.max(bar_row).over(day_window).alias("bar_day"),
        F.max(k == HFQ).over(day_window).alias("hfq_row"),
        F.max(k == QFQ).over(day_window).alias("qfq_row"),
    )
    return day.select(
        "*",
        F.max(F.col("n_versions") > 1).over(whole).alias("rejected"),
        F.max(k == HFQ).over(whole).alias("has_hfq"),
        F.max(k == QFQ).over(whole).alias("has_qfq"),
    )


def sequenced(day: DataFrame) -> DataFrame:
    """Order the timeline of clean tickers and snap records to trading days.

    Takes :func:`day_view` output, drops rejected tickers and vendor rows, and
    returns bar rows plus in-range record rows with:

    * ``bar_slot``: a bar's number within its ticker (1 = first bar); a record
      gets the slot of the first bar on or after its ex-date;
    * ``first_date``/``last_date``: the ticker's listing range;
    * ``raw_prev_close``: the previous bar's close, NULL on the first bar;
    * ``close_l``/``close_l_prev``: the last non-NULL close up to this bar and
      up to the previous one (likewise ``hfq_l``/``qfq_l`` for vendor closes);
    * ``records``: on a bar, its records as ``(seq, cash_per_10, bonus_per_10)``
      sorted by ``seq``;
    * ``bar_date``: on a record, the trading day it snaps to, and ``bar``, a
      struct of that bar's :data:`BAR_FACTS`.
    """
    kept = day.where(~F.col("rejected") & (kind() <= BAR))
    order = ticker_order()
    whole = order.rowsBetween(_UNBOUNDED, _END)
    running = order.rowsBetween(_UNBOUNDED, Window.currentRow)
    before = order.rowsBetween(_UNBOUNDED, -1)
    slot = _slot()
    bar_row, record_row = is_bar(), is_record()
    bar_close = F.when(bar_row, F.col("close"))
    ordered = kept.select(
        "*",
        F.sum(bar_row.cast("long")).over(running).alias("bar_no"),
        F.min(F.when(bar_row, F.col("d"))).over(whole).alias("first_date"),
        F.max(F.when(bar_row, F.col("d"))).over(whole).alias("last_date"),
        F.last(F.when(bar_row, F.struct(F.col("close").alias("c"))), ignorenulls=True)
        .over(before)
        .alias("prev_bar"),
        F.last(bar_close, ignorenulls=True).over(running).alias("close_l"),
        F.last(bar_close, ignorenulls=True).over(before).alias("close_l_prev"),
        F.last(F.when(bar_row, F.col("hfq_day")), ignorenulls=True).over(running).alias("hfq_l"),
        F.last(F.when(bar_row, F.col("hfq_day")), ignorenulls=True).over(before).alias("hfq_l_prev"),
        F.last(F.when(bar_row, F.col("qfq_day")), ignorenulls=True).over(running).alias("qfq_l"),
        F.last(F.when(bar_row, F.col("qfq_day")), ignorenulls=True).over(before).alias("qfq_l_prev"),
    )
    in_range = record_row & F.col("d").between(F.col("first_date"), F.col("last_date"))
    slotted = ordered.where(bar_row | in_range).select(
        "*",
        (F.col("bar_no") + F.when(record_row, 1).otherwise(0)).alias("bar_slot"),
        F.col("prev_bar.c").alias("raw_prev_close"),
    )
    record = F.struct("seq", "cash_per_10", "bonus_per_10")
    bar = F.struct(*BAR_FACTS)
    return slotted.select(
        "*",
        F.array_sort(F.collect_list(F.when(record_row, record)).over(slot)).alias("records"),
        F.max(F.when(bar_row, F.col("d"))).over(slot).alias("bar_date"),
        F.max(F.when(bar_row, bar)).over(slot).alias("bar"),
    )


def bars_only(seq: DataFrame) -> DataFrame:
    """Bar rows of :func:`sequenced`, with ``trade_date`` and a first-bar flag."""
    return seq.where(is_bar()).select(
        "*", F.col("d").alias("trade_date"), (F.col("bar_slot") == 1).alias("is_first")
    )


def records_only(seq: DataFrame) -> DataFrame:
    """Record rows of :func:`sequenced`: in-range records with their trading day."""
    return seq.where(is_record()).select(
        "*", F.col("d").alias("ex_date"), F.col("bar_date").alias("trade_date")
    )
