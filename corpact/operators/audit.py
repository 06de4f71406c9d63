"""Audit of stored records against the vendor's adjusted price series.

A vendor series implies a corporate action on a day when its return departs
from the raw return by more than a threshold.  When both the hfq and the qfq
series do so, the day is a detected event; it is missing when no stored record
carries that exact ex-date (records are not rolled to trading days here, so a
record dated on a Saturday leaves the following Monday missing).

Vendor closes are aligned by date on the per-ticker timeline, so raw bars,
both vendor series and the records travel in one exchange by ticker; audit
rows and summaries are then aggregates keyed by ticker, which reuse that
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import compact_date, pct_change, requested, strip_number_suffix
from corpact.operators import timeline as tl
from corpact.operators.adjust import adjusted_frame
from corpact.operators.bars import clean_tickers, ticker_conflicts
from corpact.sources.schemas import LOG_COLUMNS

DEFAULT_THRESHOLD = 0.003


def _returns(get: Callable[[str], Column], is_first: Column) -> dict[str, Column]:
    """Returns of the three aligned series: 0 on the first bar, else L_t/L_(t-1) - 1."""

    def ret(series: str) -> Column:
        return F.when(is_first, F.lit(0.0)).otherwise(pct_change(get(f"{series}_l"), get(f"{series}_l_prev")))

    return {"raw_ret": ret("close"), "hfq_ret": ret("hfq"), "qfq_ret": ret("qfq")}


def _flag(raw_ret: Column, vendor_ret: Column, threshold: float) -> Column:
    """|raw - vendor| > threshold, strictly; a comparison with NULL is false."""
    return F.coalesce(F.abs(raw_ret - vendor_ret) > F.lit(threshold), F.lit(False))


def audit_timeline(
    raw_bars: DataFrame,
    records: DataFrame,
    hfq: DataFrame,
    qfq: DataFrame,
) -> DataFrame:
    """Sequenced timeline (bars and in-range records) of auditable tickers.

    A ticker is auditable when it has clean bars and at least one row in each
    vendor series.  Bar rows carry the adjustment columns too.
    """
    day = tl.day_view(tl.bar_versions(raw_bars), records, hfq, qfq)
    seq = tl.sequenced(day.where(F.col("has_hfq") & F.col("has_qfq")))
    return seq


def flagged_bars(seq: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Bar rows of an audit timeline with aligned closes, returns and flags.

    Adds ``trade_date``, ``hfq_close``/``qfq_close`` (vendor close of the day,
    NULL when absent), ``raw_ret``/``hfq_ret``/``qfq_ret``, ``hfq_flag``,
    ``qfq_flag``, ``detected`` and ``missing``, plus the adjustment columns.
    """
    bars = adjusted_frame(tl.bars_only(seq)).drop("hfq_close", "qfq_close")
    rets = _returns(F.col, F.col("is_first"))
    with_rets = bars.select(
        "*",
        F.col("hfq_day").alias("hfq_close"),
        F.col("qfq_day").alias("qfq_close"),
        *[c.alias(n) for n, c in rets.items()],
    )
    hfq_flag = _flag(F.col("raw_ret"), F.col("hfq_ret"), threshold)
    qfq_flag = _flag(F.col("raw_ret"), F.col("qfq_ret"), threshold)
    detected = hfq_flag & qfq_flag
    return with_rets.select(
        "*",
        hfq_flag.alias("hfq_flag"),
        qfq_flag.alias("qfq_flag"),
        detected.alias("detected"),
        (detected & ~F.col("recorded")).alias("missing"),
    )


def flagged_records(seq: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Record rows of an audit timeline with the flags of the bar they snap to."""
    recs = tl.records_only(seq)
    rets = _returns(lambda n: F.col("bar")[n], F.col("bar")["bar_no"] == 1)
    hfq_flag = _flag(rets["raw_ret"], rets["hfq_ret"], threshold)
    qfq_flag = _flag(rets["raw_ret"], rets["qfq_ret"], threshold)
    return recs.select(
        "*",
        hfq_flag.alias("hfq_flag"),
        qfq_flag.alias("qfq_flag"),
        (hfq_flag & qfq_flag).alias("detected"),
    )


def auditable_tickers(raw_bars: DataFrame, hfq: DataFrame, qfq: DataFrame) -> DataFrame:
    """Tickers with clean bars and at least one row in each vendor series.

    Each side is reduced to its distinct tickers first (partial aggregation),
    so the semi joins only see one small row per ticker.
    """
    clean = clean_tickers(ticker_conflicts(raw_bars))
    return clean.join(hfq.select("ticker").distinct(), "ticker", "left_semi").join(
        qfq.select("ticker").distinct(), "ticker", "left_semi"
    )


def aligned_series(flagged: DataFrame) -> DataFrame:
    return flagged.select("ticker", "trade_date", "close", "hfq_close", "qfq_close")


def divergence_flags(flagged: DataFrame) -> DataFrame:
    return flagged.select("ticker", "trade_date", "raw_ret", "hfq_ret", "qfq_ret", "hfq_flag", "qfq_flag")


def detected_events(flagged: DataFrame) -> DataFrame:
    return flagged.where("detected").select("ticker", "trade_date", "raw_ret", "hfq_ret", "qfq_ret")


def missing_events(flagged: DataFrame) -> DataFrame:
    return flagged.where("missing").select("ticker", "trade_date")


def _date_list(cond: Column) -> Column:
    days = F.sort_array(F.collect_list(F.when(cond, compact_date("trade_date"))))
    return F.array_join(days, "|")


def audit_rows(flagged: DataFrame) -> DataFrame:
    """One log row per audited ticker: detected and missing days as ``yyyyMMdd|...``.

    The aggregate is keyed by ticker, the timeline's partitioning, so it adds
    no exchange; the lists hold at most one entry per trading day.
    """
    return flagged.groupBy("ticker").agg(
        F.coalesce(F.max(F.when(F.col("missing"), compact_date("trade_date"))), F.lit("")).alias("last_missing"),
        _date_list(F.col("missing")).alias("missing_dates"),
        _date_list(F.col("detected")).alias("all_dates"),
    ).select(*LOG_COLUMNS)


def load_audit_log(check_log: DataFrame) -> DataFrame:
    """The previous audit log as text: NULL becomes '' and a '.0' suffix is dropped per part."""
    return check_log.select(
        "ticker",
        *[strip_number_suffix(c).alias(c) for c in LOG_COLUMNS[1:]],
    )


def audit_log_upsert(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Audited tickers take their new row whole; every other ticker keeps its old row.

    Old and new rows are stacked and reduced per ticker, the new row winning,
    so this run's rows are computed once (an anti join plus a union would
    evaluate them twice).
    """
    stacked = previous.select(*LOG_COLUMNS, F.lit(0).alias("source")).unionByName(
        current.select(*LOG_COLUMNS, F.lit(1).alias("source"))
    )
    merged = stacked.groupBy("ticker").agg(F.max_by(F.struct(*LOG_COLUMNS[1:]), "source").alias("row"))
    return merged.select("ticker", *[F.col(f"row.{c}").alias(c) for c in LOG_COLUMNS[1:]])


def _days(log: DataFrame, side: int) -> DataFrame:
    days = log.select("ticker", F.explode(F.split("missing_dates", r"\|")).alias("day"))
    return days.where(F.col("day") != "").withColumn("side", F.lit(side))


def audit_log_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Missing days newly reported ('new') or no longer reported ('resolved') per audited ticker.

    Old days, new days and one marker per audited ticker are stacked and
    reduced per ticker in one pass, so this run's rows are computed once.
    """
    marker = current.select("ticker", F.lit(None).cast("string").alias("day"), F.lit(2).alias("side"))
    stacked = _days(previous, 0).unionByName(_days(current, 1)).unionByName(marker)
    per_day = stacked.groupBy("ticker", "day").agg(
        F.max(F.col("side") == 1).alias("in_new"),
        F.max(F.col("side") == 0).alias("in_old"),
        F.max(F.col("side") == 2).alias("marker"),
    )
    audited = F.max("marker").over(Window.partitionBy("ticker"))
    flagged = per_day.select("*", audited.alias("audited"))
    changed = flagged.where(F.col("audited") & F.col("day").isNotNull() & (F.col("in_new") != F.col("in_old")))
    return changed.select("ticker", "day", F.when(F.col("in_new"), "new").otherwise("resolved").alias("change"))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def audit_summary(seq: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per auditable ticker: bars, detected, missing, one-series flags, unconfirmed records.

    Every row of the timeline, bar or record, carries the facts of its bar
    (``bar``), so the flags come from one pass over it and one aggregate
    keyed by ticker, which reuses the timeline's partitioning.
    """
    rets = _returns(lambda n: F.col("bar")[n], F.col("bar")["bar_no"] == 1)
    hfq_flag = _flag(rets["raw_ret"], rets["hfq_ret"], threshold)
    qfq_flag = _flag(rets["raw_ret"], rets["qfq_ret"], threshold)
    detected = hfq_flag & qfq_flag
    is_bar = tl.is_bar()
    return seq.groupBy("ticker").agg(
        _count_if(is_bar).alias("n_bars"),
        _count_if(is_bar & detected).alias("n_detected"),
        _count_if(is_bar & detected & ~F.col("recorded")).alias("n_missing"),
        _count_if(is_bar & hfq_flag & ~qfq_flag).alias("n_hfq_only"),
        _count_if(is_bar & qfq_flag & ~hfq_flag).alias("n_qfq_only"),
        _count_if(tl.is_record() & ~detected).alias("n_unconfirmed"),
    )


# Thresholds compared when tuning the audit.
SWEEP_THRESHOLDS = (0.001, 0.002, 0.003, 0.005, 0.01, 0.02)


def audit_threshold_sweep(seq: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Detected and missing counts market-wide at each threshold.

    A bar is detected at threshold t when both divergences exceed t, i.e. when
    the smaller of the two does.  Counts per threshold are summed per ticker
    first (no exchange: keyed by ticker), then over tickers.
    """
    bars = flagged_bars(seq, DEFAULT_THRESHOLD)
    d_h = F.abs(F.col("raw_ret") - F.col("hfq_ret"))
    d_q = F.abs(F.col("raw_ret") - F.col("qfq_ret"))
    margin = F.when(d_h.isNotNull() & d_q.isNotNull(), F.least(d_h, d_q))
    scored = bars.select("ticker", margin.alias("m"), F.col("recorded"))
    per_ticker_cols = []
    for i, t in enumerate(thresholds):
        hit = F.coalesce(F.col("m") > F.lit(t), F.lit(False))
        per_ticker_cols.append(_count_if(hit).alias(f"d{i}"))
        per_ticker_cols.append(_count_if(hit & ~F.col("recorded")).alias(f"m{i}"))
    per_ticker = scored.groupBy("ticker").agg(*per_ticker_cols)
    totals = per_ticker.agg(
        *[
            agg
            for i in range(len(thresholds))
            for agg in (
                F.sum(f"d{i}").alias(f"d{i}"),
                F.sum(f"m{i}").alias(f"m{i}"),
                _count_if(F.col(f"m{i}") > 0).alias(f"t{i}"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("n_detected"),
                F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("bigint").alias("n_missing"),
                F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("n_tickers"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return totals.select(F.inline(rows))


def vendor_return_gaps(seq: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Bars where our real return and the vendor's hfq return differ by more than ``threshold``."""
    bars = flagged_bars(seq, threshold)
    our_ret = F.col("actual_pct") / 100.0
    gaps = bars.where(~F.col("is_first")).select(
        "ticker", "trade_date", our_ret.alias("our_ret"), "hfq_ret", (our_ret - F.col("hfq_ret")).alias("gap")
    )
    return gaps.where(
        F.col("our_ret").isNotNull() & F.col("hfq_ret").isNotNull() & (F.abs("gap") > F.lit(threshold))
    )


def unconfirmed_actions(seq: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """In-range records whose trading day is not a detected event, with that day's flags."""
    recs = flagged_records(seq, threshold)
    return recs.where(~F.col("detected")).select(
        "ticker", "seq", "ex_date", "trade_date", "hfq_flag", "qfq_flag"
    )


def _vendor_factor(series_ret: str) -> Column:
    return F.try_divide(1.0 + F.col(series_ret), 1.0 + F.col("raw_ret"))


def implied_adjustments(flagged: DataFrame) -> DataFrame:
    """Per detected day, the price ratio each vendor series implies and whether it is recorded."""
    return flagged.where("detected").select(
        "ticker",
        "trade_date",
        _vendor_factor("hfq_ret").alias("hfq_factor"),
        _vendor_factor("qfq_ret").alias("qfq_factor"),
        (~F.col("missing")).alias("recorded"),
    )


def action_ratio_check(flagged: DataFrame) -> DataFrame:
    """On bars carrying records: the ratio our records take off against the hfq series' ratio."""
    our = F.try_divide(F.col("raw_prev_close"), F.col("prev_close"))
    rows = flagged.where(F.col("n_records") > 0).select(
        "ticker",
        "trade_date",
        F.col("n_records").cast("bigint").alias("n_records"),
        our.alias("our_factor"),
        _vendor_factor("hfq_ret").alias("vendor_factor"),
    )
    return rows.withColumn("rel_gap", F.try_divide(F.col("vendor_factor"), F.col("our_factor")) - 1.0)


def vendor_coverage(raw_bars: DataFrame, hfq: DataFrame, qfq: DataFrame) -> DataFrame:
    """How completely each vendor series covers each clean ticker's trading days."""
    day = tl.day_view(tl.bar_versions(raw_bars), None, hfq, qfq).where(~F.col("rejected"))
    kind = F.col("kind")
    bar, bar_day = kind == tl.BAR, F.col("bar_day")
    per_ticker = day.groupBy("ticker").agg(
        _count_if(bar).alias("n_bars"),
        _count_if(bar & ~F.col("hfq_row")).alias("hfq_absent"),
        _count_if(bar & F.col("hfq_row") & F.col("hfq_day").isNull()).alias("hfq_blank"),
        F.count_distinct(F.when((kind == tl.HFQ) & ~bar_day, F.col("d"))).alias("hfq_extra"),
        _count_if(bar & ~F.col("qfq_row")).alias("qfq_absent"),
        _count_if(bar & F.col("qfq_row") & F.col("qfq_day").isNull()).alias("qfq_blank"),
        F.count_distinct(F.when((kind == tl.QFQ) & ~bar_day, F.col("d"))).alias("qfq_extra"),
    )
    return per_ticker.where(F.col("n_bars") > 0)


def ticker_coverage(
    raw_bars: DataFrame,
    hfq: DataFrame,
    qfq: DataFrame,
    stored: DataFrame,
    incoming: DataFrame,
    check_log: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Which tables know each ticker, and whether its raw bars were all rejected."""
    sources = {
        "in_hfq": hfq.select("ticker"),
        "in_qfq": qfq.select("ticker"),
        "in_stored": stored.select("ticker"),
        "in_incoming": incoming.select("ticker"),
        "in_log": check_log.select("ticker"),
        "in_watchlist": watchlist.select(requested("ticker").alias("ticker")),
    }
    rejected = F.size("conflicting_days") > 0
    stacked = ticker_conflicts(raw_bars).select("ticker", F.when(rejected, "rejected").otherwise("in_bars").alias("source"))
    for name, df in sources.items():
        stacked = stacked.unionByName(df.distinct().select("ticker", F.lit(name).alias("source")))
    per_ticker = stacked.groupBy("ticker").agg(
        F.max(F.col("source").isin("in_bars", "rejected")).alias("in_bars"),
        *[F.max(F.col("source") == name).alias(name) for name in [*sources, "rejected"]],
    )
    return per_ticker.select("ticker", "in_bars", *sources, "rejected")
