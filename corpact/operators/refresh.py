"""Merge of the vendor's record snapshot into the stored records.

Per ticker: a ticker with records on one side only passes through as it is
(blank dates and repeats included).  A ticker on both sides is merged by
ex-date: dateless rows are dropped, and each column takes its last non-NULL
value in the order "incoming rows by seq, then stored rows by seq", so a stored
value beats an incoming one.  Merged rows are renumbered by ascending ex-date.

The merge is a hash aggregate keyed by ``(ticker, ex_date)`` using ``max_by``
with a NULL ordering key for NULL values, which combines map-side; nothing is
collected per ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpact.functions.columns import nan_to_null
from corpact.operators.bars import requested_tickers
from corpact.sources.schemas import STORE_COLUMNS

INCOMING, STORED = 0, 1
_VALUES = [c for c in STORE_COLUMNS if c not in ("ticker", "seq", "ex_date")]
_TYPES = {
    "cash_per_10": "double",
    "bonus_per_10": "double",
    "report_period": "string",
    "plan_text": "string",
    "progress": "string",
    "record_date": "date",
    "fetched_at": "timestamp_ntz",
}


def _store_shape(df: DataFrame, side: int) -> DataFrame:
    cols = []
    for c in STORE_COLUMNS:
        if c in ("cash_per_10", "bonus_per_10"):
            cols.append(nan_to_null(c).alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast(_TYPES[c]).alias(c) if c in _TYPES else F.col(c))
        else:
            cols.append(F.lit(None).cast(_TYPES[c]).alias(c))
    return df.select(*cols, F.lit(side).alias("side"))


def stacked_records(parsed_stored: DataFrame, incoming: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Both sides in store shape with ``side`` and per-ticker ``in_stored``/``in_incoming``.

    The per-ticker side flags come from an aggregate over distinct tickers,
    joined back on ticker (one small row per ticker).  Tickers of ``known``
    count as stored even without rows.
    """
    rows = _store_shape(incoming, INCOMING).unionByName(_store_shape(parsed_stored, STORED))
    seen = rows.select("ticker", "side")
    if known is not None:
        seen = seen.unionByName(known.select("ticker", F.lit(STORED).alias("side")))
    sides = seen.groupBy("ticker").agg(
        F.max(F.col("side") == STORED).alias("in_stored"),
        F.max(F.col("side") == INCOMING).alias("in_incoming"),
    )
    return rows.join(sides, "ticker")


def _last_non_null(c: str, order: Column) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def refresh_actions(parsed_stored: DataFrame, incoming: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The record store after merging the snapshot ``incoming`` into ``parsed_stored``.

    ``parsed_stored`` is :func:`corpact.operators.records.parse_action_records`
    output; ``incoming`` is the vendor snapshot.  Output columns follow
    :data:`corpact.sources.schemas.STORE_COLUMNS`, plus ``merged`` telling
    whether the ticker was merged (both sides) or passed through.  Tickers of
    ``known`` were stored before and are merged even if no row of theirs is left.

    One aggregate does both: rows of merged tickers group by ex-date, while a
    passed-through row is a group of its own (keyed by its side and seq), so
    its values come out unchanged.
    """
    stacked = stacked_records(parsed_stored, incoming, known)
    both = F.col("in_stored") & F.col("in_incoming")
    kept = stacked.where(~both | F.col("ex_date").isNotNull())
    order = F.struct("side", "seq")
    grouped = kept.groupBy(
        "ticker",
        both.alias("merged"),
        F.when(both, F.col("ex_date")).alias("merge_date"),
        F.when(~both, order).alias("row_key"),
    ).agg(
        F.max_by(F.col("ex_date"), order).alias("ex_date"),
        F.max_by(F.col("seq"), order).alias("seq"),
        *[_last_non_null(c, order) for c in _VALUES],
    )
    w = Window.partitionBy("ticker", "merged").orderBy("ex_date")
    seq = F.when(F.col("merged"), F.row_number().over(w) - 1).otherwise(F.col("seq")).cast("bigint")
    return grouped.select("ticker", seq.alias("seq"), "ex_date", *_VALUES, "merged")


def refresh_status(watchlist: DataFrame, incoming: DataFrame, failures: DataFrame) -> DataFrame:
    """Per requested ticker: 'updated', 'fetch_failed' or 'no_records', with its incoming count."""
    wanted = requested_tickers(watchlist)
    counts = incoming.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_incoming"))
    failed = failures.select("ticker").distinct().withColumn("failed", F.lit(True))
    joined = wanted.join(counts, "ticker", "left").join(failed, "ticker", "left")
    n = F.coalesce(F.col("n_incoming"), F.lit(0)).cast("bigint")
    status = (
        F.when(n > 0, "updated")
        .when(F.coalesce(F.col("failed"), F.lit(False)), "fetch_failed")
        .otherwise("no_records")
    )
    return joined.select("ticker", status.alias("status"), n.alias("n_incoming"))


def one_sided_tickers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tickers with records in exactly one of the two tables, and how many."""
    rows = stored.select("ticker", F.lit(STORED).alias("side")).unionByName(
        incoming.select("ticker", F.lit(INCOMING).alias("side"))
    )
    per_ticker = rows.groupBy("ticker").agg(
        F.sum(F.when(F.col("side") == STORED, 1).otherwise(0)).alias("n_stored"),
        F.sum(F.when(F.col("side") == INCOMING, 1).otherwise(0)).alias("n_incoming"),
    )
    one = per_ticker.where((F.col("n_stored") == 0) != (F.col("n_incoming") == 0))
    return one.select(
        "ticker",
        F.when(F.col("n_stored") > 0, "stored_only").otherwise("incoming_only").alias("side"),
        F.greatest("n_stored", "n_incoming").cast("bigint").alias("n_rows"),
    )


def _ratios_by_date(rows: DataFrame) -> DataFrame:
    """Per (ticker, ex_date) of dated rows: each ratio's last non-NULL value by seq."""
    return (
        rows.where(F.col("ex_date").isNotNull())
        .groupBy("ticker", "ex_date")
        .agg(
            _last_non_null("cash_per_10", F.col("seq")),
            _last_non_null("bonus_per_10", F.col("seq")),
        )
    )


def _both_sided(stacked: DataFrame, side: int) -> DataFrame:
    return stacked.where(F.col("in_stored") & F.col("in_incoming") & (F.col("side") == side))


def refresh_changes(parsed_stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Dates a refresh adds, or whose ratios it changes, for tickers on both sides."""
    stacked = stacked_records(parsed_stored, incoming)
    old = _ratios_by_date(_both_sided(stacked, STORED)).select(
        "ticker",
        "ex_date",
        F.col("cash_per_10").alias("old_cash_per_10"),
        F.col("bonus_per_10").alias("old_bonus_per_10"),
        F.lit(True).alias("had_old"),
    )
    new = refresh_actions(parsed_stored, incoming).where("merged").select(
        "ticker",
        "ex_date",
        F.col("cash_per_10").alias("new_cash_per_10"),
        F.col("bonus_per_10").alias("new_bonus_per_10"),
    )
    joined = new.join(old, ["ticker", "ex_date"], "left")
    changed = ~F.col("old_cash_per_10").eqNullSafe(F.col("new_cash_per_10")) | ~F.col(
        "old_bonus_per_10"
    ).eqNullSafe(F.col("new_bonus_per_10"))
    change = F.when(F.col("had_old").isNull(), "added").when(changed, "changed")
    return joined.select(
        "ticker",
        "ex_date",
        change.alias("change"),
        "old_cash_per_10",
        "old_bonus_per_10",
        "new_cash_per_10",
        "new_bonus_per_10",
    ).where(F.col("change").isNotNull())


def record_value_conflicts(parsed_stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Ratios where the snapshot offers a different non-NULL value than the one stored."""
    stacked = stacked_records(parsed_stored, incoming)
    kept = _ratios_by_date(_both_sided(stacked, STORED))
    offered = _ratios_by_date(_both_sided(stacked, INCOMING))
    joined = kept.alias("k").join(offered.alias("o"), ["ticker", "ex_date"])
    fields = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"k.{f}").alias("kept"),
                F.col(f"o.{f}").alias("offered"),
            )
            for f in ("cash_per_10", "bonus_per_10")
        ]
    )
    exploded = joined.select("ticker", "ex_date", F.inline(fields))
    return exploded.where(
        F.col("kept").isNotNull() & F.col("offered").isNotNull() & (F.col("kept") != F.col("offered"))
    )
