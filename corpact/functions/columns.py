"""Column expressions for corporate-action arithmetic.

Everything here is a built-in Spark expression, so it runs in the JVM inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ex-date text: a four-digit year, then month and day, separated by '-' or '/',
# with or without leading zeros; the same separator on both sides.
DATE_TEXT_PATTERN = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and ``coalesce`` treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def zero_if_null(c: Column | str) -> Column:
    """A missing ratio counts as zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def trim_white_space(text: Column) -> Column:
    """``text`` without surrounding white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_date_text(text: Column | str) -> tuple[Column, Column]:
    """Parse ex-date text into ``(date, status)``.

    Status is ``'ok'`` for a real calendar date, ``'blank'`` for NULL or empty
    text and ``'invalid'`` for anything else, impossible dates included.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = trim_white_space(text)
    y = F.regexp_extract(trimmed, DATE_TEXT_PATTERN, 1)
    m = F.regexp_extract(trimmed, DATE_TEXT_PATTERN, 3)
    d = F.regexp_extract(trimmed, DATE_TEXT_PATTERN, 4)
    parsed = F.when(
        y != "",
        F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd"),
    )
    blank = text.isNull() | (trimmed == "")
    status = F.when(blank, "blank").when(parsed.isNotNull(), "ok").otherwise("invalid")
    return F.when(~blank, parsed), status


def ex_price_fold(prev_close: Column, records: Column) -> Column:
    """Apply the records of one bar, in the array's order, to the previous close.

    Each record takes off its cash (per 10 shares) and then dilutes by its bonus
    shares (per 10 shares): ``p = (p - cash/10) / (1 + bonus/10)``.  Records are
    applied one at a time, because each reads the price the one before left.
    A NULL start or a zero divisor gives NULL.
    """
    return F.aggregate(
        records,
        prev_close.cast("double"),
        lambda p, r: F.try_divide(
            p - F.coalesce(r["cash_per_10"], F.lit(0.0)) / 10.0,
            1.0 + F.coalesce(r["bonus_per_10"], F.lit(0.0)) / 10.0,
        ),
    )


def pct_change(now: Column, before: Column) -> Column:
    """Simple return ``now/before - 1`` as a fraction; NULL when undefined or dividing by 0."""
    return F.try_divide(now, before) - 1.0


def compact_date(c: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text, the form used in the audit log."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyyMMdd")


def strip_number_suffix(text: Column | str) -> Column:
    """Repair log text once rewritten as numbers: each '|'-part loses a trailing '.0'."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\.0(?=\||$)", "")


def requested(ticker: Column | str) -> Column:
    """A requested ticker as typed in a watchlist: surrounding white space removed."""
    ticker = F.col(ticker) if isinstance(ticker, str) else ticker
    return trim_white_space(ticker)
