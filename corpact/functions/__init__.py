"""Column expressions shared by the operators; all are built-in Spark functions."""

from corpact.functions.columns import (
    compact_date,
    ex_price_fold,
    nan_to_null,
    parse_date_text,
    pct_change,
    requested,
    strip_number_suffix,
    zero_if_null,
)

__all__ = [
    "compact_date",
    "ex_price_fold",
    "nan_to_null",
    "parse_date_text",
    "pct_change",
    "requested",
    "strip_number_suffix",
    "zero_if_null",
]
