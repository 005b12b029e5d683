"""Column expressions shared by the operators."""

from finmart.functions.dates import month_key, parse_date_strict, utc_date, whole_days
from finmart.functions.numbers import (
    format_amount,
    parse_amount_lenient,
    parse_amount_strict,
    parse_count,
    parse_flag,
)
from finmart.functions.safe import ratio_or_zero, sum0
from finmart.functions.text import NA_TOKENS, fold_name, na_to_null, strip_whitespace, title_case

__all__ = [
    "NA_TOKENS",
    "fold_name",
    "format_amount",
    "month_key",
    "na_to_null",
    "parse_amount_lenient",
    "parse_amount_strict",
    "parse_count",
    "parse_date_strict",
    "parse_flag",
    "ratio_or_zero",
    "strip_whitespace",
    "sum0",
    "title_case",
    "utc_date",
    "whole_days",
]
