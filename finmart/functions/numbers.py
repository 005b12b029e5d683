"""Number rules for the transaction feed: amounts, flags, counts and display text.

Functions take a column *name* and return a Column built from one SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.functions.sql import ident, literal
from finmart.functions.text import strip_sql

# A signed decimal number with an optional exponent, as float() reads it
# (without the inf/nan spellings, which the feed never means as amounts).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_TRUE = ("True", "TRUE", "true")
_FALSE = ("False", "FALSE", "false")


def amount_text_sql(name: str) -> str:
    """Strict amount text: every ``NA `` deleted, trimmed, spaces deleted, comma -> point."""
    return f"translate({strip_sql(f'replace({ident(name)}, {literal('NA ')}, {literal('')})')}, ', ', '.')"


def amount_text_is_invalid(name: str) -> Column:
    """True for a present cell that the strict amount rule cannot read."""
    return F.expr(f"({ident(name)} IS NOT NULL AND NOT ({amount_text_sql(name)} RLIKE {literal(NUMBER_PATTERN)}))")


def parse_amount_strict(name: str) -> Column:
    """Stage-one amount rule; an unreadable present value aborts the job.

    ``NA 1 234,56`` -> 1234.56, ``1,234`` -> 1.234, ``12e3`` -> 12000.0.
    Input must already have NA tokens mapped to NULL.
    """
    c, t = ident(name), amount_text_sql(name)
    return F.expr(
        f"CASE WHEN {c} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {t} RLIKE {literal(NUMBER_PATTERN)} THEN CAST({t} AS DOUBLE) "
        f"ELSE CAST(raise_error(concat({literal('unreadable ' + name + ': ')}, {c})) AS DOUBLE) END"
    )


def parse_amount_lenient(name: str) -> Column:
    """Stage-two amount rule: unreadable text becomes NULL, never an error.

    Only spaces are deleted and the comma becomes a point; ``NA `` is not
    removed, so ``NA 12,5`` is NULL here.  NaN becomes NULL.
    """
    t = f"translate({strip_sql(ident(name))}, ', ', '.')"
    return F.expr(f"CASE WHEN {t} RLIKE {literal(NUMBER_PATTERN)} THEN CAST({t} AS DOUBLE) END")


def flag_sql(name: str) -> tuple[str, str]:
    """(trimmed flag text, SQL test that it is a number or True/False)."""
    t = strip_sql(ident(name))
    true_list = ", ".join(literal(v) for v in _TRUE)
    false_list = ", ".join(literal(v) for v in _FALSE)
    return t, f"({t} RLIKE {literal(NUMBER_PATTERN)} OR {t} IN ({true_list}, {false_list}))"


def flag_is_invalid(name: str) -> Column:
    """True when a flag cell is missing or neither a number nor True/False."""
    _, ok = flag_sql(name)
    return F.expr(f"({ident(name)} IS NULL OR NOT {ok})")


def parse_flag(name: str) -> Column:
    """Flag to integer: ``1``, ``1.0`` and ``True`` give 1; missing aborts."""
    t, _ = flag_sql(name)
    c = ident(name)
    return F.expr(
        f"CASE WHEN {t} IN ({', '.join(literal(v) for v in _TRUE)}) THEN 1 "
        f"WHEN {t} IN ({', '.join(literal(v) for v in _FALSE)}) THEN 0 "
        f"WHEN {t} RLIKE {literal(NUMBER_PATTERN)} THEN CAST(CAST({t} AS DOUBLE) AS INT) "
        f"ELSE CAST(raise_error(concat({literal('missing or unreadable ' + name + ': ')}, coalesce({c}, 'NULL'))) AS INT) END"
    )


def count_is_invalid(name: str) -> Column:
    """True for a present cell that is not a decimal integer."""
    return F.expr(f"({ident(name)} IS NOT NULL AND NOT ({strip_sql(ident(name))} RLIKE {literal(INTEGER_PATTERN)}))")


def parse_count(name: str) -> Column:
    """Decimal integer text to int; anything else is NULL."""
    t = strip_sql(ident(name))
    return F.expr(f"CASE WHEN {t} RLIKE {literal(r'^[+-]?[0-9]+(\.0*)?$')} THEN CAST(CAST({t} AS DOUBLE) AS INT) END")


def format_amount(name: str, group_sep: str = " ", decimal_sep: str = ",") -> Column:
    """Two decimals with digit grouping: -1234567.891 -> ``-1 234 567,89``.

    ``format_number`` rounds the binary double half-even, so 2.675 gives
    ``2,67`` as C's ``%.2f`` does.
    """
    return F.expr(f"translate(format_number({ident(name)}, 2), ',.', {literal(group_sep + decimal_sep)})")
