"""Stage one: turn the dirty transaction feed into one clean row per transaction.

The order of the steps matters and follows the feed's cleaning rules:
statistics (medians, latest date, modes) are taken over *all* rows, before
deduplication and before amounts are made absolute; the mode is taken after
title-casing; ``location`` uses the filled country.

On Spark the row-level rules are one projection, the statistics one small
aggregate that is broadcast back onto the rows, and deduplication one
aggregation on ``transaction_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from finmart.functions.dates import parse_date_strict
from finmart.functions.numbers import (
    NUMBER_PATTERN,
    amount_text_sql,
    flag_sql,
    parse_amount_strict,
    parse_count,
    parse_flag,
)
from finmart.functions.sql import ident, literal
from finmart.functions.text import NA_TOKENS, na_to_null, normalize_category
from finmart.operators.stats import exact_medians, most_frequent
from finmart.schemas import ABSOLUTE_AMOUNTS, AMOUNTS, CATEGORIES, CLEANED_COLUMNS, FLAGS

ANONYMOUS = "ANONYMOUS"
# Known misspelling in the region column and its correction (substring, case-sensitive).
REGION_FIXES = {"Westrn Cape": "Western Cape"}


def map_na_tokens(raw: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Every text cell equal to an NA token becomes NULL (as the CSV reader does)."""
    return raw.select(
        *[
            na_to_null(f.name, tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def spelling_fix(col: str = "region", fixes: dict[str, str] = REGION_FIXES) -> Column:
    """``col`` with each misspelt substring replaced (case-sensitive); nothing else changes."""
    expr = ident(col)
    for bad, good in fixes.items():
        expr = f"replace({expr}, {literal(bad)}, {literal(good)})"
    return F.expr(expr)


def invalid_cells() -> Column:
    """True for a row with an unreadable amount or a missing/unreadable flag."""
    tests = [f"({ident(c)} IS NOT NULL AND NOT ({amount_text_sql(c)} RLIKE {literal(NUMBER_PATTERN)}))" for c in AMOUNTS]
    tests += [f"({ident(c)} IS NULL OR NOT {flag_sql(c)[1]})" for c in FLAGS]
    return F.expr(" OR ".join(tests))


def row_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Column expressions of every row-local rule of stage one, by output name."""
    rules = {
        "region": spelling_fix("region"),
        "customer_id": F.coalesce(F.col("customer_id"), F.lit(ANONYMOUS)),
        **{c: parse_amount_strict(c) for c in AMOUNTS},
        "date": parse_date_strict("date"),
        **{c: normalize_category(c) for c in CATEGORIES},
        **{c: parse_flag(c) for c in FLAGS},
        "orders_count": parse_count("orders_count"),
        "_bad": invalid_cells(),
    }
    return {c: rules.get(c, F.col(c)) for c in [*columns, "_bad"]}


def normalize_rows(raw: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """All row-local rules of stage one; no statistics, no filling, no dedupe.

    NA tokens -> NULL, region spelling, ANONYMOUS customers, strict amounts
    (signed), strict dates, trimmed title-cased categories, integer flags and
    order counts.  ``location`` is left to after filling.  ``_bad`` marks rows
    with an unreadable amount or flag, for the abort check.  Two projections:
    token mapping, then every rule reading the mapped columns by name.
    """
    mapped = map_na_tokens(raw, tokens)
    return mapped.select(*[e.alias(n) for n, e in row_rules(mapped.columns).items()])


def fill_values(normalized: DataFrame) -> DataFrame:
    """One row: exact signed amount medians, latest date, category modes.

    Taken over every row given (repeated ids included), before filling and
    before absolute values.  ``''`` counts as a category value.  Carries the
    count of invalid rows (``_n_bad``) when the input has ``_bad``.
    """
    extra = [F.expr("count_if(_bad) AS _n_bad")] if "_bad" in normalized.columns else []
    medians = exact_medians(normalized, AMOUNTS, also=[F.expr("max(date) AS latest_date"), *extra])
    # Two one-row frames: their cross join is one row.
    return medians.crossJoin(most_frequent(normalized, CATEGORIES, "mode_"))


def apply_fills(normalized: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill gaps from the one-row ``fills`` frame, then derive ``location``.

    When ``fills`` carries ``_n_bad`` the job aborts if it is positive; the
    check sits in a filter so it holds whatever columns a caller keeps.
    """
    if "_n_bad" in fills.columns:
        fills = fills.where(
            "CASE WHEN _n_bad > 0 THEN raise_error(concat('rows with unreadable amounts or flags: ', "
            "CAST(_n_bad AS STRING))) ELSE true END"
        )
    fill = {
        **{c: f"coalesce({ident(c)}, {ident('median_' + c)})" for c in AMOUNTS},
        "date": "coalesce(`date`, latest_date)",
        **{c: f"coalesce({ident(c)}, {ident('mode_' + c)})" for c in CATEGORIES},
    }
    country = fill["country"]
    columns = [c for c in normalized.columns if c != "_bad"]
    return normalized.crossJoin(F.broadcast(fills)).selectExpr(
        *[f"{fill[c]} AS {ident(c)}" if c in fill else ident(c) for c in columns],
        f"concat(region, ', ', {country}) AS location",
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order_col``; NULL keys form one group.

    An aggregation rather than a window: partial aggregation keeps one row
    per key per map task, so a hot key never lands whole in one task.  Each
    column is an aggregate of its own, so those that a caller doesn't use are
    neither read nor shuffled.
    """
    first = [F.expr(f"min_by({ident(c)}, {ident(order_col)})").alias(f"_kept_{c}") for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(*first)
    return kept.select(*[F.col(ident(c) if c in keys else ident(f"_kept_{c}")).alias(c) for c in df.columns])


def clean_rows(raw: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Every delivered row cleaned and filled, repeated ids included, with absolute amounts.

    ``raw`` holds the feed as text plus ``_row_id`` (file order).  Columns
    the rules do not name pass through.  The fill values are computed when
    this is called; everything else is left to whoever reads the rows.
    """
    normalized = normalize_rows(raw, tokens)
    filled = apply_fills(normalized, fill_values(normalized))
    return filled.selectExpr(*[f"abs({ident(c)}) AS {ident(c)}" if c in ABSOLUTE_AMOUNTS else ident(c) for c in filled.columns])


def clean_transactions(raw: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """The whole of stage one: one cleaned, typed row per ``transaction_id``; see ``clean_rows``."""
    deduped = keep_first(clean_rows(raw, tokens), ["transaction_id"], "_row_id")
    known = [c for c in CLEANED_COLUMNS if c in deduped.columns]
    return deduped.select(*known, *[c for c in deduped.columns if c not in known])
