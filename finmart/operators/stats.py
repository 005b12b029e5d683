"""Whole-column statistics that stay distributed: exact medians and modes.

Spark's exact ``median`` keeps every distinct value of a column in one final
task.  ``exact_medians`` instead narrows a span around the middle ranks, by
``percentile_approx`` and exact counts, until one task can rank what is inside.

Expressions are written as SQL text: one parse in the JVM per expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.sql import ident, literal


def _stack(cols: Sequence[str], value_type: str) -> str:
    """``stack`` expression turning columns into (col, v) rows."""
    pairs = ", ".join(f"{literal(c)}, CAST({ident(c)} AS {value_type})" for c in cols)
    return f"stack({len(cols)}, {pairs}) AS (col, v)"


def long_values(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(col, v) rows for the present values of ``cols``."""
    return df.selectExpr(_stack(cols, value_type)).where("v IS NOT NULL")


class Span(NamedTuple):
    """Values from ``lo`` to ``hi``: ``inside`` of them, after ``below`` smaller ones."""

    lo: float
    hi: float
    below: int
    inside: int


def _inside(c: str, span: Span) -> Column:
    """Values of column ``c`` within ``span``; others are NULL."""
    v = F.col(ident(c)).cast("double")
    return F.when(v.between(span.lo, span.hi), v)


def _narrow(df: DataFrame, spans: dict[str, Span], middle: dict[str, tuple[int, int]], accuracy: int, ranked_at_once: int) -> dict[str, Span]:
    """Spans around the middle ranks that hold few enough values for one task to rank."""
    done = {c: s for c, s in spans.items() if s.inside <= ranked_at_once}
    open_spans = {c: s for c, s in spans.items() if c not in done}
    margin = 3.0 / accuracy
    while open_spans:
        quantiles = {
            c: [min(1.0, max(0.0, (k - s.below) / s.inside + side * margin)) for k, side in zip(middle[c], (-1, 1))]
            for c, s in open_spans.items()
        }
        guess = df.agg(*[F.percentile_approx(_inside(c, s), quantiles[c], accuracy).alias(c) for c, s in open_spans.items()]).first()
        value = {c: F.col(ident(c)).cast("double") for c in open_spans}
        counts = df.agg(
            *[F.struct(F.count_if(v < guess[c][0]), F.count_if(v.between(*guess[c]))).alias(c) for c, v in value.items()]
        ).first()
        for c, old in list(open_spans.items()):
            new = Span(*guess[c], *counts[c])
            if not new.below < middle[c][0] <= middle[c][1] <= new.below + new.inside:
                continue  # the guess missed the middle: try again with a wider margin
            open_spans[c] = new
            if new.inside <= ranked_at_once or new == old or new.lo == new.hi:
                done[c] = open_spans.pop(c)
        margin *= 2
    return done


def exact_medians(
    df: DataFrame,
    cols: Sequence[str],
    prefix: str = "median_",
    accuracy: int = 10_000,
    also: Sequence[Column] = (),
    ranked_at_once: int = 1_000_000,
) -> DataFrame:
    """One row with the exact median of each column (NULLs skipped), computed when called.

    An even count averages the two middle values; a column with no values
    gives NULL.  ``also`` holds other aggregates to take in the first pass.
    """
    value = {c: F.col(ident(c)).cast("double") for c in cols}
    spans_of = [F.struct(F.min(v), F.max(v), F.lit(0), F.count(v)).alias(c) for c, v in value.items()]
    whole = df.agg(*spans_of, *also)
    first = whole.first()
    spans = {c: Span(*first[c]) for c in cols if first[c][3]}
    middle = {c: ((s.inside + 1) // 2, s.inside // 2 + 1) for c, s in spans.items()}
    medians = {}
    if spans:
        spans = _narrow(df, spans, middle, accuracy, ranked_at_once)
        counted = long_values(df.select(*[_inside(c, s).alias(c) for c, s in spans.items()]), list(spans), "DOUBLE").groupBy("col", "v").count()
        upto = F.sum("count").over(Window.partitionBy("col").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        wanted = [
            f"(col = {literal(c)} AND upto >= {middle[c][0] - s.below} AND upto - count < {middle[c][1] - s.below})"
            for c, s in spans.items()
        ]
        # One or two rows for each column.
        for r in counted.withColumn("upto", upto).where(" OR ".join(wanted)).collect():
            medians.setdefault(r.col, []).append(r.v)
    found = {prefix + c: F.lit(sum(medians[c]) / len(medians[c]) if c in medians else None).cast("double") for c in cols}
    found |= {f.name: F.lit(first[f.name]).cast(f.dataType) for f in whole.schema.fields[len(cols) :]}
    return df.sparkSession.range(1).select(*[v.alias(name) for name, v in found.items()])


def most_frequent(df: DataFrame, cols: Sequence[str], prefix: str = "mode_") -> DataFrame:
    """One row with the most frequent present value of each column.

    Ties go to the smallest value in binary string order; a column without
    values gives NULL.  Counting is a partial-then-final aggregation, so a
    dominant value never gathers its rows in one task.
    """
    counts = long_values(df, cols, "STRING").groupBy("col", "v").agg(F.expr("count(1) AS n"))
    best = counts.groupBy("col").agg(F.expr("min_by(v, named_struct('neg_n', -n, 'v', v)) AS mode"))
    return best.agg(*[F.expr(f"max(CASE WHEN col = {literal(c)} THEN mode END) AS {ident(prefix + c)}") for c in cols])
