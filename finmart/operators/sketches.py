"""Approximate answers with stated error bounds, for very large inputs.

All are single aggregations with small mergeable sketches per task:
``percentile_approx`` (Greenwald-Khanna summaries, rank error <= n/accuracy),
``approx_count_distinct`` (HyperLogLog++, relative standard deviation rsd)
and a count-then-filter for heavy hitters, whose partial counts combine on
the map side so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.sql import ident


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 1_000, prefix: str = "median_") -> DataFrame:
    """One row: an approximate median per column, rank error at most n / accuracy.

    With the default accuracy the error is 0.1% of n, inside a 0.5% budget.
    """
    return df.agg(
        *[F.expr(f"percentile_approx(CAST({ident(c)} AS DOUBLE), 0.5, {accuracy}) AS {ident(prefix + c)}") for c in cols]
    )


def approx_distinct_by(df: DataFrame, by: Sequence[str], col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count and approximate distinct ``col`` (HyperLogLog++).

    With rsd = 1% the estimate is within 5% (five standard deviations).
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.expr(f"CAST(approx_count_distinct({ident(col)}, {rsd}) AS DOUBLE) AS {ident(out)}"),
    )


def approx_quantiles_by(
    df: DataFrame, by: str, col: str, quantiles: Sequence[float], names: Sequence[str], accuracy: int = 1_000, cast: str | None = None
) -> DataFrame:
    """Per group: value count and approximate quantiles (rank error <= n / accuracy)."""
    present = df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
    qs = ", ".join(repr(q) for q in quantiles)
    agg = present.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.expr(f"percentile_approx({ident(col)}, array({qs}), {accuracy}) AS _q"),
    )
    return agg.select(
        by, "n_values", *[(F.col("_q")[i].cast(cast) if cast else F.col("_q")[i]).alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, col: str, report_share: float = 0.005) -> DataFrame:
    """Values holding at least ``report_share`` of all rows, with counts and shares.

    Counts are exact (partial aggregation per task, so a hot value costs one
    row per task), hence every value above the reporting threshold appears
    and none below it; NULLs count in N but are never reported.  The total
    is one more aggregate, cross-joined as a single row.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("est_rows"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_rows") >= F.lit(report_share) * F.col("_n"))
        .select(col, "est_rows", (F.col("est_rows") / F.col("_n")).alias("share"))
    )

