"""Surrogate keys: dense, distinct, positive integers without a global sort in one task.

Rows are spread over buckets (a hash of the ordering columns, optionally
inside a data-derived prefix such as the date).  Each bucket numbers its rows
in order; a small table of bucket sizes gives every bucket its offset.  Keys
are deterministic for the same input, so a lost executor recomputes the
same keys, and continuing from an existing maximum keeps older keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.operators.joins import null_safe_join


def assign_keys(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    start: Column | int = 0,
    buckets: int = 64,
    prefix: Sequence[str] = (),
    key_type: str = "int",
) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... over all rows, each value once.

    ``order_cols`` must identify rows uniquely for the keys to be
    reproducible.  ``prefix`` columns (e.g. a date key) split the numbering
    first, so the bucket table stays ``distinct(prefix) x buckets`` rows.
    ``start`` may be a one-value column expression such as an existing maximum
    joined in by the caller, or a literal.
    """
    order = [F.col(c) for c in order_cols]
    bucket_cols = [*prefix, "_bucket"]
    with_bucket = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = with_bucket.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_size"))
    # The size table has at most distinct(prefix) x buckets rows: bounded by
    # the bucket count and the prefix's domain, never by the row count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy(*[F.col(c) for c in bucket_cols]).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    numbered = with_bucket.withColumn(
        "_n", F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    # Null-safe: a NULL prefix value (e.g. a missing date) is a bucket too.
    return (
        null_safe_join(numbered, offsets, bucket_cols)
        .withColumn(key, (start_col + F.col("_offset") + F.col("_n")).cast(key_type))
        .drop("_bucket", "_offset", "_n")
    )
