"""Micro-batch sinks for whole-table streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.sources.publish import committed_folders, write_committed


def write_totals(df: DataFrame, out: str, epoch: int) -> None:
    """Publish one micro-batch's complete result as the snapshot of ``epoch``.

    A replayed epoch finds its committed snapshot and writes nothing.
    """
    write_committed(df.sparkSession, out, "snapshots", f"{epoch:012d}", lambda p: df.write.parquet(p))


def latest_totals(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest committed snapshot, or None before the first batch."""
    return next(reversed(committed_folders(spark, out, "snapshots")), None)
