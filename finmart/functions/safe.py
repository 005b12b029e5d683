"""Aggregate and ratio helpers with explicit empty and zero rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column) -> Column:
    """Sum of amounts as doubles, skipping NULL (NULL over nothing)."""
    return F.sum(c.cast("double"))


def sum0(c: Column) -> Column:
    """Money sum that gives 0 over nothing (pandas' rule)."""
    return F.coalesce(money_sum(c), F.lit(0).cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den in double; 0 when den is exactly 0 or NULL.  Negatives divide."""
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n / d)


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den in double; NULL when den is 0 or NULL."""
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d != 0, n / d)
